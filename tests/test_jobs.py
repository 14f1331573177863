"""End-to-end tests for the scheduled jobs: stored outputs, failure handling and idempotency."""

import csv
import inspect
import re
from datetime import date
from pathlib import Path

import pytest

from gapatlas.cli import main
from gapatlas.errors import GapAtlasError, MissingTableError
from gapatlas.operators.dashboard import View
from gapatlas.plans import monitor
from gapatlas.plans.marts import StoredMarts
from gapatlas.plans.models import MARTS
from gapatlas.queries import dashboard, marts, quality, revenue
from gapatlas.queries.catalog import all_queries
from gapatlas.settings import Settings
from gapatlas.sources.warehouse import Warehouse
from tests.samples import (
    SAMPLE_TABLES,
    make_candidate,
    day,
    make_revenue_row,
    make_outlet,
    make_rule,
    make_country_units,
)
from tests.support import collect_rows, write_inputs


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Run a strict build on clean data and return the input directory, warehouse and build report."""
    data_dir = write_inputs(tmp_path_factory.mktemp("inputs"), **SAMPLE_TABLES)
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    return (
        data_dir,
        warehouse,
        collect_rows(
            marts.weekly_build(spark, data_dir, warehouse.folder, day(20), strict=True)
        ),
    )


def test_weekly_build_passes_on_clean_data_and_is_idempotent(spark, built):
    data_dir, warehouse, report = built
    assert sorted(status for *_, status in report) == ["OK"] * 9 + ["PASS"] * 6
    before = {step: collect_rows(warehouse.read(step)) for step, *_ in report}
    assert (
        collect_rows(marts.weekly_build(spark, data_dir, warehouse.folder, day(20)))
        == report
    )
    assert {step: collect_rows(warehouse.read(step)) for step in before} == before


def test_strict_build_skips_steps_downstream_of_failed_table(spark, tmp_path, capsys):
    invalid_tables = {
        **SAMPLE_TABLES,
        "country_units": [make_country_units(1, "Acme", "Norland", 12, source_url=" ")],
    }
    warehouse = Warehouse(spark, tmp_path / "out")
    data_dir = write_inputs(tmp_path, **invalid_tables)
    assert (
        main(
            [
                "weekly-build",
                "--strict",
                "--input",
                data_dir,
                "--output",
                warehouse.folder,
            ]
        )
        == 1
    )
    assert "external_footprint" in capsys.readouterr().err
    assert collect_rows(warehouse.read("check_provenance"), "entry_id") == {1: 1}
    assert warehouse.has("value_benchmark")
    assert not any(
        map(warehouse.has, [*MARTS, "coverage_history", "merchant_briefings"])
    )


def test_missing_input_fails_before_any_write(spark, tmp_path):
    with pytest.raises(MissingTableError):
        marts.weekly_build(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_export_writes_filtered_sorted_csv(spark, built, tmp_path):
    region_args = ["--region", "WEST", "--region", "EAST"]
    assert (
        main(
            [
                "export",
                "--input",
                built[1].folder,
                "--output",
                str(tmp_path),
                *region_args,
            ]
        )
        == 0
    )

    def read_column(export_name: str, column: str) -> list[str]:
        parts = sorted(
            Path(Warehouse(spark, tmp_path).location(export_name)).glob("*.csv")
        )
        return [
            row[column]
            for part in parts
            for row in csv.DictReader(part.read_text(encoding="utf-8").splitlines())
        ]

    assert read_column("coverage", "merchant") == ["Bolt", "Acme"]
    assert read_column("whitespace", "scenario_value") == ["500", "400"]
    assert read_column("whitespace", "gap_kind_label") == [
        "Depth (already present)",
        "Win-back",
    ]
    assert read_column("leads", "priority_rank") == ["1", "3"]
    assert read_column("source_catalog", "merchant") == ["Acme", "Bolt"]


def test_dashboard_requires_marts_but_not_briefings(spark, built):
    partial_warehouse = Warehouse(spark)
    with pytest.raises(MissingTableError, match="merchant_coverage"):
        StoredMarts(partial_warehouse)
    partial_warehouse.replace_all({name: built[1].read(name) for name in MARTS})
    assert dashboard.briefings_view(
        spark, "no inputs", (), partial_warehouse.folder
    ).isEmpty()


def test_persistent_warehouse_requires_explicit_run_time(spark, built, tmp_path):
    for job in (
        marts.weekly_build,
        marts.coverage_snapshot,
        quality.mart_quality_monitor,
    ):
        with pytest.raises(GapAtlasError, match="time"):
            job(spark, built[0], str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_warehouse_queries_need_no_inputs_and_do_not_modify_marts(spark, built):
    warehouse = built[1]
    versions = {name: list(warehouse.versions(name)) for name in MARTS}
    queries = [
        query
        for query in all_queries().values()
        if "warehouse_dir" in inspect.signature(query).parameters
    ]
    assert len(queries) == 16
    for query in queries:
        assert query(
            spark,
            "no inputs",
            warehouse_dir=warehouse.folder,
            settings=Settings(run_time=day(21)),
        ).columns
    assert {name: list(warehouse.versions(name)) for name in MARTS} == versions
    assert collect_rows(
        dashboard.portfolio_kpis(spark, "no inputs", warehouse_dir=warehouse.folder)
    ) == {(2, 3, 4, 900, 18, 2, 1, 1): 1}


def test_multi_select_views_do_not_double_count_coverage(spark, built):
    views = [
        View(
            ("Acme", "Bolt", "Acme"),
            ("WEST", "EAST"),
            ("WIN_BACK", "NEW_COUNTRY"),
            warm_only=True,
            capture_pct=100,
        ),
        View(("Bolt",), gap_kinds=("DEPTH",), capture_pct=10),
        View(("Nobody",)),
    ]
    result_df = dashboard.dashboard_answers(spark, "no inputs", views, built[1].folder)
    assert {row[0]: row[5:] for row in collect_rows(result_df)} == {
        "Acme | Bolt | Acme": (2, 3, 4, 3600, 18, 2, 1, 1, 1, 8, 1600, 2, 1, 500),
        "Bolt": (1, 1, 3, 80, 20, 1, 0, 1, 0, 0, 0, 2, 1, 200),
        "Nobody": (0,) * 14,
    }


def test_briefings_view_filters_by_merchant_and_defaults_to_all(spark, built):
    def get_briefings(*merchants):
        view_df = dashboard.briefings_view(
            spark, "no inputs", merchants, built[1].folder
        )
        return sorted(
            collect_rows(view_df, "position", "merchant", "generated_at").elements()
        )

    assert get_briefings() == [(1, "Acme", day(20)), (2, "Bolt", day(20))]
    assert get_briefings("acme", "Bolt", "Bolt") == [(1, "Bolt", day(20))]


def test_disabled_source_is_excluded_from_query_results(spark, built):
    unlicensed_settings = Settings(source_registry={"filings": False})
    for name in ("top_market_gaps", "gap_totals", "store_revenue_model"):
        assert all_queries()[name](
            spark, built[0], settings=unlicensed_settings
        ).isEmpty()


def test_monitor_logs_each_mart_once_per_run_time(built):
    warehouse = built[1]
    for run_time in (day(21), day(22), day(22)):
        latest_df = monitor.monitor_marts(warehouse, run_time)
    assert set(collect_rows(latest_df, "table_name", "row_count")) == set(
        zip(MARTS, (2, 3, 3))
    )
    assert collect_rows(
        warehouse.read_partitions(monitor.QUALITY_LOG_TABLE), "measured_at"
    ) == {day(21): 3, day(22): 3}


def test_historical_snapshots_use_only_previously_loaded_records(spark, tmp_path):
    tables = {
        **SAMPLE_TABLES,
        "brand_rules": [
            *SAMPLE_TABLES["brand_rules"],
            make_rule("*", "%valet%", "exclude"),
        ],
        "outlets": [
            *SAMPLE_TABLES["outlets"],
            make_outlet("b1", "Valet", "Sudia", loaded_at=day(31)),
        ],
    }
    args = (
        write_inputs(tmp_path, **tables),
        str(tmp_path / "out"),
        [day(1), day(2), day(10), day(11)],
    )
    history_df = marts.coverage_snapshot(spark, *args, Settings(run_time=day(20)))
    assert set(
        collect_rows(
            history_df,
            "merchant",
            "valid_from",
            "valid_to",
            "served_stores",
            "store_coverage_pct",
        )
    ) == {
        ("Acme", day(1), day(2), 0, None),
        ("Acme", day(2), day(11), 1, 5.0),
        ("Acme", day(11), None, 2, 10.0),
        ("Bolt", day(1), day(2), 0, None),
        ("Bolt", day(2), day(20), 1, 4.8),
        ("Bolt", day(20), None, 0, None),
    }
    assert collect_rows(
        marts.coverage_snapshot(spark, *args, Settings(run_time=day(20)))
    ) == collect_rows(history_df)


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    def run_backfill(version: str, revenue_rows, anchor_months=()):
        data_dir = write_inputs(
            tmp_path / version, **{**SAMPLE_TABLES, "outlet_revenue": revenue_rows}
        )
        history_df = revenue.benchmark_backfill(
            spark, data_dir, str(tmp_path / "out"), anchor_months
        )
        rows = collect_rows(history_df, "anchor_month", "ttm_revenue", "revenue_stores")
        return {f"{month:%Y-%m}": metrics for month, *metrics in rows}

    initial_rows = [
        make_revenue_row("a1", "2024-01", 1),
        make_revenue_row("a1", "2024-02", 2),
        make_revenue_row("a2", "2025-01", 4),
        make_revenue_row("a2", "2025-02", 8),
    ]
    assert run_backfill("first", initial_rows) == {
        "2024-01": [1, 1],
        "2024-02": [3, 1],
        "2025-01": [6, 2],
        "2025-02": [12, 1],
    }
    restated_rows = [
        make_revenue_row("a1", "2024-02", 20),
        make_revenue_row("a2", "2025-01-31", 40),
    ]
    assert run_backfill(
        "restated", restated_rows, [date(2024, 1, 1), date(2025, 1, 15)]
    ) == {
        "2024-02": [3, 1],
        "2025-01": [60, 2],
        "2025-02": [12, 1],
    }
    assert run_backfill("corrected", restated_rows) == {
        "2024-02": [20, 1],
        "2025-01": [60, 2],
    }


def test_cli_runs_query_by_name(spark, built, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "warm_franchisees",
                "--input",
                built[0],
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "North Co" in capsys.readouterr().out
    assert collect_rows(Warehouse(spark, tmp_path).read("warm_franchisees")) == {
        ("North Co", "NORLAND"): 1
    }


def test_cli_applies_settings_file_and_rejects_unknown_keys(spark, tmp_path):
    payment = {
        "feed": "acquiring",
        "merchant_id": "m",
        "transaction_date": date(2020, 2, 1),
        "txn_count": 3,
    }
    data_dir = write_inputs(tmp_path, payment_volumes=[payment])
    settings_path = tmp_path / "settings.json"
    command = [
        "query",
        "acquiring_volume",
        "--input",
        data_dir,
        "--output",
        data_dir,
        "--settings",
        str(settings_path),
    ]
    settings_path.write_text('{"as_of": "2020-03-01", "lookback_months": 1}')
    assert main(command) == 0
    assert collect_rows(
        Warehouse(spark, data_dir).read("acquiring_volume"), "txn_count"
    ) == {3: 1}
    settings_path.write_text('{"lookback": 1}')
    assert main(command) == 1


def test_validate_exits_nonzero_when_batch_has_issues(spark, tmp_path):
    candidates = [
        make_candidate(1, "franchisees"),
        make_candidate(2, "franchisees", source_url="hearsay"),
    ]
    data_dir = write_inputs(tmp_path, **SAMPLE_TABLES, evidence_candidates=candidates)
    assert main(["validate", "--input", data_dir, "--output", data_dir]) == 1
    validation_df = Warehouse(spark, data_dir).read("batch_verdicts")
    assert set(collect_rows(validation_df, "batch_id", "issues", "passed")) == {
        (1, None, True),
        (2, "bad_url", False),
    }


def test_docs_catalog_lists_every_query():
    catalog = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", catalog, re.MULTILINE)) == set(all_queries())
