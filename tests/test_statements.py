"""Tests that compare each query with its reference SQL on generated tables with added edge-case rows."""

import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gapatlas.operators.history import COVERAGE_TRACKED_COLUMNS
from gapatlas.plans.models import DEFAULT_RUN_TIME
from gapatlas.queries import example_provider, marts
from gapatlas.queries.catalog import all_queries
from gapatlas.queries.statements import load_statement, list_statement_names
from gapatlas.sources.schemas import SCHEMAS
from tests.samples import EDGE_CASE_ROWS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)

QUERIES_WITH_SQL = sorted(set(all_queries()) & set(list_statement_names()))


@pytest.fixture(scope="module")
def data_dir(sample_tables, tmp_path_factory):
    directory = tmp_path_factory.mktemp("tables")
    for name, schema in SCHEMAS.items():
        generated = pq.read_table(sample_tables / "sf0.01" / f"{name}.parquet")
        edge_cases = make_arrow_table(schema, EDGE_CASE_ROWS[name]).cast(
            generated.schema
        )
        pq.write_table(
            pa.concat_tables([generated, edge_cases]), directory / f"{name}.parquet"
        )
    return str(directory)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = getattr(example_provider, name, all_queries()[name])
    assert_matches_sql(query(spark, data_dir), data_dir, load_statement(name))


@pytest.mark.parametrize("name", ["brand_resolution", "internal_estate"])
def test_query_matches_reference_sql_with_auto_broadcast_disabled(
    spark, data_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        all_queries()[name](spark, data_dir), data_dir, load_statement(name)
    )


def test_coverage_history_matches_point_in_time_recomputation(
    spark, data_dir, tmp_path
):
    history_df = marts.coverage_snapshot(spark, data_dir)
    outlets = pq.read_table(f"{data_dir}/outlets.parquet")
    shutil.copytree(data_dir, tmp_path, dirs_exist_ok=True)
    for run_time in (*marts.PAST_RUN_TIMES, DEFAULT_RUN_TIME):
        snapshot = (
            outlets
            if run_time == DEFAULT_RUN_TIME
            else outlets.filter(pc.field("loaded_at") < run_time)
        )
        pq.write_table(snapshot, tmp_path / "outlets.parquet")
        expected = run_sql(str(tmp_path), load_statement("merchant_coverage")).select(
            "merchant", *COVERAGE_TRACKED_COLUMNS
        )
        as_of_df = history_df.filter(
            (history_df.valid_from <= run_time)
            & ~(history_df.valid_to <= run_time).eqNullSafe(True)
        )
        assert_same_rows(
            collect_rows(as_of_df, "merchant", *COVERAGE_TRACKED_COLUMNS).elements(),
            expected.fetchall(),
        )


def test_backtest_matches_diff_of_two_independent_builds(spark, data_dir, tmp_path):
    shutil.copytree(data_dir, tmp_path, dirs_exist_ok=True)
    for name in ("outlets.parquet", "outlet_revenue.parquet"):
        snapshot = pq.read_table(tmp_path / name).filter(
            pc.field("loaded_at") < marts.PAST_RUN_TIMES[0]
        )
        pq.write_table(snapshot, tmp_path / name)

    def get_active_stores(directory) -> dict[tuple, set]:
        active = run_sql(directory, load_statement("brand_resolution")).filter(
            "NOT is_decommissioned AND uid IS NOT NULL"
        )
        return {
            row[:2]: set(row[2])
            for row in active.aggregate("merchant, country, list(uid)").fetchall()
        }

    baseline_stores = get_active_stores(tmp_path)
    current_stores = get_active_stores(data_dir)
    revenue_by_uid = dict(
        run_sql(data_dir, load_statement("revenue_by_outlet")).fetchall()
    )
    gaps = run_sql(tmp_path, load_statement("country_whitespace")).filter(
        "gap_units > 0"
    )
    expected = []
    for gap in gaps.select(
        "merchant, country, gap_kind, gap_units, value_25pct"
    ).fetchall():
        before = baseline_stores.get(gap[:2], set())
        after = current_stores.get(gap[:2], set())
        won, lost, net_change = after - before, before - after, len(after) - len(before)
        capture_tier = max(
            (
                percent
                for percent in (10, 25, 100)
                if 100 * net_change >= percent * gap[3]
            ),
            default=0,
        )
        expected.append(
            (
                *gap,
                len(won),
                len(lost),
                net_change / gap[3],
                capture_tier,
                sum(revenue_by_uid.get(uid, 0) for uid in won),
            )
        )
    assert_same_rows(
        collect_rows(marts.capture_backtest(spark, data_dir)).elements(), expected
    )
