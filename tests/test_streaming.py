"""Multi-batch tests for each streaming job, covering late data, restarts and a crash just before commit."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gapatlas.plans.models import Models
from gapatlas.sources.warehouse import Warehouse
from gapatlas.streaming import store_directory
from gapatlas.streaming.evidence_refresh import EvidenceRefreshStream
from gapatlas.streaming.internal_footprint import InternalFootprintStream
from gapatlas.streaming.load_monitor import LoadMonitorStream
from gapatlas.streaming.outlet_status import OutletStatusStream
from gapatlas.streaming.running_table import IncrementalTable
from gapatlas.streaming.value_benchmark import ValueBenchmarkStream
from tests.samples import (
    SAMPLE_TABLES,
    make_candidate,
    day,
    make_revenue_row,
    make_fetch,
    make_outlet,
    make_rule,
)
from tests.support import collect_rows, write_inputs, write_table


@pytest.fixture
def follow(spark, tmp_path):
    """Return a callable that feeds each batch to a new job instance and collects the result after each one.

    The second batch fails after completing its writes, so the next restart replays it.
    """
    rules = [*SAMPLE_TABLES["brand_rules"], make_rule("*", "%valet%", "exclude")]
    data_dir = write_inputs(
        tmp_path / "static", **{**SAMPLE_TABLES, "brand_rules": rules}
    )

    def run(job_class, batches, *columns):
        class CrashingJob(job_class):
            def absorb(self, batch, batch_id):
                super().absorb(batch, batch_id)
                raise RuntimeError("made-up crash")

        def run_job(stream_class):
            return stream_class(
                Models.over(spark, data_dir, tmp_path / "out")
            ).catch_up(tmp_path / "arrivals")

        results = []
        for batch_index, rows in enumerate(batches):
            write_table(
                tmp_path / "arrivals" / f"{batch_index}.parquet",
                job_class.follows,
                rows,
            )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    run_job(CrashingJob)
            results.append(
                sorted(collect_rows(run_job(job_class), *columns).elements(), key=str)
            )
        return results

    return run


def test_later_records_retract_earlier_matches_or_mark_them_shared(follow):
    batches = [
        [
            make_outlet("1", "Acme"),
            make_outlet("2", "Acme", "Sudia"),
            make_outlet("3", "Acme", store="x"),
            make_outlet("4", "Plain"),
        ],
        [
            make_outlet("1", "Bolt"),
            make_outlet("2", "Valet", "Sudia"),
            make_outlet("3", "Acme", store="y"),
            make_outlet("4", "Acme test"),
        ],
        [
            make_outlet("1", "Acme"),
            make_outlet("2", "Acme", "Sudia"),
            make_outlet("3", "Valet", store="x"),
            make_outlet(None, "Bolt", "Isla"),
        ],
    ]
    columns = (
        "merchant",
        "country",
        "internal_stores",
        "former_stores",
        "shared_location_stores",
    )
    assert follow(InternalFootprintStream, batches, *columns) == [
        [("Acme", "NORLAND", 2, 0, 0), ("Acme", "SUDIA", 1, 0, 0)],
        [("Acme", "NORLAND", 3, 1, 1), ("Bolt", "NORLAND", 1, 0, 1)],
        [
            ("Acme", "NORLAND", 3, 1, 1),
            ("Bolt", "ISLA", 0, 0, 0),
            ("Bolt", "NORLAND", 1, 0, 1),
        ],
    ]


def test_benchmark_drops_stores_and_markets_as_window_advances(follow):
    batches = [
        [
            make_revenue_row("a1", "2025-01", 1),
            make_revenue_row("a2", "2025-03", 2),
            make_revenue_row("b1", "2025-02", 4),
        ],
        [
            make_revenue_row("a1", "2025-06", 8),
            make_revenue_row("a1", "2025-06", 8, "NL"),
            make_revenue_row("a2", "2025-01", 32),
            make_revenue_row("a2", "2020-01", 64),
        ],
        [
            make_revenue_row("stranger", "2026-03", None),
            make_revenue_row(None, "2030-01", 1),
        ],
    ]
    assert follow(
        ValueBenchmarkStream, batches, "merchant", "ttm_revenue", "revenue_stores"
    ) == [
        [("Acme", 3, 2), ("Bolt", 4, 1)],
        [("Acme", 51, 2), ("Bolt", 4, 1)],
        [("Acme", 16, 1)],
    ]


def test_benchmark_state_scales_with_stores_not_months(spark, tmp_path):
    uids = [str(i) for i in range(50)]
    data_dir = write_inputs(
        tmp_path / "static",
        **{**SAMPLE_TABLES, "outlets": [make_outlet(uid, "Acme") for uid in uids]},
    )
    job = ValueBenchmarkStream(Models.over(spark, data_dir, tmp_path / "out"))

    def run_and_get_state_metrics(batch_name, months):
        revenue_uids = [*uids, *(f"stranger {uid}" for uid in uids)]
        rows = [
            make_revenue_row(uid, f"{year}-{month:02d}", 1)
            for uid in revenue_uids
            for year in (2024, 2025)
            for month in months
        ]
        write_table(tmp_path / "arrivals" / f"{batch_name}.parquet", job.follows, rows)
        query = job.start(tmp_path / "arrivals")
        query.awaitTermination()
        return query.lastProgress.stateOperators

    assert sum(
        operator.numRowsTotal
        for operator in run_and_get_state_metrics("first", range(2, 13, 2))
    ) <= 3 * len(uids)
    assert sum(
        operator.numRowsUpdated
        for operator in run_and_get_state_metrics("late", range(1, 12, 2))
    ) <= len(uids)
    assert collect_rows(job.result(), "merchant", "ttm_revenue", "revenue_stores") == {
        ("Acme", 600, 50): 1
    }


def test_store_is_counted_once_across_country_aliases(follow):
    batches = [
        [make_revenue_row("a1", None, 1), make_revenue_row(None, "2030-01", 1)],
        [
            make_revenue_row("a1", "2025-03", 1),
            make_revenue_row("a1", "2025-06", 2, "NL"),
            make_revenue_row("a2", "2024-06", 4),
        ],
        [
            make_revenue_row("a1", "2025-04", 8),
            make_revenue_row("a1", "2025-06", 16, "NL"),
            make_revenue_row("a2", "2024-06-02", 32),
        ],
        [
            make_revenue_row("a2", "2026-04", 64, "unknown"),
            make_revenue_row("b1", "2026-01", None),
        ],
    ]
    assert follow(
        ValueBenchmarkStream,
        batches,
        "merchant",
        "country",
        "ttm_revenue",
        "revenue_stores",
    ) == [
        [],
        [("Acme", "NORLAND", 3, 1)],
        [("Acme", "NORLAND", 59, 2)],
        [("Acme", "NORLAND", 18, 1)],
    ]


def test_late_record_is_applied_in_event_time_order(follow):
    def make_event(day_number, name):
        return make_outlet("u", name, loaded_at=day(day_number))

    batches = [
        [make_event(1, "shop"), make_event(5, "shop")],
        [make_event(3, "closed"), make_event(7, "closed")],
        [make_event(7, "shop"), make_event(9, None)],
    ]
    assert follow(OutletStatusStream, batches) == [
        [("u", "ACTIVE", day(1), day(1), 0, 0)],
        [("u", "DECOMMISSIONED", day(7), day(1), 2, 1)],
        [("u", "ACTIVE", day(5), day(1), 1, 1)],
    ]


def test_load_monitor_groups_rows_by_utc_hour(follow, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    january = datetime(2026, 1, 31, 23, tzinfo=UTC)
    february = datetime(2026, 2, 1, tzinfo=UTC)
    batches = [
        [make_revenue_row("u", "2025-12-31", 1, loaded_at=february)],
        [
            make_revenue_row(
                None, "2025-12", None, loaded_at=january.replace(minute=59)
            ),
            make_revenue_row("u", None, 2, loaded_at=february),
        ],
    ]
    assert follow(LoadMonitorStream, batches)[-1] == [
        (january, 1, 1, 0, 1, 0, 0, date(2025, 12, 1)),
        (february, 2, 0, 1, 0, 1, 3, date(2025, 12, 31)),
    ]


def test_only_newer_non_empty_fetch_replaces_locator_stores(spark, follow, tmp_path):
    batches = [
        [make_fetch(1, [{"name": "a"}, {"name": "b"}], fetched_at=day(2))],
        [
            make_fetch(2, [{"name": "late"}]),
            make_fetch(3, [], fetched_at=day(8)),
            make_fetch(4, "<html>", fetched_at=day(9)),
        ],
        [make_fetch(5, [{"name": "c"}], fetched_at=day(3))],
    ]
    assert follow(store_directory.StoreDirectoryStream, batches, "store_name") == [
        ["a", "b"],
        ["a", "b"],
        ["c"],
    ]
    unparsed_df = Warehouse(spark, tmp_path / "out").read_partitions(
        store_directory.UNPARSED_FETCHES_TABLE
    )
    assert collect_rows(unparsed_df, "capture_id", "raw_content") == {(4, "<html>"): 1}


def test_late_batch_fills_nulls_without_overwriting_values(spark, follow, tmp_path):
    def make_franchisee_candidate(candidate_id, name, **fields):
        return make_candidate(
            candidate_id, "franchisees", country="Norland", operator_name=name, **fields
        )

    batches = [
        [make_franchisee_candidate(9, "North Co", operator_role="newer")],
        [
            make_franchisee_candidate(
                5, "NORTH CO", operator_role="older", evidence="kept"
            ),
            make_franchisee_candidate(6, "Added"),
            make_franchisee_candidate(7, "Innocent", batch_id=70),
            make_franchisee_candidate(8, "Undated", batch_id=70, as_of_period="soon"),
        ],
    ]
    assert follow(
        EvidenceRefreshStream,
        batches,
        "entry_id",
        "operator_name",
        "operator_role",
        "evidence",
    )[-1] == [
        (1, "North Co", "newer", "kept"),
        (2, "Reef Ltd", None, None),
        (3, "North Co", None, None),
        (None, "Added", None, None),
    ]
    quarantine_df = Warehouse(spark, tmp_path / "out").read_partitions(
        "live_franchisees_quarantine"
    )
    assert collect_rows(quarantine_df.selectExpr("candidate_id", "issues[0]")) == {
        (7, None): 1,
        (8, "bad_period"): 1,
    }


def test_running_total_is_correct_after_compaction_and_batch_replay(spark):
    table = IncrementalTable(
        Warehouse(spark),
        "total",
        lambda df: df.agg(F.sum("id").alias("id")),
        compact_every=2,
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 5):
        table.add(
            batch_id, spark.range(10**batch_id, 10**batch_id + 1, numPartitions=1)
        )
    assert collect_rows(table.read(), "id") == {111_111: 1}
    assert len(table.read().inputFiles()) == 3


def test_load_monitor_writes_only_changed_hours(spark, follow, tmp_path):
    batches = [
        [
            make_revenue_row("u", None, 1, loaded_at=day(day_number))
            for day_number in days
        ]
        for days in ((1, 2, 3), (2,))
    ]
    assert follow(LoadMonitorStream, batches, "row_count")[-1] == [1, 1, 2]
    warehouse = Warehouse(spark, tmp_path / "out" / LoadMonitorStream.name)
    assert collect_rows(warehouse.read("000000000001-changes"), "hour_start") == {
        day(2): 1
    }
