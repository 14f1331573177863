"""Tests for streaming state store contents and per-batch state access costs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from gapatlas.streaming.outlet_status import terminal_status
from gapatlas.streaming.state import (
    facts_before_and_after,
    state_settings,
    totals_and_changes,
)
from tests.samples import day
from tests.support import make_df, rows_moved, collect_rows


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a callable that resumes a stream with one new batch and returns its output and state operator metrics."""

    def run(transform, rows, num_partitions=None):
        rows.write.mode("append").parquet(str(tmp_path / "arrivals"))
        output_rows = Counter()
        writer = (
            transform(
                spark.readStream.schema(rows.schema).parquet(str(tmp_path / "arrivals"))
            )
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, _: output_rows.update(collect_rows(batch_df))
            )
            .trigger(availableNow=True)
        )
        with state_settings(spark, num_partitions):
            query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        query.awaitTermination()
        return output_rows, query.lastProgress.stateOperators

    return run


def sides(rows):
    return facts_before_and_after(rows, ["key"]).selectExpr(
        "key", "side", "string(sort_array(facts.fact))"
    )


def test_emits_only_changed_keys_and_no_before_image_for_new_keys(spark, arrive):
    def process_batch(*rows):
        return arrive(sides, make_df(spark, "key string, fact int", rows))[0]

    assert process_batch(("a", 1), ("a", 1), ("b", 2), (None, 3)) == Counter(
        [("a", 1, "[1]"), ("b", 1, "[2]"), (None, 1, "[3]")]
    )
    assert process_batch(("a", 1), ("a", 0), ("b", 2), (None, None)) == Counter(
        [
            ("a", -1, "[1]"),
            ("a", 1, "[0, 1]"),
            (None, -1, "[3]"),
            (None, 1, "[null, 3]"),
        ]
    )
    assert not process_batch()
    assert not process_batch(("a", 0), (None, None))


def test_emits_running_totals_and_batch_deltas(spark, arrive):
    def process_batch(*rows):
        return arrive(
            lambda rows: totals_and_changes(rows, ["key"]),
            make_df(spark, "key string, amount int", rows),
        )[0]

    assert process_batch(("a", 1), ("a", 2), ("b", 4)) == Counter(
        [("a", 3, True), ("a", 3, False), ("b", 4, True), ("b", 4, False)]
    )
    assert process_batch(("a", -3)) == Counter([("a", 0, True), ("a", -3, False)])


def test_batch_accesses_only_its_own_keys_in_large_state_store(spark, arrive, tmp_path):
    def get_before_images(rows):
        return sides(rows).filter("side = -1")

    arrive(
        get_before_images, spark.range(1_000_000).selectExpr("id AS key", "0 AS fact")
    )
    skewed_df = spark.range(300_000).selectExpr(
        "if(id < 200000, id % 1000, 0) * 1000 AS key", "1 AS fact"
    )
    with rows_moved(spark, tmp_path) as metrics:
        output_rows, operators = arrive(get_before_images, skewed_df)
    assert output_rows == Counter((key, -1, "[0]") for key in range(0, 1_000_000, 1000))
    assert metrics["shuffled"] < 20_000
    assert len(operators) == 2
    for operator in operators:
        assert operator.numRowsTotal >= 1_000_000
        assert operator.numRowsUpdated == 1000
        assert operator.customMetrics["rocksdbGetCount"] <= 3000
        assert operator.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0


def test_state_keeps_initial_partition_count_across_restarts(spark, arrive, configure):
    configure({"spark.sql.shuffle.partitions": "5000"})
    for num_partitions in (3, 7):
        _, operators = arrive(
            sides,
            make_df(spark, "key string, fact int", [("a", num_partitions)]),
            num_partitions,
        )
        assert {operator.numShufflePartitions for operator in operators} == {3}
    with state_settings(spark):
        assert (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            == spark.sparkContext.defaultParallelism
        )


def reference_status(records: list[tuple]) -> dict[str, tuple]:
    timelines = defaultdict(dict)
    for uid, loaded_at, is_closed in records:
        timelines[uid][loaded_at] = is_closed and timelines[uid].get(loaded_at, True)
    status_by_uid = {}
    for uid, timeline in timelines.items():
        states = sorted(timeline.items())
        transitions = [
            current
            for previous, current in pairwise(states)
            if previous[1] != current[1]
        ]
        (since, is_closed), closures = (transitions or states[:1])[-1], sum(
            closed for _, closed in transitions
        )
        state = "DECOMMISSIONED" if is_closed else "ACTIVE"
        status_by_uid[uid] = (
            state,
            since,
            states[0][0],
            closures,
            len(transitions) - closures,
        )
    return status_by_uid


def test_out_of_order_events_match_reference_status_after_each_batch(spark, arrive):
    rng = random.Random(5)
    records = []
    status_by_uid = {}
    for _ in range(3):
        uids = [*["busy"] * 200, *map(str, rng.choices(range(150), k=400))]
        batch = [
            (uid, day(1) + timedelta(minutes=7 * rng.randrange(60)), rng.random() < 0.8)
            for uid in uids
        ]
        updated_rows, _ = arrive(
            terminal_status,
            make_df(
                spark,
                "uid string, loaded_at timestamp, is_decommissioned boolean",
                batch,
            ),
        )
        records += batch
        status_by_uid |= {row[0]: row[1:] for row in updated_rows}
        assert updated_rows.total() == len(set(uids))
        assert status_by_uid == reference_status(records)


def test_state_settings_keeps_custom_provider_and_restores_config(spark):
    session = spark.newSession()
    key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.set(key, "own.Provider")
    original_conf = session.conf.getAll
    with state_settings(session):
        assert session.conf.get(key) == "own.Provider"
        assert session.conf.getAll != original_conf
    assert session.conf.getAll == original_conf
