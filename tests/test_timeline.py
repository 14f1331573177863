"""Tests comparing interval-based counts over time with counts recomputed independently at each step."""

import random
from collections import Counter
from datetime import timedelta

from gapatlas.operators.intervals import count_distinct_over_time
from gapatlas.operators.timeline import compute_footprint_by_run
from gapatlas.plans.models import DEFAULT_RUN_TIME, Models
from gapatlas.queries.statements import load_statement
from tests.samples import REGIONS, day, make_outlet, make_rule
from tests.support import make_df, rows_moved, collect_rows, run_sql, write_inputs


def test_distinct_count_handles_overlapping_adjacent_and_empty_intervals(spark):
    rng = random.Random(29)
    rows = [
        (
            rng.choice("abcd"),
            rng.choice([None, *"uvwxyz"]),
            start,
            rng.choice([None, *range(start - 1, start + 9)]),
        )
        for start in rng.choices(range(32), k=120)
    ]
    active_memberships = {
        (group, step, member)
        for group, member, start, end in rows
        for step in range(30)
        if start <= step and (end is None or step < end)
    }
    intervals_df = make_df(
        spark, "group string, member string, valid_from int, valid_to int", rows
    )
    expected = Counter(
        (*key, count)
        for key, count in Counter(row[:2] for row in active_memberships).items()
    )
    assert (
        collect_rows(count_distinct_over_time(intervals_df, ["group"], "member", 30))
        == expected
    )


def test_footprint_by_run_matches_full_rebuild_from_previously_loaded_records(
    spark, tmp_path
):
    rng = random.Random(31)
    rules = [
        make_rule("Acme", "%acme%"),
        make_rule("Bolt", "%bolt%", "subbrand"),
        make_rule("Acme", "%outlet%", "exclude"),
        make_rule("*", "%fake%", "exclude"),
    ]
    brands = ["Acme"] * 4 + [
        "Bolt",
        "Acme Bolt",
        "Acme closed",
        "Other",
        "Other closed",
        "Outlet",
        "Fake",
    ]
    outlets = [
        make_outlet(
            rng.choice([None, *"123456"]),
            rng.choice(brands),
            rng.choice(["Norland", "NL", "Sudia", "Isla", None]),
            store=rng.choice("ab"),
            loaded_at=day(rng.randint(1, 12)),
        )
        for _ in range(160)
    ]
    columns = "merchant", "country", "internal_stores", "former_stores", "vertical"
    run_times = [day(day_number) for day_number in (1, 2, 3, 5, 5, 8, 11)]
    expected = Counter()
    for run_index, run_time in enumerate([*run_times, day(31)]):
        loaded_outlets = [
            record for record in outlets if record["loaded_at"] < run_time
        ]
        data_dir = write_inputs(
            tmp_path, outlets=loaded_outlets, brand_rules=rules, country_regions=REGIONS
        )
        rebuilt_footprint = run_sql(data_dir, load_statement("internal_footprint"))
        expected.update(
            (run_index, *row) for row in rebuilt_footprint.select(*columns).fetchall()
        )
    models = Models.over(spark, data_dir)
    actual_df = compute_footprint_by_run(
        models.staged_outlets, models.inputs["brand_rules"], run_times
    )
    assert collect_rows(actual_df, "run", *columns) == expected


def test_shuffle_volume_is_similar_for_weekly_and_quarterly_runs(
    spark, sample_tables, tmp_path
):
    models = Models.over(spark, str(sample_tables / "sf0.1"))
    # Use one country so each market has many terminals, as in production: the output itself has a row per market and run.
    staged_df = models.staged_outlets.selectExpr(
        "* EXCEPT (country)", "'NORLAND' AS country"
    )

    def count_shuffled_rows(num_runs: int) -> int:
        run_times = [
            DEFAULT_RUN_TIME - timedelta(weeks=52) * offset / num_runs
            for offset in reversed(range(num_runs))
        ]
        with rows_moved(spark, tmp_path) as metrics:
            compute_footprint_by_run(
                staged_df, models.inputs["brand_rules"], run_times
            ).collect()
        return metrics["shuffled"]

    assert count_shuffled_rows(52) < 1.25 * count_shuffled_rows(4)
