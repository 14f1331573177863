"""Compute point-in-time footprints for multiple past runs in a single pass over the records.

Each run includes the records loaded before it. Rule matches only accumulate, so a terminal belongs to a
merchant for a single interval of runs: from its first claim until its first exclusion. It counts as
active from its first active record, and as former from its first decommissioned record.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when

from gapatlas.functions.instants import instant
from gapatlas.operators.intervals import count_distinct_over_time
from gapatlas.operators.resolution import IS_CLAIM, get_hits_and_records, with_vertical
from gapatlas.operators.staging import IDENTITY_COLUMNS


def _find_first_run(run_times: Sequence[datetime], offset: int = 0) -> Column:
    """Find the index of the first run after ``loaded_at`` by binary search. Nulls map to the final run."""
    if not run_times:
        return lit(offset)
    mid = len(run_times) // 2
    left = _find_first_run(run_times[:mid], offset)
    right = _find_first_run(run_times[mid + 1 :], offset + mid + 1)
    return when(col("loaded_at") < instant(run_times[mid]), left).otherwise(right)


def build_resolution_intervals(
    staged: DataFrame, rules: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Return the first ``claimed``, ``vetoed``, ``live`` and ``dead`` run per terminal and merchant, null if none."""
    group_columns = (*IDENTITY_COLUMNS, "country")
    records = staged.select(
        *group_columns,
        "match_text",
        "is_decommissioned",
        _find_first_run(run_times).alias("run"),
    )
    return (
        get_hits_and_records(records, rules)
        .groupBy(*group_columns)
        .agg(
            expr(f"collect_set(if({IS_CLAIM}, struct(merchant, run), NULL)) AS claims"),
            expr(
                "collect_set(if(rule_type = 'exclude', struct(merchant, run), NULL)) AS vetoes"
            ),
            expr("min(if(is_decommissioned, NULL, run)) AS live"),
            expr("min(if(is_decommissioned, run, NULL)) AS dead"),
        )
        .selectExpr("*", "explode(array_distinct(claims.merchant)) AS merchant")
        .selectExpr(
            "* EXCEPT (claims, vetoes)",
            "array_min(filter(claims, claim -> claim.merchant = merchant).run) AS claimed",
            "array_min(filter(vetoes, veto -> veto.merchant IN (merchant, '*')).run) AS vetoed",
        )
    )


def compute_footprint_by_run(
    staged: DataFrame, rules: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Return the ``internal_footprint`` markets for each ``run``, with ``internal_stores`` and ``former_stores``.

    Runs are indexed from 0 along ``run_times``, which must be ascending. An extra final run includes all records.
    """
    # A market is in the footprint as long as it has a terminal, even one with a null uid.
    unpivot_expr = """stack(3,
        'internal_stores', uid, live,
        'former_stores', uid, dead,
        'any_terminal', '', claimed) AS (figure, member, seen)"""
    intervals = (
        build_resolution_intervals(
            staged.filter("country IS NOT NULL"), rules, run_times
        )
        .selectExpr(
            "merchant", "country", "claimed", "vetoed AS valid_to", unpivot_expr
        )
        .dropna(subset=["member", "seen"])
        .withColumn("valid_from", greatest("claimed", "seen"))
    )
    count_exprs = (
        f"max(if(figure = '{name}', members, 0)) AS {name}"
        for name in ("internal_stores", "former_stores")
    )
    markets = (
        count_distinct_over_time(
            intervals, ["merchant", "country", "figure"], "member", len(run_times) + 1
        )
        .groupBy(col("step").alias("run"), "merchant", "country")
        .agg(*map(expr, count_exprs))
    )
    return with_vertical(markets, rules)
