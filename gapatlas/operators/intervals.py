"""Distinct counts per time step, computed from validity intervals with a sweep-line algorithm.

A row is valid for the steps in ``[valid_from, valid_to)``, or indefinitely if ``valid_to`` is null.
Each row produces at most two events, so the cost is independent of the interval's length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead


def _compute_running_totals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate events to one row per key and ``step``, with the net ``change`` and its running total, ``level``."""
    net_changes = events.groupBy(*keys, "step").agg(expr("sum(change) AS change"))
    return net_changes.withColumn(
        "level", F.sum("change").over(Window.partitionBy(*keys).orderBy("step"))
    )


def count_distinct_over_time(
    intervals: DataFrame,
    group_columns: Sequence[str],
    member_column: str,
    num_steps: int,
) -> DataFrame:
    """Count distinct active ``members`` per group and ``step`` below ``num_steps``, omitting zero counts.

    A member's intervals may overlap or have gaps, and null counts as a member. The first sweep finds
    the steps at which a member becomes active or inactive. The second sums those transitions per group.
    """
    boundary_events = (
        intervals.filter("valid_to IS NULL OR valid_from < valid_to")
        .selectExpr(
            *group_columns,
            member_column,
            "stack(2, valid_from, 1, valid_to, -1) AS (step, change)"
        )
        .filter(col("step") < num_steps)
    )
    transitions = _compute_running_totals(
        boundary_events, [*group_columns, member_column]
    ).withColumn("change", expr("int(level > 0) - int(level - change > 0)"))
    next_step = lead("step", default=num_steps).over(
        Window.partitionBy(*group_columns).orderBy("step")
    )
    return (
        _compute_running_totals(transitions.filter("change != 0"), group_columns)
        .withColumn("next_step", next_step)
        .filter("level > 0")
        .selectExpr(
            *group_columns,
            "explode(sequence(step, next_step - 1)) AS step",
            "level AS members"
        )
    )
