"""Distributed ranking and running aggregates that avoid shuffling a whole table or key into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, row_number

from gapatlas.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


def _sort_into_partitions(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add each row's partition ID (``_slice``) and offset within it (``_index``).

    Range partition boundaries are sampled, so the result is materialized: every consumer must see
    the same boundaries, even after an executor is lost.
    """
    sorted_rows = rows.orderBy(*order).selectExpr(
        "*", "monotonically_increasing_id() AS _place"
    )
    return materialize(
        sorted_rows.selectExpr(
            "* EXCEPT (_place)",
            f"shiftright(_place, {_ROW_BITS}) AS _slice",
            f"_place & {2**_ROW_BITS - 1} AS _index",
        )
    )


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global row number starting at 1. The sort order should have no ties."""
    partitioned = _sort_into_partitions(rows, order)
    # One row per shuffle partition, regardless of data size.
    offsets = (
        partitioned.groupBy("_slice")
        .agg(expr("count(*) AS size"))
        .selectExpr("_slice", "sum(size) OVER (ORDER BY _slice) - size AS _before")
    )
    return (
        partitioned.join(broadcast(offsets), "_slice")
        .withColumn(name, expr("_before + _index + 1"))
        .drop("_slice", "_index", "_before")
    )


def with_running_total(
    rows: DataFrame, key: str, order: Sequence[Column | str], value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` per non-null key, including the current row."""
    partitioned = _sort_into_partitions(rows, [key, *order])
    offsets = (
        partitioned.groupBy("_slice", key)
        .agg(F.sum(value).alias("_total"))
        .selectExpr(
            "_slice",
            key,
            f"sum(_total) OVER (PARTITION BY {key} ORDER BY _slice) - _total AS _before",
        )
    )
    return partitioned.join(offsets, ["_slice", key]).selectExpr(
        *rows.columns,
        f"_before + sum({value}) OVER (PARTITION BY _slice, {key} ORDER BY _index) AS {name}",
    )


def with_previous_values(
    rows: DataFrame, key: str, order: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``: the last non-null value among the preceding rows with the same key.

    A skewed key spans many partitions. Each partition is windowed locally, and values carried over
    from earlier partitions are computed from one summary row per partition. ``key`` must not
    be null.
    """
    partitioned = _sort_into_partitions(rows, [key, *order])

    # Only a partition's last key can continue into the next, so this is one row per shuffle partition.
    last_keys = partitioned.groupBy("_slice").agg(F.max(key).alias(key))
    carryover = (
        partitioned.join(broadcast(last_keys), ["_slice", key], "left_semi")
        .groupBy("_slice", key)
        .agg(
            *(
                expr(f"max_by({name}, if({name} IS NULL, NULL, _index)) AS {name}")
                for name in columns
            )
        )
        .selectExpr(
            key,
            "lead(_slice) OVER (ORDER BY _slice) AS _slice",
            *(
                f"last({name}, true) OVER (PARTITION BY {key} ORDER BY _slice) AS _inherited_{name}"
                for name in columns
            ),
        )
    )
    window_spec = f"PARTITION BY _slice, {key} ORDER BY _index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return partitioned.join(carryover, ["_slice", key], "left").selectExpr(
        *rows.columns,
        *(
            f"coalesce(last({name}, true) OVER ({window_spec}), _inherited_{name}) AS previous_{name}"
            for name in columns
        ),
    )


def get_top_rows(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``. Each task keeps only its local top rows."""
    position = row_number().over(Window.orderBy(*order)).alias("position")
    return rows.orderBy(*order).limit(limit).select(position, "*")


def get_top_per_group(
    rows: DataFrame, group_col: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``position``. Spark prunes before the shuffle."""
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {limit:d}")
