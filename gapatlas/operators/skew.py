"""Join wide rows to large tables on skewed keys without materializing the full input.

One pass over each side's join key finds its heavy hitters. All other keys use a regular shuffle
join. For a heavy hitter, the skewed side is not shuffled and the few matching rows from the other
side are broadcast (Xu et al., "Handling data skew in parallel joins", 2008).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, when

from gapatlas.operators.bloom import apply_bloom_filter
from gapatlas.operators.joins import salted_join, get_shuffle_partitions, union_all
from gapatlas.operators.sizing import (
    BROADCAST_LIMIT_BYTES,
    fits_broadcast,
    measure_text_bytes,
)
from gapatlas.sources.scratch import materialize

# The heavy-hitter threshold is half an average shuffle partition, but at least 0.1% of all rows and 100 rows.
_MAX_HEAVY_HITTERS = 1000
_MIN_HEAVY_HITTER_ROWS = 100

# Sketch counters per heavy hitter. This keeps the count error below half the threshold.
_COUNTERS_PER_HEAVY_HITTER = 8


def find_heavy_hitters(df: DataFrame, key: str) -> set:
    """Return up to 1,000 values of ``key``, including null, that would overload a shuffle partition.

    Uses a mergeable frequent-items sketch to avoid shuffling by key. Values near the threshold may be
    misclassified, which affects a join's plan but not its result.
    """
    num_partitions = get_shuffle_partitions(df)
    top_k = min(2 * num_partitions, _MAX_HEAVY_HITTERS)
    top_k_expr = f"approx_top_k({key}, {top_k}, {_COUNTERS_PER_HEAVY_HITTER * top_k})"
    frequent_items, row_count = (
        df.select(key)
        .coalesce(num_partitions)
        .selectExpr(top_k_expr, "count(*)")
        .first()
    )
    return {
        value
        for value, count in frequent_items
        if count >= max(row_count / top_k, _MIN_HEAVY_HITTER_ROWS)
    }


def _null_safe_isin(key: str, values: set) -> Column:
    return when(isnull(key), None in values).otherwise(
        col(key).isin(sorted(values - {None}))
    )


def is_heavy_hitter(df: DataFrame, key: str) -> Column:
    """Return a non-null boolean column indicating whether a row's ``key`` is a heavy hitter in ``df``."""
    return _null_safe_isin(key, find_heavy_hitters(df, key))


def _broadcast_or_salted_join(
    skewed: DataFrame, lookup: DataFrame, key: str, how: str, limit_bytes: int
) -> DataFrame:
    """Broadcast ``lookup`` if its measured size is within the limit; otherwise materialize and salt ``skewed``."""
    lookup = materialize(lookup)
    if measure_text_bytes(lookup) <= limit_bytes:
        return skewed.join(broadcast(lookup), key, how)
    return salted_join(skewed, lookup, key, how=how)


def _join_heavy_hitters(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    table_heavy_keys: set,
    limit_bytes: int,
) -> DataFrame:
    """Join inputs that contain only heavy hitters. For ``table_heavy_keys``, ``table`` is the skewed side."""
    is_heavy_in_table = _null_safe_isin(key, table_heavy_keys)
    parts = [
        _broadcast_or_salted_join(
            df.filter(~is_heavy_in_table),
            table.filter(~is_heavy_in_table),
            key,
            how,
            limit_bytes,
        )
    ]
    if table_heavy_keys:
        parts.append(
            _broadcast_or_salted_join(
                table.filter(is_heavy_in_table),
                df.filter(is_heavy_in_table),
                key,
                "inner",
                limit_bytes,
            )
        )
    return union_all(parts)


def skew_join(
    df: DataFrame,
    tables: Sequence[DataFrame],
    key: str,
    how: str = "left",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left- or inner-join ``df`` to each table on ``key`` without sending all rows of a heavy hitter to one task.

    Tables known to be small are broadcast, and if all are, skew handling is skipped. Otherwise an inner
    join first drops unmatched rows with a Bloom filter, and heavy hitters are detected on the remaining
    rows. Rows with regular keys are shuffled once for all tables. Each input is then scanned more
    than once, so it should be materialized or cheap to recompute.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A skew join is left or inner, not {how}.")
    right_sides = [
        (
            table,
            (
                None
                if fits_broadcast(table)
                else find_heavy_hitters(table.dropna(subset=key), key)
            ),
        )
        for table in tables
    ]
    large_sides = [
        (table, table_heavy_keys)
        for table, table_heavy_keys in right_sides
        if table_heavy_keys is not None
    ]
    if not large_sides:
        return reduce(
            lambda joined, table: joined.join(broadcast(table), key, how), tables, df
        )
    if how == "inner":
        for table, _ in large_sides:
            df = apply_bloom_filter(df, table, key)
    heavy_keys = find_heavy_hitters(df, key).union(
        *(table_heavy_keys for _, table_heavy_keys in large_sides)
    )
    is_heavy = _null_safe_isin(key, heavy_keys)

    regular, skewed = df.filter(~is_heavy), df.filter(is_heavy)
    for table, table_heavy_keys in right_sides:
        if table_heavy_keys is None:
            regular, skewed = (
                part.join(broadcast(table), key, how) for part in (regular, skewed)
            )
            continue
        regular = regular.join(table.filter(~is_heavy).hint("merge"), key, how)
        if heavy_keys:
            skewed = _join_heavy_hitters(
                skewed,
                table.filter(_null_safe_isin(key, heavy_keys - {None})),
                key,
                how,
                table_heavy_keys,
                limit_bytes,
            )
    return regular.unionByName(skewed) if heavy_keys else regular
