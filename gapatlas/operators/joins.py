"""Skew-aware join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from gapatlas.operators.sizing import fits_broadcast
from gapatlas.sources.scratch import materialize

ROW_NUMBER = "_row_number"

_MAX_PARTITIONS = 2**31 - 1
_SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. This rules out the most common
    case: a lookup table just aggregated on the join key. Hiding the partitioning of the lookup table and
    the result from the planner keeps the split available, and adds no shuffle if the table is broadcast.

    Inner joins broadcast a lookup table known to be small and otherwise force a sort-merge join. Heavily
    duplicated rows compress so well that, without the hint, Spark would mistake ``df`` for the small side.
    """
    if how == "inner":
        lookup_df = lookup_df.hint(
            "broadcast" if fits_broadcast(lookup_df) else "merge"
        )
    return _hide_partitioning(
        df.join(_hide_partitioning(lookup_df), _as_column_list(on), how)
    )


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner. Coalescing to a higher partition count moves no data."""
    return df.coalesce(_MAX_PARTITIONS)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_salt(df: DataFrame, *columns: str) -> Column:
    """Return a salt that distributes a key's rows across shuffle partitions and is deterministic across retries."""
    return pmod(
        xxhash64(*columns), lit(_SALTS_PER_PARTITION * get_shuffle_partitions(df))
    )


def with_unique_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``ROW_NUMBER`` column and materialize the result, so even exact duplicates can be salted."""
    return materialize(df.withColumn(ROW_NUMBER, monotonically_increasing_id()))


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table with few rows per key, without sending all rows of a hot key to one task.

    A lookup table known to be small is broadcast. Otherwise ``df`` is salted by its ``spread_by``
    column, and each lookup row is replicated once per salt that occurs with its key: once for a rare
    key and a few times per partition for a hot key. This reads ``df`` twice, so it should be materialized
    or cheap to recompute. If ``spread_by`` is omitted, it is materialized here with unique row IDs.
    Unlike ``lookup_join``, this does not depend on adaptive query execution.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), _as_column_list(on), how)
    return salted_join(df, lookup_df, on, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join like ``salted_lookup``, for a lookup table that must not be broadcast regardless of its size on disk."""
    if spread_by is None:
        return salted_join(with_unique_row_id(df), lookup_df, on, ROW_NUMBER, how).drop(
            ROW_NUMBER
        )
    join_keys = _as_column_list(on)
    salted_df = df.withColumn("_salt", compute_salt(df, spread_by))
    replicated_lookup_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
