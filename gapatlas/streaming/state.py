"""Derive per-batch changes from aggregations held in Spark's state store.

A streaming aggregation in update mode reads and writes only the keys in the batch, but emits just their
new values. Counts that support retractions also need the previous values. These helpers tag rows with the
batch timestamp, which Spark records in the checkpoint, so a replayed batch produces the same tags.
Timestamps are only compared for equality, so it is safe for the clock to move backward.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    expr,
    max_by,
    struct,
)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Keep state on the executors' disks and checkpoint only each batch's changelog.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # RocksDB would otherwise preallocate 4 MB of disk per partition per aggregation on every start, even for small state.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}

# Spark rejects chained aggregations in update mode because updates could be double-counted or dropped as late.
# They are safe here: updates are signed deltas or set members, and no stream has a watermark.
_CHAINED_AGGREGATION_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def _default_partitions(spark: SparkSession) -> int:
    sc = spark.sparkContext
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    is_local = sc.master.partition("[")[0] == "local"
    return (
        min(shuffle_partitions, sc.defaultParallelism)
        if is_local
        else shuffle_partitions
    )


@contextmanager
def state_settings(
    spark: SparkSession, partitions: int | None = None
) -> Iterator[None]:
    """Configure streams started inside the block, preserving any state store settings already on the session."""
    original_conf = spark.conf.getAll
    overrides = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if key not in original_conf
    } | _CHAINED_AGGREGATION_CONF
    overrides[_SHUFFLE_PARTITIONS_KEY] = str(partitions or _default_partitions(spark))
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it, with the batch timestamp as ``_arrived``.

    Unlike ``dropDuplicates``, this combines any number of duplicates map-side, before the shuffle.
    """
    return (
        df.withColumn("_batch", current_timestamp())
        .groupBy(*df.columns)
        .agg(expr("min(_batch) AS _arrived"), expr("max(_batch) AS _last_seen"))
        .filter("_arrived = _last_seen")
        .drop("_last_seen")
    )


def running_maxima(df: DataFrame, key_columns: Sequence[str], column: str) -> DataFrame:
    """Emit each key's running maximum of ``column`` whenever it increases. A tie may emit it again.

    The state holds one row per key, regardless of how many values the key has.
    """
    return (
        df.withColumn("_batch", current_timestamp())
        .groupBy(*key_columns)
        .agg(F.max(column).alias(column), max_by("_batch", column).alias("_arrived"))
        .filter(col("_arrived") == current_timestamp())
        .drop("_arrived")
    )


def facts_before_and_after(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit each changed key's ``facts`` before the batch (``side`` = -1) and after it (``side`` = 1).

    A key's facts are the distinct values of the non-key columns, as an array of structs, so those
    columns must have low cardinality. A new key has no "before" row. Null is treated as a regular value.
    """
    fact_struct = struct(
        *(name for name in df.columns if name not in key_columns)
    ).alias("fact")
    before_after_expr = "stack(2, -1, filter(_known, entry -> entry._arrived != _batch).fact, 1, _known.fact) AS (side, facts)"
    return (
        deduplicate_stream(df)
        .groupBy(*key_columns)
        .agg(collect_list(struct(fact_struct, "_arrived")).alias("_known"))
        .withColumn("_batch", current_timestamp())
        .selectExpr(*key_columns, before_after_expr)
        .filter("size(facts) > 0")
    )


def totals_and_changes(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Sum the non-key columns for each key in a batch, emitting a running total (``is_total``) and a batch delta.

    The state holds one total row per key, plus one row per key and batch that is never read again.
    """
    return (
        df.withColumn("_batch", current_timestamp())
        .withColumn("_batch", expr("explode(array(NULL, _batch))"))
        .groupBy(*key_columns, "_batch")
        .agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in key_columns)
        )
        .selectExpr("* EXCEPT (_batch)", "_batch IS NULL AS is_total")
    )
