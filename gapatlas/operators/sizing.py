"""Size estimation and size-aware broadcast helpers. These affect the query plan, never the result."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gapatlas.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 8 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is very large when unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is known to be within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def measure_table(df: DataFrame, limit_bytes: int) -> tuple[DataFrame, int]:
    """Return the DataFrame and its size, materializing it for an accurate size if the estimate exceeds the limit."""
    if (size_bytes := estimate_size_bytes(df)) <= limit_bytes:
        return df, size_bytes
    materialized = materialize(df)
    return materialized, estimate_size_bytes(materialized)


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Broadcast a manually maintained lookup table if it is within the limit; otherwise fall back to a shuffle join."""
    df, size_bytes = measure_table(df, limit_bytes)
    return broadcast(df) if size_bytes <= limit_bytes else df


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce to one partition if the estimated size is within the broadcast limit, so grouping needs no shuffle."""
    return df.coalesce(1) if estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that may be too large to broadcast, so it can be measured and reread cheaply."""
    return df if fits_broadcast(df) else materialize(df)


def measure_text_bytes(df: DataFrame) -> int:
    """Return the size of the rows serialized as JSON. Unlike compressed file size, it counts duplicates in full."""
    return df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
        0
    ]
