"""Build a SparkSession with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lower the thresholds: AQE detects skew by compressed size, and repeated values compress much better.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    # Keep using hash aggregation for sketches and sets beyond the default 128 keys per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Recording the Python call site of every expression costs more than planning the small marts.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates several hundred classes, and streaming queries reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4096",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("gapatlas").config(
        map={**SESSION_SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
