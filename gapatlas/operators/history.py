"""Slowly changing dimension (SCD) Type 2 history, with a new version whenever a tracked column changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, raise_error, when

from gapatlas.functions.instants import instant

COVERAGE_TRACKED_COLUMNS = (
    "served_stores",
    "served_countries",
    "store_coverage_pct",
    "country_coverage_pct",
    "country_whitespace_count",
)
COVERAGE_HISTORY_COLUMNS = (
    "merchant",
    "vertical",
    "served_stores",
    "served_countries",
    "brand_total_units",
    "brand_total_countries",
    "store_coverage_pct",
    "country_coverage_pct",
    "country_whitespace_count",
)


def merge_scd2_history(
    history: DataFrame | None,
    snapshot: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Merge a snapshot into an SCD Type 2 history. Pass None as ``history`` for the first run.

    A new key inserts an open version. A change in a tracked column closes the open version and inserts
    the next at the same timestamp. Keys missing from the snapshot stay open. Rerunning with the same
    ``run_time`` first rolls back that run's changes, so retries and corrections never create duplicate
    versions. A run older than the latest version in the history fails.
    """
    run_timestamp = instant(run_time)
    attributes = [column for column in snapshot.columns if column != key]
    candidate_versions = snapshot.select(
        key,
        run_timestamp.alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        *attributes,
    )
    if history is None:
        return candidate_versions

    out_of_order_error = raise_error(
        f"The history already holds runs after {run_time}."
    )
    is_before_run = when(
        col("valid_from") > run_timestamp, out_of_order_error
    ).otherwise(col("valid_from") < run_timestamp)
    prior_history = history.filter(is_before_run).withColumn(
        "valid_to", nullif(col("valid_to"), run_timestamp)
    )

    tracked_struct = f"struct({', '.join(tracked_columns)})"
    is_superseded = expr(
        f"valid_to IS NULL AND _latest IS NOT NULL AND NOT (_latest <=> {tracked_struct})"
    )
    existing_versions = (
        prior_history.join(
            snapshot.selectExpr(key, f"{tracked_struct} AS _latest"), key, "left"
        )
        .withColumn(
            "valid_to", when(is_superseded, run_timestamp).otherwise(col("valid_to"))
        )
        .drop("_latest")
    )
    new_versions = (
        candidate_versions.join(
            prior_history.filter("valid_to IS NULL").selectExpr(
                key, f"{tracked_struct} AS _open"
            ),
            key,
            "left",
        )
        .filter(f"NOT (_open <=> {tracked_struct})")
        .drop("_open")
    )
    return existing_versions.unionByName(new_versions)


def merge_coverage_history(
    history: DataFrame | None, coverage: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge a build's merchant coverage into the history, to track whether gaps are closing over time."""
    snapshot = coverage.selectExpr(*COVERAGE_HISTORY_COLUMNS)
    return merge_scd2_history(
        history, snapshot, "merchant", COVERAGE_TRACKED_COLUMNS, run_time
    )
