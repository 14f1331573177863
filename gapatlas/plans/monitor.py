"""Hourly data quality monitoring for the stored marts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructType

from gapatlas.errors import GapAtlasError
from gapatlas.functions.instants import in_utc, instant
from gapatlas.operators.joins import union_all
from gapatlas.operators.quality import compute_table_health
from gapatlas.plans.models import MARTS
from gapatlas.sources.warehouse import Warehouse

QUALITY_LOG_TABLE = "mart_quality_log"
CHANGE_LOG_TABLE = "mart_change_log"

# Each entry records the mart version that its metrics were computed from.
_CHANGE_LOG_SCHEMA = (
    "table_name string, run_at timestamp, status string, measured_at timestamp, row_count bigint,"
    " missing_provenance bigint, row_change bigint, version string"
)


def monitor_marts(warehouse: Warehouse, measured_at: datetime) -> DataFrame:
    """Write health metrics for the stored marts to the quality log and return this run's entries.

    The log is partitioned by run time, so reruns do not create duplicate entries.
    """
    metrics_df = union_all(
        compute_table_health(warehouse.read(name), name, measured_at) for name in MARTS
    )
    return warehouse.replace_partitions(
        QUALITY_LOG_TABLE, metrics_df, unix_micros("measured_at")
    )


def _build_change_entries(
    warehouse: Warehouse, previous_run_df: DataFrame, run_at: datetime
) -> DataFrame:
    previous_entries = {entry.table_name: entry for entry in previous_run_df.collect()}
    entry_dfs = []
    for name in MARTS:
        version_dir = warehouse.location(name)
        previous_entry = previous_entries.get(name)
        version = version_dir.rpartition("/")[2]
        if previous_entry and previous_entry.version == version:
            status = "UNCHANGED"
            metrics_df = previous_run_df.filter(col("table_name") == name)
        else:
            status = "MEASURED"
            metrics_df = compute_table_health(
                warehouse.read_folders([version_dir], None), name, run_at
            )
        row_change = col("row_count") - lit(
            previous_entry.row_count if previous_entry else None
        ).cast("bigint")
        run_columns = {
            "run_at": instant(run_at),
            "status": lit(status),
            "row_change": row_change,
            "version": lit(version),
        }
        entry_dfs.append(
            metrics_df.withColumns(run_columns).select(previous_run_df.columns)
        )
    return union_all(entry_dfs)


def log_mart_changes(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Log each mart's row count, missing provenance and row count change for one run, and return the full log.

    Metrics are recomputed only if a new version was written since the previous run, even with identical
    rows. Otherwise the previous metrics are reused without reading the mart's data files. Reruns are
    idempotent, and a new run must be later than all logged runs.
    """
    schema = StructType.fromDDL(_CHANGE_LOG_SCHEMA)
    partitions = {
        int(micros): path
        for micros, path in warehouse.partitions(CHANGE_LOG_TABLE).items()
    }
    run_micros = (in_utc(run_at) - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )
    if run_micros not in partitions:
        if run_micros < max(partitions, default=run_micros):
            raise GapAtlasError(
                f"The log in {warehouse.folder} already holds runs after {run_at}."
            )
        previous_run_df = warehouse.read_folders(
            [partitions[max(partitions)]] if partitions else [], schema
        )
        warehouse.replace_partitions(
            CHANGE_LOG_TABLE,
            _build_change_entries(warehouse, previous_run_df, run_at),
            lit(run_micros),
        )
    return warehouse.read_partitions(CHANGE_LOG_TABLE, schema).drop("version")
