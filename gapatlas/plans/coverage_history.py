"""Maintain the merchant coverage history table."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gapatlas.functions.instants import in_utc
from gapatlas.operators.history import merge_coverage_history
from gapatlas.operators.markets import served_coverage
from gapatlas.operators.timeline import compute_footprint_by_run
from gapatlas.plans.models import Models
from gapatlas.sources.scratch import materialize
from gapatlas.sources.warehouse import Warehouse

TABLE = "coverage_history"


def update_coverage_history(
    warehouse: Warehouse, coverage: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge one build's coverage into the stored history and return the new history."""
    history = warehouse.read(TABLE) if warehouse.has(TABLE) else None
    return warehouse.replace(TABLE, merge_coverage_history(history, coverage, run_time))


def _get_last_change_time(warehouse: Warehouse) -> datetime:
    max_valid_from = (
        warehouse.read(TABLE).agg(F.max("valid_from")).first()[0]
        if warehouse.has(TABLE)
        else None
    )
    return (
        max_valid_from.astimezone(UTC)
        if max_valid_from
        else datetime.min.replace(tzinfo=UTC)
    )


def backfill_coverage_history(
    models: Models, past_runs: Sequence[datetime]
) -> DataFrame:
    """Backfill coverage as of each time in ``past_runs``, then record the current run's coverage.

    Each past run includes the records loaded before it. Runs at or before the history's high-water mark
    are skipped, so an interrupted backfill can be resumed. Records are matched and shuffled only once,
    regardless of the number of runs.
    """
    now = models.run_time
    high_water_mark = _get_last_change_time(models.warehouse)
    pending_runs = [
        run for run in sorted(map(in_utc, past_runs)) if run > high_water_mark
    ]
    footprints = materialize(
        compute_footprint_by_run(
            models.staged_outlets, models.inputs["brand_rules"], pending_runs
        )
    )
    for run_index, run_time in enumerate([*pending_runs, now]):
        footprint = footprints.filter(col("run") == run_index)
        coverage = served_coverage(
            models.inputs["brand_totals"],
            footprint,
            ("served_stores", "served_countries"),
        )
        history = update_coverage_history(models.warehouse, coverage, run_time)
    return history
