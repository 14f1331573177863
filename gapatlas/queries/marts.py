"""Queries for the sales data marts and the weekly build that produces them."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get

from gapatlas.functions.instants import in_utc, instant
from gapatlas.operators import backtest, briefings, leads, timeline
from gapatlas.plans.coverage_history import backfill_coverage_history
from gapatlas.plans.models import Models
from gapatlas.plans.weekly_build import run_weekly_build
from gapatlas.settings import DEFAULTS, Settings
from gapatlas.sources.inputs import Inputs

PAST_RUN_TIMES = (
    datetime(2025, 7, 7, tzinfo=UTC),
    datetime(2026, 1, 5, tzinfo=UTC),
    datetime(2026, 6, 29, tzinfo=UTC),
)


def weekly_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild and test every table and update the coverage history. Return one row per table and test.

    If ``output_dir`` is set, ``run_time`` is required, either as an argument or in ``settings``.
    """
    settings = replace(settings, run_time=run_time or settings.run_time)
    return run_weekly_build(Models.over(spark, data_dir, output_dir, settings), strict)


def country_whitespace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the unserved units in each published market, valued at 100%, 25% and 10% capture rates."""
    return Models.over(spark, data_dir, output_dir, settings).publish(
        "country_whitespace"
    )


def merchant_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each merchant's served store and country counts compared with its reported global totals."""
    return Models.over(spark, data_dir, output_dir, settings).publish(
        "merchant_coverage"
    )


def franchisee_leads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish every market's franchisees as leads, ranked by gap status, warmth and value."""
    return Models.over(spark, data_dir, output_dir, settings).publish(
        "franchisee_leads"
    )


def coverage_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    past_runs: Sequence[datetime] = PAST_RUN_TIMES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the versioned coverage history for ``past_runs`` and the current run time."""
    return backfill_coverage_history(
        Models.over(spark, data_dir, output_dir, settings), past_runs
    )


def footprint_timeline(
    spark: SparkSession, data_dir: str, weeks: int = 52, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly point-in-time counts of each market's active and former stores, up to the run time."""
    models = Models.over(spark, data_dir, settings=settings)
    run_times = [
        in_utc(models.run_time) - timedelta(weeks=weeks_ago)
        for weeks_ago in reversed(range(weeks))
    ]
    footprints = timeline.compute_footprint_by_run(
        models.staged_outlets, models.inputs["brand_rules"], run_times
    )
    run_at = get(array(*map(instant, run_times)), "run").alias("run_at")
    return (
        footprints.filter(col("run") < weeks)
        .select(run_at, "*")
        .drop("run", "vertical")
    )


def capture_backtest(
    spark: SparkSession,
    data_dir: str,
    baseline_time: datetime = PAST_RUN_TIMES[0],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the gaps as of ``baseline_time`` with the stores and revenue won since."""
    current_models = Models.over(spark, data_dir, settings=settings)
    loaded_before_baseline = col("loaded_at") < instant(baseline_time)
    baseline_tables = {
        name: current_models.inputs[name].filter(loaded_before_baseline)
        for name in ("outlets", "outlet_revenue")
    }
    baseline_models = Models(
        Inputs(spark, data_dir, baseline_tables), current_models.warehouse, settings
    )
    baseline_models.share("served_outlets")
    movements = backtest.compute_store_movements(
        baseline_models.served_outlets,
        current_models.served_outlets,
        current_models.revenue_by_outlet,
    )
    return backtest.backtest_gap_capture(baseline_models.country_whitespace, movements)


def warm_franchisees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the franchisees that the provider already serves under any brand, and where it serves them."""
    return leads.warm_franchisees(Models.over(spark, data_dir).franchisee_evidence)


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check manually set relationship flags against the accounts with active outlets."""
    models = Models.over(spark, data_dir)
    models.share("brand_resolution")
    return leads.audit_relationships(
        models.franchisee_evidence, models.brand_resolution
    )


def gap_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate market gaps and their potential value by merchant."""
    return briefings.gap_totals(
        Models.over(spark, data_dir, settings=settings).country_whitespace
    )


def winback_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each merchant's published countries that have only decommissioned terminals."""
    return briefings.format_winback_countries(
        Models.over(spark, data_dir, settings=settings).country_whitespace
    )


def top_gaps_per_merchant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format each merchant's five highest-value market gaps as one line of text."""
    return briefings.format_top_gaps(
        Models.over(spark, data_dir, settings=settings).country_whitespace
    )


def top_leads_per_merchant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format each merchant's top five winnable leads as one line of text."""
    return briefings.format_top_leads(
        Models.over(spark, data_dir, settings=settings).qualified_leads
    )


def briefing_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each merchant's coverage, total gap value, largest gaps, win-back countries and top leads."""
    return Models.over(spark, data_dir, settings=settings).briefing_facts


def merchant_briefings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a briefing per merchant generated by ``settings.briefing_model``, with its fact-only prompt."""
    return Models.over(spark, data_dir, output_dir, settings).publish(
        "merchant_briefings"
    )
