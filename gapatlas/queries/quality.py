"""Data quality checks and monitoring. A check returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gapatlas.errors import GapAtlasError
from gapatlas.operators import estate, lookup_audit, quality, resolution, rule_audit
from gapatlas.operators.joins import union_all
from gapatlas.plans import checks, seed_checks
from gapatlas.plans.models import Models
from gapatlas.plans.monitor import log_mart_changes, monitor_marts
from gapatlas.settings import DEFAULTS, Settings
from gapatlas.sources.lookups import LOOKUPS
from gapatlas.sources.warehouse import Warehouse

# Default timestamp for dry runs, which persist nothing.
DEFAULT_MEASURED_AT = datetime(2026, 7, 6, 1, tzinfo=UTC)


def _check_built_tables(
    spark: SparkSession, data_dir: str, settings: Settings, test: list[checks.Check]
) -> DataFrame:
    models = Models.over(spark, data_dir, settings=settings)
    models.share("brand_resolution", "external_footprint")
    models.share("internal_footprint", "value_benchmark", "published_markets")
    return checks.offences(models, test)


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    required: Mapping[str, Sequence[str]] = checks.REQUIRED_COLUMNS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the required columns of the built tables that contain nulls."""
    return _check_built_tables(spark, data_dir, settings, checks.not_null(required))


def check_unique(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[tuple[str, Sequence[str]]] = checks.UNIQUE_KEYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return duplicate keys in the built tables, including evidence that would be double-counted."""
    return _check_built_tables(
        spark, data_dir, settings, checks.unique_key_checks(keys)
    )


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    lists: Mapping[tuple[str, str], checks.AcceptedValues] = checks.ACCEPTED_VALUES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return values in seeds and built tables that are not among the accepted values."""
    return _check_built_tables(
        spark, data_dir, settings, checks.accepted_values_checks(lists)
    )


def check_provenance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return accepted evidence and franchisee rows that are missing a source URL or a period."""
    return checks.offences(
        Models.over(spark, data_dir, settings=settings), checks.provenance_checks()
    )


def check_whitespace_invariants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return markets that violate the whitespace valuation invariants."""
    return checks.offences(
        Models.over(spark, data_dir, settings=settings),
        checks.whitespace_valuation_checks(),
    )


def check_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched outlets that also match an exclude rule, for both rule-based and brand-only matching."""
    models = Models.over(spark, data_dir)
    tagged_df = models.countries.canonicalize(models.pattern_tagging)
    brand_only_violations_df = rule_audit.find_exclusion_violations(
        tagged_df, models.inputs["brand_rules"]
    )
    return checks.offences(models, checks.exclusion_checks()).unionByName(
        brand_only_violations_df.selectExpr("'brand_only' AS matcher", "*")
    )


def check_join_rate(
    spark: SparkSession, data_dir: str, min_percent: float = 99
) -> DataFrame:
    """Check that at least ``min_percent`` of resolved gateway records join to the gateway's location list."""
    models = Models.over(spark, data_dir)
    locations_df = estate.get_gateway_location_list(models.inputs["store_master"])
    return quality.join_rate(
        resolution.filter_gateway_records(models.brand_resolution),
        locations_df,
        "location_no",
        min_percent,
    )


def check_seeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tests: seed_checks.SeedTests = seed_checks.SEED_TESTS,
) -> DataFrame:
    """Run not-null and unique key checks on the seeds, both before and after the pending refresh.

    Returns one row per check, whether it passed or failed. Failing rows are published as ``seed_offences``.
    """
    models = Models.over(spark, data_dir, output_dir)
    return seed_checks.check_seeds(models.inputs, models.warehouse, tests)


def lookup_seed_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the rows matched and affected by each brand correction, channel keyword and eligibility entry.

    The three lookup tables are first validated and published under their own names.
    """
    models = Models.over(spark, data_dir, output_dir, settings)
    models.publish(*LOOKUPS)
    audits = (
        lookup_audit.audit_corrections(models.corrections, models.inputs["outlets"]),
        lookup_audit.audit_channels(models.channels, models.inputs["payment_volumes"]),
        lookup_audit.audit_eligibility(models.eligibility, models.product_statuses),
    )
    return union_all(audits)


def _prepare_monitoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    moment: datetime | None,
    settings: Settings,
) -> tuple[Warehouse, datetime]:
    moment = moment or settings.run_time
    if warehouse_dir and not moment:
        raise GapAtlasError(
            f"The log in {warehouse_dir} needs the time of the measurement."
        )
    models = Models.over(spark, data_dir, warehouse_dir, settings)
    if not warehouse_dir:
        models.publish_marts()
    return models.warehouse, moment or DEFAULT_MEASURED_AT


def mart_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    measured_at: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Log the row count and the number of rows without a source URL for each mart in ``warehouse_dir``.

    The marts are not modified. If no warehouse is given, they are first built in scratch space.
    """
    return monitor_marts(
        *_prepare_monitoring(spark, data_dir, warehouse_dir, measured_at, settings)
    )


def mart_change_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append a run to the mart change log in ``warehouse_dir``, measuring only rewritten marts, and return the log.

    The marts are not modified. If no warehouse is given, they are first built in scratch space.
    """
    return log_mart_changes(
        *_prepare_monitoring(spark, data_dir, warehouse_dir, run_at, settings)
    )
