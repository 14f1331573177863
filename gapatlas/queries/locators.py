"""Queries that extract stores from merchants' store locators and find those the provider does not serve."""

from pyspark.sql import DataFrame, SparkSession

from gapatlas.operators import locators, proximity, targets
from gapatlas.plans.models import Models
from gapatlas.plans.store_discovery import discover_stores
from gapatlas.settings import DEFAULTS, Settings
from gapatlas.sources.scratch import materialize
from gapatlas.sources.seeds import read_targets


def page_capture(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest stored page, or an error value, for every locator and cited source URL."""
    models = Models.over(spark, data_dir, settings=settings)
    source_urls = models.inputs["country_units"].selectExpr("source_url AS url")
    return locators.get_latest_pages(
        source_urls, models.fetches, settings.allowed_hosts, settings.page_limits
    )


def locator_harvest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each fetch as store rows, a raw page, an error or a marker."""
    models = Models.over(spark, data_dir, output_dir, settings)
    harvest = locators.build_harvest_table(
        models.inputs["locator_pages"], settings.allowed_hosts, settings.page_limits
    )
    return models.warehouse.replace("locator_harvest", harvest)


def locator_target_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """What each target in the seed ``locator_targets.csv`` gave, also if it was never fetched.

    The harvest of each target's latest page, read in full, is published as ``target_harvest``.
    """
    models = Models.over(spark, data_dir, output_dir, settings)
    seed_targets = read_targets(spark, f"{models.seed_dir}/locator_targets.csv")
    fetches = targets.get_latest_target_fetches(
        seed_targets, models.inputs["locator_pages"]
    )
    models.warehouse.replace(
        "target_harvest", locators.build_harvest_table(fetches, settings.allowed_hosts)
    )
    return targets.classify_target_status(fetches, settings.allowed_hosts)


def locator_cut_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the fetches truncated by ``settings.page_limits``. Publish the dropped stores as ``lost_stores``."""
    models = Models.over(spark, data_dir, output_dir, settings)
    truncated_fetches = materialize(
        locators.find_truncated_fetches(
            models.fetches, settings.allowed_hosts, settings.page_limits
        )
    )
    models.warehouse.replace(
        "lost_stores", locators.lost_stores(truncated_fetches).drop("source_id")
    )
    return truncated_fetches.drop(
        *set(models.fetches.columns) - {"capture_id", "merchant", "url"}
    )


def locator_stores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the location, name and coordinates of every store in the fetched JSON lists."""
    return Models.over(spark, data_dir, settings=settings).locator_stores.drop(
        "source_id"
    )


def locator_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect store openings and closures between consecutive fetches of a locator."""
    return locators.detect_locator_changes(
        Models.over(spark, data_dir, settings=settings).locator_stores
    )


def model_store_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the stores ``settings.extraction_model`` extracts from raw pages or recalls for merchants with none."""
    return Models.over(spark, data_dir, output_dir, settings).publish(
        "model_store_extraction"
    )


def store_discovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate locations from parsed lists and ``settings.extraction_model``, keeping the best sighting of each.

    Failed fetches and model errors are published as ``discovery_failures``. To reuse the result for matching,
    pass its ``output_dir`` to the location queries as ``settings.discovery_dir``.
    """
    return discover_stores(Models.over(spark, data_dir, output_dir, settings))


def discovered_store_clusters(
    spark: SparkSession,
    data_dir: str,
    radius_metres: float = 50,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster sightings by distance to deduplicate stores across fetches and feeds."""
    return proximity.cluster_sightings(
        Models.over(spark, data_dir, settings=settings).locator_stores, radius_metres
    )


def fuzzy_location_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match each discovered store to the most similar served city for its merchant and country."""
    return Models.over(spark, data_dir, settings=settings).fuzzy_location_match


def location_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the discovered stores that the provider does not serve, as defined by ``settings.gap_statuses``."""
    return Models.over(spark, data_dir, output_dir, settings).publish("location_gaps")
