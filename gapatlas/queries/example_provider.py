"""Queries preconfigured with the settings of the fictional provider in the example tables.

That provider allows only ``.example`` hosts, truncates long pages and corrects a few brands; see
``settings.EXAMPLE_PROVIDER``. With your own data, use the queries of the same names in the other
modules, which by default allow every host and do not truncate.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gapatlas.queries import crosssell, evidence, locators, outlets
from gapatlas.settings import EXAMPLE_PROVIDER, SOURCE_REGISTRY

# All tiers are enabled, but only one location feed is licensed.
PLACES_FEED_SETTINGS = replace(
    EXAMPLE_PROVIDER,
    enabled_tiers=("A", "B", "C"),
    source_registry={**SOURCE_REGISTRY, "places": True},
)


def brand_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outlet records with the provider's five brand corrections applied."""
    return outlets.brand_corrections(spark, data_dir, settings=EXAMPLE_PROVIDER)


def location_feed_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published unit counts plus counts derived from the provider's only licensed location feed."""
    return evidence.location_feed_footprint(
        spark, data_dir, settings=PLACES_FEED_SETTINGS
    )


def page_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested URL's page, truncated to the provider's limit, or an error value."""
    return locators.page_capture(spark, data_dir, settings=EXAMPLE_PROVIDER)


def locator_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch as store rows, a raw page, an error or a marker, applying the provider's limits."""
    return locators.locator_harvest(spark, data_dir, settings=EXAMPLE_PROVIDER)


def locator_cut_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches truncated by the provider's limits."""
    return locators.locator_cut_audit(spark, data_dir, settings=EXAMPLE_PROVIDER)


def locator_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores parsed from JSON lists using the provider's settings."""
    return locators.locator_stores(spark, data_dir, settings=EXAMPLE_PROVIDER)


def locator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect openings and closures among the stores parsed using the provider's settings."""
    return locators.locator_changes(spark, data_dir, settings=EXAMPLE_PROVIDER)


def model_store_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract stores from the provider's unparsed pages using the stub model."""
    return locators.model_store_extraction(spark, data_dir, settings=EXAMPLE_PROVIDER)


def store_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated locations discovered on the provider's allowed hosts."""
    return locators.store_discovery(spark, data_dir, settings=EXAMPLE_PROVIDER)


def discovered_store_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the provider's store sightings by distance."""
    return locators.discovered_store_clusters(
        spark, data_dir, settings=EXAMPLE_PROVIDER
    )


def fuzzy_location_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each store the provider has discovered to the most similar served city."""
    return locators.fuzzy_location_match(spark, data_dir, settings=EXAMPLE_PROVIDER)


def location_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered stores that the provider does not serve."""
    return locators.location_gaps(spark, data_dir, settings=EXAMPLE_PROVIDER)


def intelligence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider's report of unserved locations and unused products."""
    return crosssell.intelligence_report(spark, data_dir, settings=EXAMPLE_PROVIDER)


def crosssell_briefings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a briefing per merchant with no open opportunity, truncating location lists to the provider's limit."""
    return crosssell.crosssell_briefings(spark, data_dir, settings=EXAMPLE_PROVIDER)
