"""Store discovery: parse locator pages, fall back to text model extraction, and publish the combined results."""

from pyspark.sql import DataFrame

from gapatlas.operators import discovery, locators
from gapatlas.plans.models import DISCOVERY_TABLE, Models

FAILURES_TABLE = "discovery_failures"


def discover_stores(models: Models) -> DataFrame:
    """Publish the deduplicated store locations and a table of failed fetches and model errors.

    Store lists are parsed in full, regardless of page limits. Model responses are cached in the warehouse
    as they arrive, so a rerun, even after an interruption, only sends prompts with no cached response.
    """
    pages_df = models.fetches
    allowed_hosts = models.settings.allowed_hosts
    extracted_df = models.publish("model_store_extraction")
    sightings_df = discovery.union_store_sightings(
        locators.locator_stores(pages_df, allowed_hosts), extracted_df, pages_df
    )
    tables = {
        DISCOVERY_TABLE: discovery.deduplicate_sightings(
            sightings_df, models.countries
        ),
        FAILURES_TABLE: discovery.find_discovery_failures(
            pages_df, extracted_df, allowed_hosts
        ),
    }
    return models.warehouse.replace_all(tables)[DISCOVERY_TABLE]
