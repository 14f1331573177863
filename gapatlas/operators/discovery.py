"""Consolidate store locations from all discovery methods and report discovery failures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, max_by, struct

from gapatlas.operators.countries import Countries
from gapatlas.operators.joins import lookup_join, union_all
from gapatlas.operators.locators import HAS_NO_PAGE, Hosts, get_fetch_outcome
from gapatlas.operators.markets import MARKET

# Discovery methods, from least to most reliable: model knowledge, model extraction from a page, parsed store list.
METHODS = ("MODEL", "PAGE", "API")

_LOCATION_KEY = (*MARKET, "city", "address")
_SIGHTING_COLUMNS = (
    "store_name",
    "latitude",
    "longitude",
    "method",
    "capture_id",
    "source_url",
    "source_tier",
    "fetched_at",
)


def union_store_sightings(
    parsed: DataFrame, extracted: DataFrame, pages: DataFrame
) -> DataFrame:
    """Union ``locator_stores`` rows with model-extracted stores, dropping the model's unreliable coordinates."""
    extracted_stores = extracted.filter("outcome = 'FOUND'").drop(
        "latitude", "longitude"
    )
    model_sightings = lookup_join(
        extracted_stores,
        pages.select("capture_id", "source_tier", "fetched_at"),
        "capture_id",
    )
    sightings = (
        parsed.selectExpr("*", "'API' AS method", "url AS source_url"),
        model_sightings.selectExpr(
            "*", "if(basis = 'PAGE_TEXT', 'PAGE', 'MODEL') AS method"
        ),
    )
    return union_all(sightings).select(
        *_LOCATION_KEY, *_SIGHTING_COLUMNS, "passage_no", "position"
    )


def deduplicate_sightings(sightings: DataFrame, countries: Countries) -> DataFrame:
    """Keep each location's latest record from its most reliable method, and add a ``sightings`` count."""
    method_priority = array_position(lit(list(METHODS)), col("method"))
    best_sighting = max_by(
        struct(*_SIGHTING_COLUMNS),
        struct(method_priority, "fetched_at", "capture_id", "passage_no", "position"),
    )
    return (
        countries.canonicalize(sightings)
        .groupBy(*_LOCATION_KEY)
        .agg(best_sighting.alias("best"), expr("count(*) AS sightings"))
        .select(*_LOCATION_KEY, "best.*", "sightings")
        .withColumnRenamed("fetched_at", "discovered_at")
    )


def find_discovery_failures(
    pages: DataFrame, extracted: DataFrame, allowed_hosts: Hosts
) -> DataFrame:
    """Return failed page fetches and passages with a model error or an unparseable response."""
    fetches = pages.filter(f"NOT coalesce({HAS_NO_PAGE}, false)").withColumn(
        "error", get_fetch_outcome(allowed_hosts)
    )
    failures = (
        fetches.filter("error != 'OK'").selectExpr(
            "*", "'FETCH' AS step", "url AS source_url"
        ),
        extracted.filter("outcome IN ('MODEL_ERROR', 'BAD_REPLY')").selectExpr(
            "*", "'MODEL' AS step", "coalesce(model_error, outcome) AS error"
        ),
    )
    return union_all(failures).select(
        "capture_id", "passage_no", "merchant", "source_url", "step", "error"
    )
