"""Normalize published evidence to a common schema and filter it to enabled sources."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from gapatlas.functions.instants import utc_date
from gapatlas.operators.countries import Countries
from gapatlas.operators.joins import union_all

PROVENANCE_COLUMNS = ("source_name", "source_url", "as_of_period", "source_tier")
EVIDENCE_COLUMNS = (
    "merchant",
    "country",
    "external_units",
    "granularity",
    "source_id",
    *PROVENANCE_COLUMNS,
)

# The franchisee map is compiled from public business registers.
FRANCHISEE_SOURCE = "registers"


def build_unit_evidence(country_units: DataFrame, countries: Countries) -> DataFrame:
    """Return the non-null unit counts published by merchants, with canonical countries."""
    valid_units = country_units.filter("external_units IS NOT NULL")
    return countries.canonicalize(valid_units).selectExpr("entry_id", *EVIDENCE_COLUMNS)


def franchisee_evidence(franchisees: DataFrame, countries: Countries) -> DataFrame:
    """Return the franchisee map with canonical countries. A null ``existing_relationship`` defaults to false."""
    return countries.canonicalize(franchisees).withColumns(
        {
            "existing_relationship": expr("coalesce(existing_relationship, false)"),
            "source_id": lit(FRANCHISEE_SOURCE),
        }
    )


def build_feed_evidence(stores: DataFrame, countries: Countries) -> DataFrame:
    """Build evidence by counting distinct addresses per location feed, merchant and country."""
    return (
        countries.canonicalize(stores)
        .filter("country IS NOT NULL")
        .groupBy("source_id", "merchant", "country")
        .agg(
            expr("count(DISTINCT struct(city, address)) AS external_units"),
            expr("max(url) AS source_url"),
            expr("max(source_tier) AS source_tier"),
            utc_date("max(fetched_at)").cast("string").alias("as_of_period"),
        )
        .selectExpr("*", "'country' AS granularity", "source_id AS source_name")
        .selectExpr(*EVIDENCE_COLUMNS)
    )


def get_enabled_feeds(
    feed_tiers: Mapping[str, str], enabled_tiers: Collection[str]
) -> list[str]:
    """Return the sorted location feeds whose acquisition tier is enabled."""
    return sorted(feed for feed, tier in feed_tiers.items() if tier in enabled_tiers)


def union_enabled_evidence(
    evidence_dfs: Iterable[DataFrame], registry: Mapping[str, bool]
) -> DataFrame:
    """Union the evidence without deduplicating, keeping only sources enabled in the registry."""
    enabled_sources = [source for source, is_enabled in registry.items() if is_enabled]
    return union_all(evidence_dfs).filter(col("source_id").isin(enabled_sources))


def published_markets(evidence: DataFrame) -> DataFrame:
    """Aggregate country-level evidence to one unit count per merchant and country.

    Multiple rows for a market are summed. Each provenance column takes its maximum independently, so
    the source name and URL may come from different rows. The uniqueness test reports such markets.
    """
    return (
        evidence.filter("granularity = 'country' AND country IS NOT NULL")
        .groupBy("merchant", "country")
        .agg(
            expr("sum(external_units) AS external_units"),
            expr("count(*) AS evidence_rows"),
            *(expr(f"max({column}) AS {column}") for column in PROVENANCE_COLUMNS),
        )
    )


def audit_sources(
    registry: DataFrame,
    units: DataFrame,
    published: DataFrame,
    candidates: DataFrame,
    pages: DataFrame,
) -> DataFrame:
    """Report the registry status and evidence metrics of every source that is registered or in use.

    ``units`` contains the published counts, with canonical countries. A market counts as withheld if
    the source has a count for it but it is missing from ``published``.
    """
    withheld_markets = (
        units.filter("granularity = 'country' AND country IS NOT NULL")
        .join(published, ["merchant", "country"], "left_anti")
        .dropDuplicates(["source_id", "merchant", "country"])
    )
    source_usage = union_all(
        [
            registry.select("source_id"),
            units.selectExpr(
                "source_id", "1 AS evidence_rows", "external_units AS evidence_units"
            ),
            withheld_markets.selectExpr("source_id", "1 AS withheld_markets"),
            candidates.filter("kind = 'country_units'").selectExpr(
                "source_id", "1 AS candidate_rows"
            ),
            pages.selectExpr("source_id", "1 AS captures"),
        ]
    )
    metric_columns = source_usage.columns[1:]
    return (
        source_usage.groupBy("source_id")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns))
        .join(registry, "source_id", "left")
        .selectExpr(
            *registry.columns,
            "decode(enabled, true, 'ADMITTED', false, 'BLOCKED', 'UNREGISTERED') AS status",
            *metric_columns,
        )
    )
