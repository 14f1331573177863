"""Product usage, eligibility and cross-sell opportunities per merchant."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.functions.money import AMOUNT_TYPE
from gapatlas.functions.text import map_values
from gapatlas.operators.countries import Countries
from gapatlas.operators.sizing import broadcast_if_small

TAX_FREE = "Tax Free"

# Minimum annual gateway volume, in euros, for a high or medium opportunity.
HIGH_VOLUME = 100_000_000
MEDIUM_VOLUME = 10_000_000


class Eligibility(NamedTuple):
    """A manually maintained seed row stating whether a vertical is eligible for a product family, and why."""

    vertical: str
    product_family: str
    is_eligible: bool
    rationale: str


def with_product_family(
    resolved: DataFrame, family_by_source: Mapping[str, str]
) -> DataFrame:
    """Add the ``product_family`` mapped from each record's source system, or null if unmapped."""
    return resolved.withColumn(
        "product_family", map_values("data_source", family_by_source)
    )


def compute_product_presence(
    resolved: DataFrame, family_by_source: Mapping[str, str]
) -> DataFrame:
    """Count the outlets and countries where each merchant uses or previously used each product family."""
    return (
        with_product_family(resolved, family_by_source)
        .filter("product_family IS NOT NULL")
        .groupBy("merchant", "product_family")
        .agg(
            expr("count(DISTINCT uid) AS location_count"),
            expr("count(DISTINCT country) AS country_count"),
        )
    )


def product_eligibility(
    resolved: DataFrame, family_by_source: Mapping[str, str], seed: DataFrame
) -> DataFrame:
    """Return each product that a merchant's vertical is eligible for, and whether the merchant uses it."""
    return (
        with_product_family(
            resolved.select("merchant", "vertical", "data_source"), family_by_source
        )
        .groupBy("merchant", "vertical")
        .agg(expr("collect_set(product_family) AS in_use"))
        .join(broadcast_if_small(seed), "vertical")
        .filter("is_eligible")
        .selectExpr(
            "merchant",
            "vertical",
            "product_family",
            "array_contains(in_use, product_family) AS currently_uses",
            "NOT array_contains(in_use, product_family) AS is_gap",
        )
    )


def estate_totals(markets: DataFrame, countries: Countries) -> DataFrame:
    """Roll up ``aggregate_estate_by_market`` per merchant: volume, country count and tax refund country count."""
    return (
        markets.join(
            countries.refund_names(), expr("upper(country) = refund_name"), "left"
        )
        .groupBy("merchant")
        .agg(
            expr("sum(gateway_volume) AS gateway_volume"),
            expr("count(refund_name) AS refund_country_count"),
            expr("count(country) AS total_country_count"),
        )
    )


def eligible_crosssell(eligibility: DataFrame, totals: DataFrame) -> DataFrame:
    """Return eligible unused products, sized by merchant gateway volume. Only tax-free rows have country counts."""
    country_count_cols = ("refund_country_count", "total_country_count")
    return (
        eligibility.filter("is_gap")
        .join(totals, "merchant", "left")
        .selectExpr(
            "merchant",
            "vertical",
            "product_family AS missing_product",
            f"CAST(coalesce(gateway_volume, 0) AS {AMOUNT_TYPE}) AS annual_gateway_volume",
            *(
                f"if(product_family = '{TAX_FREE}', {name}, NULL) AS {name}"
                for name in country_count_cols
            ),
            f"""CASE WHEN gateway_volume >= {HIGH_VOLUME} THEN 'HIGH'
                     WHEN gateway_volume >= {MEDIUM_VOLUME} THEN 'MEDIUM'
                     ELSE 'LOW' END AS opportunity_size""",
        )
    )


def product_statuses(
    resolved: DataFrame, presence: DataFrame, seed: DataFrame
) -> DataFrame:
    """Return the status, rationale and outlet count for each merchant and product listed for its vertical.

    The status is NOT_ELIGIBLE, IN_USE or GAP.
    """
    return (
        resolved.select("merchant", "vertical")
        .distinct()
        .join(broadcast_if_small(seed), "vertical")
        .join(presence, ["merchant", "product_family"], "left")
        .selectExpr(
            "merchant",
            "vertical",
            "product_family",
            "if(is_eligible, if(location_count IS NULL, 'GAP', 'IN_USE'), 'NOT_ELIGIBLE') AS status",
            "rationale",
            "coalesce(location_count, 0) AS location_count",
        )
    )


def build_product_rationale(statuses: DataFrame, crosssell: DataFrame) -> DataFrame:
    """Add each gap's opportunity size to the ``product_statuses`` output."""
    sizes = crosssell.selectExpr(
        "merchant", "missing_product AS product_family", "opportunity_size"
    )
    return statuses.join(sizes, ["merchant", "product_family"], "left").select(
        *statuses.columns, "opportunity_size"
    )
