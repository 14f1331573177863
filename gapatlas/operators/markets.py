"""Build the whitespace and coverage marts by comparing published unit counts with served stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from gapatlas.functions.money import AMOUNT_TYPE, rounded_quotient
from gapatlas.operators.countries import Countries
from gapatlas.operators.evidence import PROVENANCE_COLUMNS
from gapatlas.operators.joins import union_all

MARKET = ["merchant", "country"]
GAP_KINDS = ("NEW_COUNTRY", "WIN_BACK", "DEPTH")

# Maps each capture rate (the percentage of a gap that sales might win) to its value column.
CAPTURE_SCENARIOS = {100: "value_full", 25: "value_25pct", 10: "value_10pct"}

_SERVED_AGGREGATES = {
    "served_countries": "count_if(internal_stores > 0)",
    "served_stores": "sum(internal_stores)",
    "shared_location_stores": "sum(shared_location_stores)",
    "former_stores": "sum(former_stores)",
    "former_only_countries": "count_if(internal_stores = 0 AND former_stores > 0)",
    "gateway_stores": "sum(gateway_stores)",
    "acquiring_stores": "sum(acquiring_stores)",
    "stores_in_open_opportunity": "sum(stores_in_open_opportunity)",
}


def build_market_positions(
    published: DataFrame, footprint: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Return one row per market with published units, served stores or revenue, along with its revenue benchmark.

    The benchmark is ``ttm_revenue`` divided by ``revenue_stores``. It uses the market's own values, even if
    zero or negative, and otherwise falls back to a ratio of sums across all of the merchant's markets.

    Each input has one row per merchant and country, so a union repartitioned by merchant replaces
    five joins with a single shuffle and evaluates each input once.
    """
    combined = union_all(
        [
            published.select(*MARKET, "external_units", *PROVENANCE_COLUMNS),
            footprint.select(*MARKET, "vertical", "internal_stores", "former_stores"),
            benchmark.select(*MARKET, "ttm_revenue", "revenue_stores"),
        ]
    )
    merchant_window = "OVER (PARTITION BY merchant)"
    return (
        combined.repartition("merchant")
        .groupBy(*MARKET)
        .agg(
            *(
                expr(f"max({column}) AS {column}")
                for column in combined.columns
                if column not in MARKET
            )
        )
        .selectExpr(
            *MARKET,
            f"max(vertical) {merchant_window} AS vertical",
            "external_units",
            "coalesce(internal_stores, 0) AS internal_stores",
            "coalesce(former_stores, 0) AS former_stores",
            f"coalesce(ttm_revenue, sum(ttm_revenue) {merchant_window}) AS ttm_revenue",
            f"coalesce(revenue_stores, sum(revenue_stores) {merchant_window}) AS revenue_stores",
            "if(revenue_stores IS NULL, 'MERCHANT_BLENDED', 'COUNTRY_REALISED') AS benchmark_basis",
            *PROVENANCE_COLUMNS,
        )
    )


def compute_gap_values(positions: DataFrame) -> DataFrame:
    """Add ``gap_units`` and their value under each capture scenario; unknown where nothing is published."""
    gaps = positions.selectExpr(
        "*", "external_units - least(internal_stores, external_units) AS gap_units"
    )
    return gaps.withColumns(
        {
            column: rounded_quotient(
                f"ttm_revenue * gap_units * {percent}", "revenue_stores * 100"
            )
            for percent, column in CAPTURE_SCENARIOS.items()
        }
    )


def country_whitespace(gap_values: DataFrame, countries: Countries) -> DataFrame:
    """Build the whitespace mart from every published market in ``compute_gap_values``, with or without a gap."""
    return (
        countries.with_region(gap_values.filter("external_units IS NOT NULL"))
        .withColumn(
            "cents_per_store", rounded_quotient("ttm_revenue * 100", "revenue_stores")
        )
        .selectExpr(
            "merchant",
            "vertical",
            "country",
            "region",
            "external_units",
            "internal_stores",
            "former_stores",
            "gap_units",
            "internal_stores = 0 AS is_whitespace",
            """CASE WHEN internal_stores > 0 THEN 'DEPTH'
                    WHEN former_stores > 0 THEN 'WIN_BACK'
                    ELSE 'NEW_COUNTRY' END AS gap_kind""",
            f"CAST(cents_per_store * 0.01 AS {AMOUNT_TYPE}) AS benchmark_per_store",
            "benchmark_basis",
            *CAPTURE_SCENARIOS.values(),
            *PROVENANCE_COLUMNS,
        )
    )


def _coverage_percent(served_column: str, published_column: str) -> Column:
    """Return the coverage percentage to one decimal place: null if either count is null, 0 if the published one is 0."""
    tenths = rounded_quotient(f"{served_column} * 1000", published_column)
    return when(
        expr(f"{served_column} IS NOT NULL AND {published_column} = 0"), 0.0
    ).otherwise(tenths / 10)


def served_coverage(
    brand_totals: DataFrame,
    footprint: DataFrame,
    metrics: Sequence[str] = tuple(_SERVED_AGGREGATES),
) -> DataFrame:
    """Compare served store and country counts with each merchant's published global totals.

    A merchant that was never served has zero counts and null percentages. Coverage can exceed 100%
    because one store may have several terminals. ``footprint`` only needs the counts used by ``metrics``.
    """
    served_totals = footprint.groupBy("merchant", "vertical").agg(
        *(expr(f"{_SERVED_AGGREGATES[name]} AS {name}") for name in metrics)
    )
    return brand_totals.join(served_totals, "merchant", "left").withColumns(
        {
            "store_coverage_pct": _coverage_percent(
                "served_stores", "brand_total_units"
            ),
            "country_coverage_pct": _coverage_percent(
                "served_countries", "brand_total_countries"
            ),
            "country_whitespace_count": expr(
                "greatest(brand_total_countries - coalesce(served_countries, 0), 0)"
            ),
            "vertical": expr("coalesce(vertical, 'Unknown')"),
            **{name: expr(f"coalesce({name}, 0)") for name in metrics},
        }
    )


def merchant_coverage(
    brand_totals: DataFrame, footprint: DataFrame, published: DataFrame
) -> DataFrame:
    """Build the coverage mart: ``served_coverage`` plus how much of each total is published at country level."""
    published_totals = published.groupBy("merchant").agg(
        expr("count(*) AS external_known_countries"),
        expr("sum(external_units) AS external_known_units"),
    )
    return (
        served_coverage(brand_totals, footprint)
        .join(published_totals, "merchant", "left")
        .selectExpr(
            "merchant",
            "vertical",
            "unit_type",
            "operating_model",
            "brand_total_units",
            "brand_total_countries",
            *_SERVED_AGGREGATES,
            "external_known_countries",
            "external_known_units",
            "store_coverage_pct",
            "country_coverage_pct",
            "country_whitespace_count",
            *PROVENANCE_COLUMNS,
        )
    )


def diff_whitespace(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return markets whose published units were added, removed or changed between two ``compute_gap_values`` outputs."""

    def select_with_suffix(gap_values: DataFrame, suffix: str) -> DataFrame:
        return gap_values.selectExpr(
            *MARKET,
            f"external_units AS units_{suffix}",
            f"gap_units AS gap_{suffix}",
            f"value_25pct AS value_{suffix}",
        )

    return (
        select_with_suffix(before, "before")
        .join(select_with_suffix(after, "after"), MARKET, "full")
        .filter("units_before IS DISTINCT FROM units_after")
        .selectExpr(
            *MARKET,
            "if(units_before IS NULL, 'ADDED', if(units_after IS NULL, 'REMOVED', 'CHANGED')) AS change",
            *(
                f"{metric}_{suffix}"
                for metric in ("units", "gap", "value")
                for suffix in ("before", "after")
            ),
        )
    )
