"""Qualify franchisees as sales leads and rank them by priority."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from gapatlas.functions.text import normalize_text
from gapatlas.operators.countries import Countries
from gapatlas.operators.joins import lookup_join, salted_lookup
from gapatlas.operators.markets import MARKET
from gapatlas.operators.ordering import with_row_number
from gapatlas.sources.scratch import materialize

GAP_STATUSES = ("OPEN_GAP", "UNSIZED", "FULLY_COVERED", "PORTFOLIO")
OPPORTUNITY_TYPES = (
    "PORTFOLIO_RELATIONSHIP",
    "EXPAND_EXISTING_RELATIONSHIP",
    "WARM_INTRO_EXISTING_OPERATOR",
    "KNOWN_COUNTRY_NEW_OPERATOR",
    "NEW_OPERATOR_NEW_COUNTRY",
)

_CITATION_COLUMNS = ("evidence", "source_url", "as_of_period")


def warm_franchisees(franchisees: DataFrame) -> DataFrame:
    """Return the operators that are existing clients under any brand, with the countries they are served in."""
    return (
        franchisees.filter("existing_relationship")
        .groupBy("operator_name")
        .agg(
            expr(
                "nullif(array_join(sort_array(collect_set(country)), ', '), '') AS served_in"
            )
        )
    )


def qualify_leads(
    franchisees: DataFrame, valued_markets: DataFrame, countries: Countries
) -> DataFrame:
    """Enrich each franchisee row with a warm-lead flag, its market's gap and an opportunity type.

    Each franchisee in a market is assigned that market's full gap. If no unit count is published,
    the gap is null rather than zero.
    """
    markets = valued_markets.select(
        *MARKET, "external_units", "internal_stores", "gap_units", "value_25pct"
    )
    clients = warm_franchisees(franchisees).selectExpr("*", "true AS is_client")
    leads = countries.with_region(
        salted_lookup(
            franchisees, materialize(clients), "operator_name", spread_by="entry_id"
        )
    )
    return lookup_join(leads, markets, MARKET).selectExpr(
        "entry_id",
        "merchant",
        "country",
        "region",
        "operator_name",
        "operator_role",
        "existing_relationship",
        "is_client IS NOT NULL AS is_warm",
        "served_in",
        "external_units",
        "coalesce(internal_stores, 0) AS internal_stores",
        "gap_units",
        """CASE WHEN country = 'GLOBAL' THEN 'PORTFOLIO'
                WHEN gap_units IS NULL THEN 'UNSIZED'
                WHEN gap_units = 0 THEN 'FULLY_COVERED'
                ELSE 'OPEN_GAP' END AS gap_status""",
        "value_25pct AS est_gap_value_25pct",
        """CASE WHEN country = 'GLOBAL' THEN 'PORTFOLIO_RELATIONSHIP'
                WHEN existing_relationship THEN 'EXPAND_EXISTING_RELATIONSHIP'
                WHEN is_client THEN 'WARM_INTRO_EXISTING_OPERATOR'
                WHEN internal_stores > 0 THEN 'KNOWN_COUNTRY_NEW_OPERATOR'
                ELSE 'NEW_OPERATOR_NEW_COUNTRY' END AS opportunity_type""",
        *_CITATION_COLUMNS,
    )


def get_priority_order() -> list:
    """Return the lead sort order: by gap status (open, unsized, other), then warm first, then descending value."""
    return [
        expr("CASE gap_status WHEN 'OPEN_GAP' THEN 0 WHEN 'UNSIZED' THEN 1 ELSE 2 END"),
        desc("is_warm"),
        expr("coalesce(est_gap_value_25pct, 0)").desc(),
        *(
            asc_nulls_last(column)
            for column in ("merchant", "country", "operator_name", "entry_id")
        ),
    ]


def rank_leads(leads: DataFrame) -> DataFrame:
    """Add a global, 1-based ``priority_rank`` to the leads."""
    ranked = with_row_number(leads, get_priority_order(), "priority_rank")
    non_citation_columns = [
        column for column in leads.columns if column not in _CITATION_COLUMNS
    ]
    return ranked.selectExpr(*non_citation_columns, "priority_rank", *_CITATION_COLUMNS)


def audit_relationships(franchisees: DataFrame, resolved: DataFrame) -> DataFrame:
    """Validate each manually set relationship flag against active outlets with a matching account name."""
    outlets = (
        resolved.filter("NOT is_decommissioned AND uid IS NOT NULL")
        .select(
            normalize_text("account_name").alias("name"), "merchant", "country", "uid"
        )
        .filter("name IS NOT NULL")
    )
    total_counts = outlets.groupBy("name").agg(
        expr("count(DISTINCT uid) AS outlets_anywhere")
    )
    market_counts = (
        outlets.withColumn("country", expr("explode(array(country, 'GLOBAL'))"))
        .groupBy("name", *MARKET)
        .agg(expr("count(DISTINCT uid) AS outlets_in_market"))
    )
    operators = franchisees.withColumn("name", normalize_text("operator_name"))
    operators = salted_lookup(
        operators, materialize(market_counts), ["name", *MARKET], spread_by="entry_id"
    )
    return (
        salted_lookup(
            operators, materialize(total_counts), "name", spread_by="entry_id"
        )
        .fillna(0, ["outlets_in_market", "outlets_anywhere"])
        .selectExpr(
            "entry_id",
            *MARKET,
            "operator_name",
            "existing_relationship",
            "outlets_in_market",
            "outlets_anywhere",
            """CASE WHEN existing_relationship THEN if(outlets_in_market > 0, 'CONFIRMED', 'UNSUPPORTED')
                    WHEN outlets_in_market > 0 THEN 'UNFLAGGED_CLIENT'
                    WHEN outlets_anywhere > 0 THEN 'CLIENT_ELSEWHERE'
                    ELSE 'NO_RELATIONSHIP' END AS finding""",
        )
    )


def build_research_backlog(
    leads: DataFrame, whitespace: DataFrame, min_fresh_period: str
) -> DataFrame:
    """Return the markets whose unit count is missing, weakly sourced or older than ``min_fresh_period``."""
    lead_counts = (
        leads.filter("country IS NOT NULL")
        .groupBy(*MARKET)
        .agg(
            expr("count(*) AS leads"),
            expr("count_if(is_warm) AS warm_leads"),
            expr("bool_or(gap_status = 'UNSIZED') AS is_unsized"),
        )
    )
    source_quality = whitespace.select(
        *MARKET,
        "value_25pct",
        expr("coalesce(source_tier NOT IN ('A', 'B'), true) AS is_weak"),
        (col("as_of_period") < min_fresh_period).alias("is_stale"),
    )
    reasons = "if(is_unsized, 'UNSIZED', NULL), if(is_weak, 'WEAK_SOURCE', NULL), if(is_stale, 'STALE', NULL)"
    return lead_counts.join(source_quality, MARKET, "full").selectExpr(
        *MARKET,
        f"explode(array_compact(array({reasons}))) AS reason",
        "coalesce(leads, 0) AS leads",
        "coalesce(warm_leads, 0) AS warm_leads",
        "value_25pct",
    )
