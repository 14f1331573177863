"""CRM account and opportunity data for merchants, and the sales intelligence report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.operators.joins import union_all
from gapatlas.operators.skew import skew_join
from gapatlas.sources.scratch import materialize

WEB_FIELDS = ("website", "website_domain", "website_origin")


def explode_opportunities(crm_accounts: DataFrame) -> DataFrame:
    """Return one row per sales opportunity listed on an account."""
    return (
        crm_accounts.selectExpr("account_id", "explode(opportunities) AS entry")
        .filter("entry IS NOT NULL")
        .select("account_id", "entry.*")
    )


def get_open_opportunities(crm_accounts: DataFrame) -> DataFrame:
    """Return opportunities whose ``is_closed`` flag is false or null."""
    return explode_opportunities(crm_accounts).filter("is_closed IS NOT TRUE")


def get_merchant_accounts(resolved: DataFrame) -> DataFrame:
    """Return the distinct CRM accounts linked to each merchant's outlets."""
    return resolved.select(
        "merchant", "vertical", "account_id", "account_vertical"
    ).distinct()


def get_account_websites(resolved: DataFrame, crm_accounts: DataFrame) -> DataFrame:
    """Return the websites of each merchant's accounts, for use as research seed URLs."""
    websites = crm_accounts.select("account_id", *WEB_FIELDS).dropna(
        "all", subset=WEB_FIELDS
    )
    accounts = resolved.select("merchant", "account_id").distinct()
    return accounts.join(websites, "account_id").select(
        "merchant", "account_id", *WEB_FIELDS
    )


def intelligence_report(
    location_gaps: DataFrame,
    product_gaps: DataFrame,
    resolved: DataFrame,
    open_opportunities: DataFrame,
) -> DataFrame:
    """Union location and product gaps, adding each merchant's gap counts and open opportunity flag."""
    gaps = union_all(
        [
            location_gaps.selectExpr(
                "merchant",
                "'FOOTPRINT_GAP' AS intelligence_type",
                "concat(country, ': ', coalesce(city, '?')) AS location_detail",
                "gap_type",
                "source_tier",
            ),
            product_gaps.selectExpr(
                "merchant",
                "'ELIGIBLE_CROSSSELL' AS intelligence_type",
                "missing_product",
                "annual_gateway_volume",
                "opportunity_size",
            ),
        ]
    )
    opportunity_flags = (
        resolved.select("merchant", "account_id")
        .distinct()
        .join(open_opportunities.select("account_id").distinct(), "account_id")
        .selectExpr("merchant", "true AS has_open_opportunity")
        .distinct()
    )
    # Aggregate and join back, since a window would shuffle all of a merchant's gaps into one partition.
    merchant_summary = (
        gaps.groupBy("merchant")
        .agg(
            expr("count_if(intelligence_type = 'FOOTPRINT_GAP') AS location_gap_count"),
            expr(
                "count_if(intelligence_type = 'ELIGIBLE_CROSSSELL') AS product_gap_count"
            ),
        )
        .join(opportunity_flags, "merchant", "left")
        .fillna(False, ["has_open_opportunity"])
    )
    return skew_join(gaps, [materialize(merchant_summary)], "merchant")
