"""Attribute the provider's revenue to merchants and compute the revenue-per-store benchmark.

Revenue is by far the largest table and can be heavily skewed towards one web shop. Every operator here
pre-aggregates it per outlet, map-side, before canonicalizing countries and joining merchants.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, row_number

from gapatlas.functions.money import AMOUNT_TYPE, total, sum_or_zero
from gapatlas.operators.countries import Countries
from gapatlas.operators.joins import lookup_join
from gapatlas.operators.resolution import get_outlet_merchants
from gapatlas.operators.staging import stage_revenue

TRAILING_MONTHS = 12

REVENUE_PER_STORE = "CAST(ttm_revenue AS double) / revenue_stores AS revenue_per_store"


def months_before_latest(revenue: DataFrame, months: int) -> Column:
    """Return the date ``months`` before the latest ``datemonth`` across all outlets.

    The result is a plain scalar subquery, so a filter on it is pushed down to the Parquet scan like a literal.
    """
    return (
        stage_revenue(revenue).select(add_months(F.max("datemonth"), -months)).scalar()
    )


def _in_window(revenue: DataFrame, months: int) -> Column:
    return col("datemonth") > months_before_latest(revenue, months)


def trailing_revenue(revenue: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Return rows with an outlet and an amount in the last ``months``, relative to the latest date in the data."""
    return (
        stage_revenue(revenue)
        .filter("total_revenue IS NOT NULL")
        .filter(_in_window(revenue, months))
    )


def revenue_by_outlet(trailing: DataFrame) -> DataFrame:
    """Sum ``revenue`` per outlet across all countries."""
    return trailing.groupBy("uid").agg(expr("sum(total_revenue) AS revenue"))


def attribute_to_merchants(amounts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Attribute each row in full to every merchant of its outlet. Unresolved outlets are dropped."""
    return amounts.join(get_outlet_merchants(resolved), "uid")


def aggregate_revenue_by_country(
    revenue: DataFrame, countries: Countries, *keys: str
) -> DataFrame:
    """Sum ``revenue`` per outlet, raw country value and ``keys``, then canonicalize the country."""
    totals = revenue.groupBy("uid", "country", *keys).agg(
        expr("sum(total_revenue) AS revenue")
    )
    return countries.canonicalize(totals)


def store_revenue(
    revenue: DataFrame, resolved: DataFrame, countries: Countries, *keys: str
) -> DataFrame:
    """Sum ``revenue`` per merchant, country, outlet and ``keys``. The country comes from the revenue row."""
    country_revenue = aggregate_revenue_by_country(revenue, countries, *keys).filter(
        "country IS NOT NULL"
    )
    return (
        attribute_to_merchants(country_revenue, resolved)
        .groupBy("uid", "merchant", "vertical", "country", *keys)
        .agg(expr("sum(revenue) AS revenue"))
    )


def value_benchmark(stores: DataFrame) -> DataFrame:
    """Aggregate ``store_revenue`` into revenue, store count and revenue per store, by merchant and country."""
    return (
        stores.groupBy("merchant", "vertical", "country")
        .agg(total("revenue").alias("ttm_revenue"), expr("count(*) AS revenue_stores"))
        .selectExpr("*", REVENUE_PER_STORE)
    )


def compute_blended_benchmark(benchmark: DataFrame) -> DataFrame:
    """Compute each merchant's benchmark across all countries as a ratio of sums, not a mean of ratios."""
    return (
        benchmark.groupBy("merchant")
        .agg(
            total("ttm_revenue").alias("ttm_revenue"),
            expr("sum(revenue_stores) AS revenue_stores"),
        )
        .selectExpr("*", REVENUE_PER_STORE)
    )


def compute_share_of_wallet(trailing: DataFrame, resolved: DataFrame) -> DataFrame:
    """Compute each product's share of a merchant's trailing revenue and earning stores."""
    outlet_revenue = trailing.groupBy("uid", "product").agg(
        expr("sum(total_revenue) AS revenue")
    )
    # Flag one row per outlet so that summing the flags gives the merchant's distinct store count.
    is_first = row_number().over(Window.partitionBy("uid").orderBy("product")) == 1
    product_totals = (
        attribute_to_merchants(
            outlet_revenue.withColumn("is_first", is_first), resolved
        )
        .groupBy("merchant", "product")
        .agg(
            total("revenue").alias("ttm_revenue"),
            expr("count(*) AS revenue_stores"),
            expr("count_if(is_first) AS first_rows"),
        )
    )
    return product_totals.selectExpr(
        "merchant",
        "product",
        "ttm_revenue",
        "revenue_stores",
        "try_divide(double(ttm_revenue), double(sum(ttm_revenue) OVER (PARTITION BY merchant)))"
        " AS revenue_share",
        "revenue_stores / sum(first_rows) OVER (PARTITION BY merchant) AS store_share",
    )


def find_dormant_outlets(
    revenue: DataFrame,
    resolved: DataFrame,
    idle_months: int,
    months: int = TRAILING_MONTHS,
) -> DataFrame:
    """Return served outlets that earned no revenue in the last ``idle_months``, or never earned any."""
    served_outlets = (
        resolved.filter("uid IS NOT NULL")
        .groupBy("merchant", "uid")
        .agg(expr("bool_or(is_decommissioned) AS is_decommissioned"))
        .filter("NOT is_decommissioned")
    )
    activity = (
        stage_revenue(revenue)
        .withColumn("in_window", _in_window(revenue, months))
        .groupBy("uid")
        .agg(
            expr("max(if(total_revenue > 0, datemonth, NULL)) AS last_earned"),
            expr("sum(if(in_window, total_revenue, NULL)) AS revenue"),
        )
    )
    is_recent = col("last_earned") > months_before_latest(revenue, idle_months)
    return (
        served_outlets.join(activity, "uid", "left")
        .filter(~is_recent.eqNullSafe(True))
        .selectExpr(
            "merchant",
            "uid",
            "if(last_earned IS NULL, 'NEVER_EARNED', 'DORMANT') AS status",
            "last_earned",
            f"CAST(coalesce(revenue, 0) AS {AMOUNT_TYPE}) AS ttm_revenue",
        )
    )


def reconcile_revenue(
    revenue: DataFrame,
    outlets: DataFrame,
    resolved: DataFrame,
    countries: Countries,
    months: int = TRAILING_MONTHS,
) -> DataFrame:
    """Aggregate all revenue rows by the reason they are included in or excluded from the benchmark.

    ``credited_revenue`` counts a shared outlet once per merchant, so it can exceed ``revenue``.
    """
    outlet_merchants = get_outlet_merchants(resolved).selectExpr(
        "uid", "1 AS merchants"
    )
    merchant_counts = (
        outlets.filter("uid IS NOT NULL")
        .selectExpr("uid", "0 AS merchants")
        .unionByName(outlet_merchants)
        .groupBy("uid")
        .agg(expr("sum(merchants) AS merchants"))
    )
    # Null the grouping keys of rows that can be excluded without a join, so they are combined before the shuffle.
    totals = (
        revenue.withColumn("in_window", _in_window(revenue, months))
        .selectExpr(
            "*",
            """CASE WHEN uid IS NULL THEN 'NO_UID'
                    WHEN in_window IS NOT TRUE THEN 'OUTSIDE_WINDOW'
                    WHEN total_revenue IS NULL THEN 'NO_AMOUNT' END AS ruled_out""",
        )
        .groupBy(
            "ruled_out",
            expr("if(ruled_out IS NULL, uid, NULL) AS uid"),
            expr("if(ruled_out IS NULL, country, NULL) AS country"),
        )
        .agg(expr("count(*) AS row_count"), expr("sum(total_revenue) AS revenue"))
    )
    bucket = expr("""CASE WHEN ruled_out IS NOT NULL THEN ruled_out
                WHEN merchants IS NULL THEN 'UNKNOWN_OUTLET'
                WHEN merchants = 0 THEN 'UNRESOLVED'
                WHEN country IS NULL THEN 'NO_COUNTRY'
                WHEN merchants > 1 THEN 'SHARED'
                ELSE 'SINGLE' END""")
    credited_expr = "if(bucket IN ('SHARED', 'SINGLE'), revenue * merchants, NULL)"
    return (
        lookup_join(countries.canonicalize(totals), merchant_counts, "uid")
        .withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(
            expr("sum(row_count) AS row_count"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero(credited_expr).alias("credited_revenue"),
        )
    )
