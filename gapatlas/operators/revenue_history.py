"""Compute the revenue-per-store benchmark as of each past month end."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    approx_count_distinct,
    col,
    count_if,
    expr,
    last_day,
    lit,
    trunc,
    xxhash64,
)

from gapatlas.functions.money import total
from gapatlas.operators.countries import Countries
from gapatlas.operators.joins import union_all
from gapatlas.operators.resolution import get_outlet_merchants
from gapatlas.operators.revenue import REVENUE_PER_STORE, TRAILING_MONTHS, store_revenue
from gapatlas.operators.skew import is_heavy_hitter
from gapatlas.operators.staging import stage_revenue
from gapatlas.sources.scratch import materialize

# Monthly pre-aggregation takes two shuffles (aggregate, then join), so it needs at least two rows per group to pay off.
_MIN_ROWS_TO_PREAGGREGATE = 2


def _attribute_with_preaggregation(
    revenue: DataFrame, is_heavy: Column, resolved: DataFrame, countries: Countries
) -> list[DataFrame]:
    """Attribute revenue to merchants, pre-aggregating heavy-hitter outlets by month and joining the rest row by row."""
    merchants = materialize(get_outlet_merchants(resolved))
    regular_revenue = revenue.filter(~is_heavy).selectExpr(
        "uid", "country", "month", "total_revenue AS revenue"
    )
    return [
        store_revenue(revenue.filter(is_heavy), merchants, countries, "month"),
        countries.canonicalize(regular_revenue)
        .filter("country IS NOT NULL")
        .join(merchants, "uid"),
    ]


def _aggregate_by_span(attributed: DataFrame, months: int) -> DataFrame:
    """Aggregate revenue and stores by market, month and span. Only one row per store and month has a nonzero span."""
    next_month = "lead(month) OVER (PARTITION BY uid, merchant, country ORDER BY month)"
    return (
        attributed.selectExpr(
            "*",
            f"least(int(months_between({next_month}, month)), {months:d}) AS vouches_for",
        )
        .groupBy("merchant", "country", "month", "vouches_for")
        .agg(expr("sum(revenue) AS revenue"), expr("count(*) AS stores"))
    )


def build_benchmark_history(
    revenue: DataFrame,
    resolved: DataFrame,
    countries: Countries,
    anchors: Sequence[date] = (),
    months: int = TRAILING_MONTHS,
) -> DataFrame:
    """Compute the benchmark for each month in the data, or only for ``anchors`` (month start dates).

    A month's revenue falls in ``months`` trailing windows. A store is counted once per window, by its
    latest earning month in that window, so each earning month covers the span until the store's next one.
    Both spans are known per store and month, so rows are aggregated per market before being exploded
    across anchors, which avoids fan-out of the large table. When most stores have about one row per
    month, that table is shuffled only once, by outlet, and only heavy-hitter outlets are pre-aggregated.
    """
    dated_revenue = stage_revenue(revenue).filter("datemonth IS NOT NULL")
    if anchors:
        start_date = add_months(lit(min(anchors)), 1 - months)
        dated_revenue = dated_revenue.filter(
            col("datemonth").between(start_date, last_day(lit(max(anchors))))
        )
    dated_revenue = dated_revenue.withColumn("month", trunc("datemonth", "month"))

    is_heavy = is_heavy_hitter(dated_revenue, "uid")
    monthly_stats = materialize(
        dated_revenue.groupBy("month").agg(
            count_if(~is_heavy).alias("n_rows"),
            approx_count_distinct(xxhash64("uid", "country")).alias("n_sums"),
        )
    )
    anchor_months = monthly_stats.selectExpr("month AS anchor_month")
    if anchors:
        anchor_months = anchor_months.filter(col("anchor_month").isin(*anchors))

    valid_revenue = dated_revenue.filter("total_revenue IS NOT NULL")
    if monthly_stats.selectExpr(
        f"sum(n_rows) < {_MIN_ROWS_TO_PREAGGREGATE} * sum(n_sums)"
    ).first()[0]:
        parts = _attribute_with_preaggregation(
            valid_revenue, is_heavy, resolved, countries
        )
    else:
        parts = [store_revenue(valid_revenue, resolved, countries, "month")]
    spans = union_all(_aggregate_by_span(part, months) for part in parts)
    return (
        spans.selectExpr("*", f"explode(sequence(0, {months - 1:d})) AS age")
        .selectExpr("*", "add_months(month, age) AS anchor_month")
        .groupBy("anchor_month", "merchant", "country")
        .agg(
            total("revenue").alias("ttm_revenue"),
            expr("sum(if(age < vouches_for, stores, 0)) AS revenue_stores"),
        )
        .join(anchor_months, "anchor_month", "left_semi")
        .selectExpr("*", REVENUE_PER_STORE)
    )
