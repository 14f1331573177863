"""Approximate store statistics using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, percentile_approx, xxhash64

from gapatlas.functions.money import AMOUNT_TYPE
from gapatlas.operators.joins import lookup_join
from gapatlas.operators.markets import MARKET
from gapatlas.operators.revenue import TRAILING_MONTHS, attribute_to_merchants
from gapatlas.operators.staging import stage_revenue

# 2^14 HyperLogLog registers take about 8 kB and give a standard error of 0.8%.
SKETCH_PRECISION = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_earning_store_sketches(revenue: DataFrame, resolved: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the earning outlets per merchant and calendar month."""
    outlet_months = (
        stage_revenue(revenue)
        .filter("datemonth IS NOT NULL AND total_revenue IS NOT NULL")
        .groupBy("uid")
        .agg(expr("collect_set(trunc(datemonth, 'month')) AS months"))
    )
    # Hash first so that an empty id is counted, since the sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("uid"), SKETCH_PRECISION)
    return (
        attribute_to_merchants(outlet_months, resolved)
        .selectExpr("merchant", "uid", "explode(months) AS month")
        .groupBy("merchant", "month")
        .agg(sketch.alias("sketch"))
    )


def estimate_earning_stores(
    sketches: DataFrame, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Estimate distinct earning stores per month and trailing window using only the monthly sketches.

    Rows with a null merchant are portfolio totals, in which a shared outlet counts once.
    """
    portfolio_sketches = sketches.groupBy("month").agg(
        expr("hll_union_agg(sketch) AS sketch")
    )
    return (
        sketches.unionByName(portfolio_sketches, allowMissingColumns=True)
        .selectExpr("*", f"explode(sequence(0, {months - 1:d})) AS age")
        .groupBy("merchant", expr("add_months(month, age) AS month"))
        .agg(
            expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS month_stores"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS trailing_stores"),
        )
        .filter("month_stores IS NOT NULL")
    )


def compute_store_revenue_quantiles(stores: DataFrame) -> DataFrame:
    """Compute the p10, p50 and p90 of store revenue per market, which are robust to outliers.

    The sketch works on doubles, so each quantile is joined back to a store to recover its exact amount.
    """
    approx_quantiles = stores.groupBy(*MARKET).agg(
        percentile_approx(
            expr("double(revenue)"), list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("near")
    )
    return (
        lookup_join(stores, approx_quantiles, MARKET)
        .groupBy(*MARKET)
        .agg(
            expr("count(*) AS revenue_stores"),
            *(
                expr(
                    f"CAST(min(if(double(revenue) = near[{index}], revenue, NULL)) AS {AMOUNT_TYPE}) AS {name}"
                )
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
