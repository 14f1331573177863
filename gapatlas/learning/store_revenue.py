"""Estimate a market's revenue per store from the revenue of other markets.

Log revenue per store is modelled as an intercept plus merchant and country effects, fitted by
backfitting. Effects shrink toward zero where data is sparse, which also handles unseen merchants
and countries. Markets are split into folds, and each gets an out-of-fold prediction. The computation
uses one row per market and fold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapatlas.operators.markets import MARKET

NUM_FOLDS = 10
MIN_EVALUATION_STORES = 5

_BACKFIT_ORDER = ("merchant", "country", "merchant")
_SHRINKAGE = 0.3

# One spurious revenue row can create a single-store market, and one online store can inflate a market's mean.
# Downweight markets with few stores and clip residuals to limit the influence of these outliers.
_WEIGHT = "pow(revenue_stores, 3) / (pow(revenue_stores, 3) + 64)"
_MAX_RESIDUAL = 1.0


def _shrunk_mean_sql(residual: str, partition_by: str, shrinkage: float) -> str:
    """Build SQL for a weighted mean with shrinkage. Decimal sums make the result independent of row order."""

    def window_sum(expr: str) -> str:
        return f"double(sum(CAST({expr} AS decimal(18,10))) OVER (PARTITION BY {partition_by}))"

    return f"try_divide({window_sum(f'weight * ({residual})')}, {window_sum('weight')} + {shrinkage})"


def predict_store_revenue(published: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the observed revenue per store and the out-of-fold prediction for each published market."""
    fitted = (
        published.selectExpr(*MARKET, "true AS is_published")
        .join(benchmark, MARKET, "full")
        .selectExpr("*", f"explode(sequence(0, {NUM_FOLDS - 1})) AS fold")
        .selectExpr(
            "*", f"fold = pmod(xxhash64(merchant, country), {NUM_FOLDS}) AS is_left_out"
        )
        .selectExpr(
            "*",
            "if(revenue_per_store > 0, ln(revenue_per_store), NULL) AS target",
            f"if(revenue_per_store > 0 AND NOT is_left_out, {_WEIGHT}, NULL) AS weight",
            "0D AS merchant_effect",
            "0D AS country_effect",
        )
        .withColumn("level", F.expr(_shrunk_mean_sql("target", "fold", 0)))
    )
    residual = f"greatest(-{_MAX_RESIDUAL}, least({_MAX_RESIDUAL}, target - level - merchant_effect - country_effect))"
    for factor in _BACKFIT_ORDER:
        effect = _shrunk_mean_sql(
            f"{factor}_effect + {residual}", f"fold, {factor}", _SHRINKAGE
        )
        fitted = fitted.withColumn(f"{factor}_effect", F.expr(f"coalesce({effect}, 0)"))
    return fitted.filter("is_published AND is_left_out").selectExpr(
        *MARKET,
        "coalesce(revenue_stores, 0) AS revenue_stores",
        "revenue_per_store AS observed_per_store",
        "exp(level + merchant_effect + country_effect) AS predicted_per_store",
    )


def log_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the model's and a median baseline's mean absolute log error on markets with enough stores."""
    eval_df = predictions.filter(
        f"revenue_stores >= {MIN_EVALUATION_STORES} AND observed_per_store > 0"
    )
    return eval_df.withColumn(
        "typical", eval_df.selectExpr("median(observed_per_store)").scalar()
    ).selectExpr(
        "count(*) AS judged_markets",
        "avg(abs(ln(predicted_per_store / observed_per_store))) AS mean_log_error",
        "avg(abs(ln(typical / observed_per_store))) AS baseline_error",
    )
