"""Predict a merchant account's propensity to adopt a product family from the other families it uses."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from gapatlas.learning.holdout import is_held_out
from gapatlas.learning.logistic import fit_logistic, with_probability
from gapatlas.operators.products import with_product_family

# Cross categorical features with the target family so that one model can score all families.
_FEATURE_EXPRESSIONS = {
    "family": "product_family",
    "family_in_vertical": "concat_ws(':', product_family, vertical)",
    "family_beside_others": "concat_ws(':', product_family, transform(others, records -> string(records > 0)))",
    "size": "round(log1p(aggregate(others, 0L, (total, records) -> total + records)), 1)",
}


def build_account_product_features(
    terminals: DataFrame, families: Mapping[str, str]
) -> DataFrame:
    """Build features per merchant, account and family, excluding that family's records to avoid target leakage."""
    family_names = sorted(set(families.values()))
    counts = (
        F.sum(when(col("product_family") == name, col("records")).otherwise(0))
        for name in family_names
    )
    return (
        with_product_family(terminals.filter("account_id IS NOT NULL"), families)
        .groupBy("merchant", "vertical", "account_id")
        .agg(array(*counts).alias("counts"))
        .withColumn("held_out", is_held_out("account_id"))
        .select("*", posexplode(lit(family_names)).alias("own", "product_family"))
        .selectExpr(
            "*",
            "transform(counts, (records, index) -> if(index = own, 0, records)) AS others",
        )
        .selectExpr(
            "merchant",
            "account_id",
            "product_family",
            "counts[own] > 0 AS currently_uses",
            "held_out",
            *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()),
        )
    )


def fit_propensity_model(features: DataFrame) -> PipelineModel | None:
    """Fit on the training accounts, aggregating rows with the same features and label into one weighted example."""
    train_df = (
        features.filter("NOT held_out")
        .groupBy(*_FEATURE_EXPRESSIONS, col("currently_uses").alias("label"))
        .agg(F.expr("count(*) AS weight"))
    )
    return fit_logistic(train_df, list(_FEATURE_EXPRESSIONS))


def predict_propensity(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Score the output of ``build_account_product_features``, replacing the feature columns with ``propensity``."""
    return with_probability(features, model, "propensity").drop(*_FEATURE_EXPRESSIONS)


def held_out_error(scored: DataFrame) -> DataFrame:
    """Return a single row with the holdout MSE of the model and of a baseline predicting each family's training rate."""
    family_stats = scored.groupBy("product_family").agg(
        F.expr("avg(if(held_out, NULL, int(currently_uses))) AS rate"),
        F.expr("count_if(held_out AND currently_uses) AS users"),
        F.expr("count_if(held_out AND NOT currently_uses) AS others"),
        F.expr(
            "sum(if(held_out, pow(propensity - int(currently_uses), 2), 0)) AS error"
        ),
    )
    return family_stats.selectExpr(
        "coalesce(sum(users + others), 0) AS held_out_rows",
        "try_divide(sum(error), sum(users + others)) AS mean_squared_error",
        "try_divide(sum(users * pow(1 - rate, 2) + others * pow(rate, 2)), sum(users + others)) AS baseline_error",
    )
