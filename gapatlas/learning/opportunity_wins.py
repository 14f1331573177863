"""Predict an opportunity's win probability from its account's web presence and outlets."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.learning.holdout import is_held_out
from gapatlas.learning.logistic import fit_logistic, with_probability
from gapatlas.operators.crm import explode_opportunities
from gapatlas.operators.joins import lookup_join

FEATURE_COLUMNS = (
    "has_website",
    "website_origin",
    "has_outlets",
    "size",
    "source_systems",
    "account_vertical",
    "dcc_provider",
)

_SCORE_STEPS = 10_000


def build_opportunity_labels(crm_accounts: DataFrame) -> DataFrame:
    """Return one row per opportunity, with a ``label`` if it was closed with a known outcome."""
    return (
        explode_opportunities(crm_accounts)
        .filter("opportunity_id IS NOT NULL")
        .groupBy("account_id", "opportunity_id")
        .agg(expr("bool_or(if(is_closed, is_won, NULL)) AS label"))
    )


def build_account_features(crm_accounts: DataFrame, outlets: DataFrame) -> DataFrame:
    """Build the ``FEATURE_COLUMNS`` and ``held_out`` flag for each account. Neither depends on outcomes."""
    outlet_stats = outlets.groupBy("account_id").agg(
        expr("count(*) AS records"),
        expr(
            "bit_count(bit_or(shiftleft(1L, hash(data_source) & 63))) AS source_systems"
        ),
        expr("max(account_vertical) AS account_vertical"),
        expr("max(dcc_provider) AS dcc_provider"),
    )
    return (
        crm_accounts.withColumn("held_out", is_held_out("account_id"))
        .join(outlet_stats, "account_id", "left")
        .selectExpr(
            "account_id",
            "held_out",
            "coalesce(website, website_domain) IS NOT NULL AS has_website",
            "website_origin",
            "records IS NOT NULL AS has_outlets",
            "log1p(coalesce(records, 0)) AS size",
            "coalesce(source_systems, 0) AS source_systems",
            "account_vertical",
            "dcc_provider",
        )
    )


def fit_win_model(labels: DataFrame, features: DataFrame) -> PipelineModel | None:
    """Fit the win model on closed opportunities from accounts in the training set."""
    outcomes = (
        labels.filter("label IS NOT NULL")
        .groupBy("account_id")
        .agg(expr("count_if(label) AS won"), expr("count_if(NOT label) AS lost"))
        .selectExpr("account_id", "stack(2, true, won, false, lost) AS (label, weight)")
        .filter("weight > 0")
    )
    return fit_logistic(
        outcomes.join(features.filter("NOT held_out"), "account_id"), FEATURE_COLUMNS
    )


def predict_wins(
    labels: DataFrame, features: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return each opportunity with its account's ``win_probability``."""
    accounts = with_probability(features, model, "win_probability").select(
        "account_id", "held_out", "win_probability"
    )
    return lookup_join(labels, accounts, "account_id")


def held_out_roc_area(scored: DataFrame) -> DataFrame:
    """Return a single row with the holdout size and ROC AUC, approximated from a fixed-size score histogram."""
    histogram = (
        scored.filter("held_out")
        .groupBy(expr(f"floor(win_probability * {_SCORE_STEPS}) AS step"))
        .agg(expr("count_if(label) AS won"), expr("count_if(NOT label) AS lost"))
    )
    return histogram.selectExpr(
        "*", "sum(lost) OVER (ORDER BY step) - lost / 2 AS lost_below"
    ).selectExpr(
        "coalesce(sum(won + lost), 0) AS held_out_rows",
        "try_divide(sum(won * lost_below), double(sum(won)) * sum(lost)) AS area_under_roc",
    )
