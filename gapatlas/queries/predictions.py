"""Model predictions. Each query publishes its scores, and its evaluation metrics as ``<name>_quality``."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gapatlas.learning import logistic, opportunity_wins, store_revenue
from gapatlas.learning import merchant_classifier as classifier
from gapatlas.learning import product_propensity as propensity
from gapatlas.operators.resolution import resolve_pool_merchants
from gapatlas.plans.models import Models
from gapatlas.settings import DEFAULTS, Settings
from gapatlas.sources.scratch import materialize
from gapatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _publish_scores(
    warehouse: Warehouse,
    name: str,
    scores: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    stored_scores = warehouse.replace(name, scores)
    log.info(
        "Quality of %s: %s",
        name,
        warehouse.replace(f"{name}_quality", evaluate(stored_scores)).first().asDict(),
    )
    return stored_scores


def merchant_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a merchant for every outlet name. The model is published as ``merchant_votes``."""
    models = Models.over(spark, data_dir, output_dir)
    labelled_texts = materialize(
        classifier.build_labelled_texts(
            models.staged_outlets, resolve_pool_merchants(models.rule_hits)
        )
    )
    token_votes = models.warehouse.replace(
        "merchant_votes", classifier.fit_token_votes(labelled_texts)
    )
    scores = classifier.predict_merchants(labelled_texts, token_votes)
    return _publish_scores(
        models.warehouse, "merchant_suggestions", scores, classifier.held_out_accuracy
    )


def store_revenue_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict revenue per store for each published market using a model fitted on the other markets."""
    models = Models.over(spark, data_dir, output_dir, settings)
    estimates = store_revenue.predict_store_revenue(
        models.published_markets, models.value_benchmark
    )
    return _publish_scores(
        models.warehouse, "store_revenue_estimates", estimates, store_revenue.log_errors
    )


def opportunity_win_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the win probability of each CRM opportunity. The model is saved as ``win_model``."""
    models = Models.over(spark, data_dir, output_dir)
    accounts = models.inputs["crm_accounts"]
    labels = opportunity_wins.build_opportunity_labels(accounts)
    features = materialize(
        opportunity_wins.build_account_features(accounts, models.inputs["outlets"])
    )
    model = opportunity_wins.fit_win_model(labels, features)
    if model:
        logistic.save_model(models.warehouse, "win_model", model)
    scores = opportunity_wins.predict_wins(labels, features, model)
    return _publish_scores(
        models.warehouse,
        "win_probabilities",
        scores,
        opportunity_wins.held_out_roc_area,
    )


def product_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each merchant account's propensity to adopt each product family."""
    models = Models.over(spark, data_dir, output_dir)
    features = materialize(
        propensity.build_account_product_features(
            models.served_outlets, settings.product_families
        )
    )
    scores = propensity.predict_propensity(
        features, propensity.fit_propensity_model(features)
    )
    return _publish_scores(
        models.warehouse, "product_propensity", scores, propensity.held_out_error
    )
