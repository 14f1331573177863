"""Logistic regression on hashed features, shared by the binary classifiers."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gapatlas.sources.scratch import materialize
from gapatlas.sources.warehouse import Warehouse

NUM_FEATURES = 4096


def fit_logistic(
    train_df: DataFrame, feature_columns: Sequence[str]
) -> PipelineModel | None:
    """Fit a model on the boolean ``label`` column, weighted by ``weight``. Return None for empty input.

    String and boolean features are treated as categorical. They are hashed, so no vocabulary is needed.
    """
    train_df = materialize(
        train_df.selectExpr(*feature_columns, "double(label) AS label", "weight")
    )
    if train_df.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(feature_columns), outputCol="features", numFeatures=NUM_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.02, maxIter=25, tol=1e-4
    )
    return PipelineModel([hasher, estimator.fit(hasher.transform(train_df))])


def with_probability(
    df: DataFrame, model: PipelineModel | None, output_column: str
) -> DataFrame:
    """Add the positive-class probability as ``output_column``, defaulting to 0.5 if there is no model."""
    if model is None:
        return df.withColumn(output_column, lit(0.5))
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_column)
    )


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model as the next version of ``name``."""
    warehouse.save_files(name, lambda path: model.save(f"{path}/pipeline"))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under ``name`` for scoring new data."""
    return PipelineModel.load(f"{warehouse.location(name)}/pipeline")
