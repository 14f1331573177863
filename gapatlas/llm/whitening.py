"""PCA whitening: project vectors onto their principal components and scale each to unit variance.

The deduplicated vectors are materialized once. The first scan computes exact sums and the second the
covariance of the centred vectors. Only that square matrix is collected to the driver, where ``qdwh``
computes its eigendecomposition. The components are broadcast, validated in a third scan, and applied
without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import signum, transform, when

from gapatlas.llm.batches import list_array
from gapatlas.llm.qdwh import EPSILON, symmetric_eigen
from gapatlas.llm.vectors import (
    filter_complete_vectors,
    sum_over_batches,
    vector_matrix,
)
from gapatlas.sources.scratch import materialize

# At this size the covariance matrix takes 128 MB on the driver and in each task.
MAX_DIMENSIONS = 4096

# Integers up to this magnitude can be offset and subtracted from each other without overflowing int64.
MAX_ENTRY = 2**61

# Eigenvalues below this fraction of the trace are indistinguishable from rounding error.
_MIN_VARIANCE_RATIO = 64 * EPSILON


@dataclass(frozen=True)
class ExactMean:
    """Exact mean of ``n`` vectors, stored as ``whole + remainder / n``. Shorter vectors are padded with ``fill``."""

    n: int
    whole: np.ndarray
    remainder: np.ndarray
    fill: int

    @property
    def fraction(self) -> np.ndarray:
        """The mean minus ``whole``, in the range [-0.5, 0.5]."""
        return self.remainder / max(self.n, 1)

    def steps(self, vectors: pa.Array) -> np.ndarray:
        """Subtract ``whole`` from the vectors to remove any large offset before conversion to double."""
        return vector_matrix(vectors, len(self.whole), self.fill) - self.whole

    def deviations(self, shifted: np.ndarray) -> pa.Array:
        """Return squared distances from the mean, scaled by ``n**2`` to be integers. Null on int64 overflow."""
        wrapped = np.square(self.n * shifted - self.remainder).sum(axis=1)
        estimate = np.square(float(self.n) * shifted - self.remainder).sum(axis=1)
        return pa.array(wrapped, mask=(wrapped < 0) | (estimate > 1.5 * 2**63))


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    The columns of ``components`` are unit eigenvectors of the covariance matrix, sorted by descending
    ``eigenvalues``. ``explained`` is the explained variance ratio (eigenvalue / trace). ``identity_error`` is the
    maximum absolute difference between the measured covariance of the whitened training vectors and the identity.
    """

    mean: ExactMean
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, shifted: np.ndarray) -> np.ndarray:
        """Whiten the shifted vectors returned by ``ExactMean.steps``."""
        return (
            (shifted - self.mean.fraction) @ self.components / np.sqrt(self.eigenvalues)
        )


def clip_vector(vector: Column, scale: int) -> Column:
    """Clip finite elements to the magnitude that ``vectors.quantize`` maps to ``MAX_ENTRY``."""
    limit = MAX_ENTRY / scale

    def clip(x: Column) -> Column:
        return when(
            (F.abs(x) > limit) & (F.abs(x) < math.inf), signum(x) * limit
        ).otherwise(x)

    return transform(vector.cast("array<double>"), clip)


def _broadcast(whitening: Whitening, df: DataFrame) -> Broadcast:
    """Broadcast the model, pickled with its classes so that executors do not need this package installed."""
    return df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(whitening))


def _prepare_training_vectors(vectors: DataFrame, fill: int) -> DataFrame:
    """Strip trailing ``fill`` values and deduplicate, since vectors that differ only in padding are equivalent."""
    unpadded_length = (
        f"array_max(transform(vector, (x, place) -> if(x = {fill:d}, 0, place + 1)))"
    )
    trimmed = f"if(try_element_at(vector, -1) = {fill:d}, slice(vector, 1, {unpadded_length}), vector)"
    return (
        filter_complete_vectors(vectors).selectExpr(f"{trimmed} AS vector").distinct()
    )


def _compute_mean(training_vectors: DataFrame, fill: int) -> ExactMean:
    n, dimensions = training_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {dimensions} components; at most {MAX_DIMENSIONS} can be whitened."
        )

    def sum_columns(batch: pa.RecordBatch) -> np.ndarray:
        high, low = np.divmod(vector_matrix(batch["vector"], dimensions, fill), 2**32)
        return high.sum(axis=0).astype(object) * 2**32 + low.sum(axis=0)

    sums = sum_over_batches(training_vectors, sum_columns, (dimensions,), exact=True)
    rounded_mean = (2 * sums + n) // max(2 * n, 1)
    return ExactMean(
        n,
        rounded_mean.astype(np.int64),
        (sums - n * rounded_mean).astype(np.int64),
        fill,
    )


def _compute_covariance(training_vectors: DataFrame, mean: ExactMean) -> np.ndarray:
    """Compute the covariance matrix. Integer products sum exactly below 2**53, so row order has no effect."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        shifted = mean.steps(batch["vector"]).astype(float)
        return shifted.T @ shifted

    second_moment = sum_over_batches(
        training_vectors, compute_gram_matrix, (len(mean.whole),) * 2
    ) / max(mean.n, 1)
    return second_moment - np.outer(mean.fraction, mean.fraction)


def _identity_error(training_vectors: DataFrame, whitening: Whitening) -> float:
    broadcast_model = _broadcast(whitening, training_vectors)
    identity = np.eye(len(whitening.eigenvalues))

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        model = cloudpickle.loads(broadcast_model.value)
        whitened = model.project(model.mean.steps(batch["vector"]))
        return whitened.T @ whitened

    covariance = sum_over_batches(
        training_vectors, compute_gram_matrix, identity.shape
    ) / max(whitening.mean.n, 1)
    return float(np.abs(covariance - identity).max(initial=0))


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None, fill: int = 0
) -> Whitening:
    """Fit a whitening model with the top ``n_components`` components (all by default).

    Expects ``vec_id`` and an integer ``vector`` (see ``vectors.quantize``); other columns are ignored.
    Vectors are deduplicated, and the covariance is normalized by the distinct count. Vectors that are null
    or contain a null are skipped. Shorter vectors are padded with ``fill``, and a vector longer than
    ``MAX_DIMENSIONS`` raises ``ValueError``.

    Zero-variance directions cannot be whitened and are dropped, so there are fewer components than
    distinct vectors, and none for a single vector or empty input. For repeated eigenvalues the
    orthonormal basis is arbitrary but deterministic.
    """
    training_vectors = materialize(_prepare_training_vectors(vectors, fill))
    mean = _compute_mean(training_vectors, fill)
    covariance = _compute_covariance(training_vectors, mean)
    eigenvalues, eigenvectors = symmetric_eigen(covariance)
    eigenvalues = eigenvalues[eigenvalues > _MIN_VARIANCE_RATIO * np.trace(covariance)][
        :n_components
    ]
    whitening = Whitening(
        mean,
        eigenvectors[:, : len(eigenvalues)],
        eigenvalues,
        eigenvalues / np.trace(covariance),
    )
    return replace(
        whitening, identity_error=_identity_error(training_vectors, whitening)
    )


def save_whitening(spark: SparkSession, whitening: Whitening, model_dir: str) -> None:
    """Save the model to a new directory as the Parquet tables ``components`` and ``mean``, for use in later runs."""
    mean, (dimensions, n_components) = whitening.mean, whitening.components.shape
    components = {
        "component": np.arange(n_components) + 1,
        "eigenvalue": whitening.eigenvalues,
        "explained": whitening.explained,
        "direction": list_array(
            whitening.components.T.ravel(), np.arange(n_components + 1) * dimensions
        ),
    }
    stats = {**vars(mean), "identity_error": whitening.identity_error}
    spark.createDataFrame(pa.table(components)).write.parquet(f"{model_dir}/components")
    spark.createDataFrame(pa.Table.from_pylist([stats])).write.parquet(
        f"{model_dir}/mean"
    )


def load_whitening(spark: SparkSession, model_dir: str) -> Whitening:
    """Load a model saved by ``save_whitening``. The round trip is bit-exact."""
    stats = spark.read.parquet(f"{model_dir}/mean").first()
    mean = ExactMean(
        stats.n,
        np.array(stats.whole, np.int64),
        np.array(stats.remainder, np.int64),
        stats.fill,
    )
    components = (
        spark.read.parquet(f"{model_dir}/components").toArrow().sort_by("component")
    )
    directions = (
        components["direction"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(components), len(mean.whole))
    )
    eigenvalues, explained = (
        components[name].to_numpy() for name in ("eigenvalue", "explained")
    )
    return Whitening(mean, directions.T, eigenvalues, explained, stats.identity_error)


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Apply the model, returning ``vec_id``, ``whitened`` and ``deviation`` (see ``ExactMean.deviations``).

    ``whitened`` has one element per component. Vectors that are null or contain a null are dropped. All other
    rows are kept, including those with null or duplicate ids. Dimensions not seen in training and extra
    columns are ignored. Empty input produces empty output.
    """
    broadcast_model = _broadcast(whitening, vectors)

    def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = cloudpickle.loads(broadcast_model.value)
        for batch in batches:
            shifted = model.mean.steps(batch["vector"])
            whitened = model.project(shifted)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "whitened": list_array(
                        whitened.ravel(),
                        np.arange(len(shifted) + 1) * whitened.shape[1],
                    ),
                    "deviation": model.mean.deviations(shifted),
                }
            )

    truncated = filter_complete_vectors(vectors).withColumn(
        "vector", F.slice("vector", 1, len(whitening.mean.whole))
    )
    return truncated.mapInArrow(
        whiten_partition, "vec_id long, whitened array<double>, deviation long"
    )
