"""Shared utilities for DataFrames with vector columns."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when

from gapatlas.llm.batches import concat_ranges


def quantize(vector: Column, scale: int = 256, offset: int = 0) -> Column:
    """Quantize each element x to ``floor(scale * x) + offset``.

    Returns null if the vector is null or contains a null or non-finite element.
    """
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale) + offset))


def filter_complete_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and an integer ``vector``, dropping rows whose vector is null or contains a null."""
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "array(CAST(vector AS array<bigint>)) AS vectors"
    )
    # The generator blocks predicate pushdown, which would evaluate the vector expression a second time.
    return typed.selectExpr("vec_id", "explode_outer(vectors) AS vector").filter(
        "forall(vector, x -> x IS NOT NULL)"
    )


def vector_matrix(vectors: pa.Array, dimensions: int, fill: int = 0) -> np.ndarray:
    """Convert an integer list array to a matrix with one row per vector, right-padded with ``fill``."""
    matrix = np.full((len(vectors), dimensions), fill, dtype=np.int64)
    flat_indices = concat_ranges(
        np.arange(len(vectors)) * dimensions, pc.list_value_length(vectors).to_numpy()
    )
    matrix.reshape(-1)[flat_indices] = vectors.flatten().to_numpy()
    return matrix


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    exact: bool = False,
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the resulting arrays element-wise.

    Sums use doubles, or integers of up to 38 digits if ``exact`` is set. Each task computes a partial sum and a
    Spark aggregation combines them, so only the total is collected to the driver.
    """
    dtype, arrow_type, sql_type = (
        (object, pa.decimal128(38), "decimal(38)")
        if exact
        else (float, "double", "double")
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape, dtype)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {
                "cell": nonzero_indices,
                "value": pa.array(partial_sum[nonzero_indices], arrow_type),
            }
        )

    partial_sums = df.mapInArrow(sum_partition, f"cell long, value {sql_type}")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(math.prod(shape), dtype)
    values = totals["value"].to_numpy()
    total[totals["cell"].to_numpy()] = (
        np.array([int(value) for value in values], object) if exact else values
    )
    return total.reshape(shape)
