"""Integer k-means (Lloyd's algorithm) using the popcount-based distances in ``bit_planes``.

Vectors are packed into bit planes once and materialized: 72 bytes for 64 nine-bit components. Each
iteration scans that table, and each task emits only one partial sum per centroid, so vectors are never
shuffled and clusters can be any size. The only rounding is the floor of each mean, so the result does not
depend on row order or partitioning.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, sha2, xxhash64

from gapatlas.llm.batches import run_offsets
from gapatlas.llm.bit_planes import (
    pack_planes,
    planes_to_column,
    planes_from_column,
    squared_distances,
    unpack_planes,
)
from gapatlas.llm.vectors import (
    filter_complete_vectors,
    sum_over_batches,
    vector_matrix,
)
from gapatlas.sources.scratch import materialize

# Limit on the total components across all centroids, since they are collected and broadcast every iteration.
MAX_CENTROID_COMPONENTS = 2**22

_DISTANCE_BATCH_SIZE = 2**16


class Clustering(NamedTuple):
    """The result of ``cluster_vectors``.

    ``assignments`` has each vector's ``vec_id``, ``cluster`` and squared ``distance`` to its centroid.
    ``clusters`` has one row per ``cluster`` with its ``centroid``, ``size``, sum of squared distances
    (``cluster_inertia``) and the total over all clusters (``inertia``). Values that overflow int64 are null.
    """

    assignments: DataFrame
    clusters: DataFrame


def _pack_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Pack each valid vector into ``planes`` and add a ``digest`` as a tiebreaker for duplicate ids."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = planes_to_column(
                pack_planes(vector_matrix(batch["vector"], dimensions))
            )
            yield batch.select(["vec_id", "digest"]).append_column("planes", planes)

    valid_vectors = (
        filter_complete_vectors(vectors)
        .filter(F.size("vector") == dimensions)
        .withColumn("digest", xxhash64("vector"))
    )
    return valid_vectors.mapInArrow(
        pack_batches, "vec_id long, digest long, planes binary"
    )


def _init_centroids(
    packed: DataFrame, k: int, dimensions: int, seed: int
) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        packed.orderBy(sort_key.asc_nulls_last(), "digest")
        .limit(k)
        .select("planes")
        .toArrow()
    )
    return unpack_planes(
        planes_from_column(sample["planes"].combine_chunks(), dimensions), dimensions
    )


def _find_nearest_centroids(
    planes: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and squared distance. Ties go to the lowest index."""
    chunk_size = max(_DISTANCE_BATCH_SIZE // centroids.shape[2], 1)
    clusters = []
    distances = []
    for start in range(0, planes.shape[2], chunk_size):
        distance_matrix = squared_distances(
            planes[:, :, start : start + chunk_size], centroids
        )
        clusters.append(distance_matrix.argmin(axis=1))
        distances.append(distance_matrix.min(axis=1))
    return np.concatenate(clusters, dtype=np.int32), np.concatenate(distances)


def _update_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. The last column of the sums holds the cluster sizes."""
    k, dimensions = centroids.shape
    centroids_bc = packed.sparkSession.sparkContext.broadcast(pack_planes(centroids))

    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        planes = planes_from_column(batch["planes"], dimensions)
        cluster_ids, _ = _find_nearest_centroids(planes, centroids_bc.value)
        order = np.argsort(cluster_ids)
        sorted_vectors = np.pad(
            unpack_planes(planes, dimensions)[order],
            ((0, 0), (0, 1)),
            constant_values=1,
        )
        dtype = np.int64 if len(sorted_vectors) << len(planes) < 2**63 else object
        sums = np.zeros((k, dimensions + 1), dtype)
        starts = run_offsets(cluster_ids[order])[:-1]
        sums[cluster_ids[order[starts]]] = np.add.reduceat(
            sorted_vectors.astype(dtype), starts
        )
        return sums

    sums = sum_over_batches(
        packed.select("planes"), sum_by_cluster, (k, dimensions + 1), exact=True
    )
    centroids_bc.destroy()
    sizes = sums[:, -1:]
    return np.where(sizes > 0, sums[:, :-1] // np.maximum(sizes, 1), centroids).astype(
        np.int64
    )


def _assign_clusters(
    packed: DataFrame, centroids: np.ndarray, cluster_ids: np.ndarray
) -> DataFrame:
    centroids_bc = packed.sparkSession.sparkContext.broadcast(
        (pack_planes(centroids), cluster_ids)
    )
    dimensions = centroids.shape[1]

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroid_planes, centroid_ids = centroids_bc.value
        for batch in batches:
            nearest, distance = _find_nearest_centroids(
                planes_from_column(batch["planes"], dimensions), centroid_planes
            )
            overflow_mask = distance >= 2**63
            distance = pa.array(
                np.where(overflow_mask, 0, distance).astype(np.int64),
                mask=overflow_mask,
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": centroid_ids[nearest],
                    "distance": distance,
                }
            )

    return packed.drop("digest").mapInArrow(
        assign_batches, "vec_id long, cluster int, distance long"
    )


def _build_cluster_table(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    def null_on_overflow(total: int) -> int | None:
        return total if total < 2**63 else None

    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    inertia_expr = expr(f"sum(coalesce(CAST(distance AS decimal(28)), {2**63}))")
    for cluster, size, inertia in (
        assignments.groupBy("cluster").agg(count("*"), inertia_expr).collect()
    ):
        sizes[cluster], inertias[cluster] = size, int(inertia)
    columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
        "size": pa.array(sizes, pa.int64()),
        "cluster_inertia": pa.array(map(null_on_overflow, inertias), pa.int64()),
    }
    clusters = assignments.sparkSession.createDataFrame(pa.table(columns))
    return clusters.withColumn(
        "inertia", lit(null_on_overflow(sum(inertias))).cast("long")
    )


def cluster_vectors(
    vectors: DataFrame, k: int, dimensions: int = 64, rounds: int = 5, seed: int = 0
) -> Clustering:
    """Group rows with a ``vec_id`` and an integer ``vector`` (see ``vectors.quantize``) into ``k`` clusters.

    Centroids 0, 1, ... are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each
    non-empty cluster's centroid to the floor of its mean. A final pass then reassigns the vectors.

    Vectors that are null, have a null component or are not of length ``dimensions`` are dropped. Every other
    row is used and produces an output row, even with a null or duplicate id; null ids are sampled last during
    initialization. With fewer than ``k`` vectors, there is one centroid per vector. Duplicate initial centroids
    leave all but the first of their clusters empty. Other columns are ignored, and empty input gives empty output.
    """
    if min(k, dimensions) < 1 or rounds < 0 or k * dimensions > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"k times dimensions is from 1 to {MAX_CENTROID_COMPONENTS}, and rounds are 0 or more."
        )
    packed = materialize(_pack_vectors(vectors, dimensions))
    centroids = _init_centroids(packed, k, dimensions, seed)
    for _ in range(rounds):
        centroids, previous_centroids = _update_centroids(packed, centroids), centroids
        if np.array_equal(centroids, previous_centroids):
            break
    assignments = materialize(
        _assign_clusters(packed, centroids, np.arange(len(centroids), dtype=np.int32))
    )
    return Clustering(assignments, _build_cluster_table(assignments, centroids))


def assign_vectors(vectors: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign new vectors to stored ``clusters``, or any subset of them, in the ``Clustering.assignments`` schema.

    Only ``cluster`` and ``centroid`` are read, and the centroids are not updated. Vectors and ties are handled
    as in ``cluster_vectors``. The result is empty if either input is empty.
    """
    k, dimensions = clusters.selectExpr(
        "count(*)", "coalesce(max(size(centroid)), 1)"
    ).first()
    if k * dimensions > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"The centroids have more than {MAX_CENTROID_COMPONENTS} components in all."
        )
    centroid_table = clusters.select("cluster", "centroid").toArrow().sort_by("cluster")
    centroids = vector_matrix(centroid_table["centroid"].combine_chunks(), dimensions)
    packed = _pack_vectors(vectors.filter(lit(k > 0)), dimensions)
    return _assign_clusters(
        packed, centroids, centroid_table["cluster"].to_numpy().astype(np.int32)
    )
