"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Each shard of candidates is stored as one list per dimension, sorted by descending magnitude, and all lists
are scanned from the top in chunks. The entries read so far give each candidate a partial score. Unread
entries are no larger in magnitude than the list's next entry, which gives lower and upper bounds regardless
of sign. A query terminates once no candidate outside its top k has an upper bound that reaches the k-th
lower bound. Exact scores are then computed for the top k only.

Candidates are shuffled once and materialized, and queries are broadcast in blocks of bounded size. Each task
processes its shards in descending norm order and tracks each query's k-th score. That score raises the lower
bound in later shards, and lets the query skip shards whose norms are too small to reach it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from gapatlas.llm.vectors import filter_complete_vectors, vector_matrix
from gapatlas.operators.ordering import get_top_per_group
from gapatlas.sources.scratch import materialize, new_scratch_path

# Approximate maximum number of vector components per query block (64 MB).
BLOCK_COMPONENTS = 2**23

_QUERY_BATCH_SIZE = 128
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


class SortedLists:
    """A shard's candidates as one list of (candidate, value) per dimension, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self.candidates = np.argsort(-np.abs(vectors), axis=0)
        self.values = np.take_along_axis(vectors, self.candidates, axis=0)

    def top_k(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` candidates, their scores and the scan depth. Ties go to the lower index.

        Top-k slots that would score below a query's ``min_scores`` entry may hold arbitrary candidates.
        """
        size, dimensions = self.values.shape
        k = min(k, size)
        seen_values = np.zeros_like(self.values)
        unseen_mask = np.ones_like(self.values)
        top_indices = np.empty((len(queries), k), dtype=np.int64)
        scan_depths = np.empty(len(queries), dtype=np.int64)
        active_queries = np.arange(len(queries))
        candidates = np.arange(size)
        depth = 0

        while len(active_queries):
            chunk = slice(depth, (depth + size + 1) // 2)
            seen_values[self.candidates[chunk], np.arange(dimensions)] = self.values[
                chunk
            ]
            unseen_mask[self.candidates[chunk], np.arange(dimensions)] = 0
            depth = chunk.stop
            max_unseen = np.abs(self.values[depth]) if depth < size else 0

            # Break ties by scaling scores by the shard size and subtracting the candidate index.
            partial_scores = (queries[active_queries] * size) @ seen_values[
                candidates
            ].T - candidates
            max_error = (
                np.abs(queries[active_queries]) * max_unseen * size
            ) @ unseen_mask[candidates].T
            lower = partial_scores - max_error
            upper = partial_scores + max_error
            reaches_kth = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
            may_qualify = (
                reaches_kth
                if min_scores is None
                else reaches_kth
                & (upper > (min_scores[active_queries, None] - 1) * size)
            )

            is_done = np.count_nonzero(may_qualify, axis=1) <= k
            top_indices[active_queries[is_done]] = np.sort(
                candidates[np.argpartition(upper[is_done], -k, axis=1)[:, -k:]]
            )
            scan_depths[active_queries[is_done]] = depth
            active_queries = active_queries[~is_done]
            candidates = candidates[may_qualify[~is_done].any(axis=0)]

        offsets, dims = np.nonzero(np.isin(self.candidates[depth:], top_indices))
        seen_values[self.candidates[depth + offsets, dims], dims] = self.values[
            depth + offsets, dims
        ]
        return (
            top_indices,
            (seen_values[top_indices] * queries[:, None, :]).sum(axis=2),
            scan_depths,
        )


def _to_matrix(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors, truncated or zero-padded to ``dimensions``."""
    table = table.sort_by("id")
    vectors = pc.list_slice(table["vector"].combine_chunks(), 0, dimensions)
    return table["id"].to_numpy(), vector_matrix(vectors, dimensions)


class _TopKBuffer:
    """The running top ``k`` candidates for each query in a block. Scores are clamped to the int64 range."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._skip_own_id = skip_own_id
        self._norms = np.linalg.norm(queries.astype(float), axis=1)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), _LOWEST)
        self._is_vacant = np.ones((len(queries), k), bool)

    def search(self, shard: pa.Table) -> int:
        """Merge a shard's top candidates into the buffer and return the number of queries that had to scan it."""
        ids, vectors = _to_matrix(shard, self._queries.shape[1])
        upper_bounds = (
            self._norms
            * np.linalg.norm(vectors.astype(float), axis=1).max()
            * (1 + 1e-9)
        )
        active_queries = np.flatnonzero(upper_bounds >= self._scores[:, -1])
        if not len(active_queries):
            return 0
        # Doubles multiply fastest and are exact below 2**53. Fall back to Python integers for larger values.
        dtype = (
            float
            if upper_bounds[active_queries].max() * vectors.size < 2**51
            else object
        )
        sorted_lists = SortedLists(vectors.astype(dtype))
        for batch in np.array_split(
            active_queries, math.ceil(len(active_queries) / _QUERY_BATCH_SIZE)
        ):
            min_scores = self._scores[batch, -1].astype(dtype)
            top_indices, scores, _ = sorted_lists.top_k(
                self._queries[batch].astype(dtype),
                self._k + self._skip_own_id,
                min_scores,
            )
            self._merge(
                batch,
                ids[top_indices],
                np.clip(scores, _LOWEST, _HIGHEST).astype(np.int64),
            )
        return len(active_queries)

    def _merge(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_self = (ids == self._query_ids[query_indices, None]) & self._skip_own_id
        buffers = (self._ids, self._scores, self._is_vacant)
        updates = (ids, np.where(is_self, _LOWEST, scores), is_self)
        ids, scores, is_vacant = merged_arrays = [
            np.hstack([buffer[query_indices], update])
            for buffer, update in zip(buffers, updates)
        ]
        top_indices = np.lexsort((ids, ~scores, is_vacant))[:, : self._k]
        for buffer, merged in zip(buffers, merged_arrays):
            buffer[query_indices] = np.take_along_axis(merged, top_indices, axis=1)

    def rows(self) -> pa.RecordBatch:
        """Return one row per buffered (query, candidate) pair."""
        occupied = np.nonzero(~self._is_vacant)
        columns = {
            "query_id": self._query_ids[occupied[0]],
            "vec_id": self._ids[occupied],
            "score": self._scores[occupied],
        }
        return pa.record_batch(columns)


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Keep the smallest valid vector per id. Map-side aggregation prevents duplicate ids from skewing the shuffle."""
    valid_df = filter_complete_vectors(df).filter("vec_id IS NOT NULL")
    return valid_df.groupBy(col("vec_id").alias("id")).agg(
        F.min("vector").alias("vector")
    )


def _iter_query_blocks(
    queries: DataFrame, block_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    unique_queries = materialize(_deduplicate_vectors(queries))
    n_queries, dimensions = unique_queries.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    n_blocks = math.ceil(
        max(n_queries / block_rows, n_queries * dimensions / BLOCK_COMPONENTS)
    )
    for block in range(n_blocks):
        yield _to_matrix(
            unique_queries.filter(
                f"pmod(xxhash64(id), {n_blocks}) = {block}"
            ).toArrow(),
            dimensions,
        )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    shard_rows: int = 4096,
    block_rows: int = 131_072,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` (see ``vectors.quantize``). Ties go to the
    smaller ``vec_id``, and a query with fewer than ``k`` candidates returns them all. Scores at or
    beyond an int64 limit are null and tie with each other. ``skip_own_id`` excludes self-matches.
    ``shard_rows`` and ``block_rows`` control batch sizes and do not affect the result.

    Rows with a null id, vector or vector component are dropped. Vectors of different lengths are
    zero-padded. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k is at least 1.")
    spark = candidates.sparkSession
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    sorted_candidates = materialize(
        _deduplicate_vectors(candidates)
        .withColumn("norm", squared_norm)
        .sortWithinPartitions(desc("norm"))
    )

    def search_block(block: tuple[np.ndarray, np.ndarray], path: str) -> str:
        broadcast_block = spark.sparkContext.broadcast(block)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = _TopKBuffer(*broadcast_block.value, k, skip_own_id)
            for batch in batches:
                for start in range(0, len(batch), shard_rows):
                    buffer.search(pa.table(batch.slice(start, shard_rows)))
            yield buffer.rows()

        matches = sorted_candidates.drop("norm").mapInArrow(
            search_partition, "query_id long, vec_id long, score long"
        )
        top_matches = get_top_per_group(
            matches, "query_id", [desc("score"), "vec_id"], k
        )
        score = when(~col("score").isin(_LOWEST, _HIGHEST), col("score"))
        top_matches.select(
            "query_id", col("position").alias("rank"), "vec_id", score.alias("score")
        ).write.parquet(path)
        broadcast_block.destroy()
        return path

    paths = [
        search_block(block, new_scratch_path(spark))
        for block in _iter_query_blocks(queries, block_rows)
    ]
    return spark.read.schema(
        "query_id long, rank int, vec_id long, score long"
    ).parquet(*paths)
