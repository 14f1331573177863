"""Distributed connected components using iterative graph contraction.

In each iteration, every task merges its local edges into trees. A node assigned to several roots
links those roots, and these links form the much smaller graph for the next iteration. Roots are
chosen by a hash that is reseeded each iteration, so even a long chain shrinks by a constant factor
each time, and the edges of a high-degree node can be spread across any number of tasks.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.operators.joins import compute_salt, salted_lookup
from gapatlas.sources.scratch import materialize

EDGES_PER_CHUNK = 500_000


def merge_trees(
    roots: np.ndarray, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find forest, given as each node's root. Each tree is rooted at its lowest node."""
    roots = roots.copy()
    while (roots[source] != roots[target]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[source], roots[target]),
            np.minimum(roots[source], roots[target]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compute_chunk_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to its root, the connected node with the lowest priority value."""
    endpoints = (
        pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    node_indices = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[node_indices] = np.concatenate(
        [edges["source_priority"].to_numpy(), edges["target_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    nodes = endpoints.dictionary.take(priority_order)
    source, target = np.split(np.argsort(priority_order)[node_indices], 2)

    roots = merge_trees(np.arange(len(nodes)), source, target)
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _compute_local_roots(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _compute_chunk_roots(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield _compute_chunk_roots(pa.Table.from_batches(chunk))

    priority_exprs = (
        f"xxhash64({endpoint}, {seed}) AS {endpoint}_priority"
        for endpoint in ("source", "target")
    )
    node_type = dict(edges.dtypes)["source"]
    return edges.selectExpr("*", *priority_exprs).mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    )


def build_edges_by_shared_value(df: DataFrame, shared: str, node: str) -> DataFrame:
    """Build edges that connect all nodes with the same non-null ``shared`` value.

    To handle skew, each value's nodes are salted into buckets. Each node links to its bucket's minimum,
    and those link to the overall minimum, so a value shared by a million nodes produces a million edges
    spread across many tasks.
    """
    memberships = df.selectExpr(f"{shared} AS shared", f"{node} AS source").dropna()
    salted = (
        memberships.distinct()
        .withColumn("salt", compute_salt(memberships, "source"))
        .selectExpr("*", "min(source) OVER (PARTITION BY shared, salt) AS hub")
    )
    return salted.selectExpr(
        "source",
        "min(hub) OVER (PARTITION BY shared, if(source = hub, -1, salt)) AS target",
    ).filter("source != target")


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the ``component`` and its ``size`` for each ``node`` in an edge list (``source``, ``target``).

    Nodes are strings or integers. Each component is identified by its smallest node.
    """
    levels = []
    for seed in count():
        edges = materialize(edges.distinct())
        n_chunks = math.ceil(edges.count() / edges_per_chunk)
        roots = materialize(
            _compute_local_roots(
                edges.coalesce(max(n_chunks, 1)), seed, edges_per_chunk
            )
        )
        if n_chunks <= 1:
            break
        levels.append(roots.groupBy("node").agg(expr("min(root) AS root")))
        edges = build_edges_by_shared_value(roots, shared="node", node="root")

    while levels:
        root_lookup = roots.selectExpr("node AS root", "root AS final_root")
        joined = salted_lookup(levels.pop(), root_lookup, "root", spread_by="node")
        roots = materialize(
            joined.selectExpr("node", "coalesce(final_root, root) AS root")
        )
    components = roots.groupBy("root").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return salted_lookup(roots, components, "root", spread_by="node").select(
        "node", "component", "size"
    )
