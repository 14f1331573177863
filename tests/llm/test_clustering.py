"""Test popcount distances against direct arithmetic, and k-means against a pure-Python integer reference."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from gapatlas.llm import queries
from gapatlas.llm.bit_planes import (
    pack_planes,
    planes_to_column,
    planes_from_column,
    squared_distances,
    unpack_planes,
)
from gapatlas.llm.clustering import assign_vectors, cluster_vectors
from tests.llm.support import write_edge_case_embeddings, add_conflicting_columns
from tests.support import make_df, collect_rows


@st.composite
def two_matrices(draw):
    dimensions = draw(st.sampled_from([1, 3, 64, 65, 130]))
    limits = (2 ** draw(st.sampled_from([0, 1, 8, 27, 28, 40, 63])) for _ in range(2))
    shape = st.tuples(st.integers(1, 4), st.just(dimensions))
    return [
        draw(arrays(np.int64, shape, elements=st.integers(-limit, limit - 1)))
        for limit in limits
    ]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_clustering(
    rows: list[tuple], k: int, n_iterations: int, seed: int
) -> tuple[list[tuple], list[list[int]]]:
    """Run k-means on (id, vector) rows and return (id, cluster, distance) rows and the final centroids."""
    shuffled_rows = sorted(
        rows, key=lambda row: (row[0] is None, digest(f"{seed}:{row[0]}"))
    )
    centroids = [vector for _, vector in shuffled_rows[:k]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(n_iterations):
        members = {}
        for _, vector in rows:
            members.setdefault(find_nearest_centroid(vector)[0], []).append(vector)
        for cluster, vectors in members.items():
            centroids[cluster] = [
                sum(column) // len(vectors) for column in zip(*vectors)
            ]
    return [(key, *find_nearest_centroid(vector)) for key, vector in rows], centroids


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows),
        ("planes", "cluster", "digest"),
    )


@settings(max_examples=150, deadline=None, database=None)
@given(two_matrices())
def test_popcount_distances_are_exact_for_any_sign_magnitude_and_dimension(matrices):
    vectors, centroids = (matrix.astype(object) for matrix in matrices)
    expected = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances(*map(pack_planes, matrices)).tolist() == expected.tolist()


@settings(max_examples=150, deadline=None, database=None)
@given(two_matrices())
def test_vectors_with_mixed_plane_counts_round_trip(matrices):
    dimensions = matrices[0].shape[1]
    column = pa.concat_arrays(
        [planes_to_column(pack_planes(matrix)) for matrix in matrices]
    )
    assert (
        unpack_planes(planes_from_column(column[1:], dimensions), dimensions)
        == np.vstack(matrices)[1:]
    ).all()


def test_plane_of_64_components_packs_into_one_word():
    assert pack_planes(np.array([[1, -2, *[0] * 61, 1]])).tolist() == [
        [[2**63 + 1]],
        [[2]],
    ]


@pytest.mark.parametrize(
    ("k", "rounds", "partitions"), [(6, 4, 7), (6, 0, 1), (500, 2, 3)]
)
def test_handles_ties_duplicates_and_invalid_vectors(spark, k, rounds, partitions):
    rng = random.Random(k)
    rows = [(key, rng.choices(range(-3, 2), k=2)) for key in range(-20, 100)]
    rows += [
        rows[0],
        (None, [-9, 4]),
        (200, [2**30, -(2**30)]),
        *((key, [-1, -1]) for key in range(300, 360)),
    ]
    invalid_rows = [
        (400, None),
        (401, [1, None]),
        (402, [1]),
        (403, [1, 2, 3]),
        (404, []),
    ]
    clustering = cluster_vectors(
        make_vectors_df(spark, rows + invalid_rows).repartition(partitions),
        k,
        2,
        rounds,
        seed=5,
    )
    assignments, centroids = reference_clustering(rows, k, rounds, 5)
    assert collect_rows(clustering.assignments) == Counter(assignments)
    distances = [
        [distance for _, label, distance in assignments if label == cluster]
        for cluster in range(len(centroids))
    ]
    assert sorted(map(tuple, clustering.clusters.collect())) == [
        (
            cluster,
            centroids[cluster],
            len(cluster_distances),
            sum(cluster_distances),
            sum(map(sum, distances)),
        )
        for cluster, cluster_distances in enumerate(distances)
    ]


def test_large_components_are_exact_and_only_overflowing_metrics_are_null(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [2**63 - 1]), (2, [2**63 - 4]), (3, [-(2**63)])]
    )
    assert set(
        collect_rows(
            cluster_vectors(vectors_df, 2, 1).assignments, "vec_id", "distance"
        )
    ) == {(1, 4), (2, 1), (3, 0)}
    (single_cluster,) = cluster_vectors(vectors_df, 1, 1).clusters.collect()
    assert tuple(single_cluster) == (0, [(2**63 - 5) // 3], 3, None, None)


def test_assigns_new_vectors_using_saved_cluster_ids(spark, tmp_path):
    rng = random.Random(1)
    rows = [(key, rng.choices(range(-9, 9), k=3)) for key in range(80)]
    cluster_vectors(
        make_vectors_df(spark, rows[:40]), 6, 3, rounds=1
    ).clusters.write.parquet(f"{tmp_path}/clusters")
    clusters = (
        spark.read.parquet(f"{tmp_path}/clusters")
        .filter("cluster % 2 = 1")
        .orderBy("cluster", ascending=False)
    )
    _, centroids = reference_clustering(rows[:40], 6, 1, 0)

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, centroids[cluster])), cluster)
            for cluster in (1, 3, 5)
        )[::-1]

    rows += [rows[0], (None, [2**20, 0, 0])]
    new_vectors_df = make_vectors_df(
        spark, [*rows, (90, None), (91, [1, None, 1]), (92, [1])]
    )
    assert collect_rows(assign_vectors(new_vectors_df, clusters)) == Counter(
        (key, *find_nearest_centroid(vector)) for key, vector in rows
    )
    assert assign_vectors(new_vectors_df, clusters.limit(0)).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert all(df.isEmpty() for df in cluster_vectors(make_vectors_df(spark, []), 3))


def test_embedding_clusters_query_matches_reference(spark, corpus, tmp_path):
    rows = [
        (key, [math.floor(256 * x) for x in vector])
        for key, vector in write_edge_case_embeddings(corpus, tmp_path)
    ]
    assignments, centroids = reference_clustering(rows, 40, 5, 2)
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    assert collect_rows(queries.embedding_clusters(spark, str(tmp_path))) == Counter(
        (
            key,
            cluster,
            distance,
            inertia[cluster],
            inertia.total(),
            digest(",".join(map(str, centroids[cluster]))),
        )
        for key, cluster, distance in assignments
    )
