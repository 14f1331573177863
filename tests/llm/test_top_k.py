"""Tests for top-k search against brute-force pairwise scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from gapatlas.llm import queries
from gapatlas.llm.statements import get_sql_statement
from gapatlas.llm.top_k import SortedLists, _TopKBuffer, top_k_search
from gapatlas.llm.vectors import quantize
from tests.llm.support import assert_matches_statement, add_conflicting_columns
from tests.support import make_df, rows_moved, collect_rows

MATRICES = arrays(
    np.int64, st.tuples(st.integers(1, 30), st.just(3)), elements=st.integers(-4, 4)
)


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows),
        ("id", "shard", "score", "is_query"),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(MATRICES, MATRICES, st.integers(1, 6))
def test_top_k_matches_brute_force_with_mixed_signs_and_ties(vectors, query_vectors, k):
    top_indices, scores, _ = SortedLists(vectors.astype(float)).top_k(
        query_vectors.astype(float), k
    )
    exact_scores = query_vectors @ vectors.T
    assert (
        top_indices == np.sort(np.argsort(-exact_scores, axis=1, kind="stable")[:, :k])
    ).all()
    assert (scores == np.take_along_axis(exact_scores, top_indices, axis=1)).all()


def test_sorted_list_scan_terminates_early():
    vectors = np.floor(np.random.default_rng(0).normal(0, 32, (2000, 16)))
    _, _, depths = SortedLists(vectors).top_k(vectors[:50], 1)
    assert np.median(depths) <= 0.75 * len(vectors)


def test_shards_and_blocks_do_not_change_the_result(spark):
    rng = random.Random(6)
    vectors = {
        key: rng.choices(range(-2, 3), k=rng.randint(0, 4)) for key in range(-5, 90)
    }
    vectors |= {100: [2**30 + 1, 1], 101: [2**30 + 1, 2], 102: [2**30 + 1, 0]}
    df = make_vectors_df(
        spark,
        [
            *vectors.items(),
            (0, vectors[0]),
            (0, [9]),
            (None, [5]),
            (200, None),
            (210, [5, None]),
        ],
    )
    expected = Counter()
    for query_id in (key for key in vectors if key % 10 == 0):
        scores = {
            key: sum(x * y for x, y in zip(vectors[query_id], vectors[key]))
            for key in vectors
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:4]
        expected.update(
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        )
    assert (
        collect_rows(
            top_k_search(
                df.filter("vec_id % 10 = 0"), df, 4, shard_rows=15, block_rows=5
            )
        )
        == expected
    )


def test_candidates_are_shuffled_once_with_multiple_blocks_and_duplicate_ids(
    spark, tmp_path
):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS vec_id", "array(id, 1) AS vector"
    )
    with rows_moved(spark, tmp_path) as row_counts:
        assert (
            top_k_search(
                df.filter("vec_id BETWEEN 1 AND 30"), df, shard_rows=200, block_rows=5
            ).count()
            == 100
        )
    assert row_counts["shuffled"] < 21_000


@settings(max_examples=200, deadline=None, database=None)
@given(MATRICES, MATRICES, st.integers(1, 4), st.integers(1, 9))
def test_pruning_across_shards_preserves_top_k_and_ties(
    vectors, query_vectors, k, shard_rows
):
    buffer = _TopKBuffer(
        np.arange(len(query_vectors)), query_vectors, k, skip_own_id=True
    )
    table = pa.table(
        {"id": np.arange(len(vectors))[::-1], "vector": list(vectors[::-1])}
    )
    for offset in range(0, len(vectors), shard_rows):
        buffer.search(table.slice(offset, shard_rows))
    assert list(zip(*buffer.rows().to_pydict().values())) == [
        (query_id, vec_id, scores[vec_id])
        for query_id, scores in enumerate(query_vectors @ vectors.T)
        for vec_id in [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
    ]


def test_queries_skip_low_norm_shard_that_cannot_improve_top_k():
    buffer = _TopKBuffer(
        np.array([1, 2]), np.array([[1, 0], [0, 1]]), 1, skip_own_id=True
    )
    assert buffer.search(pa.table({"id": [3], "vector": [[90, 1]]})) == 2
    assert buffer.search(pa.table({"id": [4], "vector": [[3, 4]]})) == 1


def test_int64_score_overflow_returns_null_without_affecting_other_scores(spark):
    df = make_vectors_df(spark, [(0, [5 * 10**9, 0]), (1, [128, 25]), (2, [51, 76])])
    query_df = df.filter("vec_id = 0")
    assert set(collect_rows(top_k_search(query_df, df))) == {
        (0, 1, 1, 640 * 10**9),
        (0, 2, 2, 255 * 10**9),
    }
    assert set(collect_rows(top_k_search(query_df, df, 1, skip_own_id=False))) == {
        (0, 1, 0, None)
    }


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    df = make_vectors_df(spark, [(1, [2]), (2, [-3])])
    assert set(collect_rows(top_k_search(df, df))) == {(1, 1, 2, -6), (2, 1, 1, -6)}
    assert set(collect_rows(top_k_search(df, df, k=1, skip_own_id=False))) == {
        (1, 1, 1, 4),
        (2, 1, 2, 9),
    }
    assert top_k_search(df, df.limit(0)).isEmpty()
    assert top_k_search(df.limit(0), df).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized = make_df(spark, "v array<float>", zip(vectors)).select(
        quantize(col("v"))
    )
    assert [row[0] for row in quantized.collect()] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_sql_statement(spark, corpus):
    assert_matches_statement(
        queries.nearest_vectors(spark, corpus),
        corpus,
        get_sql_statement("nearest_vectors"),
    )
