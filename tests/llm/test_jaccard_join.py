"""Test the Jaccard join against a brute-force reference, at sizes that force every region-splitting strategy."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from gapatlas.llm import queries, shingles
from gapatlas.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from gapatlas.llm.metric_join import JoinConfig, _Region, metric_join
from tests.llm.support import (
    reference_components,
    documents,
    build_similarity_graph,
    make_edge_case_rows,
    read_rows,
    word_shingles,
)
from tests.support import make_df, rows_moved, collect_rows


def make_overlapping_sets(seed: int, count: int) -> dict[int, set]:
    """Generate chains of overlapping ranges, which pivots can separate, and a dense cluster, which they cannot."""
    rng = random.Random(seed)
    starts = [rng.randrange(3) * 1000 + rng.randrange(80) for _ in range(count)]
    range_sets = [set(range(start, start + rng.randint(28, 34))) for start in starts]
    dense_cluster = [
        set(rng.sample(range(5000, 5040), rng.randint(36, 40)))
        for _ in range(count // 3)
    ]
    return dict(enumerate([*range_sets, *dense_cluster]))


def expected_classes(
    texts: dict[int, str | None], width: int, threshold: Fraction
) -> Counter:
    sets = {doc_id: word_shingles(text, width) for doc_id, text in texts.items()}
    graph = build_similarity_graph(sets, threshold)
    return Counter(
        (key, len(sets[key]), component, len(graph[key]))
        for key, component in reference_components(graph).items()
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("pivots", [2, 5])
def test_in_task_recursion_finds_each_edge_exactly_once(threshold, pivots):
    sets = make_overlapping_sets(pivots, 150)
    members = pa.record_batch(
        {
            "size": list(map(len, sets.values())),
            "shingles": list(map(list, sets.values())),
        }
    )
    region = _Region(members, threshold, JoinConfig(pivots=pivots, block_pairs=60))
    all_indices = np.arange(len(sets))
    expected = Counter(
        (src, dst)
        for src, neighbors in build_similarity_graph(sets, threshold).items()
        for dst in neighbors
        if src < dst
    )

    def count_edges(left, right, is_self_join):
        return Counter(
            tuple(sorted(pair))
            for batch in region.links(left, right, is_self_join)
            for pair in zip(*batch)
        )

    assert count_edges(all_indices, all_indices, True) == expected
    assert count_edges(all_indices[::2], all_indices[1::2], False) == Counter(
        pair for pair in expected if sum(pair) % 2
    )


def test_splitting_regions_across_tasks_does_not_drop_or_duplicate_edges(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sets = make_overlapping_sets(1, 240)
    threshold = Fraction(17, 20)
    rows = [
        (0, key, len(shingles), 1 + key % 3, list(shingles))
        for key, shingles in sets.items()
    ]
    sets_df = make_df(
        spark,
        "region long, set_id long, size long, copies long, shingles array<long>",
        rows,
    )
    result_rows = metric_join(
        sets_df, threshold, JoinConfig(pivots=4, task_shingles=20_000, block_pairs=200)
    ).collect()

    graph = build_similarity_graph(sets, threshold)
    counts = Counter()
    forest = {key: set() for key in sets}
    for set_id, root, n_links in result_rows:
        counts[set_id] += n_links
        forest[set_id].add(root)
        forest[root].add(set_id)
    assert counts == Counter(
        {
            key: sum(1 + neighbor % 3 for neighbor in neighbors)
            for key, neighbors in graph.items()
        }
    )
    assert reference_components(forest) == reference_components(graph)
    assert len(sets) < len(result_rows) < sum(map(len, graph.values())) / 2


def test_dense_cluster_edges_are_counted_without_tiling(spark):
    shingles_expr = "concat(sequence(1L, 50L), array(100 + id div 2, 20000 + (id + 1) div 2)) AS shingles"
    cluster_df = spark.range(20_000).selectExpr(
        "0 AS region", "id AS set_id", "52L AS size", "1L AS copies", shingles_expr
    )
    assert collect_rows(metric_join(cluster_df, Fraction(4, 5)), "root", "n_links") == {
        (0, 19_999): 20_000
    }


def test_rows_moved_scale_at_most_linearly_with_templated_cluster_size(spark, tmp_path):
    def count_rows_moved(count: int) -> int:
        cluster_df = spark.range(count).selectExpr(
            "0 AS region",
            "id AS set_id",
            "53L AS size",
            "1L AS copies",
            "sequence(1L, 50L) AS shingles",
        )
        with rows_moved(spark, tmp_path) as row_counts:
            assert collect_rows(
                metric_join(cluster_df, Fraction(17, 20)), "root", "n_links"
            ) == {(0, count - 1): count}
        return row_counts.total()

    assert count_rows_moved(12_000) <= 2 * count_rows_moved(6_000) < 4 * 12_000


def test_equivalent_sets_share_neighbors_whether_or_not_they_are_adjacent(spark):
    # Each text is one of two templates plus up to six unique words. More unique words mean fewer edges.
    def make_text(key: int) -> str:
        return " ".join(
            [
                *(f"t{number}" for number in range(20 + key % 2)),
                *(f"k{key}_{n}" for n in range(key % 7)),
            ]
        )

    texts = {
        **{key: make_text(key) for key in range(120)},
        **{200 + key: make_text(key) for key in range(30)},
    }
    components_df = find_jaccard_components(
        documents(spark, texts.items()), sizes=JoinConfig(task_shingles=20_000)
    )
    assert collect_rows(components_df.drop("copy_of")) == expected_classes(
        texts, 5, Fraction(4, 5)
    )


def test_handles_edge_cases_skewed_duplicates_and_threshold_boundaries(spark):
    words = [f"t{number}" for number in range(14)]
    texts = {
        **{
            doc_id: text for doc_id, text in make_edge_case_rows() if doc_id is not None
        },
        -5: "SAME\nwords",
        20: "ÉMILE",
        21: "éMILE",
        # Nested sets of 10, 8 and 7 shingles: 8/10 meets the threshold, and 7/10 connects only transitively via 7/8.
        **{2**62 + size: " ".join(words[:size]) for size in (14, 12, 11)},
        30: "no_" + make_edge_case_rows()[8][1],
        **dict.fromkeys(range(100, 140), "one of many copies of this very text"),
    }
    rows = [
        *texts.items(),
        (20, "A lesser text under the same id"),
        (3, texts[3]),
        (None, texts[3]),
    ]
    config = JoinConfig(task_shingles=20_000, bucket_shingles=20_000, hot_count=3)
    components_df = find_jaccard_components(documents(spark, rows), sizes=config)
    assert collect_rows(components_df.drop("copy_of")) == expected_classes(
        texts, 5, Fraction(4, 5)
    )
    assert set(collect_rows(components_df.filter("copy_of != doc_id"), "copy_of")) == {
        -5,
        100,
    }


@pytest.mark.parametrize(
    ("n_listed", "linkable"), [(3, {20, 22}), (1, {10, 20, 22}), (0, {0, 10, 20, 22})]
)
def test_exact_duplicates_alone_do_not_make_a_tracked_set_a_candidate(
    spark, monkeypatch, n_listed, linkable
):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{number}" for number in range(n_words))

    monkeypatch.setattr(shingles, "_MAX_COPIED_SETS", n_listed)
    ids_by_text = {
        make_text("a", 30): range(9, -1, -1),
        make_text("b", 30): (10, 11),
        make_text("c", 30): (20, 21),
        make_text("c", 29): (22,),
    }
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(doc_id, text) for text, ids in ids_by_text.items() for doc_id in ids],
    )
    candidates_df = shingles.find_candidate_sets(
        shingles.profile_corpus(docs, 5), Fraction(4, 5), 100, 1000
    )
    assert set(collect_rows(candidates_df, "set_id")) == linkable


def test_two_stage_shuffle_gives_same_components_with_fewer_shuffled_rows(
    spark, tmp_path
):
    # Near-duplicate pairs with a shared footer, in 120 buckets of 1,500 shingles.
    def make_text(key: int) -> str:
        return " ".join(
            [
                *(f"w{key // 2}_{number}" for number in range(290 + key % 2)),
                *"the same footer".split() * 4,
            ]
        )

    texts = {key: make_text(key) for key in range(600)}
    docs = documents(spark, texts.items())
    expected = expected_classes(texts, 5, Fraction(4, 5))

    def count_shuffled_rows(direct_buckets: int) -> int:
        config = JoinConfig(bucket_shingles=1500, direct_buckets=direct_buckets)
        with rows_moved(spark, tmp_path) as row_counts:
            assert (
                collect_rows(
                    find_jaccard_components(docs, sizes=config).drop("copy_of")
                )
                == expected
            )
        return row_counts["shuffled"]

    assert count_shuffled_rows(100) < count_shuffled_rows(1000) - 0.8 * 120**2


def test_deduplication_keeps_one_row_per_component(spark):
    expected_rows = [
        (1, "a b c d e f"),
        (4, "other words"),
        (5, None),
        (6, ""),
        (None, "a b c d e f"),
    ]
    docs = documents(
        spark,
        [
            *expected_rows,
            expected_rows[0],
            expected_rows[1],
            (2, "A B c d e f"),
            (3, "a b c d e f"),
        ],
    )
    assert collect_rows(drop_near_duplicates(docs)) == collect_rows(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(documents(spark, [])).isEmpty()


def test_near_duplicate_query_matches_brute_force(spark, corpus):
    expected = expected_classes(
        dict(read_rows(corpus, "documents", "doc_id", "text")), 4, Fraction(85, 100)
    )
    assert (
        collect_rows(queries.near_duplicate_classes(spark, corpus).drop("copy_of"))
        == expected
    )


def test_query_matches_no_distinct_sets_when_pivot_windows_are_empty(
    spark, corpus, monkeypatch
):
    def count_near_duplicates() -> int:
        return (
            queries.near_duplicate_classes(spark, corpus)
            .filter("component_id != copy_of")
            .count()
        )

    assert count_near_duplicates() > 0
    monkeypatch.setattr(
        _Region,
        "_windows",
        lambda _, sets, pivots: [[sets[:0]] * len(pivots)] * len(pivots),
    )
    assert count_near_duplicates() == 0
