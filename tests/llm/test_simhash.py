"""Test SimHash fingerprints against a per-bit reference, and their components against brute-force comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from gapatlas.llm import queries
from gapatlas.llm.pivot_table import (
    PivotTable,
    PivotTableConfig,
    partition_into_cells,
    build_hamming_forest,
    reference_fingerprints,
)
from gapatlas.llm.simhash import (
    drop_simhash_duplicates,
    fingerprint_documents,
    find_hamming_components,
    find_simhash_components,
    text_fingerprints,
)
from tests.llm.support import (
    reference_components,
    documents,
    make_edge_case_rows,
    read_rows,
    word_ngrams,
    add_conflicting_columns,
)
from tests.support import make_df, collect_rows


def reference_fingerprint(text: str | None, width: int) -> int:
    hashes = [
        xxhash.xxh64_intdigest(" ".join(ngram).encode(), 42)
        for ngram in word_ngrams(text, width)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def reference_classes(rows: list[tuple], radius: int) -> list[tuple]:
    """Return each (id, unsigned fingerprint) row with the minimum id and size of its connected component."""
    bits = np.array([fingerprint for _, fingerprint in rows], np.uint64)
    graph = {
        i: set(np.flatnonzero(np.bitwise_count(bits ^ fingerprint) <= radius).tolist())
        for i, fingerprint in enumerate(bits)
    }
    roots = reference_components(graph)
    ids_by_root = {}
    for i, root in roots.items():
        ids_by_root.setdefault(root, []).append(rows[i][0])
    component_stats = {
        root: (min(set(members) - {None}, default=None), len(members))
        for root, members in ids_by_root.items()
    }
    return [(*rows[i], *component_stats[root]) for i, root in roots.items()]


def make_skewed_fingerprints(count: int, seed: int) -> list[int]:
    """Generate distinct fingerprints: a third at random, a third in one chain, and a third in one dense cluster."""
    rng = random.Random(seed)

    def make_flip_mask(max_bits: int) -> int:
        return sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits)))

    chain = [2**64 - 1]
    while len(chain) < count // 3:
        chain.append(chain[-1] ^ make_flip_mask(3))
    dense_cluster = (0xFACE << 48 ^ make_flip_mask(5) for _ in range(count // 3))
    return sorted(
        {0, *chain, *dense_cluster, *(rng.getrandbits(64) for _ in range(count // 3))}
    )


def count_pairs(batches) -> Counter:
    return Counter(
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé𝔘 \t\n\x1c\xa0\x00", max_size=20), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_bit_is_set_by_strict_majority_of_shingles(texts, width):
    assert text_fingerprints(pa.array(texts), width).tolist() == [
        reference_fingerprint(text, width) for text in texts
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    fingerprints_df = fingerprint_documents(
        documents(spark, [(1, " Naïve\tWORDS ")]), 3
    )
    assert fingerprints_df.filter("fingerprint = xxhash64('naïve words')").count() == 1


@pytest.mark.parametrize("radius", [0, 1, 2, 5, 63])
@pytest.mark.parametrize("n_pivots", [1, 6, 32])
def test_candidates_are_exactly_the_pairs_within_radius_for_every_pivot(
    radius, n_pivots
):
    pivots = reference_fingerprints(n_pivots)
    table = PivotTable(
        np.array(make_skewed_fingerprints(450, radius), np.uint64), pivots
    )
    pivot_distances = np.bitwise_count(table.fingerprints[:, None] ^ pivots).astype(int)

    def find_pairs_within_radius(distances: np.ndarray) -> Counter:
        return count_pairs([np.nonzero(np.triu(distances <= radius, 1))])

    assert count_pairs(table.survivors(radius)) == find_pairs_within_radius(
        np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    )
    hamming_distances = np.bitwise_count(
        table.fingerprints[:, None] ^ table.fingerprints
    )
    assert count_pairs(table.links(radius)) == find_pairs_within_radius(
        hamming_distances
    )


def test_pivot_table_prunes_unrelated_fingerprints_before_comparison():
    unrelated = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    assert (
        count_pairs(
            PivotTable(unrelated, reference_fingerprints(32)).survivors(2)
        ).total()
        == 0
    )


@pytest.mark.parametrize(("radius", "threshold"), [(2, "-1"), (3, "10m")])
def test_small_pivot_tables_keep_chains_and_dense_clusters_connected(
    spark, configure, radius, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    fingerprints = make_skewed_fingerprints(1500, radius)
    rows = list(enumerate([*fingerprints[::-1], *[fingerprints[7]] * 700], -50))
    fingerprints_df = make_df(
        spark,
        "doc_id long, fingerprint long",
        [(key, to_signed_int64(bits)) for key, bits in rows],
    )
    expected = Counter(
        (key, to_signed_int64(bits), *stats)
        for key, bits, *stats in reference_classes(rows, radius)
    )
    assert (
        collect_rows(
            find_hamming_components(
                fingerprints_df, radius, PivotTableConfig(pivots=8, rows=40)
            )
        )
        == expected
    )


def test_dense_cluster_is_partitioned_into_bounded_cells_without_emitting_all_pairs(
    spark,
):
    # A third of the rows form a dense cluster of all 14-bit fingerprints, each with 105 neighbors.
    fingerprints_df = spark.range(3 * 2**14).selectExpr(
        "if(id < 16384, id, xxhash64(id)) AS fingerprint"
    )
    cell_sizes = collect_rows(partition_into_cells(fingerprints_df, 2, 200), "cell")
    assert max(cell_sizes.values()) <= 400
    # Cluster rows are partitioned twice, into nine cells each; other rows once, unless they share a cell with the cluster.
    assert cell_sizes.total() < (9 + 4 + 4) * 2**14
    assert (
        build_hamming_forest(fingerprints_df, 2, PivotTableConfig(rows=200)).count()
        < cell_sizes.total()
        < 105 * 2**14 / 2
    )


def test_handles_edge_case_rows(spark):
    multi_batch_text = " ".join(f"v{number % 70_000}" for number in range(140_000))
    rows = [
        *make_edge_case_rows(),
        (-1, "SAME\nwords"),
        (8, "another text under a used id"),
        (30, multi_batch_text),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), ("fingerprint", "component_id", "cell", "settled")
    )
    expected = reference_classes(
        [(key, reference_fingerprint(text, 5)) for key, text in rows], 3
    )
    assert collect_rows(find_simhash_components(docs)) == Counter(
        (key, to_signed_int64(bits), *stats) for key, bits, *stats in expected
    )


def test_deduplication_keeps_one_complete_row_per_component(spark):
    text = " ".join(f"w{number}" for number in range(3000))
    near_duplicate = f"{text} and some more words"
    assert (
        0
        < (
            reference_fingerprint(text, 5) ^ reference_fingerprint(near_duplicate, 5)
        ).bit_count()
        <= 3
    )
    expected_rows = [(1, text), (4, "other words"), (5, None), (None, text)]
    docs = documents(
        spark,
        [
            *expected_rows,
            expected_rows[0],
            (2, text.upper()),
            (3, near_duplicate),
            (4, "a lesser text"),
            (6, " "),
        ],
    )
    assert collect_rows(drop_simhash_duplicates(docs)) == collect_rows(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_components(documents(spark, [])).isEmpty()
    assert drop_simhash_duplicates(documents(spark, [])).isEmpty()


def test_fingerprint_query_matches_brute_force(spark, corpus, tmp_path):
    texts = read_rows(corpus, "documents", "doc_id", "text")
    texts += [(10_000 + key, f"{text} and") for key, text in texts[:100]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(key, reference_fingerprint(text, 3)) for key, text in texts]
    expected = Counter(
        (key, f"{bits:016x}", *stats)
        for key, bits, *stats in reference_classes(rows, 2)
    )
    assert (
        len({bits for _, bits, _, _ in expected})
        > len({component_id for _, _, component_id, _ in expected}) + 20
    )
    assert collect_rows(queries.fingerprint_classes(spark, str(tmp_path))) == expected
