"""Cluster near-duplicate documents by SimHash fingerprint (Charikar, 2002).

Texts are read once, in the scan stage. After that each document takes 16 bytes, and documents with the
same fingerprint are aggregated into one row. The edges between fingerprints come from ``pivot_table``.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from gapatlas.llm.batches import (
    WordBatch,
    concat_ranges,
    run_offsets,
    split_words,
    iter_text_chunks,
)
from gapatlas.llm.documents import select_id_and_text, deduplicate_by_component
from gapatlas.llm.pivot_table import (
    FINGERPRINT_BITS,
    PivotTableConfig,
    build_hamming_forest,
)
from gapatlas.operators.components import connected_components
from gapatlas.operators.joins import salted_lookup
from gapatlas.sources.scratch import materialize

SHINGLE_SEED = 42

# Count four hash bits at a time, each in a 16-bit lane. The batch size is capped so that a lane cannot overflow.
_LANE_BITS = 16
_LANE_MASK = np.uint64(0x0001_0001_0001_0001)
_SHINGLE_BATCH_SIZE = 2**_LANE_BITS - 1


def _shingle_hashes(
    words: WordBatch, starts: np.ndarray, text_ends: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return the XXH64 hash of each shingle: ``shingle_words`` space-joined words, truncated at the end of its text."""
    positions = (starts + offset for offset in range(shingle_words))
    codes = (
        pa.array(words.codes.take(position, mode="clip"), mask=position >= text_ends)
        for position in positions
    )
    vocabulary = words.vocabulary.cast(pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    shingles = pc.binary_join_element_wise(
        *map(vocabulary.take, codes), space, null_handling="skip"
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(SHINGLE_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(starts))


def text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash fingerprint: the bits set in more than half of its shingle hashes."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)

    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), dtype=np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        hashes = _shingle_hashes(
            words, starts[batch], words.offsets[text_indices[batch] + 1], shingle_words
        )
        run_starts = run_offsets(text_indices[batch])[:-1]
        for bit in range(_LANE_BITS):
            lanes = np.add.reduceat(hashes >> bit & _LANE_MASK, run_starts)
            bit_counts[text_indices[batch][run_starts], bit::_LANE_BITS] += lanes.view(
                np.uint16
            ).reshape(len(run_starts), -1)
    return np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
        np.uint64
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full text as a signed 64-bit integer.

    Shingles are all sequences of ``shingle_words`` consecutive words, including duplicates, with A-Z
    lowercased. A shorter text forms a single shingle. A null text or one without words has fingerprint 0.
    A bit set in exactly half of the shingle hashes is 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                fingerprints = text_fingerprints(texts, shingle_words).view(np.int64)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "fingerprint": fingerprints}
                )

    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_hamming_components(
    fingerprints: DataFrame, radius: int, config: PivotTableConfig = PivotTableConfig()
) -> DataFrame:
    """Find components as in ``find_simhash_components``, given ``doc_id`` and a precomputed ``fingerprint``."""
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius is from 0 to {FINGERPRINT_BITS - 1} bits.")
    docs = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct_fingerprints = materialize(
        docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    components = connected_components(
        build_hamming_forest(distinct_fingerprints, radius, config)
    )
    members = materialize(
        distinct_fingerprints.join(
            components.selectExpr("node AS fingerprint", "component"),
            "fingerprint",
            "left",
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("first_id").alias("smallest"), F.sum("copies").alias("size")
    )
    component_lookup = salted_lookup(
        members, component_stats, "component", spread_by="fingerprint"
    )
    component_lookup = materialize(
        component_lookup.select("fingerprint", "smallest", "size")
    )
    return salted_lookup(
        docs, component_lookup, "fingerprint", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(smallest, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = 5,
    radius: int = 3,
    config: PivotTableConfig = PivotTableConfig(),
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``fingerprint`` (see ``fingerprint_documents``), ``component_id`` and ``component_size``.
    Rows are connected if the Hamming distance between their fingerprints is at most ``radius``, so all
    texts without words share a component. ``component_id`` is the smallest id in the component and
    ``component_size`` is its row count; both include the row itself.

    Texts are never truncated. Each input row produces one output row, even with a null or duplicate
    ``doc_id``. Sharing an id does not connect rows, and a component with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    return find_hamming_components(
        fingerprint_documents(docs, shingle_words), radius, config
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    radius: int = 3,
    config: PivotTableConfig = PivotTableConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_simhash_components`` component, with all its columns.

    Rows are first deduplicated by ``doc_id``, keeping the maximum text. Rows with a null id are kept without
    being compared. Texts without words are deduplicated to one row. Empty input produces empty output.
    """
    return deduplicate_by_component(
        docs, lambda df: find_simhash_components(df, shingle_words, radius, config)
    )
