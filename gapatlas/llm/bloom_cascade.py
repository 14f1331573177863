"""A Bloom filter cascade for exact membership tests over a universe of keys known in advance.

The first level holds the members. The second holds the first level's false positives from the rest of
the universe, the third the second level's false positives among the members, and so on until a level has
no false positives. A key is a member if it passes an odd number of consecutive levels, starting from
the first. See Larisch et al., "CRLite", IEEE S&P 2017.

For m members among u keys, the levels total about 1.44 m log2(u / m) + 7 m bits, so the cascade scales
with the member list and is nearly independent of corpus size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, bit_or, bool_or, col

from gapatlas.errors import GapAtlasError
from gapatlas.llm.batches import hash_strings, mix64
from gapatlas.sources.scratch import materialize

MAX_BYTES = 256 * 2**20

# Each level is a bit array of unsigned 64-bit words, paired with the number of hash probes per key.
Cascade = list[tuple[np.ndarray, int]]

_LATER_LEVEL_PROBES = 4


def _bit_positions(
    hashes: np.ndarray, level: int, probe: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key, hashed independently per level and probe."""
    mixed_hashes = mix64(mix64(hashes + np.uint64(level)) + np.uint64(probe))
    return ((mixed_hashes >> 6) % n_words).astype(np.int64), np.uint64(1) << (
        mixed_hashes & 63
    )


def _count_levels_passed(cascade: Cascade, keys: pa.Array) -> np.ndarray:
    hashes = hash_strings(keys)
    levels_passed = np.zeros(len(keys), dtype=np.int64)
    active_indices = np.arange(len(keys))
    for level, (words, n_probes) in enumerate(cascade):
        for probe in range(n_probes):
            word_index, bit_mask = _bit_positions(
                hashes[active_indices], level, probe, len(words)
            )
            active_indices = active_indices[(words[word_index] & bit_mask) != 0]
        levels_passed[active_indices] += 1
    return levels_passed


def contains(cascade: Cascade, keys: pa.Array) -> np.ndarray:
    """Test each key for membership. The result is exact for the members and universe used to build the cascade."""
    return _count_levels_passed(cascade, keys) % 2 == 1


def _filter_by_all_levels(keys: DataFrame, cascade: Cascade) -> DataFrame:
    cascade_bc = keys.sparkSession.sparkContext.broadcast(cascade)

    @arrow_udf("boolean")
    def passes_all_levels(key: pa.Array) -> pa.Array:
        return pa.array(
            _count_levels_passed(cascade_bc.value, key.fill_null(""))
            == len(cascade_bc.value)
        )

    return keys.filter(passes_all_levels("key"))


def _append_level(
    cascade: Cascade, keys: DataFrame, n_keys: int, n_probes: int, max_bytes: int
) -> Cascade:
    """Append a Bloom filter of ``keys`` with false positive rate ``2 ** -n_probes``. Bits are computed on executors."""
    level = len(cascade)
    n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)
    if 8 * (n_words + sum(len(words) for words, _ in cascade)) > max_bytes:
        raise GapAtlasError(
            f"The filter cascade would take over {max_bytes} bytes; allow more or split the list."
        )

    def emit_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = hash_strings(batch["key"])
            for probe in range(n_probes):
                word_index, bit_mask = _bit_positions(hashes, level, probe, n_words)
                yield pa.record_batch(
                    {"word": word_index, "bits": bit_mask.view(np.int64)}
                )

    bit_positions = keys.select("key").mapInArrow(
        emit_bit_positions, "word long, bits long"
    )
    nonzero_words = (
        bit_positions.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, dtype=np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return [*cascade, (words, n_probes)]


def bloom_prefilter(
    df: DataFrame, members: DataFrame, n_universe: int, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Prefilter ``df`` for an exact join without shuffling it. Rows whose ``key`` is in ``members`` always pass.

    Among ``n_universe`` distinct keys, there are about as many false positives as members. There are more
    if ``max_bytes`` limits the filter size, and filtering is skipped if most keys are members.
    """
    n_members = max(members.count(), 1)
    n_probes = int(
        min(
            math.log2(max(n_universe / n_members, 1)),
            64 * (max_bytes // 8) * math.log(2) / n_members,
        )
    )
    return (
        _filter_by_all_levels(
            df, _append_level([], members, n_members, n_probes, max_bytes)
        )
        if n_probes
        else df
    )


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> Cascade:
    """Build a cascade that distinguishes ``members`` from the rest of ``universe``.

    Both inputs need a non-null string column ``key``, which may contain duplicates. Raises ``GapAtlasError``
    before the cascade would exceed ``max_bytes``; the default fits about fifty million members.
    """
    n_members = members.count()
    if not n_members:
        return []
    (n_universe,) = universe.agg(approx_count_distinct("key")).first()
    # Size the first level for about as many false positives as members, regardless of universe size.
    cascade = _append_level(
        [],
        members,
        n_members,
        math.ceil(math.log2(2 + n_universe / n_members)),
        max_bytes,
    )

    candidates = materialize(
        _filter_by_all_levels(universe, cascade)
        .selectExpr("key", "false AS member")
        .unionByName(members.selectExpr("key", "true AS member"))
        .groupBy("key")
        .agg(bool_or("member").alias("member"))
    )
    while True:
        false_positives = _filter_by_all_levels(
            candidates.filter(col("member") == (len(cascade) % 2 == 0)), cascade
        )
        if not (n_false_positives := false_positives.count()):
            return cascade
        cascade = _append_level(
            cascade, false_positives, n_false_positives, _LATER_LEVEL_PROBES, max_bytes
        )
