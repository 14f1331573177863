"""Bloom filter semi-join reduction: drop non-matching rows in the scan stage, before a shuffle.

All bits for a key fall in one 64-bit word (Putze, Sanders and Singler, 2007), so the filter is built with
``bit_or`` and probed with a single comparison. It is stored as a table with one row per page of words and
probed with a broadcast join that stays within the scan's whole-stage codegen.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from gapatlas.sources.scratch import materialize

FILTER_LIMIT_BYTES = 256 * 2**20

# The default gives a false positive rate of about 1%. Below the minimum, the rate would exceed 40%.
BITS_PER_KEY = 12
_MIN_BITS_PER_KEY = 2

_PAGE_WORDS = 512
_PAGE_BITS = 64 * _PAGE_WORDS


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, limit_bytes: int = FILTER_LIMIT_BYTES
) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` occurs in ``keys_df``, plus some false positives.

    The key must have the same type in both DataFrames. The filter size is capped at ``limit_bytes``, beyond
    which more keys raise the false positive rate. If the filter would be ineffective, ``df`` is returned
    unfiltered. ``keys_df`` is scanned twice.
    """
    n_keys = max(keys_df.count(), 1)
    n_pages = min(
        math.ceil(n_keys * BITS_PER_KEY / _PAGE_BITS), 8 * limit_bytes // _PAGE_BITS
    )
    bits_per_key = n_pages * _PAGE_BITS / n_keys
    if bits_per_key < _MIN_BITS_PER_KEY:
        return df

    # The upper 32 bits of the hash select the word; each 6-bit group of the lower 32 selects a bit within it.
    word_index = f"shiftrightunsigned(_hash, 32) % {n_pages * _PAGE_WORDS}"
    n_bits = min(round(0.4 * bits_per_key), 5)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * bit}) & 63))"
        for bit in range(n_bits)
    )

    zero_words = df.sparkSession.range(n_pages * _PAGE_WORDS).selectExpr(
        "id AS word", "0L AS bits"
    )
    pages = materialize(
        keys_df.select(xxhash64(key).alias("_hash"))
        .selectExpr(f"{word_index} AS word", f"{mask} AS bits")
        .union(zero_words)
        .groupBy("word")
        .agg(expr("bit_or(bits) AS bits"))
        .groupBy(expr(f"word div {_PAGE_WORDS} AS _page"))
        .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS _words"))
    )
    might_contain = f"_page = {word_index} div {_PAGE_WORDS} AND (({mask}) & ~_words[int({word_index} % {_PAGE_WORDS})]) = 0"
    return (
        df.withColumn("_hash", xxhash64(key))
        .join(broadcast(pages), expr(might_contain))
        .select(df.columns)
    )
