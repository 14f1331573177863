"""Find likely spelling variants of brand names by trigram similarity.

The similarity join is exact and uses prefix filtering (Bayardo, Ma and Srikant, 2007). With trigrams
sorted by ascending frequency, two similar names must share a trigram within a short prefix of each,
so only prefix trigrams are used as blocking keys. The key of an oversized block is extended with the
second shared trigram, which must fall within a slightly longer prefix, and then with the third.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gapatlas.functions.text import normalize_text
from gapatlas.operators.joins import salted_lookup, union_all
from gapatlas.operators.skew import skew_join
from gapatlas.sources.scratch import materialize

MAX_BLOCK_SIZE = 200

_MAX_KEY_LENGTH = 4
_EPSILON = 1e-9

# A trigram's three code points pack losslessly into one 64-bit integer.
_TRIGRAM_CODE_EXPR = " + ".join(
    f"shiftleft(bigint(ascii(substring(trigram, {index + 1}, 1))), {21 * index})"
    for index in range(3)
)


def _build_trigram_sets(outlets: DataFrame) -> DataFrame:
    """Return each normalized name with its ``grams``, rarest first, and a 64-bit bitmap ``sketch`` of them."""
    trigrams = (
        outlets.groupBy(normalize_text("brand").alias("name"))
        .agg(expr("count(*) AS records"))
        .selectExpr(
            "*",
            "explode(array_distinct(regexp_extract_all(name, '(?s)(?=(...)).'))) AS trigram",
        )
        .selectExpr("name", "records", f"{_TRIGRAM_CODE_EXPR} AS gram")
    )
    frequencies = trigrams.groupBy("gram").agg(expr("count(*) AS frequency"))
    return (
        salted_lookup(trigrams, frequencies, "gram", spread_by="name")
        .groupBy("name", "records")
        .agg(
            expr("sort_array(collect_list(struct(frequency, gram))).gram AS grams"),
            expr("bit_or(shiftleft(1L, int(xxhash64(gram) & 63))) AS sketch"),
        )
        .selectExpr("monotonically_increasing_id() AS id", "*", "size(grams) AS size")
    )


def _init_blocking_keys(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Emit each name as both the smaller and the larger side of a pair, with the minimum ``overlap`` for that side."""
    overlap_ratio = (
        f"if(is_smaller, {2 * threshold / (1 + threshold)!r}D, {threshold!r}D)"
    )
    return (
        trigram_sets.selectExpr("*", "explode(array(true, false)) AS is_smaller")
        .selectExpr("*", f"int(ceil(size * {overlap_ratio} - {_EPSILON})) AS overlap")
        .selectExpr(
            "id",
            "size",
            "sketch",
            "is_smaller",
            "overlap",
            "0L AS key",
            "size - overlap AS spare",
            f"slice(grams, 1, size - overlap + {_MAX_KEY_LENGTH}) AS ahead",
        )
    )


def _extend_blocking_keys(keys: DataFrame) -> DataFrame:
    """Extend each key with every eligible next trigram. Each skipped trigram decrements the ``spare`` budget."""
    return keys.selectExpr(
        "*", "posexplode(slice(ahead, 1, spare + 1)) AS (passed, gram)"
    ).selectExpr(
        "id",
        "size",
        "sketch",
        "is_smaller",
        "overlap",
        "xxhash64(key, gram) AS key",
        "spare - passed AS spare",
        "slice(ahead, passed + 2, size(ahead)) AS ahead",
    )


def _build_blocking_keys(
    trigram_sets: DataFrame, threshold: float, max_block_size: int
) -> DataFrame:
    final_keys = []
    keys = _extend_blocking_keys(_init_blocking_keys(trigram_sets, threshold))
    for key_length in range(1, _MAX_KEY_LENGTH):
        oversized_blocks = materialize(
            keys.groupBy("key")
            .agg(
                expr("count_if(is_smaller) AS smaller"),
                expr("count_if(NOT is_smaller) AS larger"),
                expr("sum(spare + 1) AS extensions"),
            )
            .filter(
                f"least(smaller, larger) > {max_block_size:d} AND extensions < double(smaller) * larger"
            )
            .selectExpr("key", "true AS is_crowded")
        )
        if oversized_blocks.isEmpty():
            break
        keys = materialize(salted_lookup(keys, oversized_blocks, "key", spread_by="id"))
        # Very short names may be similar without sharing any trigrams beyond those in the key.
        final_keys.append(keys.filter(f"is_crowded IS NULL OR overlap <= {key_length}"))
        keys = _extend_blocking_keys(keys.filter("is_crowded"))
    return union_all([*final_keys, keys])


def find_similar_spellings(
    outlets: DataFrame, threshold: float, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return all pairs of brand names whose trigram sets have a Jaccard similarity of at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    trigram_sets = materialize(_build_trigram_sets(outlets))
    keys = materialize(
        _build_blocking_keys(trigram_sets, threshold, max_block_size).select(
            "key", "is_smaller", "id", "size", "sketch"
        )
    )
    smaller = keys.filter("is_smaller").selectExpr(
        "key", "id AS a_id", "size AS a_size", "sketch AS a_sketch"
    )
    larger = keys.filter("NOT is_smaller").selectExpr(
        "key", "id AS b_id", "size AS b_size", "sketch AS b_sketch"
    )
    # The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    max_symmetric_diff = (
        f"(a_size + b_size) * {(1 - threshold) / (1 + threshold)!r}D + {_EPSILON}"
    )
    candidate_pairs = materialize(
        skew_join(larger, [smaller], "key", "inner")
        .filter("a_size < b_size OR (a_size = b_size AND a_id < b_id)")
        .filter(
            f"greatest(b_size - a_size, bit_count(a_sketch ^ b_sketch)) <= {max_symmetric_diff}"
        )
        .select("a_id", "b_id")
        .distinct()
    )
    for side, other_side in ("ab", "ba"):
        name_lookup = trigram_sets.selectExpr(
            f"id AS {side}_id", f"struct(name, records, grams, size) AS {side}"
        )
        candidate_pairs = salted_lookup(
            candidate_pairs, name_lookup, f"{side}_id", spread_by=f"{other_side}_id"
        )
    return (
        candidate_pairs.selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "size(array_intersect(a.grams, b.grams)) AS n",
        )
        .selectExpr(
            "a.name AS name_a",
            "b.name AS name_b",
            "n / (a.size + b.size - n) AS similarity",
            "a.records AS records_a",
            "b.records AS records_b",
        )
        .filter(col("similarity") >= threshold)
    )
