"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The
remaining 0.4 is a fixed-size sample, measured in words. Each document has an inclusion probability p
and a deterministic pseudorandom number u, and is ranked by ``(u / (1 - u)) / (p / (1 - p))``. The
sample is the prefix of that ranking closest to the required size, so a source misses its target by at
most half a document.

The sample cutoff is found by building a histogram of ranks and refining a single bin, so no source is
ever fully sorted or shuffled to one task. Each row is then compared with its source's cutoff.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from gapatlas.llm.documents import WORD_PATTERN, text_or_empty
from gapatlas.operators.joins import (
    ROW_NUMBER,
    lookup_join,
    with_unique_row_id,
    salted_lookup,
)
from gapatlas.operators.ordering import with_row_number, with_running_total
from gapatlas.sources.scratch import materialize

_EPSILON = 1e-9


def favour_full_documents(size: Column) -> Column:
    """Weight documents by log length: 250 words are twice as likely to be sampled as a 15-word fragment."""
    return ceil(log2(size + 1))


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a corpus mix.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence cycled over
    the sources in code-point order, nulls last. ``budget`` times the total word count is allocated to
    sources by weight. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources. Within a source, inclusion probabilities are proportional to
    ``preference(size)``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    preference: Callable[[Column], Column] = favour_full_documents
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "A mix needs weights and a budget of 0 or more, and must allow one copy."
            )


def _with_sizes(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Compute word counts, a null-safe source join key (``stratum``) and a hash of id and text (``identity``)."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        struct(col("source").cast("string").alias("source")).alias("stratum"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        xxhash64(col("doc_id").cast("long"), text_or_empty()).alias("identity"),
        *extra_columns,
    )


def _find_duplicate_identities(sized_docs: DataFrame) -> DataFrame:
    return materialize(
        sized_docs.groupBy("stratum", "identity")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def _disambiguate_duplicates(
    sized_docs: DataFrame, duplicate_keys: DataFrame, *order_by: Column
) -> DataFrame:
    """Give each duplicate row a unique identity, using a distributed row number ordered by ``order_by``."""
    if duplicate_keys.isEmpty():
        return sized_docs
    duplicates = with_unique_row_id(
        lookup_join(sized_docs, duplicate_keys, duplicate_keys.columns, "left_semi")
    )
    keyed = duplicates.withColumns(
        {"original": xxhash64(*duplicate_keys.columns), "one": lit(1)}
    )
    numbered = with_running_total(
        keyed, "original", [*order_by, ROW_NUMBER], "one", "place"
    )
    disambiguated = numbered.withColumn(
        "identity", xxhash64("identity", "place")
    ).select(sized_docs.columns)
    return lookup_join(
        sized_docs, duplicate_keys, duplicate_keys.columns, "left_anti"
    ).unionByName(disambiguated)


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_rows = [
            ((source,), float(weight)) for source, weight in config.weights.items()
        ]
        weights = sources.sparkSession.createDataFrame(
            weight_rows, "stratum struct<source string>, weight double"
        )
        return sources.join(weights, "stratum", "left").fillna({"weight": 0.0})
    weight_cycle = lit([float(weight) for weight in config.weights])
    numbered = with_row_number(
        sources, [col("stratum.source").asc_nulls_last()], "place"
    )
    return numbered.withColumn(
        "weight",
        get(weight_cycle, ((col("place") - 1) % len(config.weights)).cast("int")),
    )


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Solve for words per unit of weight by water-filling, so uncapped sources absorb the remaining budget."""
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = (
            col("weight") * words_per_weight >= col("source_size") * config.max_copies
        )
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)).alias("full_words"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (config.budget * totals.words - config.max_copies * totals.full_words)
            / totals.open_weight,
        )
        n_capped = totals.n_full


def _compute_quotas(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, number of ``whole`` copies, and ``remainder`` of words to sample."""
    totals = sized_docs.groupBy("stratum").agg(
        count("*").alias("n_docs"),
        F.sum("size").alias("source_size"),
        F.sum(config.preference(col("size")) * col("size")).alias("preferred_size"),
    )
    sources = materialize(_with_weights(totals, config))
    target = least(
        col("weight") * _solve_words_per_weight(sources, config),
        col("source_size") * config.max_copies,
    )
    return (
        sources.withColumn("target", target)
        .withColumn(
            "whole",
            expr(f"floor(coalesce(try_divide(target, source_size), 0) + {_EPSILON})"),
        )
        .withColumn("remainder", expr("greatest(target - whole * source_size, 0)"))
    )


def _with_pareto_ranks(
    sized_docs: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the source's quota, the ``inclusion`` probability, the log Pareto ``rank`` and its histogram ``bin``."""

    def log_odds(probability: Column) -> Column:
        return log(probability / (1 - probability))

    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), "identity"), 12) + 0.5
    ) / float(2**52)
    raw_probability = try_divide(
        col("remainder") * config.preference(col("size")), col("preferred_size")
    )
    clamped_probability = least(greatest("inclusion", lit(_EPSILON)), lit(1 - _EPSILON))
    return (
        salted_lookup(sized_docs, quotas, "stratum", spread_by="identity")
        .withColumn("inclusion", least(coalesce(raw_probability, lit(0.0)), lit(1.0)))
        .withColumn("rank", log_odds(uniform) - log_odds(clamped_probability))
        # The log odds of a uniform variable have density at most 1/4, so a bin holds about sqrt(n) of n documents.
        .withColumn("bin", expr("floor(rank * sqrt(n_docs) / 4)"))
    )


def _compute_cutoffs(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the quotas with each source's cutoff: the ``last_bin`` reached and the ``last_rank`` sampled in it."""
    quotas = _compute_quotas(sized_docs, config)
    ranked = _with_pareto_ranks(sized_docs.filter("size > 0"), quotas, config)
    last_bins = materialize(
        ranked.groupBy("stratum", "remainder", "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "room",
            expr(
                "remainder - (sum(words) OVER (PARTITION BY stratum ORDER BY bin) - words)"
            ),
        )
        .filter("room >= 0 AND room < words")
        .select("stratum", "bin", "room")
    )
    cutoffs = (
        ranked.join(last_bins, ["stratum", "bin"])
        .groupBy("stratum", "bin", "room", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "middle",
            expr("sum(words) OVER (PARTITION BY stratum ORDER BY rank) - words / 2"),
        )
        .groupBy("stratum")
        .agg(
            F.max("bin").alias("last_bin"),
            expr("max(if(middle <= room, rank, NULL)) AS last_rank"),
        )
    )
    return materialize(quotas.join(cutoffs, "stratum", "left"))


def _with_copies(
    sized_docs: DataFrame, cutoffs: DataFrame, config: MixConfig
) -> DataFrame:
    is_sampled = "coalesce(bin < last_bin OR rank <= last_rank, false)"
    return _with_pareto_ranks(sized_docs, cutoffs, config).withColumn(
        "copies", expr(f"if(size = 0, 0, whole + int({is_sampled}))")
    )


def compute_mix_decisions(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, source ``target`` and words ``taken``.

    Also returns ``source``, the number of ``copies`` and the ``inclusion`` probability of the extra copy.
    The result is deterministic for the same rows and seed, regardless of row order or partitioning.

    Null is treated as a separate source. Null or empty text has size 0 and is never selected, and long
    texts are never truncated. Rows in a source with the same ``doc_id`` (including null) and text are
    sampled separately. Other columns are ignored, and empty input produces empty output.
    """
    sized_docs = materialize(_with_sizes(docs))
    sized_docs = _disambiguate_duplicates(
        sized_docs, _find_duplicate_identities(sized_docs)
    )
    return _with_copies(
        sized_docs, _compute_cutoffs(sized_docs, config), config
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "stratum.source",
        "copies",
        "inclusion",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mixed corpus by replicating each full row according to ``compute_mix_decisions``.

    Rows are shuffled in a deterministic pseudorandom order to interleave sources and copies.
    """
    sized_docs = materialize(_with_sizes(docs))
    duplicate_keys = _find_duplicate_identities(sized_docs)
    full_rows = _disambiguate_duplicates(
        _with_sizes(docs, struct("*").alias("row")),
        duplicate_keys,
        xxhash64(to_json("row")),
    )
    return (
        _with_copies(
            full_rows,
            _compute_cutoffs(
                _disambiguate_duplicates(sized_docs, duplicate_keys), config
            ),
            config,
        )
        .select("identity", "row", posexplode(expr("array_repeat(true, int(copies))")))
        .select("row", xxhash64("pos", "identity", lit(config.seed)).alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*")
    )
