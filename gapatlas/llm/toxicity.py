"""Score text toxicity at the clause level, using a grammar whose lexicon and weights are learned from labels."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from gapatlas.errors import GapAtlasError
from gapatlas.llm.clause_grammar import PRIOR_WEIGHTS, ClauseGrammar, CueLexicon
from gapatlas.llm.documents import sample_labelled_documents, text_or_empty
from gapatlas.sources.scratch import materialize

# The word pattern used by the grammar's tokenizer, in Java regex syntax.
_WORD_PATTERN = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)?"

# Priors: the weight of an insult, the prior strength as a pseudo-count of labelled texts, the expected
# number of insults in a vocabulary, and their relative frequency in non-toxic texts.
_INSULT_WEIGHT = 0.9
_PRIOR_EXAMPLES = 2
_EXPECTED_INSULTS = 100
_BENIGN_USE_RATE = 0.05
_MIN_WEIGHT = 0.05
_CALIBRATION_SWEEPS = 10

# The lexicon is serialized to every task. Above this size, fitting fails rather than truncating it.
MAX_LEXICON_WORDS = 1_000_000

_CLAUSES_SCHEMA = (
    "array<struct<score double, tags array<string>, begin long, end long>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for insults and mitigating contexts, held as plain data that is easy to store or edit."""

    insults: Mapping[str, float]
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    cues: CueLexicon = CueLexicon()

    def clauses(self, text: Column) -> Column:
        """Extract a text's abusive clauses, each with its ``score``, ``tags``, ``begin`` and ``end``."""
        grammar = ClauseGrammar(self.insults, self.weights, self.cues)
        fields = {
            "score": pa.float64(),
            "tags": pa.list_(pa.string()),
            "begin": pa.int64(),
            "end": pa.int64(),
        }

        @arrow_udf(_CLAUSES_SCHEMA)
        def match_clauses(texts: pa.Array) -> pa.Array:
            return pa.array(
                [list(grammar.matches(value.as_py() or "")) for value in texts],
                pa.list_(pa.struct(fields)),
            )

        return match_clauses(text)


def _max_clause_score(clauses: Column) -> Column:
    return coalesce(array_max(clauses["score"]), lit(0.0))


def _fit_insult_weights(examples: DataFrame, cues: CueLexicon) -> dict[str, float]:
    """Fit weights for the known insults and add words that rarely occur outside toxic texts.

    Every rare word in a heavily duplicated toxic text looks like an insult. To correct for this, each toxic
    text is attributed to its word with the strongest evidence. For any other word, all texts attributed to
    the same word count as a single observation.
    """
    words = array_distinct(
        regexp_extract_all(
            F.replace(lower("text"), lit("’"), lit("'")), lit(_WORD_PATTERN), 0
        )
    )
    occurrences = examples.withColumn("example", xxhash64("text")).select(
        "example", "toxic", explode(words).alias("word")
    )
    counts = materialize(
        occurrences.groupBy("word").agg(
            count_if("toxic").alias("n_toxic"), count("*").alias("n")
        )
    )
    n_words, n_toxic, n_total = counts.agg(
        count("*"), F.sum("n_toxic"), F.sum("n")
    ).first()
    weight = (col("n_toxic") + _PRIOR_EXAMPLES * _INSULT_WEIGHT) / (
        col("n") + _PRIOR_EXAMPLES
    )
    seed_weights = dict.fromkeys(cues.insults, _INSULT_WEIGHT)
    if not n_toxic or n_toxic == n_total:
        return seed_weights

    # Evidence is the log-likelihood ratio of a word's counts: insult versus ordinary word.
    base_rate = n_toxic / n_total
    toxic_log_ratio = math.log((1 - _BENIGN_USE_RATE * (1 - base_rate)) / base_rate)
    evidence = col("n_toxic") * toxic_log_ratio + (
        col("n") - col("n_toxic")
    ) * math.log(_BENIGN_USE_RATE)
    candidates = counts.withColumn("evidence", evidence).filter(
        "n_toxic > 1 AND evidence > 0"
    )
    candidate_support = (
        occurrences.filter("toxic")
        .join(candidates, "word")
        .withColumn(
            "credited",
            expr("max(struct(evidence, word)) OVER (PARTITION BY example)")["word"],
        )
        .groupBy(*candidates.columns)
        .agg(
            expr(
                "count(DISTINCT if(credited = word, example, xxhash64(credited))) AS witnesses"
            )
        )
    )
    log_odds = expr("evidence * witnesses / n_toxic") + math.log(
        min(_EXPECTED_INSULTS / n_words, 0.01)
    )
    candidate_weights = candidate_support.select(
        "word", (weight / (1 + exp(-log_odds))).alias("weight")
    )
    learned_weights = materialize(
        candidate_weights.filter(col("weight") >= _MIN_WEIGHT)
    )
    if (n_learned := learned_weights.count()) > MAX_LEXICON_WORDS:
        raise GapAtlasError(
            f"The labels point to {n_learned} insults, but a lexicon holds {MAX_LEXICON_WORDS}."
        )
    updated_seed_weights = counts.filter(col("word").isin(list(seed_weights))).select(
        "word", weight
    )
    return {
        **dict(learned_weights.collect()),
        **seed_weights,
        **dict(updated_seed_weights.collect()),
    }


def _calibrate(model: ToxicityModel, examples: DataFrame) -> dict[str, float]:
    """Rescale each context weight so that scores match labels for texts whose top-scoring clause has that tag."""
    top_clauses = examples.select(
        "toxic", array_max(model.clauses(col("text"))).alias("clause")
    )
    # Safe to collect: one row per tag combination, a few dozen at most.
    tag_stats = (
        top_clauses.groupBy("clause.tags")
        .agg(count_if("toxic"), F.sum("clause.score"))
        .orderBy("tags")
        .collect()
    )
    weights = dict(model.weights)
    for _ in range(_CALIBRATION_SWEEPS):
        for name, prior in model.weights.items():
            observed = _PRIOR_EXAMPLES * prior
            expected = _PRIOR_EXAMPLES
            for tags, n_toxic, score_sum in tag_stats:
                if name in (tags or ()):
                    scale = math.prod(
                        weights[tag] / model.weights[tag]
                        for tag in tags
                        if tag in weights
                    )
                    observed = observed + n_toxic
                    expected = expected + score_sum * scale / weights[name]
            weights[name] = min(observed / expected, 1.0)
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    cues: CueLexicon = CueLexicon(),
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Learn the grammar's lexicon and weights from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Fitting uses at most ``max_examples`` labelled documents, sampled by a hash of the id, and keeps
    every insult found in them. Null labels are skipped and duplicate texts count once.
    Unless both classes are present, the lexicon contains only the ``cues``.
    """
    examples = sample_labelled_documents(
        docs, labels, "toxic", max_examples
    ).selectExpr("text", "label > 0 AS toxic")
    model = ToxicityModel(_fit_insult_weights(examples, cues), cues=cues)
    return replace(model, weights=_calibrate(model, examples))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, its maximum clause ``score`` (0 to 1) and all matched ``clauses``.

    The score depends only on ``text``, which is never truncated. Texts without a match, including null
    and empty ones, score 0. Each input row produces one output row, even with a null or duplicate
    ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    doc_clauses = docs.select("doc_id", model.clauses(text_or_empty()).alias("clauses"))
    return doc_clauses.select(
        "doc_id", _max_clause_score(col("clauses")).alias("score"), "clauses"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    return docs.filter(_max_clause_score(model.clauses(text_or_empty())) < threshold)
