"""Grade texts by ordinal regression with a cumulative logit link (McCullagh, 1980).

One weight vector over hashed features gives a text its merit, and rising thresholds turn that into
``P(grade > k) = sigmoid(merit - threshold[k])``. All grades share the weights, so these tail
probabilities never cross, and rare grades borrow strength from common ones.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from gapatlas.llm.batches import (
    hash_strings,
    list_array,
    raw_bytes,
    run_offsets,
    mix64,
    split_words,
    iter_text_chunks,
)
from gapatlas.llm.documents import sample_labelled_documents, text_or_empty
from gapatlas.llm.vectors import sum_over_batches
from gapatlas.sources.scratch import materialize

# Added to a text's length before features become shares of it, so that a few words prove little.
_PRIOR_WORDS = 5
_CURVATURE_PAIRS = 8
_ROW_BATCH_SIZE = 500


def _character_classes() -> np.ndarray:
    """Per byte: one class for small and non-ASCII letters, one for capitals, one for digits, and each mark its own."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[0x80:] = ord("a")
    return classes


def _extract_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each text's number of words, and four hash buckets per word.

    They stand for the lower-cased word, its shape, that shape after the one before it, and whether
    it repeats the word before it.
    """
    vocabulary, codes, offsets = split_words(texts)
    data, edges = raw_bytes(vocabulary)
    classes = _character_classes()
    shouted = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
    shapes = mix64(
        classes[data[edges[:-1]]] << 16 | classes[data[edges[1:] - 1]] << 8 | shouted
    )[codes]

    lengths = np.diff(offsets)
    follows = np.ones(len(codes), dtype=bool)
    follows[offsets[:-1][lengths > 0]] = False
    hashes = (
        hash_strings(pc.utf8_lower(vocabulary))[codes],
        shapes,
        mix64(shapes + 3 * np.roll(shapes, 1) * follows),
        (follows & (codes == np.roll(codes, 1))).astype(np.uint64),
    )
    return lengths, [(feature % n_buckets).astype(np.int64) for feature in hashes]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


@dataclass(frozen=True)
class QualityModel:
    """Ascending ``grades``, the ``thresholds`` between them, and the ``weights`` of the hash buckets."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def _at_least(self, texts: pa.Array) -> np.ndarray:
        """Per text and grade: the probability of that grade or a better one."""
        lengths, buckets = _extract_features(texts, len(self.weights))
        rows = np.repeat(np.arange(len(texts)), lengths)
        merit = np.bincount(
            rows, sum(self.weights[feature] for feature in buckets), len(texts)
        )
        tails = (
            _sigmoid((merit / (lengths + _PRIOR_WORDS))[:, None] - self.thresholds)
            * (lengths > 0)[:, None]
        )
        return np.column_stack([np.ones(len(texts)), tails])

    def assess(self, text: Column, min_grade: int) -> Column:
        """A struct of the ``expected_grade`` and the ``tail_probability`` of ``min_grade`` or better."""
        steps = np.diff(self.grades, prepend=0)
        wanted = np.searchsorted(self.grades, min_grade)

        @arrow_udf("expected_grade double, tail_probability double")
        def assessed(texts: pa.Array) -> pa.Array:
            at_least = np.zeros((len(texts), len(steps) + 1))
            for rows, chunk in iter_text_chunks(texts.fill_null("")):
                at_least[rows, :-1] = self._at_least(chunk)
            columns = [
                pa.array(at_least[:, :-1] @ steps),
                pa.array(at_least[:, wanted]),
            ]
            return pa.StructArray.from_arrays(
                columns, ["expected_grade", "tail_probability"]
            )

        return assessed(text)


def _build_sparse_rows(examples: DataFrame, n_buckets: int) -> DataFrame:
    """Each example's ``label``, ``buckets`` and ``shares``, with a ``digest`` to put them in a repeatable order."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                lengths, buckets = _extract_features(texts, n_buckets)
                base = np.repeat(np.arange(len(texts)) * n_buckets, lengths)
                cells = np.sort(np.concatenate([base + feature for feature in buckets]))
                runs = run_offsets(cells)
                row, bucket = np.divmod(cells[runs[:-1]], n_buckets)
                offsets = np.searchsorted(row, np.arange(len(texts) + 1))
                shares = np.diff(runs) / (lengths[row] + _PRIOR_WORDS)
                yield pa.record_batch(
                    {
                        "digest": hash_strings(texts).view(np.int64),
                        "label": batch["label"][rows],
                        "buckets": list_array(bucket.astype(np.int32), offsets),
                        "shares": list_array(shares.astype(np.float32), offsets),
                    }
                )

    return examples.mapInArrow(
        featurize, "digest long, label int, buckets array<int>, shares array<float>"
    )


def _ordered_thresholds(free: np.ndarray) -> np.ndarray:
    """The first is free and each later one adds a positive gap, which keeps them in order."""
    return np.cumsum(np.concatenate([free[:1], np.logaddexp(0, free[1:])]))


def _make_loss_fn(
    rows: pa.Table | pa.RecordBatch, scale: list[int]
) -> Callable[[np.ndarray], np.ndarray]:
    """For some ``_sparse_rows``, from weights and free thresholds: minus the log likelihood, then its gradient."""
    level = np.searchsorted(scale, rows["label"].to_numpy())
    row = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["buckets"]).to_numpy()
    )
    bucket, share = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("buckets", "shares")
    )

    def at(point: np.ndarray) -> np.ndarray:
        weights, free = np.split(point, [1 - len(scale)])
        cuts = np.concatenate([[-np.inf], _ordered_thresholds(free), [np.inf]])
        merit = np.bincount(row, weights[bucket] * share, len(level))
        at_least = _sigmoid(merit - cuts[level])
        above = _sigmoid(merit - cuts[level + 1])
        likelihood = np.maximum(
            at_least
            * _sigmoid(cuts[level + 1] - merit)
            * -np.expm1(-np.diff(cuts))[level],
            1e-300,
        )
        squeeze = (
            np.exp(-np.diff(cuts)) / np.maximum(-np.expm1(-np.diff(cuts)), 1e-300)
        )[level]
        by_cut = np.bincount(level, 1 - at_least + squeeze, len(cuts)).astype(float)
        by_cut -= np.bincount(level + 1, above + squeeze, len(cuts))
        by_gap = np.cumsum(by_cut[-2:0:-1])[::-1]
        by_gap[1:] *= _sigmoid(free[1:])
        by_weight = np.bincount(
            bucket, (at_least + above - 1)[row] * share, len(weights)
        )
        return np.concatenate([[-np.log(likelihood).sum()], by_weight, by_gap])

    return at


def _make_distributed_loss_fn(
    rows: DataFrame, scale: list[int], local_entries: int
) -> Callable[[np.ndarray], np.ndarray]:
    """``_loss`` summed by the executors, a job per call, unless the rows are measured to be few enough to collect."""
    if (
        rows.selectExpr("coalesce(sum(size(buckets) + 1), 0)").first()[0]
        <= local_entries
    ):
        collected = rows.toArrow().sort_by(
            [("digest", "ascending"), ("label", "ascending")]
        )
        parts = [
            _make_loss_fn(batch, scale)
            for batch in collected.to_batches(_ROW_BATCH_SIZE)
        ]
        return lambda point: sum(
            (part(point) for part in parts), np.zeros(1 + len(point))
        )

    def at(point: np.ndarray) -> np.ndarray:
        return sum_over_batches(
            rows, lambda batch: _make_loss_fn(batch, scale)(point), (1 + len(point),)
        )

    return at


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Limited-memory BFGS with backtracking, for an objective that returns its value and gradient."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_CURVATURE_PAIRS
    )
    value, gradient = objective(point)
    for _ in range(steps):
        direction, loads = -gradient, []
        for move, change, curvature in reversed(history):
            loads.append(move @ direction / curvature)
            direction -= loads[-1] * change
        if history:
            direction *= history[-1][2] / (history[-1][1] @ history[-1][1])
        for move, change, curvature in history:
            direction += (loads.pop() - change @ direction / curvature) * move
        if gradient @ direction > -1e-8:
            break
        while (trial := objective(point + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if (curvature := direction @ (trial[1] - gradient)) > 0:
            history.append((direction, trial[1] - gradient, curvature))
        point, (value, gradient) = point + direction, trial
    return point


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: tuple[int, ...],
    max_examples: int = 10_000,
    n_buckets: int = 2**16,
    penalty: float = 0.02,
    steps: int = 60,
    local_entries: int = 5_000_000,
) -> QualityModel:
    """Fit the model to ``ratings`` (``doc_id``, ``grade``) on the scale ``grades`` by penalised maximum likelihood.

    The fit uses at most ``max_examples`` rated documents, picked by a hash of the id. Each step
    sends the weights to the executors and gets back one gradient. Only if the sparse features have
    ``local_entries`` entries or fewer, 8 bytes each, are they collected to save those jobs. Ratings
    that are null or off the scale are skipped, and copies of a text count once per grade. Every
    grade also gets one featureless example, so a grade that nobody gave, or no rating at all, still
    yields a model: with none, all grades are equally likely.
    """
    scale = sorted(set(grades))
    if len(scale) < 2:
        raise ValueError("A scale has at least two grades.")
    examples = sample_labelled_documents(
        docs, ratings.filter(col("grade").isin(scale)), "grade", max_examples
    )
    of_examples = _make_distributed_loss_fn(
        materialize(_build_sparse_rows(examples, n_buckets)), scale, local_entries
    )
    of_prior = _make_loss_fn(
        pa.Table.from_pylist(
            [{"label": one, "buckets": [0], "shares": [0.0]} for one in scale]
        ),
        scale,
    )
    n_examples = examples.count() + len(scale)

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        total = of_examples(point) + of_prior(point)
        weights = point[:n_buckets]
        total[0] += penalty / 2 * (weights @ weights)
        total[1 : 1 + n_buckets] += penalty * weights
        return total[0] / n_examples, total[1:] / n_examples

    best = _minimize_lbfgs(objective, np.zeros(n_buckets + len(scale) - 1), steps)
    return QualityModel(
        np.array(scale), _ordered_thresholds(best[n_buckets:]), best[:n_buckets]
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Per row: ``doc_id``, ``expected_grade``, the ``tail_probability`` of ``min_grade`` or better, and ``kept``.

    A row is kept if that probability is ``min_probability`` or more. Only the ``text`` counts, and
    all of it. A text without words, null included, has the lowest grade for certain. Every row gives
    a row, also with a null or repeated ``doc_id``. Other columns are ignored, and no rows give no rows.
    """
    assessed = docs.select(
        "doc_id", model.assess(text_or_empty(), min_grade).alias("assessed")
    )
    return assessed.select("doc_id", "assessed.*").withColumn(
        "kept", col("tail_probability") >= min_probability
    )


def drop_low_grades(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """The rows, with all their columns, that ``grade_documents`` keeps."""
    return docs.filter(
        model.assess(text_or_empty(), min_grade)["tail_probability"] >= min_probability
    )
