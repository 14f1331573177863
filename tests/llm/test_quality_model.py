"""Test the ordinal quality model on synthetic graded texts and on held-out labels."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gapatlas.llm import queries
from gapatlas.llm.documents import is_held_out
from gapatlas.llm.graded_examples import build_graded_examples
from gapatlas.llm.quality_model import (
    _make_loss_fn,
    drop_low_grades,
    fit_quality_model,
    grade_documents,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    add_conflicting_columns,
    words_of,
)
from tests.support import make_df, collect_rows

RATING_SCALE = (1, 2, 4, 5)


def make_graded_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, grade) pairs in which lower grades have a higher proportion of spam words."""
    rng = random.Random(seed)
    grades = rng.choices(RATING_SCALE, k=count)
    spam_rates = {1: 0.9, 2: 0.6, 4: 0.3, 5: 0.0}
    return [
        (
            " ".join(
                rng.choice(
                    ["WIN!!", "cash$$"]
                    if rng.random() < spam_rates[grade]
                    else "abcdefgh"
                )
                for _ in range(80)
            ),
            grade,
        )
        for grade in grades
    ]


def fit(spark, examples, **options):
    docs = documents(spark, enumerate(text for text, _ in examples))
    ratings = make_df(
        spark, "doc_id long, grade int", enumerate(grade for _, grade in examples)
    )
    return fit_quality_model(docs, ratings, RATING_SCALE, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [
            *make_graded_texts(1, 400),
            (None, 1),
            ("unrated", None),
            ("off the scale", 3),
        ],
    )


def test_predictions_match_held_out_ratings(spark, model):
    texts, grades = map(np.array, zip(*make_graded_texts(2, 200)))
    predictions = (
        grade_documents(documents(spark, enumerate(texts)), model, min_grade=4)
        .toPandas()
        .sort_values("doc_id")
    )
    assert (np.diff(model.thresholds) > 0).all()
    assert np.abs(predictions.expected_grade - grades).mean() < 0.15
    assert (predictions.kept == (grades >= 4)).mean() > 0.97


def test_loss_matches_negative_log_likelihood_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((30, 5))
    levels = rng.integers(0, 4, 30)
    params = rng.normal(size=8)

    def reference_loss(params: np.ndarray) -> float:
        thresholds = params[5] + np.cumsum([0, *np.log1p(np.exp(params[6:]))])
        tail_probs = [
            [1, *(1 / (1 + np.exp(thresholds - score))), 0]
            for score in features @ params[:5]
        ]
        return -sum(
            np.log(probs[level] - probs[level + 1])
            for probs, level in zip(tail_probs, levels)
        )

    examples = pa.table(
        {
            "label": np.take(RATING_SCALE, levels),
            "buckets": [np.arange(5)] * 30,
            "shares": list(features),
        }
    )
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert _make_loss_fn(examples, list(RATING_SCALE))(params) == pytest.approx(
        [reference_loss(params), *numerical_gradient], rel=1e-6
    )


def test_distributed_training_matches_local_training(spark):
    local, distributed = (
        fit(spark, make_graded_texts(4, 60), n_buckets=64, steps=5, local_entries=n)
        for n in (10**6, 0)
    )
    assert [*distributed.thresholds, *distributed.weights] == pytest.approx(
        [*local.thresholds, *local.weights]
    )


def test_expected_grade_is_sum_of_decreasing_tail_probabilities(spark, model):
    docs = documents(spark, [(1, "a b WIN!! c cash$$ d WIN!! e f g")])
    rows = [
        grade_documents(docs, model, min_grade).first() for min_grade in range(1, 7)
    ]
    tail_probs = [row.tail_probability for row in rows]
    assert tail_probs == sorted(tail_probs, reverse=True)
    assert (tail_probs[0], tail_probs[-1]) == (1, 0)
    assert sum(tail_probs) == pytest.approx(rows[0].expected_grade)


def test_edge_case_rows_are_graded_and_blank_texts_get_lowest_grade(spark, model):
    docs = documents(spark, make_edge_case_rows())
    predictions = grade_documents(docs, model, min_grade=2).collect()
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    for row, (_, text) in zip(predictions, make_edge_case_rows()):
        assert (
            1 < row.expected_grade <= 5 if words_of(text) else row[1:] == (1, 0, False)
        )
    expected_rows = [
        input_row
        for row, input_row in zip(predictions, make_edge_case_rows())
        if row.kept
    ]
    assert collect_rows(drop_low_grades(docs, model, min_grade=2)) == collect_rows(
        documents(spark, expected_rows)
    )
    assert grade_documents(docs.limit(0), model, min_grade=2).isEmpty()


@pytest.mark.parametrize(
    ("examples", "max_examples"), [([], 10), (make_graded_texts(3, 20), 0)]
)
def test_empty_training_set_gives_uniform_grade_distribution(
    spark, examples, max_examples
):
    model = fit(spark, examples, max_examples=max_examples)
    assert not model.weights.any()
    assert 1 / (1 + np.exp(model.thresholds)) == pytest.approx(
        [0.75, 0.5, 0.25], abs=0.01
    )


def test_query_separates_held_out_low_quality_text_from_prose(spark, corpus):
    labeled_pdf = (
        queries.quality_grades(spark, corpus)
        .toPandas()
        .merge(pd.read_parquet(f"{corpus}/labels.parquet"))
    )
    retention_rates = labeled_pdf[labeled_pdf.held_out].groupby("quality").kept.mean()
    assert retention_rates[1] > 0.98
    assert retention_rates[0] < 0.15


def collect_graded_examples(
    spark, labeled_texts: list[tuple[str | None, int | None]]
) -> list[tuple[str, int]]:
    docs = add_conflicting_columns(
        documents(spark, enumerate(text for text, _ in labeled_texts)),
        ("grade", "filler", "quality"),
    )
    labels = make_df(
        spark,
        "doc_id long, quality int",
        enumerate(label for _, label in labeled_texts),
    )
    return sorted(
        collect_rows(
            build_graded_examples(docs, labels, top_grade=3), "text", "grade"
        ).elements()
    )


def test_blended_example_retains_prose_in_proportion_to_grade(spark):
    prose = [("é" * 30 * size, 1) for size in range(1, 41)]
    examples = collect_graded_examples(
        spark,
        [
            *prose,
            *prose,
            ("$$ !!", 0),
            (None, 0),
            ("unmarked", None),
            ("off the scale", 2),
        ],
    )
    assert sorted(len(text) for text, _ in examples) == [0, 5, *range(30, 1201, 30)]
    assert {grade for _, grade in examples} == {0, 1, 2, 3}
    for text, grade in examples:
        assert (
            not grade
            or text == ("é" * (len(text) * grade // 3) + " $$ !!" * 200)[: len(text)]
        )


def test_prose_is_unchanged_when_all_low_quality_texts_are_blank(spark):
    prose = [f"text {number}" for number in range(10)]
    assert collect_graded_examples(
        spark, [(" ", 0), *((text, 1) for text in prose)]
    ) == [(" ", 0), *((text, 3) for text in prose)]
    assert collect_graded_examples(spark, []) == []


def test_expected_grades_approximate_labels_on_held_out_blended_examples(spark, corpus):
    docs, labels = (
        queries.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    model = queries.fit_quality_model_from_labels(docs, labels.where(~is_held_out()))
    held_out_df = build_graded_examples(
        docs, labels.where(is_held_out()), queries.PROSE
    )
    predictions = (
        grade_documents(held_out_df, model, queries.MOSTLY_PROSE)
        .join(held_out_df.drop("text"), "doc_id")
        .toPandas()
    )
    assert list(predictions.groupby("grade").expected_grade.mean()) == pytest.approx(
        queries.GRADES, abs=0.25
    )
