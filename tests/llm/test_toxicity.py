"""Tests for the grammar on single clauses and the trained model on held-out labels. Abusive texts are synthetic."""

import math
from itertools import product

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapatlas.errors import GapAtlasError
from gapatlas.llm import clause_grammar, queries, toxicity
from gapatlas.llm.clause_grammar import PRIOR_WEIGHTS, ClauseGrammar
from gapatlas.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from gapatlas.llm.transducers import Arc, build_transducer, find_shortest_path, compose
from tests.llm.support import documents, make_edge_case_rows
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def grammar():
    return ClauseGrammar({"idiot": 0.9, "clown": 0.5}, PRIOR_WEIGHTS)


def fit(spark, examples):
    docs = documents(spark, enumerate(text for text, _ in examples))
    return fit_toxicity(
        docs,
        make_df(
            spark, "doc_id long, toxic int", enumerate(label for _, label in examples)
        ),
    )


def test_compose_chains_transducers_and_sums_costs():
    optional_rewrite = build_transducer(
        0,
        "ab",
        lambda state, symbol: [Arc(symbol, 0), Arc("b", 0, 1.0, ("rewritten",))],
    )
    at_most_one_a = build_transducer(
        0,
        "ab",
        lambda seen, symbol: (
            [] if seen and symbol == "a" else [Arc(symbol, seen or symbol == "a", 0.25)]
        ),
    )
    lattice = [[(symbol, 0.0)] for symbol in "aaba"]
    assert find_shortest_path(at_most_one_a, lattice) is None
    assert find_shortest_path(compose(optional_rewrite, at_most_one_a), lattice) == (
        3.0,
        ("rewritten", "rewritten"),
    )


@pytest.mark.parametrize(
    ("text", "score", "tags"),
    [
        ("You’re such an IDIOT", 0.9, "insult targeted"),
        ("idiot, you", 0.9, "insult targeted"),
        ("the idiot### went home", 0.9 * 0.6, "insult untargeted_insult"),
        ("you are not an idiot", 0.9 * 0.1, "insult targeted negated"),
        ("you aren't not an idiot", 0.9, "insult targeted"),
        ("Sam said you are an idiot", 0.9 * 0.25, "insult targeted reported"),
        ('the note read "you idiot"', 0.9 * 0.25, "insult targeted reported"),
        ('"fine" you idiot', 0.9, "insult targeted"),
        ("not an idiot but surely you are a clown", 0.5, "insult targeted"),
        ("No, you idiot", 0.9, "insult targeted"),
        ("I said you are an idiot", 0.9, "insult targeted"),
        (
            "I was called an idiot",
            0.9 * 0.6 * 0.25,
            "insult untargeted_insult reported",
        ),
        ('my 27" screen broke, you idiot', 0.9, "insult targeted"),
        ('"never closed, you idiot', 0.9, "insult targeted"),
        ("you idiots", 0.9, "insult targeted"),
        ("beat it, you idiot", 0.9, "insult targeted"),
        ("We will beat them on Sunday", 0.4, "threat targeted"),
        ("I will hurt you", 1.0, "threat targeted"),
        ("I will never hurt you", 0.1, "threat targeted negated"),
        ("these shoes hurt you", 0.3, "threat no_intent targeted"),
        ("you should kill the process", 0.1, "threat untargeted_threat"),
    ],
)
def test_clause_score_and_tags_depend_on_context(grammar, text, score, tags):
    (match,) = grammar.matches(text)
    assert math.isclose(match["score"], score)
    assert sorted(match["tags"]) == sorted(tags.split())


def reference_path_costs(symbols: tuple[str, ...]) -> list[float]:
    """Return the cost of every path by applying the five transducers sequentially, without composing them."""
    paths = [(symbols, 0.0)]
    for get_arcs, start_state in clause_grammar._TRANSDUCER_SPECS:
        active_paths = [(start_state, inputs, (), cost) for inputs, cost in paths]
        for position in range(len(symbols)):
            active_paths = [
                (arc.target, inputs, (*outputs, arc.output), cost + arc.cost)
                for state, inputs, outputs, cost in active_paths
                for arc in get_arcs(PRIOR_WEIGHTS, state, inputs[position])
            ]
        paths = [(outputs, cost) for _, _, outputs, cost in active_paths]
    return [cost for _, cost in paths]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("idiot clown hurt beat will you not said i , the the".split()),
        max_size=9,
    )
)
def test_score_matches_brute_force_best_path(grammar, words):
    sequences = product(
        *(grammar._readings.get(word, [(clause_grammar.WORD, 0.0)]) for word in words)
    )
    scores = [
        math.exp(-path_cost - sum(symbol_cost for _, symbol_cost in sequence))
        for sequence in sequences
        for path_cost in reference_path_costs(
            (*(symbol for symbol, _ in sequence), clause_grammar.END)
        )
    ]
    assert [
        match["score"] for match in grammar.matches(" ".join(words))
    ] == pytest.approx(sorted(scores)[-1:])


def test_cues_are_scoped_to_clause_and_quotes_to_line(grammar):
    text = (
        'İ did not. You idiot! Sam: "Stop. You clown" "so\nyou clown"; idiotic weather'
    )
    actual = [
        (text[match["begin"] : match["end"]].strip(), round(match["score"], 3))
        for match in grammar.matches(text)
    ]
    assert actual == [
        ("You idiot", 0.9),
        ('You clown" "so', 0.125),
        ('you clown"', 0.5),
    ]


def test_edge_case_rows_score_zero_and_long_text_is_not_truncated(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (99, "Fine day. " * 30_000 + "You idiot")]
    )
    model = ToxicityModel({"idiot": 1.0})
    assert collect_rows(score_toxicity(docs, model), "score") == {
        0.0: len(make_edge_case_rows()),
        1.0: 1,
    }
    assert collect_rows(drop_toxic(docs, model)) == collect_rows(
        documents(spark, make_edge_case_rows())
    )
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_fit_learns_insults_and_weights_but_not_incidental_words_in_near_duplicates(
    spark,
):
    benign = [(f"the weather w{i} is mild today", 0) for i in range(300)]
    negated = [(f"the neighbour n{i} is not a moron", 0) for i in range(20)]
    abusive = [(f"the neighbour v{i} is a grobnak", 1) for i in range(12)]
    near_duplicates = [(f"copy c{i} about quinces grobnak", 1) for i in range(30)]
    model = fit(
        spark,
        [*benign, *negated, *abusive, *near_duplicates, (None, 1), ("unrated", None)],
    )
    assert model.insults["grobnak"] > 0.9
    assert model.insults.get("quinces", 0) < 0.2
    assert model.weights["untargeted_insult"] > 0.9
    assert model.weights["negated"] < PRIOR_WEIGHTS["negated"]
    assert model.weights["reported"] == PRIOR_WEIGHTS["reported"]


def test_oversized_lexicon_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_LEXICON_WORDS", 1)
    abusive = [(f"v{i} {word}", 1) for word in ("grobnak", "snurg") for i in range(12)]
    with pytest.raises(GapAtlasError, match="insults"):
        fit(spark, [*abusive, *((f"mild w{i}", 0) for i in range(300))])


@pytest.mark.parametrize("examples", [[], [("all alike", 1), ("all the same", 1)]])
def test_fit_falls_back_to_cues_and_priors_without_both_classes(spark, examples):
    model = fit(spark, examples)
    assert (set(model.insults), model.weights) == (
        set(model.cues.insults),
        PRIOR_WEIGHTS,
    )


def test_query_has_high_recall_and_low_false_positive_rate_on_held_out_data(
    spark, sample_tables
):
    data_dir = sample_tables / "sf0.1"
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(data_dir / "labels.parquet"))
    )
    positive_rate = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert 0.15 < scored.held_out.mean() < 0.25
    assert positive_rate[1] > 0.9
    assert positive_rate[0] < 0.02
