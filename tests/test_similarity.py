"""Tests that check the fuzzy joins against brute-force pairwise comparison."""

import math
import random
import string
from collections import Counter
from itertools import combinations, permutations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapatlas.functions.similarity import best_matches, jaro_winkler_score
from gapatlas.operators import locations, name_index
from gapatlas.operators.locations import match_locations
from gapatlas.operators.name_index import NameIndex
from gapatlas.operators.spellings import find_similar_spellings
from tests.samples import make_fetch, make_outlet, make_rule
from tests.support import make_df, make_models, collect_rows

NAMES = st.text("aabbc é𝔘\x00", max_size=12)


@pytest.mark.parametrize(
    ("left", "right", "score"),
    [
        ("martha", "marhta", 96),
        ("dwayne", "duane", 84),
        ("dixon", "dicksonx", 81),
        ("é", "è", 0),
        ("", "", 0),
    ],
)
def test_known_scores(left, right, score):
    assert jaro_winkler_score(left, right) == score


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc d", min_size=1, max_size=14), st.text("abc d", min_size=1, max_size=14)
)
def test_scores_agree_with_duckdb(left, right):
    (similarity,) = duckdb.execute(
        "SELECT jaro_winkler_similarity(?, ?)", [left, right]
    ).fetchone()
    assert jaro_winkler_score(left, right) == math.floor(100 * similarity + 1e-9)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(NAMES, min_size=1, max_size=5), st.lists(NAMES, min_size=1, max_size=20)
)
def test_pruning_preserves_best_match(probes, candidates):
    scores = [
        [jaro_winkler_score(probe, name) for name in candidates] for probe in probes
    ]
    assert best_matches(probes, candidates) == [
        (max(row), row.index(max(row))) for row in scores
    ]


def test_tiled_and_indexed_matching_agree_with_brute_force(spark, many_partitions):
    rng = random.Random(11)

    def random_city():
        return rng.choice(
            [None, "", *["".join(rng.choices("aabcdéE", k=rng.randint(1, 6)))] * 20]
        )

    countries = ["BIG"] * 8 + ["SMALL", None]
    served_outlets = [
        (
            rng.choice(countries),
            rng.choice([None, *"123456789"]),
            random_city(),
            random_city(),
        )
        for _ in range(150)
    ]
    probes = {
        (rng.choice([*countries, "UNSERVED"]), random_city()) for _ in range(150)
    } | {("BIG", "zzz")}

    def find_best_match(country, name):
        def score(outlet):
            return jaro_winkler_score((name or "").lower(), (outlet[1] or "").lower())

        outlets = [row[1:] for row in served_outlets if country and row[0] == country]
        outlets.sort(
            key=lambda outlet: (
                -score(outlet),
                *((value is None, value) for value in outlet),
            )
        )
        return (*outlets[0], score(outlets[0])) if outlets else (None,) * 4

    resolved_df = make_df(
        spark, "country string, uid string, city string, store string", served_outlets
    )
    matched_df = match_locations(
        make_df(spark, "country string, city string", probes).selectExpr(
            "*", "'Acme' AS merchant"
        ),
        resolved_df.selectExpr("*", "'Acme' AS merchant", "'gateway' AS data_source"),
        names_per_tile=16,
    )
    assert collect_rows(matched_df.drop("merchant", "match_status")) == Counter(
        probe + find_best_match(*probe) for probe in probes
    )


@pytest.fixture
def scored_names(monkeypatch, tmp_path):
    """Return a callable that reports the served names scored by any tile or index."""
    log_path = tmp_path / "scored"
    log_path.touch()

    def best_matches_spy(probes, candidates):
        with log_path.open("a") as file:
            file.write("".join(f"{name}\n" for name in candidates))
        return best_matches(probes, candidates)

    monkeypatch.setattr(locations, "best_matches", best_matches_spy)
    monkeypatch.setattr(
        name_index,
        "jaro_winkler_score",
        lambda probe, name: best_matches_spy([probe], [name])[0][0],
    )
    return lambda: set(log_path.read_text().split())


def test_length_pruning_skips_long_candidates(spark, scored_names):
    market_exprs = "'Acme' AS merchant", "'BIG' AS country"
    served_df = make_df(
        spark,
        "uid string, city string",
        [("1", "harbour"), ("2", "harbourside-on-the-northern-cliffs")],
    )
    matched_df = match_locations(
        make_df(spark, "city string", [("harbor",)]).selectExpr("*", *market_exprs),
        served_df.selectExpr(
            "*", *market_exprs, "'gateway' AS data_source", "'' AS store"
        ),
        names_per_tile=1,
    )
    assert (
        set(collect_rows(matched_df, "matched_city")) == scored_names() == {"harbour"}
    )


def make_name_index(spark, names: list[str], **options) -> NameIndex:
    ranked_df = make_df(spark, "rank long, name string", enumerate(names))
    return NameIndex(ranked_df.selectExpr("*", "'A' AS market"), ["market"], **options)


def make_names_df(spark, names):
    return make_df(spark, "name string", zip(names)).selectExpr("*", "'A' AS market")


def test_index_finds_best_matches_and_breaks_ties_by_rank(spark):
    rng = random.Random(17)
    # Force collisions: "a", "A" and "!" map to the same bit, and the last two characters to the same prefix code.
    alphabet = "aaabcdeA! z\U00010061\U00020061"
    names = list(
        dict.fromkeys(
            "".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(900)
        )
    )
    served_names = list(
        dict.fromkeys([*names[:500], "ab" * 900, *map("".join, permutations("abcde"))])
    )
    probes = {*names[480:], "", "q", "ba" * 900, "edcbaa"}
    scores = {
        probe: [jaro_winkler_score(probe, name) for name in served_names]
        for probe in probes
    }
    assert sum(row.count(max(row)) > 1 for row in scores.values()) > 50
    nearest_df = make_name_index(spark, served_names, names_per_list=3).nearest(
        make_names_df(spark, probes)
    )
    assert collect_rows(nearest_df, "name", "score", "rank") == Counter(
        (probe, max(row), row.index(max(row))) for probe, row in scores.items()
    )


def test_candidate_pairs_grow_subquadratically_for_equal_length_names(spark):
    rng = random.Random(19)
    served_names = [
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(16_000)
    ]
    misspelt_names = [
        name.replace(rng.choice(name), rng.choice(string.ascii_lowercase), 1)
        for name in served_names
    ]

    def count_candidate_pairs(num_names: int) -> int:
        probes_df = make_names_df(spark, misspelt_names[: num_names // 4]).selectExpr(
            "*", "92 AS needed"
        )
        return make_name_index(spark, served_names[:num_names]).pairs(probes_df).count()

    small_pair_count = count_candidate_pairs(8_000)
    large_pair_count = count_candidate_pairs(16_000)
    assert large_pair_count < 2.75 * small_pair_count
    assert large_pair_count < 0.05 * 4_000 * 16_000


def test_location_gaps_score_only_markets_where_best_match_could_have_null_uid(
    spark, scored_names
):
    outlets = [
        make_outlet("1", "Acme", city="safe"),
        make_outlet("2", "Acme", "Sudia", city="known"),
        make_outlet(None, "Acme", "Sudia", city="ghost"),
    ]
    store_locations = [
        ("Norland", "far"),
        ("Sudia", "knowns"),
        ("Sudia", "ghosts"),
        ("Isla", "any"),
    ]
    page = make_fetch(
        1, [{"country": country, "city": city} for country, city in store_locations]
    )
    models = make_models(
        spark,
        brand_rules=[make_rule("Acme", "acme%")],
        outlets=outlets,
        locator_pages=[page],
        store_master=[],
    )
    assert set(
        collect_rows(
            models.location_gaps, "city", "served_locations_in_country", "gap_type"
        )
    ) == {
        ("ghosts", 2, "NEW_LOCATION_IN_KNOWN_COUNTRY"),
        ("any", 0, "NEW_COUNTRY"),
    }
    assert scored_names() == {"known", "ghost"}


@pytest.mark.parametrize(
    ("threshold", "crowded_above"), [(0.7, 10_000), (0.7, 1), (0.4, 3)]
)
def test_similar_spellings_match_brute_force_trigram_jaccard(
    spark, threshold, crowded_above
):
    rng = random.Random(13)
    brands = [
        "".join(rng.choices("ab𝔘", k=rng.randint(1, 9)))
        + rng.choice(["", "", " Outfitters ", " café"])
        for _ in range(600)
    ]
    record_counts = Counter(brand.strip(" ").lower() for brand in brands)
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in record_counts
        if len(name) >= 3
    }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    expected = Counter(
        (a, b, jaccard, record_counts[a], record_counts[b])
        for a, b, jaccard in pairs
        if jaccard >= threshold
    )
    assert len(expected) > 100
    actual_df = find_similar_spellings(
        make_df(spark, "brand string", zip([*brands, None, " "])),
        threshold,
        crowded_above,
    )
    assert collect_rows(actual_df) == expected
