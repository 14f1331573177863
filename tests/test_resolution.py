"""Tests for outlet record cleaning, rule matching and merchant resolution."""

import random
import string
from collections import Counter
from functools import cache

import pytest

from gapatlas.operators import matching
from gapatlas.operators.countries import Countries
from tests.samples import REGIONS, make_outlet, make_rule
from tests.support import make_df, make_models, collect_rows, table


def test_countries_are_normalized_and_aliases_apply_once(spark):
    expected = {
        " norland (S) (old) ": "NORLAND",
        "n.l.": "NORLAND",
        "nl": "NORLAND",
        "Nor (x)land": "NORLAND",
        "Straße": "STRASSE",
        "\tIsla": "\tISLA",
        "Isla (open": "ISLA (OPEN",
        "n/a": None,
        "(D)": None,
        None: None,
    }
    raw_df = make_df(spark, "raw string", [(raw,) for raw in expected])
    canonical_df = Countries(table(spark, "country_regions", REGIONS)).canonicalize(
        raw_df, "raw"
    )
    assert collect_rows(canonical_df, "raw", "country") == Counter(expected.items())


def test_name_markers_flag_terminal_as_decommissioned(spark):
    decommissioned_names = [
        "### shop",
        "*shop",
        "Shop TEST1",
        "Decommissioned",
        "shop dnu*",
        "DO NOT USE",
        "closed_",
        "étest",
    ]
    active_names = [
        "contest",
        "enclosed",
        "shop #4",
        "tests",
        " #1",
        "dnu",
        "a\n#b",
        "",
    ]
    outlets = [
        make_outlet("u", "closed", customer_name=name)
        for name in decommissioned_names + active_names
    ]
    staged_df = make_models(spark, outlets=outlets).staged_outlets
    assert collect_rows(
        staged_df.filter("is_decommissioned"), "customer_name"
    ) == Counter(decommissioned_names)


def test_row_id_distinguishes_null_from_empty_and_avoids_encoding_collisions(spark):
    locations = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("-", "a"),
        ("1:a", None),
        (None, None),
        ("a", ""),
    ]
    outlets = [
        make_outlet("u", f"name {index}", city=city, store=store)
        for index, (city, store) in enumerate(locations)
    ]
    staged_df = make_models(
        spark, outlets=[*outlets, make_outlet("nameless", None)]
    ).staged_outlets
    assert sorted(collect_rows(staged_df, "row_id").values()) == [1] * 6 + [2]


@cache
def covers(pattern: str, text: str) -> bool:
    if pattern.startswith("%"):
        return any(
            covers(pattern[1:], text[offset:]) for offset in range(len(text) + 1)
        )
    if not pattern or not text:
        return pattern == text
    return pattern[0] in ("_", text[0]) and covers(pattern[1:], text[1:])


def reference_rule_matches(text, country, mode, pattern, scope) -> bool:
    if scope is not None and country not in scope.upper().split("|"):
        return False
    pattern = pattern.lower()
    if mode == "ilike":
        return covers(pattern, text)

    def is_word_boundary(character: str) -> bool:
        return not (character.isascii() and character.isalnum())

    match_contexts = [
        (text[:i], text[i + len(pattern) :])
        for i in range(len(text) + 1)
        if text.startswith(pattern, i)
    ]
    return any(
        (
            mode == "word"
            and is_word_boundary(before[-1:])
            and is_word_boundary(after[:1])
        )
        or (mode == "prefix" and is_word_boundary(before[-1:]))
        or (mode == "leading" and (before == "" or before.endswith("| ")))
        for before, after in match_contexts
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "limit_bytes"), [(2**23, 2**26), (2**13, 2**26), (2**13, 0)]
)
def test_indexed_matching_equals_brute_force(
    spark, configure, chunk_bytes, limit_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(7)
    fragments = [
        "a",
        "a",
        "ab",
        "aab",
        "1",
        " ",
        "| ",
        "é",
        "𝔘",
        ".",
        "\\",
        "%",
        "_",
        "\n",
        "[",
        "$",
    ]

    def make_random_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    records = [
        (make_random_text(9), rng.choice(["NIGER", "NIGERIA", None]))
        for _ in range(150)
    ]
    rules = [
        (
            rng.choice([*matching.MATCH_MODES, "ilike", "regex", None]),
            rng.choice(["{}", "{}", "%{}%", "{}%", "%{}%a%"]).format(
                make_random_text(3).replace("b", "B")
            ),
            rng.choice([None, None, "nigeria", "Chad|Niger", " NIGER", ""]),
        )
        for _ in range(300)
    ]
    hits_df = matching.rule_hits(
        make_df(spark, "match_text string, country string", records),
        make_df(
            spark, "match_mode string, pattern string, country_scope string", rules
        ),
        chunk_bytes,
        limit_bytes,
    )
    expected = Counter(
        record + rule
        for record in records
        for rule in rules
        if reference_rule_matches(*record, *rule)
    )
    assert len(expected) > 500
    assert collect_rows(hits_df) == expected


def test_literal_matches_once_for_any_length_and_offset(spark):
    literals = [
        base[:length]
        for base in ("abcdefgh", "aaaaaaaa", "éa语bc")
        for length in range(1, len(base) + 1)
    ]
    texts = {
        "-" * offset + literal * repeats
        for literal in literals
        for offset in range(7)
        for repeats in (1, 2)
    }
    patterns = {("ilike", f"%{literal}%") for literal in literals} | {
        ("word", literal) for literal in literals
    }
    hits_df = matching.rule_hits(
        make_df(
            spark,
            "match_text string, country string",
            [(text, None) for text in (*texts, None)],
        ),
        make_df(
            spark,
            "match_mode string, pattern string, country_scope string",
            [(*rule, None) for rule in patterns],
        ),
    )
    assert collect_rows(hits_df, "match_text", "match_mode", "pattern") == Counter(
        (text, *rule)
        for text in texts
        for rule in patterns
        if reference_rule_matches(text, None, *rule, None)
    )


def rules_tried_per_record(records_df, rules_df) -> float:
    probes_df, anchors_df, _ = matching.build_anchor_index(records_df, rules_df, 2**23)
    return (
        probes_df.join(anchors_df, probes_df["_probe"] == anchors_df["_anchor"]).count()
        / records_df.count()
    )


def test_anchor_index_prunes_candidates_for_many_short_rules(spark):
    rng = random.Random(5)
    alphabet = string.ascii_lowercase + string.digits + "é"

    def make_random_word(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    lengths = rng.choices(range(1, 5), (1, 10, 30, 30), k=5000)
    templates = [("word", "{}"), ("prefix", "{}"), ("leading", "{}"), ("ilike", "%{}%")]
    rules = [
        (mode, template.format(make_random_word(length)), None)
        for length, (mode, template) in zip(lengths, templates * 1250)
    ]
    records = [
        (
            f"{make_random_word(7)} | {rng.choice(rules)[1].strip('%')} {make_random_word(2)}",
            None,
        )
        for _ in range(200)
    ]
    records_df = make_df(
        spark, "match_text string, country string", [*records, ("", None), (None, None)]
    )
    rules_df = make_df(
        spark, "match_mode string, pattern string, country_scope string", rules
    )
    assert collect_rows(matching.rule_hits(records_df, rules_df)) == Counter(
        record + rule
        for record in records
        for rule in rules
        if rule[1].strip("%") in record[0] and reference_rule_matches(*record, *rule)
    )
    assert rules_tried_per_record(records_df, rules_df) < 50


@pytest.mark.parametrize("count", [500, 3000])
def test_rules_with_common_prefix_use_selective_anchors(spark, count):
    names = [f"grand hotel {7919 * number:08x} and spa" for number in range(count)]
    records = [
        (f"{'-' * offset}{name}, {name}", None)
        for offset, name in enumerate(names[:60])
    ]
    records_df = make_df(
        spark, "match_text string, country string", [*records, (names[70][9:], None)]
    )
    rules_df = table(
        spark, "brand_rules", [make_rule(name, f"%{name}%") for name in names]
    )
    assert collect_rows(
        matching.rule_hits(records_df, rules_df), "merchant"
    ) == Counter(names[:60])
    assert rules_tried_per_record(records_df, rules_df) < 25


def test_pattern_with_many_wildcards_handles_long_repetitive_text(spark):
    records_df = make_df(
        spark,
        "match_text string, country string",
        [("la " * 5000 + suffix, None) for suffix in ("", "!")],
    )
    rules_df = table(spark, "brand_rules", [make_rule("Acme", "%la " * 9 + "%!")])
    assert matching.rule_hits(records_df, rules_df).count() == 1


RULES = [
    make_rule("Acme", "%acme%"),
    make_rule("Acme", "zip", "subbrand", "word", vertical="F&B"),
    make_rule("Acme", "%acme laundry%", "exclude"),
    make_rule("Bolt", "%bolt%"),
    make_rule("*", "%valet%", "exclude", country_scope="Norland"),
]
OUTLETS = [
    make_outlet("direct", "Acme Zip"),
    make_outlet("sub", "Zip"),
    make_outlet("shared", "Bolt at Acme"),
    make_outlet("half vetoed", "Bolt at Acme Laundry"),
    make_outlet("pooled", "Acme"),
    make_outlet("pooled", "renamed"),
    make_outlet("pool vetoed", "Acme"),
    make_outlet("pool vetoed", "Valet"),
    make_outlet("out of scope", "Bolt Valet", None),
]


def test_records_with_same_row_id_share_matches_and_exclusions(spark):
    resolved_df = make_models(
        spark, outlets=OUTLETS, brand_rules=RULES * 2
    ).brand_resolution
    assert collect_rows(
        resolved_df,
        "uid",
        "merchant",
        "vertical",
        "resolution_method",
        "merchants_at_location",
    ) == {
        ("direct", "Acme", "Retail", "DIRECT", "Acme"): 1,
        ("sub", "Acme", "Retail", "SUBBRAND", "Acme"): 1,
        ("shared", "Acme", "Retail", "DIRECT", "Acme + Bolt"): 1,
        ("shared", "Bolt", "Retail", "DIRECT", "Acme + Bolt"): 1,
        ("half vetoed", "Bolt", "Retail", "DIRECT", "Bolt"): 1,
        ("pooled", "Acme", "Retail", "DIRECT", "Acme"): 2,
        ("out of scope", "Bolt", "Retail", "DIRECT", "Bolt"): 1,
    }


def test_aggregated_outlet_counts_match_resolved_records(spark):
    outlets = [
        *OUTLETS * 2,
        make_outlet("pooled", "closed"),
        make_outlet(None, "Acme"),
        make_outlet(None, "Bolt", city=""),
    ]
    models = make_models(
        spark,
        outlets=outlets,
        brand_rules=[*RULES * 2, make_rule("Acme", "%%", None), make_rule(None, "%")],
    )
    columns = (
        "uid",
        "country",
        "city",
        "merchant",
        "vertical",
        "is_shared_location",
        "is_decommissioned",
    )
    record_counts = {
        row[:-1]: row[-1]
        for row in collect_rows(models.served_outlets, *columns, "records")
    }
    assert record_counts == collect_rows(models.brand_resolution, *columns)


def test_adding_exclusion_rule_never_adds_matches(spark):
    def collect_matches(rules):
        return collect_rows(
            make_models(spark, outlets=OUTLETS, brand_rules=rules).brand_resolution,
            "uid",
            "merchant",
        )

    assert collect_matches(
        [*RULES, make_rule("Bolt", "at", "exclude", "word")]
    ) < collect_matches(RULES)


def test_invalid_rules_are_reported(spark):
    rules = [
        *RULES,
        make_rule("Bolt", "b", "maybe"),
        make_rule("Bolt", "b", match_mode=None),
    ]
    assert set(collect_rows(make_models(spark, brand_rules=rules).rule_problems)) == {
        ("Acme", "several_verticals", "F&B, Retail"),
        ("Bolt", "unknown_rule_type", "maybe"),
        ("Bolt", "unknown_match_mode", "(missing)"),
    }


def test_footprint_counts_distinct_values_per_column(spark):
    outlets = [
        *[
            make_outlet(
                "same", "Acme", city="same", account_id="same", opportunity_id="o"
            )
        ]
        * 2,
        make_outlet("same", "Acme", customer_name="Acme closed", city="gone"),
        make_outlet("", "Acme Bolt", data_source="taxfree"),
        make_outlet(None, "Acme", "Sudia"),
        make_outlet("nowhere", "Acme", "unknown"),
    ]
    assert set(
        collect_rows(
            make_models(spark, outlets=outlets, brand_rules=RULES).internal_footprint
        )
    ) == {
        ("Acme", "Retail", "NORLAND", 2, 1, 1, 1, 1, 0, 1, 1, 1),
        ("Bolt", "Retail", "NORLAND", 1, 0, 0, 0, 0, 0, 1, 0, 1),
        ("Acme", "Retail", "SUDIA", 0, 0, 0, 0, 0, 0, 0, 0, 0),
    }
