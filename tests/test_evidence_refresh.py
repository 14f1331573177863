"""Tests for validating and upserting evidence candidates."""

import random
from collections import Counter

import pytest

from gapatlas.errors import SchemaError
from gapatlas.operators import upsert
from gapatlas.operators.candidates import (
    BRAND_TOTALS,
    COUNTRY_UNITS,
    find_candidate_issues,
)
from gapatlas.plans import evidence_refresh
from gapatlas.queries import evidence
from gapatlas.sources.inputs import Inputs
from gapatlas.sources.warehouse import Warehouse
from tests.samples import SAMPLE_TABLES, make_candidate, make_rule
from tests.support import make_df, collect_rows, table, write_inputs

BASE_SCHEMA = "entry_id long, merchant string, country string, note string"
CANDIDATE_SCHEMA = "candidate_id long, merchant string, country string, note string"


def test_each_validation_rule_reports_its_issue_code(spark):
    cases = [
        ({"external_units": "0", "as_of_period": "2024-99"}, None),
        ({"merchant": "\xa0Acme\t", "source_url": "HTTP://a.b c"}, None),
        ({"external_units": "-1"}, "bad_units"),
        ({"external_units": "1.5"}, "bad_units"),
        ({"external_units": "٣"}, "bad_units"),
        ({"as_of_period": "24-01"}, "bad_period"),
        ({"as_of_period": "2024-01-02-03"}, "bad_period"),
        ({"source_url": "ftp://a.example"}, "bad_url"),
        ({"source_url": "https://a\xa0b.example"}, "bad_url"),
        ({"source_url": None}, "bad_url"),
        ({"source_tier": "a"}, "bad_tier"),
        ({"merchant": "acme"}, "unknown_merchant"),
        ({"merchant": "*"}, "unknown_merchant"),
        ({"kind": "franchisees", "source_tier": "D", "external_units": "x"}, None),
        ({"kind": "Franchisees"}, "unknown_kind"),
    ]
    rows = [
        make_candidate(
            candidate_id, "country_units", external_units="5", source_tier="A"
        )
        | overrides
        for candidate_id, (overrides, _) in enumerate(cases)
    ]
    rules = table(
        spark, "brand_rules", [make_rule("Acme", "a"), make_rule("*", "b", "exclude")]
    )
    actual = collect_rows(
        find_candidate_issues(table(spark, "evidence_candidates", rows), rules),
        "candidate_id",
        "issue",
    )
    assert actual == {
        (candidate_id, issue): 1
        for candidate_id, (_, issue) in enumerate(cases)
        if issue
    }


def test_rejects_input_missing_column_required_for_its_kind(spark):
    rules = table(spark, "brand_rules", [make_rule("Acme", "a")])
    candidates_df = table(
        spark, "evidence_candidates", [make_candidate(1, "franchisees")]
    )
    assert find_candidate_issues(candidates_df.drop("external_units"), rules).isEmpty()
    with pytest.raises(SchemaError, match="operator_name"):
        find_candidate_issues(candidates_df.drop("operator_name"), rules)


def test_upsert_rejects_column_not_in_base_schema(spark):
    candidates_df = make_df(spark, f"{CANDIDATE_SCHEMA}, gossip string", [])
    with pytest.raises(SchemaError, match="gossip"):
        upsert.upsert(make_df(spark, BASE_SCHEMA, []), candidates_df, COUNTRY_UNITS)


def reference_upsert(base, candidates):
    def merge_key(row):
        return tuple((value or "").strip().upper() for value in row[1:3])

    merged = [(row[0], *(value or None for value in row[1:])) for row in sorted(base)]
    index_by_key = {merge_key(row): index for index, row in enumerate(merged)}
    outcomes = {}
    for row in sorted(candidates):
        if merge_key(row) not in index_by_key:
            index_by_key[merge_key(row)] = len(merged)
            merged.append((None, *(value or None for value in row[1:])))
            outcomes[row[0]] = "added"
            continue
        before = merged[index_by_key[merge_key(row)]]
        after = merged[index_by_key[merge_key(row)]] = (
            before[0],
            *(new or old for new, old in zip(row[1:], before[1:])),
        )
        outcomes[row[0]] = "unchanged" if after == before else "updated"
    return Counter(merged), Counter(outcomes.items())


def test_upsert_matches_sequential_reference(spark, many_partitions):
    rng = random.Random(3)

    def generate_values(merchants):
        country = rng.choice(["x", "x", "x", "x", " X", "y", "", None])
        return (
            rng.choice(merchants),
            country,
            rng.choice(["1", "2", " ", *[""] * 20, *[None] * 20]),
        )

    base = [(entry_id, *generate_values(["a", "A", "b"])) for entry_id in range(12)]
    candidate_ids = rng.sample(range(-500, 500), 400)
    candidates = [
        (candidate_id, *generate_values(["a"] * 12 + ["a\t", "b", "c", "d"]))
        for candidate_id in candidate_ids
    ]
    base_df = make_df(spark, BASE_SCHEMA, base)
    candidates_df = make_df(spark, CANDIDATE_SCHEMA, candidates)
    expected_table, expected_outcomes = reference_upsert(base, candidates)

    merged = upsert.upsert(base_df, candidates_df, COUNTRY_UNITS)
    assert collect_rows(merged) == expected_table
    assert (
        collect_rows(upsert.upsert(merged, candidates_df, COUNTRY_UNITS))
        == expected_table
    )
    outcomes = upsert.classify_upsert_outcomes(
        upsert.build_upsert_steps(base_df, candidates_df, COUNTRY_UNITS)
    )
    assert collect_rows(outcomes, "candidate_id", "outcome") == expected_outcomes


def test_in_place_refresh_is_visible_to_next_build(spark, tmp_path):
    common_fields = {
        "source_tier": "B",
        "granularity": "country",
        "source_id": "filings",
    }
    candidates = [
        make_candidate(
            1,
            "country_units",
            merchant=" Acme ",
            country="sudia",
            external_units="\t30",
            **common_fields,
        ),
        make_candidate(
            2,
            "country_units",
            batch_id=7,
            country="Isla",
            external_units="4",
            **common_fields,
        ),
        make_candidate(
            3,
            "country_units",
            batch_id=7,
            country="Norland",
            external_units="many",
            **common_fields,
        ),
    ]
    data_dir = write_inputs(tmp_path, **SAMPLE_TABLES, evidence_candidates=candidates)
    first_result = collect_rows(
        evidence.refresh_country_units(spark, data_dir, data_dir)
    )
    assert (
        collect_rows(evidence.refresh_country_units(spark, data_dir, data_dir))
        == first_result
    )
    assert set(
        collect_rows(
            evidence.published_markets(spark, data_dir),
            "merchant",
            "country",
            "external_units",
        )
    ) == {
        ("Acme", "NORLAND", 12),
        ("Acme", "SUDIA", 30),
        ("Bolt", "ISLA", 20),
    }
    rejections = Warehouse(spark, data_dir).read(evidence_refresh.REJECTIONS_TABLE)
    assert collect_rows(rejections) == {(3, 7, "country_units", "bad_units"): 1}


def test_csv_file_is_applied_as_single_batch_in_row_order(spark, tmp_path):
    csv_path = tmp_path / "proposed.csv"
    csv_path.write_text(
        "merchant,unit_type,brand_total_units,source_url,as_of_period,source_tier\n"
        "Acme,shops,25,https://a.example/1,2026,A\n"
        "Acme,,30+,https://a.example/2,2026,A\n"
    )
    inputs = Inputs(spark, write_inputs(tmp_path, **SAMPLE_TABLES))
    merged = evidence_refresh.refresh_from_file(
        inputs, Warehouse(spark), BRAND_TOTALS, str(csv_path)
    )
    assert set(
        collect_rows(
            merged,
            "merchant",
            "unit_type",
            "brand_total_units",
            "brand_total_countries",
        )
    ) == {
        ("Acme", "shops", "30+", "2"),
        ("Bolt", None, "21", "4"),
    }
