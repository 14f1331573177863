"""Tests for the data quality checks on deliberately invalid rows, since an empty result alone proves little."""

import pytest

from gapatlas.operators import quality
from gapatlas.operators.rule_audit import find_exclusion_violations
from tests.samples import LOADED_AT, make_rule
from tests.support import make_df, collect_rows, table


@pytest.fixture(scope="module")
def defective(spark):
    rows = [
        ("a | b", "c"),
        ("a", "b | c"),
        ("a", "A"),
        ("a", "A"),
        ("", None),
        ("", None),
        (None, ""),
    ]
    return make_df(spark, "name string, tier string", rows)


def test_null_counts_exclude_empty_strings(defective):
    assert set(collect_rows(quality.null_counts(defective, "t", ["name", "tier"]))) == {
        ("t", "name", 1),
        ("t", "tier", 2),
    }


def test_composite_keys_are_compared_column_by_column(defective):
    assert collect_rows(quality.repeated_keys(defective, "t", ["name", "tier"])) == {
        ("t", "name,tier", "a | A", 2): 1
    }


def test_reports_values_not_in_accepted_list_or_table(spark, defective):
    for accepted in (
        ["A", "C"],
        make_df(spark, "allowed string", [("A",), ("C",), (None,)]),
    ):
        violations_df = quality.find_unaccepted_values(defective, "t", "tier", accepted)
        assert set(collect_rows(violations_df, "value")) == {"c", "b | c", ""}


def test_whitespace_violations_report_each_failed_check(spark):
    whitespace_df = make_df(
        spark,
        "merchant string, is_whitespace boolean, internal_stores long, gap_units long, benchmark_per_store long,"
        "value_full long, value_25pct long, value_10pct long",
        [
            ("fine", True, 0, 1, 20, 20, 5, 2),
            ("two", True, 1, 1, -20, -20, -5, -2),
            ("bare", True, 0, 1, *[None] * 4),
        ],
    ).selectExpr("*", "'X' AS country")
    assert set(
        collect_rows(
            quality.whitespace_violations(whitespace_df), "merchant", "failure"
        )
    ) == {
        ("two", "whitespace_row_has_internal_stores"),
        ("two", "capture_tiers_not_monotonic"),
        ("bare", "positive_gap_missing_benchmark"),
    }


def test_detects_matches_that_violate_exclusion_rules(spark):
    matched_df = make_df(
        spark,
        "merchant string, uid string, country string, brand string, customer_name string, account_name string",
        [
            ("Acme", "1", None, "Acme Laundry", None, None),
            ("Bolt", "2", None, "Acme Laundry", None, "Valet"),
        ],
    )
    exclusions = [
        make_rule("Acme", "%LAUNDRY%", "exclude"),
        make_rule("*", "valet", "exclude", "leading"),
    ]
    rules_df = table(spark, "brand_rules", exclusions)
    assert set(
        collect_rows(find_exclusion_violations(matched_df, rules_df), "uid", "pattern")
    ) == {("1", "%laundry%"), ("2", "valet")}


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        (["a"] * 99 + [None], (100, 99, 99.0, True)),
        (["a", "b"], (2, 1, 50.0, False)),
        ([], (0, 0, None, True)),
    ],
)
def test_duplicate_lookup_keys_do_not_inflate_join_rate(spark, keys, expected):
    lookup_df = make_df(spark, "id string", [("a",), ("a",), (None,)])
    assert collect_rows(
        quality.join_rate(make_df(spark, "id string", zip(keys)), lookup_df, "id", 99)
    ) == {expected: 1}


def test_table_health_counts_blank_urls_and_handles_empty_mart(spark):
    mart_df = make_df(
        spark, "source_url string", [("x",), ("\t",), ("  ",), ("",), (None,)]
    )
    assert collect_rows(quality.compute_table_health(mart_df, "t", LOADED_AT)) == {
        ("t", LOADED_AT, 5, 3): 1
    }
    assert collect_rows(
        quality.compute_table_health(mart_df.limit(0), "t", LOADED_AT)
    ) == {("t", LOADED_AT, 0, 0): 1}
