"""Tests for top-N rankings and briefing lines, using synthetic mart rows and hand-computed expected values."""

import pytest

from gapatlas.operators import briefings, dashboard
from gapatlas.operators.dashboard import View
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def coverage(spark):
    rows = [("Acme", 50.0, 1), ("Bolt", None, 4), ("Core", 50.0, 4)]
    return make_df(
        spark,
        "merchant string, country_coverage_pct double, country_whitespace_count long",
        rows,
    )


@pytest.fixture(scope="module")
def whitespace(spark):
    rows = [
        ("Acme", "A", "WEST", "DEPTH", 2, 0, 25),
        ("Acme", "B", "WEST", "WIN_BACK", 1, 3, 25),
        ("Acme", "C", None, "NEW_COUNTRY", 9, 0, None),
        ("Acme", "D", "EAST", "WIN_BACK", 0, 12, 0),
        ("Uncovered", "A", "NORTH", "NEW_COUNTRY", 5, 0, 500),
    ]
    schema = (
        "merchant string, country string, region string, gap_kind string, gap_units long, former_stores long,"
        " value_25pct long"
    )
    return make_df(spark, schema, rows).selectExpr(
        "*", "4 * value_25pct AS value_full", "value_25pct * 2 div 5 AS value_10pct"
    )


@pytest.fixture(scope="module")
def leads(spark):
    rows = [
        (1, "Old", "WEST", True, "OPEN_GAP", 30, "EXPAND_EXISTING_RELATIONSHIP"),
        (2, "Friend", "SOUTH", True, "OPEN_GAP", -5, "WARM_INTRO_EXISTING_OPERATOR"),
        (3, "Cold", "WEST", False, "OPEN_GAP", 90, "NEW_OPERATOR_NEW_COUNTRY"),
        (4, "Vague", "WEST", True, "UNSIZED", None, "EXPAND_EXISTING_RELATIONSHIP"),
        (5, "Full", "WEST", True, "FULLY_COVERED", 0, "KNOWN_COUNTRY_NEW_OPERATOR"),
    ]
    schema = (
        "priority_rank long, operator_name string, region string, is_warm boolean, gap_status string,"
        " est_gap_value_25pct long, opportunity_type string"
    )
    return make_df(spark, schema, rows).selectExpr(
        "*",
        "priority_rank AS entry_id",
        "'Acme' AS merchant",
        "'A' AS country",
        "'B' AS served_in",
        "1 AS gap_units",
    )


def test_closed_gaps_are_excluded_from_totals_but_included_in_winbacks(whitespace):
    assert set(collect_rows(briefings.gap_totals(whitespace))) == {
        ("Acme", 3, 50, 200),
        ("Uncovered", 1, 500, 2000),
    }
    assert collect_rows(briefings.format_winback_countries(whitespace)) == {
        ("Acme", "D (12 former terminals); B (3 former terminals)"): 1
    }


def test_briefing_lines_are_ordered_by_rank(whitespace, leads):
    assert dict(collect_rows(briefings.format_top_gaps(whitespace)).keys())["Acme"] == (
        "A [depth] 2 units, EUR 25 at 25% (ceiling EUR 100); B [win-back] 1 units, EUR 25 at 25% (ceiling EUR 100)"
    )
    assert list(collect_rows(briefings.format_top_leads(leads), "top_operators")) == [
        "Old (A) [existing client]; Friend (A) [warm: served in B]; Cold (A) [new relationship];"
        " Vague (A) [existing client] [unsized]"
    ]


def test_top_gaps_break_ties_by_name_and_filter_by_gap_kind(whitespace, coverage):
    def collect_top_gaps(view: View) -> list[tuple]:
        gaps_df = dashboard.top_market_gaps(whitespace, coverage, view, count=2).filter(
            "capture_pct = 10"
        )
        return sorted(collect_rows(gaps_df, "position", "label", "scenario_value"))

    assert collect_top_gaps(View()) == [(1, "Acme · A", 10), (2, "Acme · B", 10)]
    assert collect_top_gaps(View(gap_kinds=("WIN_BACK", "NEW_COUNTRY"))) == [
        (1, "Acme · B", 10),
        (2, "Acme · C", None),
    ]


def test_warm_leads_preserve_rank_and_totals_sum_only_positive_values(leads, coverage):
    assert set(
        collect_rows(
            dashboard.get_top_warm_leads(leads, coverage, View(), 12), "priority_rank"
        )
    ) == {1, 2}
    assert set(
        collect_rows(
            dashboard.get_top_warm_leads(leads, coverage, View(regions=("SOUTH",)), 1),
            "priority_rank",
        )
    ) == {2}
    assert set(
        collect_rows(dashboard.sum_value_by_opportunity_type(leads, coverage, View()))
    ) == {
        ("EXPAND_EXISTING_RELATIONSHIP", 30),
        ("NEW_OPERATOR_NEW_COUNTRY", 90),
    }


def test_coverage_ranking_sorts_nulls_last_and_breaks_ties_by_name(coverage):
    ranking = collect_rows(
        dashboard.rank_merchants_by_coverage(coverage),
        "merchant",
        "coverage_position",
        "unserved_position",
    )
    assert set(ranking) == {("Acme", 1, 3), ("Core", 2, 2), ("Bolt", 3, 1)}


def test_filter_options_use_regions_from_both_marts_and_merchants_from_coverage(
    coverage, whitespace, leads
):
    options = sorted(
        collect_rows(
            dashboard.get_filter_options(coverage, whitespace, leads),
            "dimension",
            "position",
            "value",
        )
    )
    assert [value for *_, value in options] == [
        "Acme",
        "Bolt",
        "Core",
        "EAST",
        "NORTH",
        "SOUTH",
        "WEST",
    ]
