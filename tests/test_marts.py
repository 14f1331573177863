"""Tests for benchmarks, gap values, coverage, leads and SCD2 history against hand-calculated values."""

import math
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from gapatlas.functions.money import rounded_quotient
from gapatlas.operators.history import merge_scd2_history
from gapatlas.settings import SOURCE_REGISTRY, Settings
from tests.samples import (
    day,
    make_revenue_row,
    make_fetch,
    make_franchisee,
    make_outlet,
    make_rule,
    make_brand_totals,
    make_country_units,
)
from tests.support import make_df, make_models, collect_rows


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**20), 10**20), st.integers(-(10**9), 10**9)),
        min_size=40,
    )
)
@example([(50, 1), (-50, 1), (150, -3), (49_999_999_999, 10**9), (1, 0)])
def test_rounded_quotient_is_exact_and_rounds_half_away_from_zero(spark, fractions):
    def compute_expected(cents, divisor):
        exact = Fraction(cents, 100 * divisor)
        return math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)

    input_df = make_df(
        spark,
        "top decimal(30,2), bottom long",
        [(Decimal(a) / 100, b) for a, b in fractions],
    )
    result_df = input_df.withColumn("quotient", rounded_quotient("top", "bottom"))
    assert collect_rows(result_df) == Counter(
        (Decimal(a) / 100, b, compute_expected(a, b) if b else None)
        for a, b in fractions
    )


def test_trailing_window_ends_at_latest_month_even_with_null_amount(spark):
    revenue = [
        make_revenue_row("u", "2024-03", 1),
        make_revenue_row("u", "2024-04", 2),
        make_revenue_row("stranger", "2025-03", None),
        make_revenue_row(None, "2030-01", 4),
    ]
    assert collect_rows(
        make_models(spark, outlet_revenue=revenue).trailing_revenue, "total_revenue"
    ) == {2: 1}


@pytest.fixture(scope="module")
def models(spark):
    sample_models = make_models(
        spark,
        brand_rules=[make_rule("Acme", "%acme%"), make_rule("Bolt", "%bolt%")],
        outlets=[
            make_outlet("n", "Acme"),
            *(make_outlet(f"s{i}", "Acme", "Sudia") for i in range(3)),
            make_outlet("gone", "Acme test", "Isla"),
            *(make_outlet(f"b{i}", "Bolt") for i in range(3)),
        ],
        outlet_revenue=[
            make_revenue_row("n", "2026-01", 100),
            *(make_revenue_row(f"s{i}", "2026-01", 300, "Sudia") for i in range(3)),
            *(
                make_revenue_row(f"b{i}", "2026-01", amount)
                for i, amount in enumerate((100, 0, 0))
            ),
            make_revenue_row("b0", "2026-01", 0, "Sudia"),
        ],
        country_units=[
            make_country_units(1, "Acme", "Sudia", 2),
            make_country_units(2, "Acme", "Isla", 3),
            make_country_units(3, "Bolt", "Norland", 3000),
            make_country_units(4, "Bolt", "NL", 3),
            make_country_units(5, "Bolt", "Sudia", 5),
            make_country_units(6, "Cove", "Isla", 4),
            make_country_units(7, "Cove", "Isla", 70, granularity="region"),
            make_country_units(8, "Cove", "Isla", 800, source_id="scraping"),
        ],
        brand_totals=[
            make_brand_totals("Acme", 64, 1),
            make_brand_totals("Bolt", 0, None),
            make_brand_totals("Cove", 10, 3),
        ],
        franchisees=[
            make_franchisee(1, "Acme", "Global", "North Co", True),
            make_franchisee(2, "Acme", "Sudia", "North Co", True),
            make_franchisee(3, "Acme", "Isla", "North Co", None),
            make_franchisee(4, "Bolt", "Norland", "north co"),
            make_franchisee(5, "Acme", "Norland", "Reef"),
            make_franchisee(6, "Cove", "Isla", "Reef"),
        ],
    )
    sample_models.publish_marts()
    return sample_models


def test_gap_values_use_unrounded_benchmark_with_merchant_blended_fallback(models):
    columns = (
        "gap_kind",
        "gap_units",
        "benchmark_basis",
        "benchmark_per_store",
        "value_full",
        "value_25pct",
    )
    assert set(
        collect_rows(models.country_whitespace, "merchant", "country", *columns)
    ) == {
        ("Acme", "SUDIA", "DEPTH", 0, "COUNTRY_REALISED", 300, 0, 0),
        ("Acme", "ISLA", "WIN_BACK", 3, "MERCHANT_BLENDED", 250, 750, 188),
        (
            "Bolt",
            "NORLAND",
            "DEPTH",
            3000,
            "COUNTRY_REALISED",
            Decimal("33.33"),
            100_000,
            25_000,
        ),
        ("Bolt", "SUDIA", "NEW_COUNTRY", 5, "COUNTRY_REALISED", 0, 0, 0),
        ("Cove", "ISLA", "NEW_COUNTRY", 4, "MERCHANT_BLENDED", None, None, None),
    }


def test_coverage_distinguishes_null_from_zero(models):
    columns = (
        "vertical",
        "served_stores",
        "store_coverage_pct",
        "country_coverage_pct",
        "country_whitespace_count",
    )
    assert set(collect_rows(models.merchant_coverage, "merchant", *columns)) == {
        ("Acme", "Retail", 4, 6.3, 200.0, 0),
        ("Bolt", "Retail", 3, 0.0, None, 0),
        ("Cove", "Unknown", 0, None, None, 3),
    }


def test_leads_rank_by_status_then_warmth_then_value(models):
    columns = (
        "priority_rank",
        "entry_id",
        "gap_status",
        "opportunity_type",
        "served_in",
    )
    assert sorted(collect_rows(models.franchisee_leads, *columns)) == [
        (1, 3, "OPEN_GAP", "WARM_INTRO_EXISTING_OPERATOR", "GLOBAL, SUDIA"),
        (2, 4, "OPEN_GAP", "KNOWN_COUNTRY_NEW_OPERATOR", None),
        (3, 6, "OPEN_GAP", "NEW_OPERATOR_NEW_COUNTRY", None),
        (4, 5, "UNSIZED", "KNOWN_COUNTRY_NEW_OPERATOR", None),
        (5, 1, "PORTFOLIO", "PORTFOLIO_RELATIONSHIP", "GLOBAL, SUDIA"),
        (6, 2, "FULLY_COVERED", "EXPAND_EXISTING_RELATIONSHIP", "GLOBAL, SUDIA"),
    ]


def test_feed_requires_enabled_tier_and_licence(spark):
    registry = {**SOURCE_REGISTRY, "places": True}
    filings = [make_country_units(1, "Acme", "Isla", 3)]
    pages = [
        make_fetch(
            1,
            [
                {"country": "Isla"},
                {"country": "isla"},
                {"country": "Isla", "city": "A"},
            ],
            source_id="places",
        )
    ]

    def get_source_units(run_settings: Settings, **feeds):
        footprint_df = make_models(
            spark, run_settings, country_units=filings, **feeds
        ).external_footprint
        return set(collect_rows(footprint_df, "source_id", "external_units"))

    assert get_source_units(Settings(source_registry=registry)) == {("filings", 3)}
    assert get_source_units(
        Settings(enabled_tiers=("A", "B")), locator_pages=pages
    ) == {("filings", 3)}
    enabled_settings = Settings(source_registry=registry, enabled_tiers=("A", "B"))
    assert get_source_units(enabled_settings, locator_pages=pages) == {
        ("filings", 3),
        ("places", 2),
    }


def run(spark, history_df, run_day, rows):
    current_df = make_df(spark, "name string, tracked long, carried string", rows)
    return spark.createDataFrame(
        merge_scd2_history(
            history_df, current_df, "name", ["tracked"], day(run_day)
        ).toArrow()
    )


def test_scd2_creates_version_only_when_tracked_column_changes(spark):
    first_df = run(
        spark,
        None,
        1,
        [("same", None, "old"), ("changed", None, "old"), ("vanished", 1, "old")],
    )
    latest_rows = [("same", None, "new"), ("changed", 0, "new"), ("added", None, "new")]
    second_df = run(spark, first_df, 2, latest_rows)
    assert set(collect_rows(second_df)) == {
        ("same", day(1), None, None, "old"),
        ("changed", day(1), day(2), None, "old"),
        ("changed", day(2), None, 0, "new"),
        ("vanished", day(1), None, 1, "old"),
        ("added", day(2), None, None, "new"),
    }
    assert collect_rows(run(spark, second_df, 2, latest_rows)) == collect_rows(
        second_df
    )


def test_scd2_rerun_replaces_own_versions_and_out_of_order_run_fails(spark):
    first_df = run(spark, None, 1, [("a", 1, "")])
    incorrect_df = run(spark, first_df, 3, [("a", 2, "")])
    assert collect_rows(run(spark, incorrect_df, 3, [("a", 1, "")])) == collect_rows(
        first_df
    )
    with pytest.raises(SparkRuntimeException, match="already holds runs"):
        merge_scd2_history(
            incorrect_df,
            incorrect_df.select("name", "tracked", "carried"),
            "name",
            ["tracked"],
            day(2),
        ).collect()
