"""Tests for the monthly benchmark history: edge-case rows and shuffle volume."""

from datetime import date

import pytest

from gapatlas.operators.countries import Countries
from gapatlas.operators.revenue_history import build_benchmark_history
from tests.samples import REGIONS, make_revenue_row
from tests.support import make_df, rows_moved, collect_rows, table


def collect_revenue_history(spark, revenue_rows, resolved_rows):
    resolved_df = make_df(
        spark,
        "uid string, merchant string, vertical string",
        ((*row, "Retail") for row in resolved_rows),
    )
    countries = Countries(table(spark, "country_regions", REGIONS))
    history_df = build_benchmark_history(
        table(spark, "outlet_revenue", revenue_rows), resolved_df, countries
    )
    return collect_rows(
        history_df, "anchor_month", "merchant", "ttm_revenue", "revenue_stores"
    )


@pytest.mark.parametrize("copies", [1, 5])
def test_handles_duplicate_and_incomplete_rows_with_or_without_preaggregation(
    spark, copies
):
    revenue_rows = [
        *[make_revenue_row("a", "2024-01", 1)] * 2,
        make_revenue_row("a", "2024-01-31", 2, "NL"),
        make_revenue_row("a", "2024-01", 4, None),
        make_revenue_row("a", None, 8),
        make_revenue_row("b", "2024-01", 16),
        make_revenue_row("b", "2024-12", None),
        make_revenue_row("b", "2025-01", 0),
        make_revenue_row("stranger", "2025-01", 32),
        make_revenue_row(None, "2025-02", 64),
    ]
    hot_key_rows = [make_revenue_row("web", "2024-01", 1)] * 200
    resolved_rows = [
        ("a", "Acme"),
        ("a", "Acme"),
        ("b", "Acme"),
        ("b", "Bolt"),
        ("web", "Acme"),
        (None, "Bolt"),
    ]
    assert collect_revenue_history(
        spark, revenue_rows * copies + hot_key_rows, resolved_rows
    ) == {
        (date(2024, 1, 1), "Acme", 20 * copies + 200, 3): 1,
        (date(2024, 1, 1), "Bolt", 16 * copies, 1): 1,
        (date(2024, 12, 1), "Acme", 20 * copies + 200, 3): 1,
        (date(2024, 12, 1), "Bolt", 16 * copies, 1): 1,
        (date(2025, 1, 1), "Acme", 0, 1): 1,
        (date(2025, 1, 1), "Bolt", 0, 1): 1,
    }


def test_empty_revenue_returns_empty_history(spark):
    assert not collect_revenue_history(spark, [], [("a", "Acme")])


@pytest.mark.parametrize(("rows_a_month", "most_shuffled"), [(1, 9000), (6, 15_000)])
def test_preaggregates_hot_keys_always_and_other_keys_only_to_reduce_shuffle(
    spark, tmp_path, nothing_is_small, rows_a_month, most_shuffled
):
    uids = [str(uid) for uid in range(500)]
    months = [f"2025-{month:02d}" for month in range(1, 13)]
    revenue_rows = [
        make_revenue_row(uid, month, 1)
        for month in months
        for uid in uids
        for _ in range(rows_a_month)
    ]
    hot_key_rows = [make_revenue_row("web", "2025-01", 1)] * 12_000
    with rows_moved(spark, tmp_path) as metrics:
        actual = collect_revenue_history(
            spark,
            revenue_rows + hot_key_rows,
            [(uid, "Acme") for uid in (*uids, "web")],
        )
    assert (
        actual[date(2025, 12, 1), "Acme", len(revenue_rows) + len(hot_key_rows), 501]
        == 1
    )
    assert metrics["shuffled"] < most_shuffled
