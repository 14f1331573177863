"""Tests for dashboard filters, KPIs and metrics over three small fixture marts."""

import pytest
from pyspark.sql.functions import lit

from gapatlas.operators import dashboard, metrics
from gapatlas.operators.dashboard import View
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def marts(spark):
    coverage = make_df(
        spark,
        "merchant string, vertical string, operating_model string, served_stores long, country_whitespace_count long",
        [("Acme", "Retail", "owned", 7, 2), ("Bolt", "F&B", None, 1, 5)],
    )
    whitespace = make_df(
        spark,
        "merchant string, country string, region string, gap_kind string, gap_units long,"
        "value_full long, value_25pct long, value_10pct long",
        [
            ("Acme", "NORLAND", "WEST", "DEPTH", 6, 1200, 300, 120),
            ("Acme", "SUDIA", "EAST", "WIN_BACK", 2, 400, 100, 40),
            ("Bolt", "SUDIA", "EAST", "NEW_COUNTRY", 10, 3000, 750, 300),
            ("Bolt", "ATLANTIS", None, "NEW_COUNTRY", 1, None, None, None),
            ("Untracked", "SUDIA", "EAST", "NEW_COUNTRY", 9, 9000, 2250, 900),
        ],
    )
    leads = make_df(
        spark,
        "merchant string, country string, region string, is_warm boolean, gap_status string, est_gap_value_25pct long",
        [
            ("Acme", "NORLAND", "WEST", True, "OPEN_GAP", 300),
            ("Bolt", "SUDIA", "EAST", False, "OPEN_GAP", 750),
            ("Bolt", "SUDIA", "EAST", False, "OPEN_GAP", 750),
            ("Acme", "ISLA", "EAST", True, "UNSIZED", None),
            ("Bolt", "ISLA", "EAST", False, "UNSIZED", None),
        ],
    )
    return {
        "merchant_coverage": coverage,
        "country_whitespace": whitespace.selectExpr(
            "*", "true AS is_whitespace", "'A' AS source_tier"
        ),
        "franchisee_leads": leads.withColumns(
            dict.fromkeys(metrics.DIMENSIONS["franchisee_leads"], lit(""))
        ),
    }


@pytest.mark.parametrize(
    ("view", "expected"),
    [
        (View(capture_pct=100), (2, 8, 7, 4600, 19, 4, 1, 1)),
        (View(capture_pct=10, regions=("WEST", "EAST")), (2, 8, 7, 460, 18, 3, 1, 1)),
        (View(merchants=("Acme",)), (1, 7, 2, 400, 8, 2, 1, 1)),
        (View(merchants=("Bolt",), regions=("WEST",)), (1, 1, 5, 0, 0, 0, 0, 0)),
        (View(merchants=("Untracked",)), (0,) * 8),
    ],
)
def test_portfolio_kpis_respect_view_settings(marts, view, expected):
    assert collect_rows(dashboard.compute_portfolio_kpis(*marts.values(), view)) == {
        expected: 1
    }


@pytest.mark.parametrize(
    ("warm_only", "expected"), [(False, (5, 1, 2, 1800)), (True, (2, 1, 2, 300))]
)
def test_warm_only_filter_affects_only_displayed_lead_totals(
    marts, warm_only, expected
):
    kpis = dashboard.compute_lead_kpis(
        marts["franchisee_leads"], marts["merchant_coverage"], View(warm_only=warm_only)
    )
    assert collect_rows(kpis) == {expected: 1}


def test_rejects_unsupported_capture_scenario():
    with pytest.raises(ValueError, match="capture scenario"):
        View(capture_pct=50)


def test_metrics_across_marts_do_not_fan_out(marts):
    assert set(
        collect_rows(
            metrics.aggregate_metrics(
                marts, ["total_gap_units", "lead_value_25"], ["merchant", "region"]
            )
        )
    ) == {
        ("Acme", "WEST", 6, 300),
        ("Acme", "EAST", 2, None),
        ("Bolt", "EAST", 10, 1500),
        ("Bolt", None, 1, None),
        (None, "EAST", 9, None),
        (None, None, None, None),
    }
    assert collect_rows(
        metrics.aggregate_metrics(marts, ["total_served_stores", "total_gap_units"], [])
    ) == {(8, 28): 1}


@pytest.mark.parametrize(
    ("asked", "dimension"),
    [
        (["total_served_stores"], "region"),
        (["total_value_25"], "operator_name"),
        (["profit"], "merchant"),
        ([], "merchant"),
    ],
)
def test_rejects_invalid_metric_requests(marts, asked, dimension):
    with pytest.raises(ValueError):
        metrics.aggregate_metrics(marts, asked, [dimension])
