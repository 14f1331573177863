"""Tests for payment volumes, the estate and products, using synthetic rows and hand-computed expected values."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from gapatlas.operators import billing, products
from gapatlas.queries import crosssell
from gapatlas.settings import Settings
from gapatlas.sources.warehouse import Warehouse
from tests.samples import REGIONS, make_revenue_row, make_fetch, make_outlet, make_rule
from tests.support import make_df, rows_moved, collect_rows, table, write_inputs

JULY = date(2025, 7, 1)
JUNE = date(2026, 6, 1)
FAR_FUTURE = date(2030, 1, 1)


def make_sale(location, month, amount, terminal="POS", **flags):
    base_row = {
        "feed": "gateway",
        "location_no": location,
        "transaction_month": month,
        "terminal_type_name": terminal,
    }
    return {**base_row, "amount": amount and Decimal(amount), "txn_count": 1, **flags}


def make_acquiring_row(merchant_id, day, amount, **extra):
    return {
        "feed": "acquiring",
        "merchant_id": merchant_id,
        "transaction_date": day,
        "amount": Decimal(amount),
        **extra,
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write the input tables. Outlet a1 has two records and two store master rows, so it fans out to four estate rows."""
    return write_inputs(
        tmp_path_factory.mktemp("payments"),
        country_regions=REGIONS,
        brand_rules=[
            make_rule("Acme", "%acme%"),
            make_rule("Inn", "%inn%", vertical="Hospitality"),
            make_rule("Odd", "%odd%", vertical="X"),
        ],
        outlets=[
            *[make_outlet("a1", "Acme", account_id="A", account_vertical="Shops")] * 2,
            make_outlet("a2", "Acme", "Sudia", account_id="B", customer_name="closed"),
            make_outlet("a3", "Acme", "Isla"),
            make_outlet("'i'1", "Inn", data_source="acquiring", account_id="C"),
            make_outlet("o1", "Odd", data_source="billing"),
            make_outlet("x1", "Stranger"),
        ],
        payment_volumes=[
            *[make_sale("a1", "202507", 10, is_dcc_eligible=True)] * 2,
            make_sale("a1", "203001", 5, is_dcc=True),
            make_sale("a1", "202606", 100, "Web POS Terminal"),
            *(
                make_sale("a1", month, 9999)
                for month in ("202506", "202513", "202600", "20261", "2026-01", None)
            ),
            make_sale("a2", "202606", None, None),
            make_sale("x1", "202606", 7),
            make_acquiring_row("i1", JULY, 40, country="b", dcc_amount=Decimal(3)),
            make_acquiring_row("i1", date(2025, 7, 31), -15, country="a"),
            make_acquiring_row("i1", date(2025, 8, 1), 0),
            make_acquiring_row("i1", date(2025, 6, 30), 9999),
            make_acquiring_row("i1", None, 9999),
            make_acquiring_row(None, FAR_FUTURE, 1),
        ],
        outlet_revenue=[
            make_revenue_row("a1", "2025-07-31", 0),
            make_revenue_row("a1", "2026-06", None),
            make_revenue_row("'a1", "2026-06", 50),
            make_revenue_row("'i1", "2025-07", 2),
            make_revenue_row("i1", "2025-07", 4, None),
        ],
        store_master=[
            *(
                {"feed": "gateway", "store_ref": ref, "is_dcc": flag}
                for ref, flag in (("a1", True), ("a1", False), ("o1", True))
            ),
            *(
                {"feed": "taxfree", "store_ref": ref}
                for ref in ("a1-TRS", "-TRSo1-TRS", "a1-trs", "a1-T-TRSRS", "x1", None)
            ),
        ],
        crm_accounts=[
            {
                "account_id": "A",
                "website_origin": "",
                "opportunities": [{"opportunity_id": "1", "is_closed": True}],
            },
            {"account_id": "B", "opportunities": [None]},
            {
                "account_id": "C",
                "opportunities": [
                    {"opportunity_id": "2"},
                    {"opportunity_id": "3", "is_closed": False},
                ],
            },
            {"account_id": "D", "website": "prospect.example"},
        ],
        locator_pages=[
            make_fetch(
                1,
                [
                    {"country": "Norland", "city": "Far"},
                    {"country": "Terra"},
                    {"city": "Nowhere"},
                ],
                source_tier="B",
            )
        ],
    )


def test_gateway_volume_includes_only_valid_months_from_cutoff(spark, shop):
    assert set(collect_rows(crosssell.gateway_volume(spark, shop))) == {
        ("a1", "POS", 25, 3, JULY, FAR_FUTURE, 20, 5),
        ("a1", "Web POS Terminal", 100, 1, JUNE, JUNE, 0, 0),
        ("a2", None, None, 1, JUNE, JUNE, 0, 0),
    }


def test_acquiring_volume_includes_refunds_and_unmatched_ids(spark, shop):
    assert set(collect_rows(crosssell.acquiring_volume(spark, shop))) == {
        ("i1", 25, None, None, 3, "b", None),
        (None, 1, None, None, None, None, None),
    }


def test_conversion_uptake_deduplicates_outlets_and_requires_eligible_volume(
    spark, shop
):
    assert set(collect_rows(crosssell.conversion_uptake(spark, shop))) == {
        ("Acme", "gateway", 2, 125, 20, 5, 15, 0.25),
        ("Inn", "acquiring", 1, 25, 0, 3, 0, None),
    }


def test_zero_revenue_is_billed_and_null_revenue_is_unbilled(spark, shop, tmp_path):
    assert set(
        collect_rows(crosssell.billing_reconciliation(spark, shop, tmp_path))
    ) == {
        ("Acme", "gateway", JULY, 1, 20, 0, 0, 0),
        ("Acme", "gateway", JUNE, 1, 100, 1, 100, 0),
        ("Inn", "acquiring", JULY, 1, 25, 0, 0, 6),
    }
    assert collect_rows(Warehouse(spark, tmp_path).read("unbilled_outlets")) == {
        ("Acme", "gateway", "a1", JUNE, 100): 1
    }


def run_trading_months(spark, volume_rows, revenue_rows, resolved_rows):
    resolved_df = make_df(
        spark, "data_source string, uid string, merchant string", resolved_rows
    )
    tables = table(spark, "payment_volumes", volume_rows), table(
        spark, "outlet_revenue", revenue_rows
    )
    return billing.build_trading_months(*tables, resolved_df, date(2026, 7, 1), 12)


def test_shared_quoted_and_null_ids_are_matched_per_feed(spark):
    volume_rows = [
        *(make_sale(uid, "202507", 10) for uid in ("7", "7", "'7", "8", "", None)),
        make_sale("9", "202507", -10),
        *(make_acquiring_row(uid, JULY, 5) for uid in ("7", "'7", "8", "9", "", None)),
    ]
    amounts = [
        ("7", 1),
        ("7", 1),
        ("'7", 4),
        ("7''", 8),
        ("8", None),
        ("'8", 16),
        ("9", 32),
        ("'", 64),
        (None, 128),
    ]
    resolved_rows = [
        (feed, uid, "Acme")
        for feed in ("gateway", "acquiring")
        for uid in ("7", "'7", "8", "9", "", None)
    ]
    trading_df = run_trading_months(
        spark,
        volume_rows,
        [make_revenue_row(uid, "2025-07", amount) for uid, amount in amounts],
        resolved_rows,
    )
    assert collect_rows(trading_df, "feed", "uid", "volume", "revenue") == Counter(
        [
            ("gateway", "7", 20, 2),
            ("gateway", "'7", 10, 4),
            ("gateway", "8", 10, None),
            ("gateway", "", 10, None),
            ("acquiring", "7", 5, 14),
            ("acquiring", "8", 5, 16),
            ("acquiring", "9", 5, 32),
            ("acquiring", "", 5, 64),
        ]
    )
    assert trading_df.dtypes[-2:] == [
        ("volume", "decimal(38,2)"),
        ("revenue", "decimal(38,2)"),
    ]
    assert run_trading_months(spark, [], [], resolved_rows).isEmpty()


def test_revenue_is_shuffled_once_across_feeds(spark, tmp_path, nothing_is_small):
    revenue_rows = [make_revenue_row(str(uid), "2025-07", 1) for uid in range(2000)]
    with rows_moved(spark, tmp_path) as metrics:
        actual = collect_rows(
            run_trading_months(
                spark,
                [make_sale("7", "202507", 10)],
                revenue_rows,
                [("gateway", "7", "Acme")],
            )
        )
    assert actual == {("Acme", "gateway", "7", JULY, 10, 1): 1}
    assert metrics["shuffled"] < 2100


def test_revenue_with_quoted_ids_is_shuffled_once_when_gateway_locations_are_unquoted(
    spark, tmp_path, nothing_is_small
):
    revenue_rows = [make_revenue_row(f"'{uid}", "2025-07", 1) for uid in range(2000)]
    resolved_rows = [("acquiring", "'7", "Acme"), ("gateway", "7", "Bolt")]
    with rows_moved(spark, tmp_path) as metrics:
        actual = collect_rows(
            run_trading_months(
                spark,
                [make_acquiring_row("7", JULY, 5), make_sale("7", "202507", 10)],
                revenue_rows,
                resolved_rows,
            )
        )
    assert actual == {
        ("Acme", "acquiring", "7", JULY, 5, 1): 1,
        ("Bolt", "gateway", "7", JULY, 10, None): 1,
    }
    assert metrics["shuffled"] < 2100


def test_handles_duplicate_null_and_unmatched_ids_when_gateway_locations_are_unquoted(
    spark,
):
    volume_rows = [
        *(make_sale(uid, "202507", 10) for uid in ("7", "7", "'7", "", None)),
        *(make_acquiring_row(uid, JULY, 5) for uid in ("7", "'7", "8", "", None)),
    ]
    amounts = [
        ("7", 1),
        ("7", 1),
        ("'7", 4),
        ("'7", 4),
        ("'8", None),
        ("'", 16),
        (None, 32),
    ]
    revenue_rows = [make_revenue_row(uid, "2025-07", amount) for uid, amount in amounts]
    resolved_rows = [
        *(("gateway", uid, "Acme") for uid in ("7", "7", "", None)),
        *(("acquiring", uid, "Acme") for uid in ("'7", "7", "'8", "'", None)),
    ]
    assert collect_rows(
        run_trading_months(spark, volume_rows, revenue_rows, resolved_rows),
        "feed",
        "uid",
        "volume",
        "revenue",
    ) == Counter(
        [
            ("gateway", "7", 20, 2),
            ("gateway", "", 10, None),
            ("acquiring", "7", 5, 10),
            ("acquiring", "8", 5, None),
            ("acquiring", "", 5, 16),
        ]
    )
    assert run_trading_months(spark, volume_rows, revenue_rows, []).isEmpty()


def test_each_duplicate_estate_row_has_full_location_volume(spark, shop):
    estate_df = crosssell.internal_estate(spark, shop)
    columns = (
        "location_no",
        "location_is_dcc",
        "gateway_volume",
        "txn_count",
        "first_seen",
        "is_active",
    )
    assert collect_rows(estate_df, *columns) == {
        ("a1", True, 125, 4, JULY, True): 2,
        ("a1", False, 125, 4, JULY, True): 2,
        ("a2", None, 0, 1, JUNE, True): 1,
        ("a3", None, 0, 0, None, False): 1,
    }


def test_terminal_type_matching_both_channels_counts_once_as_online(spark, shop):
    assert set(collect_rows(crosssell.channel_position(spark, shop))) == {
        ("Acme", "NORLAND", True, True, "BOTH", 500),
        ("Acme", "SUDIA", False, False, "UNKNOWN", None),
    }
    without_pos_df = crosssell.channel_position(
        spark, shop, Settings(in_store_keywords=("terminal",))
    )
    assert set(collect_rows(without_pos_df, "channel_position")) == {
        "ECOM_ONLY",
        "UNKNOWN",
    }


def test_store_lists_preserve_source_duplicates_and_strip_tags_in_one_pass(spark, shop):
    assert collect_rows(crosssell.gateway_locations(spark, shop), "location_no") == {
        "a1": 2
    }
    assert collect_rows(crosssell.taxfree_stores(spark, shop), "uid") == {
        "a1": 1,
        "o1": 1,
    }


def test_crm_queries_return_opportunities_websites_and_accounts(spark, shop):
    assert collect_rows(
        crosssell.open_opportunities(spark, shop), "opportunity_id"
    ) == {"2": 1, "3": 1}
    assert collect_rows(crosssell.account_websites(spark, shop)) == {
        ("Acme", "A", None, None, ""): 1
    }
    assert collect_rows(
        crosssell.merchant_accounts(spark, shop).drop("vertical")
    ) == Counter(
        [
            ("Acme", "A", "Shops"),
            ("Acme", "B", None),
            ("Acme", None, None),
            ("Inn", "C", None),
            ("Odd", None, None),
        ]
    )


def test_product_presence_includes_closed_outlets_and_excludes_unmapped_sources(
    spark, shop
):
    assert set(collect_rows(crosssell.product_presence(spark, shop))) == {
        ("Acme", "Gateway", 3, 3),
        ("Inn", "Acquiring", 1, 1),
    }


def test_product_rationale_reports_status_and_reason_per_product(spark, shop):
    actual = collect_rows(crosssell.product_rationale(spark, shop).drop("vertical"))
    assert Counter((merchant, status) for merchant, _, status, *_ in actual) == {
        ("Acme", "IN_USE"): 1,
        ("Acme", "GAP"): 3,
        ("Acme", "NOT_ELIGIBLE"): 1,
        ("Inn", "IN_USE"): 1,
        ("Inn", "GAP"): 4,
    }
    assert set(actual) >= {
        ("Acme", "Gateway", "IN_USE", "Retail: takes card payments", 3, None),
        ("Acme", "PMS", "NOT_ELIGIBLE", "Retail: has no rooms", 0, None),
        ("Inn", "PMS", "GAP", "Hospitality: manages rooms", 0, "LOW"),
    }


def test_country_counts_are_set_only_for_tax_free_gaps_of_merchants_with_an_estate(
    spark, shop
):
    gaps_df = crosssell.eligible_crosssell(spark, shop).filter(
        "missing_product IN ('Tax Free', 'DCC')"
    )
    assert set(collect_rows(gaps_df.drop("vertical", "opportunity_size"))) == {
        ("Acme", "Tax Free", 500, 1, 3),
        ("Acme", "DCC", 500, None, None),
        ("Inn", "Tax Free", 0, None, None),
        ("Inn", "DCC", 0, None, None),
    }


def test_opportunity_size_thresholds_are_inclusive(spark):
    sizes = {
        "9999999.99": "LOW",
        "10000000": "MEDIUM",
        "99999999.99": "MEDIUM",
        "100000000": "HIGH",
    }
    merchants_df = make_df(spark, "merchant string", zip(sizes))
    gaps_df = merchants_df.selectExpr(
        "merchant", "'Retail' AS vertical", "'DCC' AS product_family", "true AS is_gap"
    )
    totals_df = merchants_df.selectExpr(
        "merchant",
        "CAST(merchant AS decimal(38,2)) AS gateway_volume",
        "0 AS refund_country_count",
        "0 AS total_country_count",
    )
    assert set(
        collect_rows(
            products.eligible_crosssell(gaps_df, totals_df),
            "merchant",
            "opportunity_size",
        )
    ) == set(sizes.items())


def test_report_counts_location_and_product_gaps_and_flags_open_opportunities(
    spark, shop
):
    report_df = crosssell.intelligence_report(spark, shop)
    columns = (
        "merchant",
        "location_gap_count",
        "product_gap_count",
        "has_open_opportunity",
    )
    assert collect_rows(report_df, *columns) == {
        ("Acme", 2, 3, False): 5,
        ("Inn", 0, 4, True): 4,
    }
    footprint_gaps_df = report_df.filter("intelligence_type = 'FOOTPRINT_GAP'")
    assert set(
        collect_rows(
            footprint_gaps_df,
            "location_detail",
            "gap_type",
            "source_tier",
            "missing_product",
        )
    ) == {
        ("TERRA: ?", "NEW_COUNTRY", "B", None),
        (None, "NEW_COUNTRY", "B", None),
    }
