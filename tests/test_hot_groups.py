"""Data skew tests: a hot key with a third of all rows must not be shuffled to a single task, even with AQE disabled."""

from contextlib import contextmanager

import pytest

from gapatlas.operators.crm import intelligence_report
from gapatlas.operators.grouping import group_accounts
from gapatlas.operators.leads import audit_relationships
from gapatlas.operators.proximity import cluster_sightings
from tests.support import collect_rows, task_metrics

ROW_COUNT = 12_000
HOT_ROW_COUNT = ROW_COUNT // 3


@pytest.fixture
def evenly(spark, configure, nothing_is_small, tmp_path):
    """Return a context manager asserting that each task's shuffle read is under half the hot key's row count."""
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )

    @contextmanager
    def assert_no_shuffle_skew():
        with task_metrics(spark, tmp_path) as tasks:
            yield
        assert (
            max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
            < HOT_ROW_COUNT / 2
        )

    return assert_no_shuffle_skew


def make_skewed_df(spark, *columns: str):
    return (
        spark.range(0, ROW_COUNT, 1, 8)
        .selectExpr("id", "id % 3 = 0 AS is_hot")
        .selectExpr(*columns)
    )


def test_group_accounts_handles_skewed_domain(spark, evenly):
    accounts = make_skewed_df(
        spark,
        "string(id) AS account_id",
        "if(is_hot, 'acme.example', NULL) AS website_domain",
    )
    outlets = make_skewed_df(spark, "string(id) AS account_id", "string(id) AS uid")
    with evenly():
        actual = collect_rows(
            group_accounts(outlets, accounts), "group_accounts", "group_outlets"
        )
    assert actual == {
        (HOT_ROW_COUNT, HOT_ROW_COUNT): HOT_ROW_COUNT,
        (1, 1): ROW_COUNT - HOT_ROW_COUNT,
    }


def test_cluster_sightings_handles_skewed_location(spark, evenly):
    coordinate_exprs = "if(is_hot, -1D, 1 + id / 1000) AS latitude", "5D AS longitude"
    stores = make_skewed_df(
        spark,
        "if(is_hot, 0, id) AS capture_id",
        "0 AS position",
        "'Acme' AS merchant",
        *coordinate_exprs,
    )
    with evenly():
        actual = collect_rows(
            cluster_sightings(stores.filter("capture_id < 3000"), 50), "sightings"
        )
    assert actual == {HOT_ROW_COUNT: HOT_ROW_COUNT, 1: 2000}


def test_intelligence_report_handles_skewed_merchant(spark, evenly):
    merchant_expr = "string(if(is_hot, 0, id)) AS merchant"
    string_columns = ("country", "city", "gap_type", "source_tier")
    location_gaps = make_skewed_df(
        spark, merchant_expr, *(f"'x' AS {column}" for column in string_columns)
    )
    crosssell_exprs = (
        "'x' AS missing_product",
        "0 AS annual_gateway_volume",
        "'LOW' AS opportunity_size",
        "'a' AS account_id",
    )
    single_row_df = spark.range(1).selectExpr("'0' AS merchant", *crosssell_exprs)
    with evenly():
        report = intelligence_report(
            location_gaps, single_row_df, single_row_df, single_row_df
        )
        actual = collect_rows(
            report, "location_gap_count", "product_gap_count", "has_open_opportunity"
        )
    assert actual == {
        (HOT_ROW_COUNT, 1, True): HOT_ROW_COUNT + 1,
        (1, 0, False): ROW_COUNT - HOT_ROW_COUNT,
    }


def test_audit_relationships_handles_skewed_franchisee(spark, evenly):
    name_expr = "string(if(is_hot, 0, id))"
    market_exprs = ("'Acme' AS merchant", "'NORLAND' AS country")
    franchisee_exprs = (
        "id AS entry_id",
        f"{name_expr} AS operator_name",
        "true AS existing_relationship",
    )
    terminal_exprs = (
        "string(id) AS uid",
        "string(id) AS account_name",
        "false AS is_decommissioned",
    )
    franchisees = make_skewed_df(spark, *franchisee_exprs, *market_exprs)
    resolved = spark.range(300).selectExpr(*terminal_exprs, *market_exprs)
    with evenly():
        actual = collect_rows(audit_relationships(franchisees, resolved), "finding")
    assert actual == {
        "CONFIRMED": HOT_ROW_COUNT + 200,
        "UNSUPPORTED": ROW_COUNT - HOT_ROW_COUNT - 200,
    }
