"""Aggregate payment gateway and card acquiring transaction volumes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, date_format, expr, lit, when

from gapatlas.functions.money import AMOUNT_TYPE, total, sum_or_zero
from gapatlas.functions.text import strip_source_tag
from gapatlas.operators.resolution import filter_gateway_records

# Prefix of acquiring merchant IDs in outlet records.
ACQUIRING_ID_TAG = "'"

CONVERSION_AMOUNTS = ("dcc_eligible_amount", "dcc_converted_amount")

_MONTH_EXPR = r"""if(
    transaction_month RLIKE r'\A[0-9]{4}(0[1-9]|1[0-2])\z',
    make_date(int(left(transaction_month, 4)), int(right(transaction_month, 2)), 1),
    NULL)"""


def get_lookback_start(as_of: date, months: int) -> Column:
    """Return the inclusive start date of the lookback window. The window has no upper bound."""
    return add_months(lit(as_of), -months)


def filter_gateway_transactions(
    payments: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Return gateway rows in the lookback window with a parsed ``month``, dropping invalid ``YYYYMM`` values."""
    start_date = get_lookback_start(as_of, months)
    return (
        payments.filter("feed = 'gateway'")
        # Valid months sort lexicographically, so predicate pushdown can skip older Parquet row groups.
        .filter(col("transaction_month") >= date_format(start_date, "yyyyMM"))
        .withColumn("month", expr(_MONTH_EXPR))
        .filter(col("month") >= start_date)
    )


def filter_acquiring_transactions(
    payments: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Return acquiring rows in the lookback window."""
    return payments.filter("feed = 'acquiring'").filter(
        col("transaction_date") >= get_lookback_start(as_of, months)
    )


def map_feed_ids_to_merchants(resolved: DataFrame) -> DataFrame:
    """Return distinct (``feed``, ``uid``, ``merchant``) rows, with ``uid`` in the feed's native format."""
    uid = when(
        expr("data_source = 'acquiring'"), strip_source_tag("uid", ACQUIRING_ID_TAG)
    ).otherwise(col("uid"))
    return (
        resolved.filter("data_source IN ('gateway', 'acquiring')")
        .select(col("data_source").alias("feed"), uid.alias("uid"), "merchant")
        .distinct()
    )


def gateway_totals(payments: DataFrame, as_of: date, months: int) -> DataFrame:
    """Aggregate gateway transactions in the lookback window by location and terminal type.

    Transactions are aggregated before joining to outlets, so a high-volume location contributes
    only a few rows to any join.
    """
    return (
        filter_gateway_transactions(payments, as_of, months)
        .groupBy("location_no", "terminal_type_name")
        .agg(
            total("amount").alias("gateway_volume"),
            expr("sum(txn_count) AS txn_count"),
            expr("min(month) AS first_seen"),
            expr("max(month) AS last_seen"),
            total("if(is_dcc_eligible, amount, 0)").alias("dcc_eligible_amount"),
            total("if(is_dcc, amount, 0)").alias("dcc_converted_amount"),
        )
    )


def gateway_volume(totals: DataFrame, resolved: DataFrame) -> DataFrame:
    """Filter ``gateway_totals`` to locations that belong to a tracked merchant."""
    # Use an inner join because the optimizer would push a semi join below the aggregate.
    return totals.join(
        filter_gateway_records(resolved).select("location_no").distinct(), "location_no"
    )


def acquiring_volume(payments: DataFrame, as_of: date, months: int) -> DataFrame:
    """Aggregate acquiring transactions in the lookback window by merchant ID, including unresolved IDs."""
    return (
        filter_acquiring_transactions(payments, as_of, months)
        .groupBy("merchant_id")
        .agg(
            total("amount").alias("acquiring_volume"),
            expr("sum(txn_count) AS txn_count"),
            total("dcc_eligible_amount").alias("dcc_eligible_amount"),
            total("dcc_amount").alias("dcc_converted_amount"),
            expr("max(country) AS country"),
            expr("max(direct_vs_indirect) AS direct_vs_indirect"),
        )
    )


def compute_conversion_uptake(
    gateway: DataFrame, acquiring: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Compute eligible volume, converted volume and uptake of dynamic currency conversion per merchant and feed."""
    volumes = gateway.selectExpr(
        "'gateway' AS feed",
        "location_no AS uid",
        "gateway_volume AS volume",
        *CONVERSION_AMOUNTS,
    ).unionByName(
        acquiring.selectExpr(
            "'acquiring' AS feed",
            "merchant_id AS uid",
            "acquiring_volume AS volume",
            *CONVERSION_AMOUNTS,
        )
    )
    return (
        volumes.join(map_feed_ids_to_merchants(resolved), ["feed", "uid"])
        .groupBy("merchant", "feed")
        .agg(
            expr("count(DISTINCT uid) AS outlet_count"),
            *(
                sum_or_zero(column).alias(column)
                for column in ("volume", *CONVERSION_AMOUNTS)
            ),
        )
        .selectExpr(
            "*",
            f"CAST(greatest(dcc_eligible_amount - dcc_converted_amount, 0) AS {AMOUNT_TYPE}) AS unconverted_amount",
            "if(dcc_eligible_amount > 0, double(dcc_converted_amount) / double(dcc_eligible_amount), NULL)"
            " AS uptake",
        )
    )
