"""Reconcile processed payments with booked revenue. Unbilled trading stores are missing from the benchmark."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, trunc

from gapatlas.functions.money import AMOUNT_TYPE, total, sum_or_zero
from gapatlas.functions.text import strip_source_tag
from gapatlas.operators import payments
from gapatlas.sources.scratch import materialize


def _monthly_revenue(bills: DataFrame, alias: str) -> DataFrame:
    return bills.groupBy("uid", trunc("datemonth", "month").alias("month")).agg(
        total("total_revenue").alias(alias)
    )


def build_trading_months(
    volumes: DataFrame,
    revenue: DataFrame,
    resolved: DataFrame,
    as_of: date,
    months: int,
) -> DataFrame:
    """Return booked ``revenue`` per ``merchant``, ``feed``, outlet (``uid``) and ``month`` with positive ``volume``.

    Covers the lookback window up to, but excluding, the month of ``as_of``. Revenue is null if nothing was
    billed; zero and negative amounts count as billed. Both large tables are pre-aggregated by outlet and
    month, so a high-volume outlet contributes only one row per month to a join. Feeds are pivoted into
    columns rather than used as grouping keys, which avoids duplicating bills per feed and lets the
    aggregates join without another shuffle.
    """
    end = trunc(lit(as_of), "month")
    gateway = payments.filter_gateway_transactions(volumes, as_of, months)
    acquiring = payments.filter_acquiring_transactions(volumes, as_of, months)
    monthly_volumes = (
        gateway.select("feed", col("location_no").alias("uid"), "month", "amount")
        .union(
            acquiring.select(
                "feed", "merchant_id", trunc("transaction_date", "month"), "amount"
            )
        )
        .filter(col("uid").isNotNull() & (col("month") < end))
        .groupBy("uid", "month")
        .agg(
            total("if(feed = 'gateway', amount, NULL)").alias("gateway_volume"),
            total("if(feed = 'acquiring', amount, NULL)").alias("acquiring_volume"),
        )
        .filter("gateway_volume > 0 OR acquiring_volume > 0")
    )
    start = trunc(payments.get_lookback_start(as_of, months), "month")
    bills = revenue.filter((col("datemonth") >= start) & (col("datemonth") < end))
    merchant_lookup = materialize(
        payments.map_feed_ids_to_merchants(resolved).filter("uid IS NOT NULL")
    )
    # Both feeds match bills on the exact id. Acquiring also matches bills whose id includes its source tag.
    is_tagged = col("uid").contains(payments.ACQUIRING_ID_TAG)
    stripped_id_bills = bills.filter(is_tagged).withColumn(
        "uid", strip_source_tag("uid", payments.ACQUIRING_ID_TAG)
    )
    # A raw tagged id can only match a gateway location. If none has the tag, avoid shuffling those bills twice.
    raw_id_bills = (
        bills.filter(~is_tagged)
        if merchant_lookup.filter(is_tagged).isEmpty()
        else bills
    )
    unpivot_expr = f"""
        stack(2,
            'gateway', gateway_volume, billed,
            'acquiring', acquiring_volume, CAST(coalesce(billed + with_tag, billed, with_tag) AS {AMOUNT_TYPE})
        ) AS (feed, volume, revenue)
    """
    reconciled = (
        monthly_volumes.join(
            _monthly_revenue(raw_id_bills, "billed"), ["uid", "month"], "left"
        )
        .join(_monthly_revenue(stripped_id_bills, "with_tag"), ["uid", "month"], "left")
        .selectExpr("uid", "month", unpivot_expr)
        .filter("volume > 0")
        .select("feed", "uid", "month", "volume", "revenue")
    )
    # Force a sort-merge join: the lookup grows with the outlet count, so avoid a broadcast even if it is small on disk.
    return reconciled.join(merchant_lookup.hint("merge"), ["feed", "uid"]).select(
        "merchant", *reconciled.columns
    )


def summarize_billing(trading_months: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_trading_months`` by merchant, feed and month, including unbilled totals."""
    return trading_months.groupBy("merchant", "feed", "month").agg(
        expr("count(*) AS trading_outlets"),
        total("volume").alias("volume"),
        expr("count_if(revenue IS NULL) AS unbilled_outlets"),
        sum_or_zero("if(revenue IS NULL, volume, NULL)").alias("unbilled_volume"),
        sum_or_zero("revenue").alias("revenue"),
    )
