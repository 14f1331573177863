"""Queries for provider revenue by merchant, market, store and product."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapatlas.operators import revenue, sketches
from gapatlas.operators.revenue_history import build_benchmark_history
from gapatlas.plans.models import Models


def value_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish trailing 12-month revenue per earning store, by merchant and country."""
    return Models.over(spark, data_dir, output_dir).publish("value_benchmark")


def trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue rows for the latest 12 months of data, with canonical country names."""
    models = Models.over(spark, data_dir)
    return models.countries.canonicalize(models.trailing_revenue)


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each benchmark into trailing revenue by merchant, country and outlet."""
    return Models.over(spark, data_dir).store_revenue


def blended_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's revenue per store across all countries, the fallback for markets with no benchmark."""
    return revenue.compute_blended_benchmark(
        Models.over(spark, data_dir).value_benchmark
    )


def benchmark_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchors: Sequence[date] = (),
) -> DataFrame:
    """Backfill the benchmark as of each past month, overwriting all history or only the months in ``anchors``."""
    models = Models.over(spark, data_dir, output_dir)
    months = [anchor.replace(day=1) for anchor in anchors]
    history_df = build_benchmark_history(
        models.inputs["outlet_revenue"], models.served_outlets, models.countries, months
    )
    partitions_to_replace = map(
        str, months or models.warehouse.partitions("benchmark_history")
    )
    models.warehouse.replace_partitions(
        "benchmark_history", history_df, col("anchor_month"), partitions_to_replace
    )
    return models.warehouse.read_partitions("benchmark_history", history_df.schema)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all revenue rows against the benchmark, with a reason for each exclusion."""
    models = Models.over(spark, data_dir)
    return revenue.reconcile_revenue(
        models.inputs["outlet_revenue"],
        models.inputs["outlets"],
        models.served_outlets,
        models.countries,
    )


def share_of_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's trailing revenue and earning stores by product."""
    models = Models.over(spark, data_dir)
    return revenue.compute_share_of_wallet(
        models.trailing_revenue, models.served_outlets
    )


def dormant_outlets(
    spark: SparkSession, data_dir: str, idle_months: int = 3
) -> DataFrame:
    """Return served outlets that have stopped generating revenue, as early win-back targets."""
    models = Models.over(spark, data_dir)
    return revenue.find_dormant_outlets(
        models.inputs["outlet_revenue"], models.served_outlets, idle_months
    )


def approx_earning_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate earning store counts per month and trailing year."""
    models = Models.over(spark, data_dir, output_dir)
    monthly_sketches_df = sketches.build_earning_store_sketches(
        models.inputs["outlet_revenue"], models.served_outlets
    )
    return sketches.estimate_earning_stores(
        models.warehouse.replace("earning_store_sketches", monthly_sketches_df)
    )


def approx_store_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of revenue per store in each market."""
    return sketches.compute_store_revenue_quantiles(
        Models.over(spark, data_dir).store_revenue
    )
