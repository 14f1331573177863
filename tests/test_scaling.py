"""Tests for query plan properties that matter for large tables and skewed keys."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from gapatlas.learning.merchant_classifier import predict_merchants
from gapatlas.operators import ordering
from gapatlas.operators.briefings import format_top_leads
from gapatlas.operators.joins import lookup_join, salted_lookup
from gapatlas.operators.matching import rule_hits
from gapatlas.operators.sizing import broadcast_if_small
from gapatlas.plans.models import Models
from tests.support import get_final_plan, make_df, collect_rows


@pytest.fixture(scope="module")
def models(spark, sample_tables):
    return Models.over(spark, str(sample_tables / "sf0.001"))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_is_applied_between_aggregations_on_join_key(
    spark, configure, nothing_is_small
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    assert "skew=true" in get_final_plan(joined_df.filter("`max(count)` > 1"))


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("chunk_bytes", [2**23, 2**14])
def test_rules_of_unknown_size_are_broadcast_without_shuffling_probes(
    spark, models, configure, threshold, chunk_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rules_df = models.inputs["brand_rules"]
    records_df = models.inputs["outlets"].selectExpr(
        "lower(brand) AS match_text", "upper(country) AS country"
    )
    hits_df = rule_hits(
        records_df,
        spark.createDataFrame(rules_df.collect(), rules_df.schema),
        chunk_bytes,
    )
    plan = get_physical_plan(hits_df)
    assert (
        plan.count("Exchange")
        == plan.count("BroadcastExchange")
        == plan.count("BuildRight")
    )
    assert (plan.count("BuildRight") > 1) == (chunk_bytes < 2**20)
    assert plan.count("outlets.parquet") == 1
    assert collect_rows(hits_df) == collect_rows(rule_hits(records_df, rules_df))


def test_salted_lookup_spreads_duplicate_rows_across_partitions_without_aqe(
    spark, configure, nothing_is_small
):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_lookup(
        skewed_df, spark.range(100).selectExpr("id AS key", "-id AS value"), "key"
    )
    assert collect_rows(joined_df) == Counter(
        (key, -key if key < 100 else None)
        for key in collect_rows(skewed_df, "key").elements()
    )
    rows_per_task = collect_rows(
        joined_df.select(when(col("key") == 0, spark_partition_id()).alias("task")),
        "task",
    )
    assert (
        max(count for task, count in rows_per_task.items() if task is not None) < 1000
    )


def test_brand_and_token_joins_are_salted_unless_broadcast(
    spark, sample_tables, nothing_is_small
):
    models = Models.over(spark, str(sample_tables / "sf0.001"))
    votes_df = make_df(
        spark, "token string, merchant string, vote double", [("a", "Acme", 1.0)]
    )
    predictions_df = predict_merchants(
        make_df(spark, "match_text string", [("a",)]), votes_df
    )
    for key, result_df in (
        ("brand", models.pattern_tagging),
        ("token", predictions_df),
    ):
        assert re.search(
            rf"SortMergeJoin \[{key}#\d+, _salt", get_physical_plan(result_df)
        )


def test_inner_lookup_join_broadcasts_table_of_known_small_size(models):
    joined_df = lookup_join(
        models.inputs["outlets"], models.inputs["country_regions"], "country", "inner"
    )
    assert "BuildRight" in get_physical_plan(joined_df)


def test_footprint_scans_outlets_once_without_sort_merge_join(
    spark, sample_tables, nothing_is_small
):
    plan = get_physical_plan(
        Models.over(spark, str(sample_tables / "sf0.001")).internal_footprint
    )
    assert plan.count("outlets.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_lookup_table_is_broadcast_only_within_size_limit(models, nothing_is_small):
    outlets_df = models.inputs["outlets"]
    regions_df = models.inputs["country_regions"]
    assert "BroadcastHashJoin" in get_physical_plan(
        outlets_df.join(broadcast_if_small(regions_df), "country")
    )
    assert "Broadcast" not in get_physical_plan(
        outlets_df.join(broadcast_if_small(regions_df, limit_bytes=100), "country")
    )


@pytest.mark.parametrize(
    "name",
    [
        "brand_resolution",
        "pattern_tagging",
        "merchant_coverage",
        "qualified_leads",
        "eligible_crosssell",
        "locator_stores",
    ],
)
def test_core_models_avoid_nested_loop_joins_and_python_udfs(
    models, nothing_is_small, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow",
        get_physical_plan(models.table(name).select("*")),
    )


def test_scans_use_date_predicate_pushdown_and_column_pruning(models, nothing_is_small):
    revenue_plan = get_physical_plan(models.revenue_by_outlet)
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(datemonth,", revenue_plan)
    assert (
        "ReadSchema: struct<uid:string,datemonth:date,total_revenue:decimal(18,2)>"
        in revenue_plan
    )
    assert "GreaterThanOrEqual(transaction_month,202507)" in get_physical_plan(
        models.gateway_totals
    )
    assert "GreaterThanOrEqual(transaction_date,2025-07-01)" in get_physical_plan(
        models.acquiring_volume
    )


def test_each_page_is_parsed_once(models):
    assert get_physical_plan(models.locator_stores).count("parseJson") == 1


def test_top_n_limit_is_applied_before_shuffle(models):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(format_top_leads(models.qualified_leads)),
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    numbered_df = ordering.with_row_number(spark.range(5000), [desc("id")], "number")
    assert collect_rows(numbered_df) == Counter(
        (value, 5000 - value) for value in range(5000)
    )


def test_running_totals_reset_per_key(spark, many_partitions):
    df = spark.range(1000).selectExpr("id", "string(id < 900) AS key", "2 AS value")
    totals_df = ordering.with_running_total(df, "key", ["id"], "value", "total")
    assert collect_rows(totals_df, "id", "total") == Counter(
        (number, 2 * (number % 900 + 1)) for number in range(1000)
    )


def test_previous_values_forward_fill_across_hot_key_partitions(spark, many_partitions):
    rng = random.Random(23)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["a", "z", f"k{time}"]),
            time,
            time if rng.random() < 0.003 else None,
            time,
        )
        for time in range(2000)
    ]
    expected, latest_by_key = Counter(), {}
    for key, time, *values in rows:
        previous_values = latest_by_key.get(key, (None, None))
        expected[key, time, *values, *previous_values] += 1
        latest_by_key[key] = tuple(
            old if new is None else new for old, new in zip(previous_values, values)
        )
    timeline_df = make_df(spark, "key string, time long, rare long, dense long", rows)
    assert (
        collect_rows(
            ordering.with_previous_values(
                timeline_df, "key", ["time"], ["rare", "dense"]
            )
        )
        == expected
    )
