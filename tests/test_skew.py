"""Tests that Bloom filtering and skew joins match a plain join while limiting shuffle volume and task skew."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id, when
from pyspark.sql.types import StructType

from gapatlas.operators import estate
from gapatlas.operators.bloom import apply_bloom_filter
from gapatlas.operators.matching import rule_hits
from gapatlas.operators.resolution import resolve_brands
from gapatlas.operators.skew import find_heavy_hitters, skew_join
from gapatlas.operators.staging import stage_outlets
from gapatlas.settings import DEFAULTS
from gapatlas.sources.schemas import SCHEMAS
from tests.samples import make_rule
from tests.support import make_models, rows_moved, collect_rows


def max_rows_per_task(df, condition: str) -> int:
    rows_per_task = collect_rows(
        df.select(when(expr(condition), spark_partition_id()).alias("task")), "task"
    )
    return max(count for task, count in rows_per_task.items() if task is not None)


def generate_df(spark, schema: StructType, num_rows: int, **columns: str):
    """Generate an eight-partition DataFrame from SQL expressions over ``id``. Unspecified columns are null."""
    column_exprs = (
        expr(columns.get(field.name, "NULL")).cast(field.dataType).alias(field.name)
        for field in schema
    )
    return spark.range(0, num_rows, 1, 8).select(*column_exprs)


@pytest.mark.parametrize(
    ("limit_bytes", "most_strangers"),
    [(2**20, 1_500), (2**13, 25_000), (2**12, 80_000)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, limit_bytes, most_strangers
):
    df = spark.range(100_000).selectExpr("id", "md5(string(id)) AS key")
    filtered_df = apply_bloom_filter(df, df.filter("id % 5 = 0"), "key", limit_bytes)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 5 = 0)", "count_if(id % 5 != 0)"
    ).first()
    assert true_positives == 20_000
    assert false_positives <= most_strangers


def test_empty_bloom_filter_drops_all_rows(spark):
    assert apply_bloom_filter(spark.range(1000), spark.range(0), "id").isEmpty()


def test_heavy_hitters_include_only_keys_that_overload_a_partition(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 5 = 0 THEN NULL WHEN id % 101 = 0 THEN -2 ELSE id END AS key"
    assert find_heavy_hitters(
        spark.range(0, 60_000, 1, 20).selectExpr(key_expr), "key"
    ) == {-1, None}
    assert (
        find_heavy_hitters(spark.range(60_000), "id")
        == find_heavy_hitters(spark.range(0), "id")
        == set()
    )


@pytest.mark.parametrize(
    ("how", "limit_bytes"), [("left", 2**23), ("inner", 2**23), ("left", 0)]
)
def test_skew_join_matches_plain_join_with_hot_keys_on_either_side(
    spark, configure, nothing_is_small, how, limit_bytes
):
    configure({"spark.sql.adaptive.enabled": "false"})
    left_df = spark.range(0, 9000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id END AS key"
    )
    unique_keys_df = spark.range(3000).selectExpr("id AS key", "-id AS figure")
    duplicate_keys_df = spark.range(0, 9000, 1, 8).selectExpr(
        "if(id % 3 = 1, 1, nullif(id div 4, 5)) AS key", "id % 2 AS side"
    )
    joined_df = skew_join(
        left_df, [unique_keys_df, duplicate_keys_df], "key", how, limit_bytes
    )
    assert collect_rows(joined_df) == collect_rows(
        left_df.join(unique_keys_df, "key", how).join(duplicate_keys_df, "key", how)
    )
    assert max_rows_per_task(joined_df, "key = 0") <= 3000
    assert max_rows_per_task(joined_df, "key = 1") <= 1000


def test_resolve_brands_does_not_materialize_or_shuffle_unmatched_or_hot_key_rows(
    spark, nothing_is_small, tmp_path
):
    # Of 60,000 records, 20,000 are duplicates of one matching record, 400 others match, and the rest do not.
    brand_expr = "if(id % 3 = 0 OR id % 150 = 1, 'Acme', 'Corner shop')"
    outlets_df = generate_df(
        spark, SCHEMAS["outlets"], 60_000, uid="if(id % 3 = 0, 0, id)", brand=brand_expr
    )
    models = make_models(spark, brand_rules=[make_rule("Acme", "%acme%")])
    with rows_moved(spark, tmp_path) as metrics:
        resolved_df = resolve_brands(
            stage_outlets(outlets_df, models.countries), models.inputs["brand_rules"]
        )
        uid_counts = Counter(resolved_df.toArrow()["uid"].to_pylist())
    assert uid_counts == {
        "0": 20_000,
        **dict.fromkeys(map(str, range(1, 60_000, 150)), 1),
    }
    assert metrics["stored"] < 500
    assert metrics["shuffled"] < 3000
    assert max_rows_per_task(resolved_df, "uid = '0'") <= 2500


def test_rules_over_broadcast_limit_prefilter_probes_and_avoid_shuffling_hot_key(
    spark, nothing_is_small, tmp_path
):
    # Of 30,000 records, 10,000 share one name, 200 others match, and the rest each yield ten non-matching probes.
    text_expr = "CASE WHEN id % 3 = 0 THEN 'cfcd2084' WHEN id < 300 THEN md5(string(id)) ELSE md5(string(-id)) END"
    records_df = generate_df(
        spark,
        StructType.fromDDL("match_text string, country string"),
        30_000,
        match_text=text_expr,
    )
    pattern_expr = "left(md5(string(id)), 8)"
    rules_df = generate_df(
        spark,
        SCHEMAS["brand_rules"],
        2000,
        merchant="id",
        match_mode="'prefix'",
        pattern=pattern_expr,
    )
    with rows_moved(spark, tmp_path) as metrics:
        hits_df = rule_hits(records_df, rules_df, limit_bytes=0)
        merchant_counts = collect_rows(hits_df, "merchant")
    assert merchant_counts == {"0": 10_000, **{str(i): 1 for i in range(300) if i % 3}}
    assert (
        "SortMergeJoin [_probe"
        in hits_df._jdf.queryExecution().executedPlan().toString()
    )
    assert metrics["shuffled"] < 30_000
    assert max_rows_per_task(hits_df, "merchant = '0'") <= 1250


def test_estate_shuffles_non_skewed_rows_once_without_materializing_them(
    spark, nothing_is_small, tmp_path
):
    models = make_models(spark, brand_rules=[], outlets=[], payment_volumes=[])
    schema = models.served_outlets.schema
    resolved_df = generate_df(
        spark, schema, 30_000, uid="if(id % 3 = 0, 0, id)", data_source="'gateway'"
    )
    listings_df = generate_df(
        spark, SCHEMAS["store_master"], 600, store_ref="id div 2", feed="'gateway'"
    )
    with rows_moved(spark, tmp_path) as metrics:
        estate_df = estate.internal_estate(
            resolved_df, listings_df, models.gateway_totals, DEFAULTS.as_of, 12
        )
        assert len(estate_df.toArrow()) == 30_000 + 10_000 + 200
    assert metrics["stored"] < 10
    assert metrics["shuffled"] < 21_000
    assert max_rows_per_task(estate_df, "location_no = '0'") <= 2500
