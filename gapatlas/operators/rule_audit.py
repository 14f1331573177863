"""Audit reports for brand rule maintainers: the impact of each rule and gaps in rule coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from gapatlas.functions.money import sum_or_zero
from gapatlas.operators.joins import lookup_join, union_all
from gapatlas.operators.matching import rule_hits
from gapatlas.operators.ordering import get_top_rows
from gapatlas.operators.resolution import (
    IS_CLAIM,
    RULE_COLUMNS,
    get_outlet_merchants,
    resolve_pool_merchants,
    match_staged_records,
)
from gapatlas.operators.staging import MATCH_TEXT_EXPR


def count_rule_hits(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the records and outlets matched by each distinct rule, with zeros for rules that match nothing."""
    distinct_rules = rules.select(*RULE_COLUMNS).distinct()
    hits = match_staged_records(staged, distinct_rules).selectExpr(
        *RULE_COLUMNS, "uid", "1 AS records"
    )
    return (
        union_all([hits, rules.selectExpr(*RULE_COLUMNS, "0 AS records")])
        .groupBy(*RULE_COLUMNS)
        .agg(
            expr("sum(records) AS hit_records"),
            expr("count(DISTINCT uid) AS hit_outlets"),
        )
    )


def count_shared_locations(resolved: DataFrame) -> DataFrame:
    """Count the outlets shared by each combination of merchants."""
    return (
        resolved.filter("is_shared_location")
        .groupBy("merchants_at_location")
        .agg(
            expr("count(DISTINCT merchant) AS merchant_count"),
            expr("count(DISTINCT uid) AS outlet_count"),
        )
    )


def find_excluded_matches(hits: DataFrame) -> DataFrame:
    """Pair each pool's matched merchants with every exclude rule that removes them from that pool."""
    rule_struct = (
        "struct(merchant AS rule_merchant, match_mode, pattern, country_scope)"
    )
    return (
        hits.groupBy("row_id", "uid")
        .agg(
            expr(f"collect_set(if({IS_CLAIM}, merchant, NULL)) AS claimed"),
            expr(
                f"collect_set(if(rule_type = 'exclude', {rule_struct}, NULL)) AS vetoes"
            ),
        )
        .selectExpr("row_id", "uid", "claimed", "inline(vetoes)")
        .selectExpr(
            "*",
            "explode(filter(claimed, name -> rule_merchant IN (name, '*'))) AS merchant",
        )
        .drop("claimed")
    )


def compute_exclusion_impact(
    staged: DataFrame, hits: DataFrame, outlet_revenue: DataFrame
) -> DataFrame:
    """Compute the records, outlets and revenue that each exclude rule removes from each merchant.

    An outlet and its revenue count as *lost* unless it resolves to the merchant through another pool.
    """
    exclusion_keys = [
        "rule_merchant",
        "match_mode",
        "pattern",
        "country_scope",
        "merchant",
    ]
    pool_sizes = staged.groupBy("row_id", "uid").agg(expr("count(*) AS records"))
    retained_matches = (
        resolve_pool_merchants(hits)
        .join(pool_sizes, "row_id")
        .selectExpr("uid", "explode(merchants) AS merchant", "true AS is_kept")
        .distinct()
    )
    excluded_matches = (
        find_excluded_matches(hits)
        .join(pool_sizes.drop("uid"), "row_id")
        .groupBy(*exclusion_keys, "uid")
        .agg(expr("sum(records) AS records"))
    )
    return (
        excluded_matches.join(retained_matches, ["uid", "merchant"], "left")
        .join(outlet_revenue, "uid", "left")
        .groupBy(*exclusion_keys)
        .agg(
            expr("sum(records) AS vetoed_records"),
            expr("count(uid) AS vetoed_outlets"),
            expr("count_if(uid IS NOT NULL AND is_kept IS NULL) AS lost_outlets"),
            sum_or_zero("if(is_kept IS NULL, revenue, NULL)").alias("lost_revenue"),
        )
    )


def compare_matchers(
    resolved: DataFrame, tagged: DataFrame, outlet_revenue: DataFrame
) -> DataFrame:
    """Report the outlets and revenue per merchant that the full rules gain or drop relative to brand-only tagging."""
    pairs = (
        resolved.selectExpr("merchant", "uid", "true AS by_rules")
        .unionByName(tagged.selectExpr("merchant", "uid", "false AS by_rules"))
        .filter("uid IS NOT NULL")
        .groupBy("merchant", "uid")
        .agg(
            expr(
                "if(bool_and(by_rules), 'gained', if(bool_or(by_rules), 'both', 'dropped')) AS side"
            )
        )
    )
    sides = ("both", "gained", "dropped")
    return (
        pairs.join(outlet_revenue, "uid", "left")
        .groupBy("merchant")
        .agg(
            *(expr(f"count_if(side = '{side}') AS {side}_outlets") for side in sides),
            *(
                sum_or_zero(f"if(side = '{side}', revenue, NULL)").alias(
                    f"{side}_revenue"
                )
                for side in sides
            ),
        )
    )


def get_top_unmatched_brands(
    staged: DataFrame, resolved: DataFrame, outlet_revenue: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` brand names by revenue among unresolved outlets."""
    outlet_brands = (
        staged.selectExpr("uid", "lower(trim(brand)) AS brand_name")
        .filter("uid IS NOT NULL AND brand_name != ''")
        .distinct()
    )
    unmatched_brands = (
        lookup_join(outlet_brands, get_outlet_merchants(resolved), "uid", "left_anti")
        .join(outlet_revenue, "uid", "left")
        .groupBy("brand_name")
        .agg(
            expr("count(*) AS outlet_count"),
            sum_or_zero("revenue").alias("ttm_revenue"),
        )
    )
    return get_top_rows(
        unmatched_brands, [desc("ttm_revenue"), asc("brand_name")], top_n
    )


def find_exclusion_violations(matched: DataFrame, rules: DataFrame) -> DataFrame:
    """Return matched records that also match an exclude rule for their merchant or for all merchants.

    ``matched`` must have the three name columns, ``uid``, ``merchant`` and a canonical ``country``.
    """
    exclude_rules = rules.filter("rule_type = 'exclude'").selectExpr(
        "merchant AS rule_merchant", "match_mode", "pattern", "country_scope"
    )
    records = matched.selectExpr(
        "merchant", "uid", "country", f"{MATCH_TEXT_EXPR} AS match_text"
    )
    return (
        rule_hits(records, exclude_rules)
        .filter("rule_merchant IN (merchant, '*')")
        .selectExpr(
            "merchant", "uid", "country", "lower(pattern) AS pattern", "match_text"
        )
    )
