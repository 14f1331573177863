"""Resolve outlet records to merchants using the manually maintained brand rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, when

from gapatlas.operators.joins import salted_lookup, union_all
from gapatlas.operators.matching import MATCH_MODES, rule_hits
from gapatlas.operators.sizing import broadcast_if_small, coalesce_if_small
from gapatlas.operators.skew import skew_join
from gapatlas.operators.staging import IDENTITY_COLUMNS
from gapatlas.sources.scratch import materialize

RULE_TYPES = ("include", "subbrand", "exclude")
RESOLUTION_METHODS = ("DIRECT", "SUBBRAND")
RULE_COLUMNS = ("merchant", "rule_type", "match_mode", "pattern", "country_scope")

# Include and sub-brand rules assign a record to their merchant; exclude rules override them.
IS_CLAIM = "rule_type IN ('include', 'subbrand')"

RESOLVED_COLUMNS = (
    "row_id",
    "account_id",
    "account_name",
    "brand",
    "customer_name",
    "data_source",
    "acquirer",
    "uid",
    "country_raw",
    "country",
    "city",
    "store",
    "address",
    "account_vertical",
    "opportunity_id",
    "dcc_provider",
    "merchant",
    "vertical",
    "resolution_method",
    "is_shared_location",
    "merchants_at_location",
    "is_decommissioned",
)


def match_staged_records(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per staged record and matching rule."""
    records = staged.selectExpr("row_id", "uid", "country", "match_text", "loaded_at")
    return rule_hits(records, rules.selectExpr(*RULE_COLUMNS))


def get_hits_and_records(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``rule_hits`` plus one row per record with a null ``merchant``, in a single scan."""
    catch_all_rule = records.sparkSession.sql(
        "SELECT 'ilike' AS match_mode, '%%' AS pattern"
    )
    return rule_hits(
        records,
        union_all(
            [rules.filter("merchant IS NOT NULL").select(*RULE_COLUMNS), catch_all_rule]
        ),
    )


def resolve_pool_merchants(
    hits: DataFrame,
    pool_keys: Sequence[str] = ("row_id",),
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Aggregate hits per pool into sorted ``merchants`` after exclusions, ``direct`` matches and ``extra_aggs``.

    A pool groups the records of one terminal. An exclude rule removes its own merchant from the
    pool, or every merchant if its merchant is ``*``. Pools with no remaining merchant are dropped. The
    collected sets hold only merchant names, so they are bounded by the rule table regardless of pool size.
    """
    return remove_excluded_merchants(
        hits.groupBy(*pool_keys).agg(
            expr(f"collect_set(if({IS_CLAIM}, merchant, NULL)) AS claimed"),
            expr("collect_set(if(rule_type = 'include', merchant, NULL)) AS direct"),
            expr("collect_set(if(rule_type = 'exclude', merchant, NULL)) AS vetoed"),
            *map(expr, extra_aggs),
        )
    )


def remove_excluded_merchants(pools: DataFrame) -> DataFrame:
    """Compute each pool's sorted ``merchants`` as ``claimed`` minus ``vetoed``, dropping pools with none left."""
    return (
        pools.filter("NOT array_contains(vetoed, '*')")
        .selectExpr(
            "* EXCEPT (claimed, vetoed)",
            "sort_array(array_except(claimed, vetoed)) AS merchants",
        )
        .filter("size(merchants) > 0")
    )


def with_vertical(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``vertical`` of each row's merchant, taking the maximum if its rules conflict."""
    verticals = (
        coalesce_if_small(rules)
        .filter(IS_CLAIM)
        .groupBy("merchant")
        .agg(expr("max(vertical) AS vertical"))
    )
    return df.join(broadcast_if_small(verticals), "merchant", "left")


def explode_merchants(pooled: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode ``merchants`` from ``resolve_pool_merchants``, adding resolution method and shared-location columns."""
    return with_vertical(
        pooled.selectExpr("*", "explode(merchants) AS merchant"), rules
    ).selectExpr(
        "* EXCEPT (merchants, direct)",
        "if(array_contains(direct, merchant), 'DIRECT', 'SUBBRAND') AS resolution_method",
        "size(merchants) > 1 AS is_shared_location",
        "array_join(merchants, ' + ') AS merchants_at_location",
    )


def resolve_brands(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Resolve staged records to merchants. A shared outlet produces one row per merchant.

    Matching reads only name and identity columns, and only pools with a merchant are materialized. The
    full records are then joined to them. A small pool table is broadcast to avoid a shuffle. Otherwise, a
    Bloom filter drops unmatched records before the shuffle, and records of skewed pools are joined map-side.
    """
    pools = materialize(resolve_pool_merchants(match_staged_records(staged, rules)))
    return explode_merchants(
        skew_join(staged, [pools], "row_id", "inner"), rules
    ).selectExpr(*RESOLVED_COLUMNS)


def resolve_terminals(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Like ``resolve_brands``, but aggregate a terminal's active and decommissioned records into one row each.

    ``records`` holds the source record count. This is enough for counts and sums, and takes one
    scan, one shuffle and no join back to the records: even very large terminals are reduced map-side.
    """
    pool_keys = (*IDENTITY_COLUMNS, "country")
    records = staged.selectExpr(
        *pool_keys, "match_text", "is_decommissioned", "opportunity_id"
    )
    hits = get_hits_and_records(records, rules)
    extra_aggs = (
        "count_if(merchant IS NULL AND NOT is_decommissioned) AS live",
        "count_if(merchant IS NULL AND is_decommissioned) AS dead",
        "max(if(is_decommissioned, NULL, opportunity_id)) AS live_opportunity",
    )
    unpivot_expr = "stack(2, false, live, live_opportunity, true, dead, NULL) AS (is_decommissioned, records, opportunity_id)"
    terminals = resolve_pool_merchants(hits, pool_keys, extra_aggs).selectExpr(
        *pool_keys, "merchants", "direct", unpivot_expr
    )
    resolved = explode_merchants(terminals.filter("records > 0"), rules)
    return resolved.drop("country_raw", "resolution_method", "merchants_at_location")


def get_outlet_merchants(resolved: DataFrame) -> DataFrame:
    """Return each outlet's merchants, deduplicated so that joined amounts are not double-counted."""
    return (
        resolved.filter("uid IS NOT NULL")
        .select("uid", "merchant", "vertical")
        .distinct()
    )


def filter_gateway_records(resolved: DataFrame) -> DataFrame:
    """Return resolved payment gateway records, with ``uid`` renamed to the gateway's ``location_no``."""
    return resolved.filter("data_source = 'gateway'").withColumnRenamed(
        "uid", "location_no"
    )


def rule_problems(rules: DataFrame) -> DataFrame:
    """Report unknown rule types and match modes (ignored by resolution) and conflicting verticals per merchant."""

    def collect_unknown_values(column: str, allowed_values: tuple[str, ...]):
        value = expr(f"coalesce({column}, '(missing)')")
        return collect_set(when(~value.isin(*allowed_values), value))

    findings = rules.groupBy("merchant").agg(
        collect_unknown_values("rule_type", RULE_TYPES).alias("unknown_rule_type"),
        collect_unknown_values("match_mode", MATCH_MODES).alias("unknown_match_mode"),
        expr(f"collect_set(if({IS_CLAIM}, vertical, NULL)) AS several_verticals"),
    )
    return (
        findings.unpivot("merchant", findings.columns[1:], "problem", "found")
        .filter("size(found) > if(problem = 'several_verticals', 1, 0)")
        .selectExpr(
            "merchant", "problem", "array_join(sort_array(found), ', ') AS found"
        )
    )


def tag_by_brand(outlets: DataFrame, rules: DataFrame) -> DataFrame:
    """Tag records using only wildcard include rules on ``brand``, without country scopes, exclusions or pooling.

    Returns one row per record and matching merchant. Each distinct brand is matched only once.
    """
    patterns = rules.filter(
        "rule_type = 'include' AND match_mode = 'ilike'"
    ).selectExpr(
        "merchant",
        "vertical",
        "match_mode",
        "pattern",
        "CAST(NULL AS string) AS country_scope",
    )
    brands = (
        outlets.filter("brand IS NOT NULL")
        .select("brand")
        .distinct()
        .selectExpr(
            "brand", "lower(brand) AS match_text", "CAST(NULL AS string) AS country"
        )
    )
    tags = (
        rule_hits(brands, patterns)
        .groupBy("brand", "merchant")
        .agg(expr("max(vertical) AS vertical"))
    )
    columns = (
        "uid",
        "account_id",
        "data_source",
        "brand",
        "customer_name",
        "account_name",
        "country",
    )
    branded_outlets = outlets.filter("brand IS NOT NULL").select(*columns)
    return salted_lookup(
        branded_outlets, materialize(tags), "brand", how="inner"
    ).select(*columns, "merchant", "vertical")
