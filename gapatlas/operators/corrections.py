"""Suggest brand corrections by fuzzy matching unmatched spellings to those that the rules resolve.

Records are first aggregated to distinct spellings, so even a heavily skewed brand is a single row. The
search uses a ``NameIndex`` and returns the same results as scoring every unmatched name against every
known name.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from gapatlas.functions.text import normalize_text
from gapatlas.operators.matching import rule_hits
from gapatlas.operators.name_index import NameIndex
from gapatlas.operators.resolution import RULE_COLUMNS, resolve_pool_merchants
from gapatlas.sources.scratch import materialize

MIN_SCORE = 95


def _match_rules_ignoring_scope(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules against ``name`` alone, ignoring country scopes because corrections apply to every country."""
    match_input = names.selectExpr(
        "name", "name AS match_text", "string(NULL) AS country"
    )
    unscoped_rules = rules.select(*RULE_COLUMNS).withColumn(
        "country_scope", lit(None).cast("string")
    )
    return rule_hits(match_input, unscoped_rules).select(
        "name", "merchant", "rule_type"
    )


def suggest_corrections(
    outlets: DataFrame,
    rules: DataFrame,
    corrections: DataFrame,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Suggest a ``brand`` for each unmatched ``raw_brand``, with ``merchant``, ``similarity`` and ``records``.

    Brands are trimmed and lowercased for comparison. A brand is unmatched if no rule matches it, including
    exclude rules, and known if the rules resolve it to exactly one merchant. The suggestion is the most frequent
    spelling of the known brand with the highest Jaro-Winkler score, which must be at least ``min_score``. Ties are
    broken by highest record count, then by code point order. Spellings already in ``corrections`` are excluded.
    """
    if not 1 <= min_score <= 100:
        raise ValueError("The least score is from 1 to 100.")
    spellings = materialize(
        outlets.groupBy(col("brand").alias("raw_brand"))
        .agg(count("*").alias("records"))
        .join(corrections, "raw_brand", "left_anti")
        .withColumn("name", normalize_text("raw_brand"))
        .filter("name IS NOT NULL")
    )
    names = spellings.groupBy("name").agg(
        expr("sum(records) AS records"),
        expr("min(struct(-records, raw_brand)).raw_brand AS brand"),
    )
    matches = materialize(_match_rules_ignoring_scope(names, rules))
    known = names.join(
        resolve_pool_merchants(matches, ["name"]).filter("size(merchants) = 1"), "name"
    )
    unmatched = names.join(matches.select("name").distinct(), "name", "left_anti")

    constant_key = "0 AS world"
    rank_expr = "struct(-records AS rarity, brand, merchants[0] AS merchant) AS rank"
    index = NameIndex(
        materialize(known.selectExpr(constant_key, "name", rank_expr)), ["world"]
    )
    nearest = index.nearest(
        materialize(unmatched.selectExpr(constant_key, "name")), min_score
    )
    return spellings.join(nearest, "name").selectExpr(
        "raw_brand", "rank.brand", "rank.merchant", "score AS similarity", "records"
    )
