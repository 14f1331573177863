"""Audit how many rows each entry of a manually maintained lookup table affects.

Each audit returns one row per ``entry``, including unused ones, with its ``value`` and its ``matched`` and
``effective`` row counts. The data is pre-aggregated by key before it is joined to the lookup table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.operators.channels import PREFERRED_CHANNEL_EXPR, match_channel_keywords
from gapatlas.operators.staging import correct_brands
from gapatlas.sources.lookups import CHANNEL_KEYWORDS, CORRECTIONS, ELIGIBILITY, Lookup


def _summarize_entry_matches(
    lookup: Lookup, entries: DataFrame, value_column: str, matches: DataFrame
) -> DataFrame:
    """Sum the matched and effective row counts for each lookup entry.

    ``matches`` must contain the lookup key, a row ``count`` and a ``has_effect`` flag.
    """
    counts = matches.groupBy(*lookup.key).agg(
        expr("sum(count) AS matched"),
        expr("sum(if(has_effect, count, 0)) AS effective"),
    )
    return entries.join(counts, list(lookup.key), "left").selectExpr(
        f"'{lookup.name}' AS seed",
        f"concat_ws('|', {', '.join(lookup.key)}) AS entry",
        f"string({value_column}) AS value",
        "coalesce(matched, 0) AS matched",
        "coalesce(effective, 0) AS effective",
    )


def audit_corrections(corrections: DataFrame, outlets: DataFrame) -> DataFrame:
    """Count the records with each correction's exact raw brand (matched) and those it changes (effective)."""
    corrected = correct_brands(outlets.groupBy("brand").count(), corrections)
    return _summarize_entry_matches(
        CORRECTIONS,
        corrections,
        "brand",
        corrected.withColumnRenamed("is_corrected", "has_effect"),
    )


def audit_channels(keywords: DataFrame, payment_volumes: DataFrame) -> DataFrame:
    """Count gateway rows whose terminal type contains each keyword (matched) and those given its channel (effective)."""
    gateway_rows = payment_volumes.filter(
        "feed = 'gateway' AND terminal_type_name IS NOT NULL"
    )
    matches = match_channel_keywords(
        gateway_rows.groupBy("terminal_type_name").count(), keywords
    )
    has_effect = expr(
        f"channel = {PREFERRED_CHANNEL_EXPR} OVER (PARTITION BY terminal_type_name)"
    )
    return _summarize_entry_matches(
        CHANNEL_KEYWORDS,
        keywords,
        "channel",
        matches.withColumn("has_effect", has_effect),
    )


def audit_eligibility(eligibility: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count the ``product_statuses`` merchants in each entry's vertical (matched) and those with a gap (effective)."""
    matches = statuses.selectExpr(
        *ELIGIBILITY.key, "1L AS count", "status = 'GAP' AS has_effect"
    )
    return _summarize_entry_matches(ELIGIBILITY, eligibility, "is_eligible", matches)
