"""Classify terminal types into sales channels by matching keywords in their names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.operators.joins import union_all
from gapatlas.operators.matching import rule_hits
from gapatlas.sources.lookups import ONLINE

# The online channel takes precedence when a terminal type matches several keywords.
PREFERRED_CHANNEL_EXPR = f"max_by(channel, channel = '{ONLINE}')"


def match_channel_keywords(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join each row to every keyword (``pattern``, ``channel``) that matches its ``terminal_type_name``.

    A null name is treated as an empty string.
    """
    match_input = df.selectExpr(
        "*",
        "lower(coalesce(terminal_type_name, '')) AS match_text",
        "string(NULL) AS country",
    )
    rules = keywords.selectExpr(
        "pattern", "channel", "'ilike' AS match_mode", "string(NULL) AS country_scope"
    )
    return rule_hits(match_input, rules).select(*df.columns, "pattern", "channel")


def with_channel(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add a ``channel`` column, null if the terminal type is null or unmatched. Input rows must be distinct."""
    catch_all = df.sparkSession.sql("SELECT '%%' AS pattern")
    channel = expr(
        f"if(terminal_type_name IS NULL, NULL, {PREFERRED_CHANNEL_EXPR}) AS channel"
    )
    return (
        match_channel_keywords(df, union_all([keywords, catch_all]))
        .groupBy(df.columns)
        .agg(channel)
    )
