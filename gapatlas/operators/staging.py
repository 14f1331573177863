"""Row-level cleaning of outlet and revenue records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, md5

from gapatlas.functions.text import composite_key
from gapatlas.operators.countries import Countries
from gapatlas.operators.skew import skew_join

# Natural key of a terminal. Records with the same key refer to the same terminal, even if their names differ.
IDENTITY_COLUMNS = ("account_id", "uid", "data_source", "country_raw", "city", "store")

# Markers that staff add to the names of decommissioned or test terminals, matched in lowercase.
# The LIKE prefilter skips the slow regex for most names.
_IS_DECOMMISSIONED = """
    left(outlet_name, 1) IN ('#', '*')
    OR outlet_name LIKE ANY ('%decom%', '%dnu*%', '%do not use%')
    OR outlet_name LIKE ANY ('%test%', '%closed%') AND outlet_name RLIKE '(?<![a-z])(?:test|closed)(?![a-z])'
"""

MATCH_TEXT_EXPR = "lower(concat_ws(' | ', coalesce(brand, ''), coalesce(customer_name, ''), coalesce(account_name, '')))"

STAGED_COLUMNS = (
    "row_id",
    "account_id",
    "account_name",
    "brand",
    "customer_name",
    "brand_id",
    "acquirer",
    "data_source",
    "uid",
    "country_raw",
    "country",
    "city",
    "store",
    "address",
    "account_vertical",
    "new_vertical",
    "opportunity_id",
    "dcc_provider",
    "match_text",
    "outlet_name",
    "is_decommissioned",
    "loaded_at",
)


def drop_unnamed_outlets(outlets: DataFrame) -> DataFrame:
    """Drop records whose name columns are all null, since no rule can match them."""
    return outlets.filter(
        "brand IS NOT NULL OR customer_name IS NOT NULL OR account_name IS NOT NULL"
    )


def flag_decommissioned(outlets: DataFrame) -> DataFrame:
    """Add ``outlet_name`` and ``is_decommissioned``, which flags decommissioned and test terminals by name."""
    with_name = outlets.withColumn(
        "outlet_name", expr("lower(coalesce(customer_name, brand, ''))")
    )
    return with_name.withColumn("is_decommissioned", expr(_IS_DECOMMISSIONED))


def with_match_keys(outlets: DataFrame) -> DataFrame:
    """Add ``row_id``, the terminal's surrogate key, and ``match_text``, the text that rules are matched against."""
    return outlets.withColumns(
        {
            "row_id": md5(composite_key(*IDENTITY_COLUMNS)),
            "match_text": expr(MATCH_TEXT_EXPR),
        }
    )


def stage_outlets(outlets: DataFrame, countries: Countries) -> DataFrame:
    """Prepare outlet records for matching, keeping duplicates and decommissioned terminals."""
    named_outlets = drop_unnamed_outlets(outlets).withColumnRenamed(
        "country", "country_raw"
    )
    with_country = countries.canonicalize(named_outlets, "country_raw")
    return flag_decommissioned(with_match_keys(with_country)).selectExpr(
        *STAGED_COLUMNS
    )


def stage_revenue(revenue: DataFrame) -> DataFrame:
    """Filter out revenue rows with a null ``uid`` and drop the ``loaded_at`` column."""
    return revenue.filter("uid IS NOT NULL").drop("loaded_at")


def correct_brands(outlets: DataFrame, corrections: DataFrame) -> DataFrame:
    """Correct known misspellings of ``brand`` in a single pass, keeping the original as ``raw_brand``.

    ``corrections`` maps ``raw_brand`` to ``brand``. It is broadcast only if it is known to be small.
    """
    overrides = corrections.selectExpr("raw_brand", "brand AS _override")
    return (
        skew_join(
            outlets.withColumnRenamed("brand", "raw_brand"), [overrides], "raw_brand"
        )
        .selectExpr("* EXCEPT (_override)", "coalesce(_override, raw_brand) AS brand")
        .withColumn("is_corrected", expr("brand IS DISTINCT FROM raw_brand"))
    )
