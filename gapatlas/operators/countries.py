"""Normalize the country spellings found in source data to canonical names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gapatlas.operators.joins import union_all
from gapatlas.operators.sizing import broadcast_if_small, coalesce_if_small

# Normalized values that do not identify a country.
INVALID_COUNTRY_VALUES = (
    "",
    "NONE",
    "NULL",
    "N/A",
    "NA",
    "OTHER",
    "VARIOUS",
    "MARKETING REBATES",
    "EUROPEAN UNION",
    "UNKNOWN",
)


def _normalize_country_text(column: str) -> Column:
    without_notes = rf"regexp_replace({column}, r' *\([^)]*\)', '')"
    return expr(f"upper(trim(if(contains({column}, '('), {without_notes}, {column})))")


class Countries:
    """Lookup for country aliases, regions and tax-refund schemes."""

    def __init__(self, country_regions: DataFrame):
        self.table = country_regions
        self._aliases = broadcast_if_small(
            coalesce_if_small(country_regions)
            .selectExpr("explode(aliases) AS _spelling", "country")
            .groupBy("_spelling")
            .agg(expr("min(country) AS _aliased"))
        )

    def canonicalize(self, df: DataFrame, source_column: str = "country") -> DataFrame:
        """Set ``country`` to the canonical form of ``source_column``.

        Removes parenthesized notes, trims and uppercases the value, resolves aliases, and replaces
        invalid values with null. Countries missing from the lookup keep their normalized value.
        """
        invalid_values_sql = ", ".join(f"'{value}'" for value in INVALID_COUNTRY_VALUES)
        return (
            df.withColumn("_spelling", _normalize_country_text(source_column))
            .join(self._aliases, "_spelling", "left")
            .withColumn(
                "country",
                expr(
                    f"if(_spelling IN ({invalid_values_sql}), NULL, coalesce(_aliased, _spelling))"
                ),
            )
            .drop("_spelling", "_aliased")
        )

    def with_region(self, df: DataFrame) -> DataFrame:
        """Add the ``region`` of each row's canonical country, or null if the country is not in the lookup."""
        return df.join(self.table.select("country", "region"), "country", "left")

    def refund_names(self) -> DataFrame:
        """Return the uppercase ISO codes and names of countries that offer tax refunds to visitors."""
        return (
            self.table.filter("tax_refund")
            .selectExpr("explode(array(upper(iso2), upper(country))) AS refund_name")
            .distinct()
        )


def count_country_spellings(
    tables: Iterable[DataFrame], countries: Countries
) -> DataFrame:
    """Count rows per raw country spelling across the tables, and add the canonical name and region."""
    spellings = (
        union_all(table.selectExpr("country AS country_raw") for table in tables)
        .filter("country_raw IS NOT NULL")
        .groupBy("country_raw")
        .agg(expr("count(*) AS row_count"))
    )
    enriched = countries.with_region(countries.canonicalize(spellings, "country_raw"))
    return enriched.select("country_raw", "country", "region", "row_count")
