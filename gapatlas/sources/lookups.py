"""Manually maintained lookup tables for the models: brand corrections, channel keywords and product eligibility."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from gapatlas.errors import QualityError
from gapatlas.sources.csv_files import check_header, read_csv
from gapatlas.sources.schemas import STRING

ONLINE, IN_STORE = CHANNELS = ("ECOM", "CARD_PRESENT")


@dataclass(frozen=True)
class Lookup:
    """A seed table unique on ``key``. Columns are non-null unless ``optional``; ``choices`` lists accepted values."""

    name: str
    columns: str
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    choices: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a CSV file with the declared schema. Raise on a header mismatch, invalid value or duplicate key."""
        schema = StructType.fromDDL(self.columns)
        check_header(spark, path, schema)
        raw_df = read_csv(
            spark,
            path,
            StructType([StructField(name, STRING) for name in schema.names]),
        )

        error = when(count("*") > 1, "several rows")
        for column in schema:
            value = F.max(column.name)
            if column.name not in self.optional:
                error = error.when(value.isNull(), f"no {column.name}")
            is_valid = value.try_cast(column.dataType).isNotNull()
            if column.name in self.choices:
                is_valid = value.isin(*self.choices[column.name])
            error = error.when(
                value.isNotNull() & ~is_valid,
                format_string(f"the {column.name} '%s'", value),
            )
        violation = (
            raw_df.groupBy(*self.key)
            .agg(error.alias("fault"))
            .dropna(subset="fault")
            .orderBy(*self.key)
            .first()
        )
        if violation:
            raise QualityError(
                f"In {path}, the entry {list(violation[:-1])} has {violation.fault}."
            )
        return raw_df.select(
            *(col(column.name).cast(column.dataType) for column in schema)
        )

    def of_rows(self, spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
        """Build the lookup from settings values as a DataFrame with size statistics, keeping the last row per key."""
        schema = to_arrow_schema(StructType.fromDDL(self.columns))
        rows_by_key = {
            tuple(row[: len(self.key)]): dict(zip(schema.names, row)) for row in rows
        }
        return spark.createDataFrame(
            pa.Table.from_pylist(list(rows_by_key.values()), schema)
        )


CORRECTIONS = Lookup("corrections", "raw_brand string, brand string", ("raw_brand",))

# Case-insensitive LIKE patterns for the full terminal type name: % matches any sequence and _ any one character.
CHANNEL_KEYWORDS = Lookup(
    "channels",
    "pattern string, channel string",
    ("pattern",),
    choices={"channel": CHANNELS},
)

ELIGIBILITY = Lookup(
    "eligibility",
    "vertical string, product_family string, is_eligible boolean, rationale string",
    ("vertical", "product_family"),
    optional=("rationale",),
)

LOOKUPS = {
    lookup.name: lookup for lookup in (CORRECTIONS, CHANNEL_KEYWORDS, ELIGIBILITY)
}
