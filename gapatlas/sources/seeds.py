"""Load manually maintained CSV seeds into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split
from pyspark.sql.types import ArrayType, StructField, StructType

from gapatlas.sources.concurrency import run_concurrently
from gapatlas.sources.csv_files import check_header, read_csv
from gapatlas.sources.lookups import LOOKUPS
from gapatlas.sources.schemas import SCHEMAS, STRING
from gapatlas.sources.warehouse import Warehouse

SEEDS = ("brand_rules", "country_units", "brand_totals", "franchisees")

# Lookup tables rarely change, so they are loaded only on request.
LOADABLE_SEEDS = (*SEEDS, "country_regions", *LOOKUPS)

TARGET_SCHEMA = "merchant string, url string, scrape_method string"


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a seed CSV with the given schema, parsing array columns from ``|``-delimited strings."""
    array_columns = [
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    ]
    csv_schema = StructType(
        [
            StructField(field.name, STRING) if field.name in array_columns else field
            for field in schema
        ]
    )
    check_header(spark, path, csv_schema)
    return read_csv(spark, path, csv_schema).withColumns(
        {name: split(name, "[|]") for name in array_columns}
    )


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """Read the locator targets, keeping records that have too few or too many fields."""
    schema = StructType.fromDDL(TARGET_SCHEMA)
    check_header(spark, path, schema)
    return read_csv(spark, path, schema, lenient=True)


def load_seeds(
    seed_dir: str, warehouse: Warehouse, names: Sequence[str] = SEEDS
) -> dict[str, DataFrame]:
    """Overwrite each seed table with the rows of ``seed_dir/<name>.csv``.

    All headers, as well as lookup values and keys, are validated before anything is written. Any other
    value that does not match its column type fails the load and leaves that table unchanged.
    """

    def read_table(name: str, path: str) -> DataFrame:
        spark = warehouse.spark
        return (
            LOOKUPS[name].read(spark, path)
            if name in LOOKUPS
            else read_seed(spark, path, SCHEMAS[name])
        )

    return warehouse.replace_all(
        run_concurrently(
            warehouse.spark,
            {name: f"{seed_dir}/{name}.csv" for name in names},
            read_table,
        )
    )
