"""Read and write spreadsheet-style CSV: header row, quotes escaped by doubling, multiline fields, empty as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapatlas.errors import SchemaError

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write one CSV file per partition. Reading the files in filename order preserves row order."""
    rows.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, taking column names from the header."""
    return spark.read.options(**_READ_OPTIONS).csv(path)


def check_header(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise ``SchemaError`` unless the header exactly matches the schema's column names and order."""
    header = read_csv_text(spark, path).columns
    if header != schema.names:
        raise SchemaError(f"{path} has the header {header}; expected {schema.names}.")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Read CSV with an explicit schema. Missing or malformed fields fail the job, or become null if ``lenient``."""
    return (
        spark.read.options(**_READ_OPTIONS)
        .schema(schema)
        .csv(path, mode="PERMISSIVE" if lenient else None)
    )
