"""Parse a CSV file into numbered records that preserve their raw text, so that edits can be reviewed as a diff.

Spark's CSV reader exposes neither record order nor raw text, and reads a file with multiline fields in a
single task. This module reads lines in parallel instead. A line starts a record if an even number of
quotes precede it, and a running count of those lines gives the record number.
"""

import codecs
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from gapatlas.errors import MissingTableError, SchemaError
from gapatlas.operators.ordering import with_running_total
from gapatlas.sources import files
from gapatlas.sources.scratch import materialize, new_scratch_path

_CELL_PATTERN = r',("(?:[^"]++|"")*+"|[^",\n]*+)'
_UNQUOTE_CELL_SQL = """nullif(if(left(cell, 1) = '"', replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell), '')"""


class SeedFile(NamedTuple):
    """A parsed CSV seed: its ``header``, data record count (``size``) and ``records``, with the header as record 0.

    Each record has a ``record_no``, parsed ``cells`` (null if empty) and raw ``text`` up to the last line
    feed before the next record. ``ending`` holds that text's trailing carriage return and blank lines, if any.
    """

    header: list[str]
    size: int
    records: DataFrame


def read_records(spark: SparkSession, path: str) -> SeedFile:
    """Read a UTF-8 CSV file. Raise ``SchemaError`` on malformed quoting or a record with the wrong field count."""
    if not files.is_file(spark, path):
        raise MissingTableError(f"There is no file {path}.")
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_name AS file",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS line) AS place",
        """length(value) - length(replace(value, '"')) AS quotes""",
    )
    lines_df = with_running_total(
        lines_df, "file", ["place"], "quotes", "quotes_so_far"
    )
    if lines_df.selectExpr("sum(quotes) % 2").first()[0]:
        raise SchemaError(f"{path} has a quote that is never closed.")
    is_record_start = expr(
        r"int((quotes_so_far - quotes) % 2 = 0 AND value NOT IN ('', '\r'))"
    )
    records_df = materialize(
        with_running_total(
            lines_df.withColumn("begins", is_record_start),
            "file",
            ["place"],
            "begins",
            "begun",
        )
        .groupBy(expr("greatest(begun - 1, 0) AS record_no"))
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(place, value))).value, '\n') AS text"
            )
        )
        .withColumn("body", expr(r"trim(TRAILING '\r\n' FROM text)"))
        .withColumn(
            "written", regexp_extract_all(concat(lit(","), "body"), lit(_CELL_PATTERN))
        )
        .selectExpr(
            "record_no",
            f"transform(written, cell -> {_UNQUOTE_CELL_SQL}) AS cells",
            "text",
            "substring(text, length(body) + 1) AS ending",
            "array_join(written, ',') = body AS is_readable",
        )
    )
    header, record_count = records_df.selectExpr(
        "min_by(cells, record_no)", "max(record_no)"
    ).first()
    if header is None:
        raise SchemaError(f"{path} is empty.")
    (bad_record_no,) = (
        records_df.filter(f"NOT is_readable OR size(cells) != {len(header)}")
        .agg(F.min("record_no"))
        .first()
    )
    if bad_record_no is not None:
        raise SchemaError(f"Record {bad_record_no} of {path} does not fit its header.")
    if files.read_first_bytes(spark, path, len(codecs.BOM_UTF8)) == codecs.BOM_UTF8:
        bom = when(col("record_no") == 0, codecs.BOM_UTF8.decode())
        records_df = records_df.withColumn("text", concat_ws("", bom, "text"))
    return SeedFile(header, record_count, records_df.drop("is_readable"))


def format_csv_record(cells: Sequence[Column]) -> Column:
    """Format ``cells`` as a CSV record, quoting values only where required."""

    def format_cell(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(cell, lit("")))

    return concat_ws(",", *map(format_cell, cells))


def write_staging_file(records_df: DataFrame) -> str:
    """Write ``text`` in parallel, sorted by ``record_no``, merge the parts into a scratch file and return its path."""
    spark = records_df.sparkSession
    parts_dir = new_scratch_path(spark)
    staging_path = f"{new_scratch_path(spark)}.csv"
    records_df.orderBy("record_no").select("text").write.text(
        parts_dir, compression="none", lineSep="\n"
    )
    files.concat_files(spark, files.list_part_files(spark, parts_dir), staging_path)
    return staging_path
