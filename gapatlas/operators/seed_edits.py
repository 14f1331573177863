"""Upsert candidates into a seed file's records and produce a cell-level diff for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    when,
)

from gapatlas.operators.candidates import EvidenceKind
from gapatlas.operators.ordering import with_row_number
from gapatlas.operators.upsert import ROW_ID, normalize_with_key
from gapatlas.sources.scratch import materialize
from gapatlas.sources.seed_records import SeedFile, format_csv_record


def get_proposed_edits(
    seed: SeedFile, candidates: DataFrame, kind: EvidenceKind
) -> DataFrame:
    """Return the latest proposed ``value`` and its candidate id for each column of each target ``record_no``.

    An existing key maps to the record that ``upsert`` would update, using the record number as the row id.
    New keys are appended after the last record, ordered by their first candidate id.
    """
    latest_value_exprs = (
        f"max(if({column} IS NULL, NULL, struct(candidate_id, {column} AS value)))"
        for column in seed.header
    )
    proposals = (
        normalize_with_key(candidates, seed.header, kind)
        .groupBy("_key")
        .agg(
            expr("min(candidate_id) AS first_id"),
            expr(f"array({', '.join(latest_value_exprs)}) AS proposed"),
        )
    )
    key_columns = (
        col("cells")[seed.header.index(column)].alias(column) for column in kind.key
    )
    existing = seed.records.filter("record_no > 0").select(
        col("record_no").alias(ROW_ID), *key_columns
    )
    targets = (
        normalize_with_key(existing, list(kind.key), kind)
        .groupBy("_key")
        .agg(
            expr(
                f"max_by({ROW_ID}, struct({kind.precedence} AS precedence, {ROW_ID})) AS record_no"
            )
        )
    )
    upserts = materialize(proposals.join(targets, "_key", "left"))
    inserts = with_row_number(
        upserts.filter("record_no IS NULL"), ["first_id"], "place"
    )
    return (
        upserts.filter("record_no IS NOT NULL")
        .select("record_no", "proposed")
        .union(inserts.select(col("place") + seed.size, "proposed"))
    )


def apply_edits(seed: SeedFile, edits: DataFrame) -> DataFrame:
    """Return the ``text`` of every record after applying the edits. Unchanged records are preserved byte for byte."""
    (line_ending,) = (
        seed.records.filter("record_no = 0")
        .selectExpr(r"if(left(ending, 1) = '\r', '\r', '')")
        .first()
    )
    cells = [
        expr(f"coalesce(proposed[{index}].value, cells[{index}])")
        for index in range(len(seed.header))
    ]
    updated_text = concat(
        format_csv_record(cells), coalesce("ending", lit(line_ending))
    )
    text = when(array(*cells).eqNullSafe(col("cells")), col("text")).otherwise(
        updated_text
    )
    return seed.records.join(edits, "record_no", "full").select(
        "record_no", text.alias("text")
    )


def diff_cells(before: SeedFile, after: SeedFile, edits: DataFrame) -> DataFrame:
    """Return each cell that differs between two seed versions, with the last candidate to propose a value for it."""
    changed_records = (
        before.records.selectExpr("record_no", "cells AS old")
        .join(
            after.records.selectExpr("record_no", "cells AS new"), "record_no", "full"
        )
        .filter("old IS DISTINCT FROM new")
    )
    return (
        changed_records.join(edits, "record_no", "left")
        .select("*", posexplode(lit(after.header)).alias("place", "column_name"))
        .selectExpr(
            "record_no",
            "column_name",
            "if(old IS NULL, 'ADDED', 'UPDATED') AS change",
            "old[place] AS old_value",
            "new[place] AS new_value",
            "proposed[place].candidate_id AS candidate_id",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
