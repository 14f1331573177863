"""Upsert accepted candidates into an evidence table.

Candidates are applied in order, and empty values do not overwrite existing ones, so the last non-empty
value wins for each key and column. This is computed as an aggregation, so even a hot key is reduced
map-side and no sequential replay is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, upper

from gapatlas.errors import SchemaError
from gapatlas.functions.text import composite_key, strip_whitespace
from gapatlas.operators.candidates import METADATA_COLUMNS, EvidenceKind
from gapatlas.operators.joins import lookup_join, union_all
from gapatlas.operators.ordering import with_previous_values, with_running_total

ROW_ID = "entry_id"
OUTCOMES = ("added", "updated", "unchanged")


def get_updatable_columns(base: DataFrame) -> list[str]:
    """Return the evidence table columns that candidates can update."""
    return [column for column in base.columns if column != ROW_ID]


def select_candidates_by_kind(
    candidates: DataFrame, base: DataFrame, kind: EvidenceKind
) -> DataFrame:
    """Select the rows and columns for one evidence kind from the combined candidates table."""
    value_columns = [
        column for column in get_updatable_columns(base) if column in candidates.columns
    ]
    return candidates.filter(col("kind") == kind.name).select(
        "candidate_id", *value_columns
    )


def normalize_with_key(
    df: DataFrame, value_columns: list[str], kind: EvidenceKind
) -> DataFrame:
    """Cast ``value_columns`` to strings, null if empty or missing, and add a trimmed, case-insensitive ``_key``."""
    passthrough_columns = [
        column for column in df.columns if column not in value_columns
    ]
    cast_exprs = (
        f"nullif(string({column if column in df.columns else 'NULL'}), '') AS {column}"
        for column in value_columns
    )
    key_parts = {
        f"_{part}": upper(strip_whitespace(expr(f"coalesce({part}, '')")))
        for part in kind.key
    }
    return (
        df.selectExpr(*passthrough_columns, *cast_exprs)
        .withColumns(key_parts)
        .withColumn("_key", composite_key(*key_parts))
        .drop(*key_parts)
    )


def _prepare_base(base: DataFrame, kind: EvidenceKind) -> DataFrame:
    """Normalize base rows and add ``_slot``: null for each key's update target, distinct for its other rows."""
    keyed = normalize_with_key(base, get_updatable_columns(base), kind)
    targets = keyed.groupBy("_key").agg(F.max(kind.precedence).alias("_target"))
    return lookup_join(keyed, targets, "_key").selectExpr(
        "* EXCEPT (_target)",
        f"if({kind.precedence} <=> _target, NULL, coalesce(string({kind.precedence}), '')) AS _slot",
        "bigint(NULL) AS candidate_id",
    )


def _prepare_candidates(
    candidates: DataFrame, base: DataFrame, kind: EvidenceKind
) -> DataFrame:
    unknown_columns = [
        column
        for column in candidates.columns
        if column not in (*METADATA_COLUMNS, *get_updatable_columns(base))
    ]
    if unknown_columns:
        raise SchemaError(
            f"Candidates have the columns {unknown_columns}, which {kind.name} lacks."
        )
    keyed = normalize_with_key(candidates, get_updatable_columns(base), kind)
    return keyed.selectExpr("*", "string(NULL) AS _slot", f"bigint(NULL) AS {ROW_ID}")


def _add_value_versions(keyed: DataFrame, base: DataFrame) -> DataFrame:
    version_template = (
        "if({0} IS NULL, NULL, struct(candidate_id, {0} AS value)) AS {0}"
    )
    return keyed.selectExpr(
        "_key", "_slot", *map(version_template.format, base.columns)
    )


def build_versioned_base(base: DataFrame, kind: EvidenceKind) -> DataFrame:
    """Stamp each base value with a version that sorts before any candidate."""
    return _add_value_versions(_prepare_base(base, kind), base)


def build_versioned_candidates(
    candidates: DataFrame, base: DataFrame, kind: EvidenceKind
) -> DataFrame:
    """Version each candidate value by ``candidate_id``. Raise ``SchemaError`` for value columns not in ``base``."""
    return _add_value_versions(_prepare_candidates(candidates, base, kind), base)


def newest_values(stamped: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep each column's latest versioned value per key and slot. Row order and duplicates have no effect."""
    return stamped.groupBy("_key", "_slot").agg(
        *(expr(f"max({column}) AS {column}") for column in columns)
    )


def strip_value_versions(stamped: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract the plain values from versioned columns."""
    return stamped.selectExpr(*(f"{column}.value AS {column}" for column in columns))


def upsert(base: DataFrame, candidates: DataFrame, kind: EvidenceKind) -> DataFrame:
    """Upsert candidates into the base table, casting values to strings. New keys are inserted with a null ID.

    Base rows with the same key must differ in the kind's ``precedence`` column.
    """
    versioned = build_versioned_base(base, kind).unionByName(
        build_versioned_candidates(candidates, base, kind)
    )
    return strip_value_versions(newest_values(versioned, base.columns), base.columns)


def get_upsert_changes(
    base: DataFrame, candidates: DataFrame, kind: EvidenceKind
) -> DataFrame:
    """Return the ``change`` type and ``before`` and ``after`` values of each row that ``upsert`` inserts or updates."""
    current = build_versioned_base(base, kind).filter("_slot IS NULL")
    merged = newest_values(
        current.unionByName(build_versioned_candidates(candidates, base, kind)),
        base.columns,
    )
    row_expr = (
        f"struct({', '.join(f'{column}.value AS {column}' for column in base.columns)})"
    )
    return (
        merged.selectExpr("_key", f"{row_expr} AS after")
        .join(current.selectExpr("_key", f"{row_expr} AS before"), "_key", "left")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "if(before IS NULL, 'ADDED', 'UPDATED') AS change", "before", "after"
        )
    )


def build_upsert_steps(
    base: DataFrame, candidates: DataFrame, kind: EvidenceKind
) -> DataFrame:
    """Union the candidates with each key's target base row, which has a null ``candidate_id``."""
    steps = union_all(
        [
            _prepare_base(base, kind).filter("_slot IS NULL"),
            _prepare_candidates(candidates, base, kind),
        ]
    )
    return steps.selectExpr(
        f"'{kind.name}' AS kind",
        f"'{kind.name}' || _key AS _key",
        "candidate_id",
        *get_updatable_columns(base),
    )


def classify_upsert_outcomes(steps: DataFrame) -> DataFrame:
    """Classify each candidate in a union of ``build_upsert_steps`` outputs as added, updated or unchanged.

    Each candidate is compared with its target row after all earlier candidates have been applied.
    """
    value_columns = [
        column
        for column in steps.columns
        if column not in ("_key", "kind", "candidate_id")
    ]
    is_changed = " OR ".join(
        f"({column} IS NOT NULL AND {column} IS DISTINCT FROM previous_{column})"
        for column in value_columns
    )
    return (
        with_previous_values(
            steps, "_key", [asc_nulls_first("candidate_id")], ["kind", *value_columns]
        )
        .filter("candidate_id IS NOT NULL")
        .selectExpr(
            "kind",
            "candidate_id",
            f"if(previous_kind IS NULL, 'added', if({is_changed}, 'updated', 'unchanged')) AS outcome",
        )
    )


def build_batch_report(
    candidates: DataFrame, issues: DataFrame, outcomes: DataFrame, base_sizes: DataFrame
) -> DataFrame:
    """Report each kind and batch's merge status, outcome counts and table row count after its last candidate.

    ``outcomes`` comes from ``classify_upsert_outcomes``, and ``base_sizes`` holds ``base_rows`` for each known kind.
    """
    steps = candidates.select("candidate_id", "batch_id", "kind").join(
        outcomes, ["kind", "candidate_id"], "left"
    )
    steps = steps.withColumn("adds", expr("int(outcome <=> 'added')"))
    return (
        with_running_total(steps, "kind", ["candidate_id"], "adds", "added_so_far")
        .groupBy("kind", "batch_id")
        .agg(
            expr("count(*) AS candidates"),
            *(expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES),
            expr("max(added_so_far) AS added_so_far"),
        )
        .join(
            issues.groupBy("kind", "batch_id").agg(expr("count(*) AS issues")),
            ["kind", "batch_id"],
            "left",
        )
        .join(base_sizes, "kind", "left")
        .selectExpr(
            "kind",
            "batch_id",
            f"if({' + '.join(OUTCOMES)} > 0, 'MERGED', 'REJECTED') AS status",
            "candidates",
            "coalesce(issues, 0) AS issues",
            *OUTCOMES,
            "base_rows + added_so_far AS total_rows",
        )
    )
