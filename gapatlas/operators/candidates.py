"""Validate candidate rows submitted by researchers before they are merged into the evidence tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from gapatlas.errors import SchemaError
from gapatlas.functions.text import strip_whitespace
from gapatlas.operators.joins import lookup_join
from gapatlas.operators.sizing import broadcast_if_small


@dataclass(frozen=True)
class EvidenceKind:
    """Validation and merge settings for one evidence table."""

    name: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    # When several base rows share a key, the row with the highest value in this column is updated.
    precedence: str


_COMMON_REQUIRED_COLUMNS = ("merchant", "source_url", "as_of_period")

COUNTRY_UNITS = EvidenceKind(
    "country_units",
    ("merchant", "country"),
    (*_COMMON_REQUIRED_COLUMNS, "country", "external_units", "source_tier"),
    "entry_id",
)
BRAND_TOTALS = EvidenceKind(
    "brand_totals",
    ("merchant",),
    (*_COMMON_REQUIRED_COLUMNS, "unit_type", "source_tier"),
    "merchant",
)
FRANCHISEES = EvidenceKind(
    "franchisees",
    ("merchant", "country", "operator_name"),
    (*_COMMON_REQUIRED_COLUMNS, "country", "operator_name"),
    "entry_id",
)
EVIDENCE_KINDS = {
    kind.name: kind for kind in (COUNTRY_UNITS, BRAND_TOTALS, FRANCHISEES)
}

SOURCE_TIERS = ("A", "B", "C")

# Ingestion metadata, as opposed to proposed values. Only candidates loaded from files have lineage columns.
LINEAGE_COLUMNS = ("source_file", "id_in_file")
METADATA_COLUMNS = (
    "candidate_id",
    "batch_id",
    "kind",
    "submitted_at",
    *LINEAGE_COLUMNS,
)

# Each entry is (issue code, column, regex the value must match). A rule applies to the kinds
# that require the column.
_FORMAT_RULES = (
    ("bad_url", "source_url", r"\A(?i:https?)://\P{IsWhite_Space}+\.\P{IsWhite_Space}"),
    ("bad_period", "as_of_period", r"\A[0-9]{4}(-[0-9]{2}){0,2}\z"),
    ("bad_tier", "source_tier", rf"\A({'|'.join(SOURCE_TIERS)})\z"),
    ("bad_units", "external_units", r"\A[0-9]+\z"),
)


def _require_columns(candidates: DataFrame, kinds: Iterable[EvidenceKind]) -> None:
    for kind in kinds:
        missing = [
            column for column in kind.required if column not in candidates.columns
        ]
        if missing and not candidates.filter(col("kind") == kind.name).isEmpty():
            raise SchemaError(
                f"Candidates for {kind.name} lack the required columns {missing}."
            )


def require_unique_ids(candidates: DataFrame, *group_columns: str) -> None:
    """Raise ``SchemaError`` if candidate ids are not unique within each kind and any ``group_columns``.

    Duplicate ids would make the merge order ambiguous. The error names the source files.
    """
    source_expr = (
        "source_file"
        if "source_file" in candidates.columns
        else "'the table of candidates'"
    )
    duplicate = (
        candidates.groupBy("kind", "candidate_id", *group_columns)
        .agg(
            expr("count(*) AS uses"),
            expr(
                f"array_distinct(array(min({source_expr}), max({source_expr}))) AS files"
            ),
        )
        .filter("uses > 1")
        .orderBy("kind", "candidate_id")
        .first()
    )
    if duplicate:
        kind, candidate_id, count, files = duplicate
        raise SchemaError(
            f"{count} candidates for {kind} have the id {candidate_id}: {' and '.join(files)}."
        )


def find_candidate_issues(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per candidate and validation ``issue``, with any lineage columns.

    Raises ``SchemaError`` if a required column is missing.
    """
    _require_columns(candidates, EVIDENCE_KINDS.values())

    def clean_column(column: str):
        return strip_whitespace(
            expr(f"coalesce({column}, '')" if column in candidates.columns else "''")
        )

    issues = [
        when(~col("kind").isin(*EVIDENCE_KINDS), "unknown_kind"),
        expr("if(known_merchant IS NULL, 'unknown_merchant', NULL)"),
    ]
    for issue, column, pattern in _FORMAT_RULES:
        is_invalid = ~clean_column(column).rlike(pattern)
        if column not in _COMMON_REQUIRED_COLUMNS:
            is_invalid &= col("kind").isin(
                [
                    name
                    for name, kind in EVIDENCE_KINDS.items()
                    if column in kind.required
                ]
            )
        issues.append(when(is_invalid, issue))

    merchants = (
        rules.filter("merchant != '*'")
        .selectExpr("merchant AS known_merchant")
        .distinct()
    )
    lineage_columns = [
        column for column in LINEAGE_COLUMNS if column in candidates.columns
    ]
    return (
        candidates.join(
            broadcast_if_small(merchants),
            clean_column("merchant") == col("known_merchant"),
            "left",
        )
        .select(
            "candidate_id",
            "batch_id",
            "kind",
            explode(array(*issues)).alias("issue"),
            *lineage_columns,
        )
        .filter("issue IS NOT NULL")
    )


def batch_verdicts(candidates: DataFrame, issues: DataFrame) -> DataFrame:
    """Return each batch's candidate count, issues and ``passed`` flag. Any issue fails the whole batch."""
    batch_issues = issues.groupBy("batch_id").agg(
        expr("count(*) AS issue_count"),
        expr("array_join(sort_array(collect_set(issue)), ', ') AS issues"),
    )
    return (
        candidates.groupBy("batch_id")
        .agg(expr("count(*) AS candidates"))
        .join(batch_issues, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "candidates",
            "coalesce(issue_count, 0) AS issue_count",
            "issues",
            "issues IS NULL AS passed",
        )
    )


def filter_accepted_candidates(candidates: DataFrame, issues: DataFrame) -> DataFrame:
    """Keep only candidates from batches with no validation issues."""
    return lookup_join(
        candidates, issues.select("batch_id").distinct(), "batch_id", "left_anti"
    )
