"""Data quality checks and metrics. Checks return their violations, so an empty result is a pass."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from gapatlas.functions.instants import instant
from gapatlas.functions.text import is_blank
from gapatlas.operators.joins import union_all

SEED_TESTS = ("not_null", "unique")


def null_counts(table: DataFrame, name: str, required: Sequence[str]) -> DataFrame:
    """Count nulls per required column in a single scan, omitting columns that have none."""
    null_labels = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in required
    )
    return (
        table.filter(" OR ".join(f"{column} IS NULL" for column in required))
        .selectExpr(f"explode(array({null_labels})) AS column_name")
        .filter("column_name IS NOT NULL")
        .groupBy(lit(name).alias("table_name"), "column_name")
        .agg(expr("count(*) AS null_rows"))
    )


def repeated_keys(table: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
    """Return duplicate key values and their counts. Keys containing a null are ignored."""
    return (
        table.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))
        .groupBy(*key)
        .agg(expr("count(*) AS occurrences"))
        .filter("occurrences > 1")
        .select(
            lit(name).alias("table_name"),
            lit(",".join(key)).alias("key_columns"),
            concat_ws(" | ", *key).alias("key_value"),
            "occurrences",
        )
    )


def find_unaccepted_values(
    table: DataFrame, name: str, column: str, accepted: Sequence[str] | DataFrame
) -> DataFrame:
    """Return a column's non-null values that are not in ``accepted``, a list or single-column DataFrame."""
    counts = (
        table.selectExpr(f"string({column}) AS value")
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(expr("count(*) AS occurrences"))
    )
    if isinstance(accepted, DataFrame):
        violations = counts.join(accepted.toDF("value"), "value", "left_anti")
    else:
        violations = counts.filter(~col("value").isin(list(accepted)))
    return violations.select(
        lit(name).alias("table_name"),
        lit(column).alias("column_name"),
        "value",
        "occurrences",
    )


def missing_provenance(evidence: DataFrame, failure: str) -> DataFrame:
    """Return evidence rows missing a source URL or period, labelled with ``failure``."""
    return evidence.filter(is_blank("source_url") | isnull("as_of_period")).select(
        lit(failure).alias("failure"), "entry_id", "merchant", "country", "source_id"
    )


def whitespace_violations(whitespace: DataFrame) -> DataFrame:
    """Return one row per market and failed valuation check."""
    failure_conditions = {
        "whitespace_row_has_internal_stores": "is_whitespace AND internal_stores > 0",
        "capture_tiers_not_monotonic": "value_full < value_25pct OR value_25pct < value_10pct",
        "positive_gap_missing_benchmark": "gap_units > 0 AND benchmark_per_store IS NULL",
    }
    failure_labels = ", ".join(
        f"if({condition}, '{failure}', NULL)"
        for failure, condition in failure_conditions.items()
    )
    labelled = whitespace.selectExpr(
        f"explode(array({failure_labels})) AS failure", "merchant", "country"
    )
    return labelled.filter("failure IS NOT NULL")


def join_rate(
    rows: DataFrame, reference: DataFrame, key: str, min_percent: float
) -> DataFrame:
    """Return one row with the key match rate of ``rows`` against ``reference`` and whether it meets ``min_percent``."""
    reference_keys = reference.selectExpr(key, "true AS is_listed").distinct()
    return (
        rows.groupBy(key)
        .agg(expr("count(*) AS records"))
        .join(reference_keys, key, "left")
        .selectExpr(
            "coalesce(sum(records), 0) AS total_rows",
            "coalesce(sum(if(is_listed, records, 0)), 0) AS matched_rows",
        )
        .selectExpr(
            "*",
            "try_divide(100 * matched_rows, total_rows) AS match_pct",
            f"100 * matched_rows >= {min_percent:f} * total_rows AS passed",
        )
    )


def compute_table_health(
    table: DataFrame, name: str, measured_at: datetime
) -> DataFrame:
    """Return one row with a mart's row count and the number of rows missing a source URL."""
    return table.select(
        lit(name).alias("table_name"),
        instant(measured_at).alias("measured_at"),
        expr("count(*) AS row_count"),
        count_if(is_blank("source_url")).alias("missing_provenance"),
    )


def _explode_tested_cells(
    seed: DataFrame, tests: Sequence[tuple[str, str]]
) -> DataFrame:
    """Unpivot each row into one row per (column, test) with the cell's ``value``. Empty strings are null, as in CSV."""
    if unknown_tests := {test for _, test in tests} - set(SEED_TESTS):
        raise ValueError(f"There are no seed tests {sorted(unknown_tests)}.")
    cells = ", ".join(
        f"'{column}', '{test}', nullif(string({column}), '')"
        for column, test in dict.fromkeys(tests)
    )
    return seed.selectExpr(
        "struct(*) AS row",
        f"stack({len(set(tests))}, {cells}) AS (column_name, test, value)",
    )


def seed_test_results(seed: DataFrame, tests: Sequence[tuple[str, str]]) -> DataFrame:
    """Return one PASS or FAIL row per (column, test). Failures count null cells or distinct duplicated values."""
    declared_tests = inline(
        array(*(struct(lit(column), lit(test)) for column, test in tests))
    )
    value_counts = (
        _explode_tested_cells(seed, tests)
        .groupBy(
            "column_name",
            "test",
            expr("if(test = 'unique' OR value IS NULL, value, '') AS value"),
        )
        .agg(expr("count(*) AS occurrences"))
    )
    failures = "if(test = 'unique', int(value IS NOT NULL AND occurrences > 1), if(value IS NULL, occurrences, 0))"
    return (
        union_all(
            [
                value_counts,
                seed.sparkSession.range(0, 1, 1, 1)
                .select(declared_tests)
                .toDF("column_name", "test"),
            ]
        )
        .groupBy("column_name", "test")
        .agg(
            expr("coalesce(sum(occurrences), 0) AS rows_tested"),
            expr(f"coalesce(sum({failures}), 0) AS failures"),
        )
        .withColumn("status", expr("if(failures = 0, 'PASS', 'FAIL')"))
    )


def seed_offences(seed: DataFrame, tests: Sequence[tuple[str, str]]) -> DataFrame:
    """Return each failing row as JSON, once per test that it fails in ``seed_test_results``."""
    cells = _explode_tested_cells(seed, tests)
    key_cols = ["column_name", "test", "value"]
    violations = cells.filter("test = 'not_null' AND value IS NULL")
    if any(test == "unique" for _, test in tests):
        duplicates = (
            cells.filter("test = 'unique'")
            .groupBy(*key_cols)
            .count()
            .filter("count > 1")
        )
        violations = violations.unionByName(
            cells.join(duplicates, key_cols, "left_semi")
        )
    return violations.selectExpr("column_name", "test", "to_json(row) AS offending_row")
