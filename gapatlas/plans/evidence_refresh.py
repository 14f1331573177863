"""Evidence refresh: validate submitted candidates and upsert the valid batches."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    when,
)

from gapatlas.errors import SchemaError
from gapatlas.operators import evidence, markets, upsert
from gapatlas.operators.candidates import (
    COUNTRY_UNITS,
    METADATA_COLUMNS,
    EVIDENCE_KINDS,
    LINEAGE_COLUMNS,
    EvidenceKind,
    filter_accepted_candidates,
    find_candidate_issues,
    require_unique_ids,
)
from gapatlas.operators.joins import lookup_join, union_all
from gapatlas.operators.ordering import with_row_number
from gapatlas.plans.models import Models
from gapatlas.sources.concurrency import run_concurrently
from gapatlas.sources.csv_files import read_csv_text, write_csv
from gapatlas.sources.inputs import Inputs, cast_to_declared_types
from gapatlas.sources.schemas import SCHEMAS
from gapatlas.sources.scratch import materialize
from gapatlas.sources.warehouse import Warehouse

REJECTIONS_TABLE = "rejected_candidates"
REPORT_TABLE = "refresh_report"
LINEAGE_TABLE = "candidate_lineage"


def get_submitted_candidates(inputs: Inputs) -> DataFrame:
    """Return the candidates table, raising ``SchemaError`` if it has columns that cannot be merged."""
    unexpected_columns = inputs.undeclared_columns("evidence_candidates")
    if unexpected_columns:
        raise SchemaError(
            f"Candidates have the columns {unexpected_columns}, which no evidence table has."
        )
    return inputs["evidence_candidates"]


def _get_accepted_candidates(inputs: Inputs) -> DataFrame:
    submitted_df = get_submitted_candidates(inputs)
    return filter_accepted_candidates(
        submitted_df, find_candidate_issues(submitted_df, inputs["brand_rules"])
    )


def refresh_table(
    inputs: Inputs, warehouse: Warehouse, kind: EvidenceKind
) -> DataFrame:
    """Upsert the accepted candidates of one kind, and write the merged table and validation issues.

    If the warehouse is in the input directory, the next build reads the merged table. The previous
    version is never modified.
    """
    submitted_df = get_submitted_candidates(inputs)
    base_df = inputs.as_stored(kind.name)
    issues_df = warehouse.replace(
        REJECTIONS_TABLE, find_candidate_issues(submitted_df, inputs["brand_rules"])
    )
    accepted_df = upsert.select_candidates_by_kind(
        filter_accepted_candidates(submitted_df, issues_df), base_df, kind
    )
    return warehouse.replace(kind.name, upsert.upsert(base_df, accepted_df, kind))


def get_updatable_columns(name: str) -> list[str]:
    """Return the columns of an evidence seed that candidates can set."""
    return [column for column in SCHEMAS[name].names if column != upsert.ROW_ID]


def _assign_global_ids(df: DataFrame, *file_order_columns: str) -> DataFrame:
    """Assign candidate and batch IDs that are unique across files. Each batch uses its lowest candidate ID."""
    numbered_df = with_row_number(
        df, [*file_order_columns, "source_file", "candidate_id", "kind"], "candidate_id"
    )
    batches_df = numbered_df.groupBy("source_file", "batch_id").agg(
        expr("min(candidate_id) AS first_id")
    )
    joined_df = lookup_join(
        numbered_df, batches_df, ["source_file", "batch_id"]
    ).withColumn("batch_id", col("first_id"))
    return joined_df.drop("first_id", *file_order_columns)


def read_candidate_file(
    spark: SparkSession, path: str, kind: EvidenceKind | None = None
) -> DataFrame:
    """Read a CSV file or directory of candidates with ``candidate_id``, ``batch_id`` and ``kind`` columns.

    If ``kind`` is given, each file contains only data columns and forms one batch; candidates are ordered
    by file name, then row position. ``source_file`` and ``id_in_file`` record each row's lineage. Raises
    ``SchemaError`` if a file lacks a column required by one of its kinds, or has one that a target table lacks.
    """
    df = read_csv_text(spark, str(path)).withColumn(
        "source_file", col("_metadata.file_path")
    )
    if kind:
        metadata_exprs = (
            "monotonically_increasing_id() AS candidate_id",
            "1L AS batch_id",
            f"'{kind.name}' AS kind",
        )
        df = _assign_global_ids(df.selectExpr(*metadata_exprs, "*"))
    if missing_columns := {"candidate_id", "batch_id", "kind"} - set(df.columns):
        raise SchemaError(f"{path} lacks the columns {sorted(missing_columns)}.")
    id_columns = {
        name: col(name).try_cast("bigint") for name in ("candidate_id", "batch_id")
    }
    id_in_file = (
        expr("candidate_id - batch_id + 1") if kind else id_columns["candidate_id"]
    )
    df = materialize(
        df.withColumns(
            {**id_columns, "kind": coalesce("kind", lit("")), "id_in_file": id_in_file}
        )
    )
    kind_names, invalid_id_count = df.agg(
        collect_set(when(col("kind").isin(*EVIDENCE_KINDS), col("kind"))),
        expr("count_if(candidate_id IS NULL OR batch_id IS NULL)"),
    ).first()
    if invalid_id_count:
        raise SchemaError(
            f"{path} has {invalid_id_count} rows whose candidate or batch is no whole number."
        )
    for name in kind_names:
        if missing_columns := set(EVIDENCE_KINDS[name].required) - set(df.columns):
            raise SchemaError(
                f"Candidates for {name} in {path} lack the required columns {sorted(missing_columns)}."
            )
        if unexpected_columns := set(df.columns) - {
            *METADATA_COLUMNS,
            *get_updatable_columns(name),
        }:
            raise SchemaError(
                f"Candidates in {path} have the columns {sorted(unexpected_columns)}, which {name} lacks."
            )
    return df


def read_candidate_files(
    spark: SparkSession, paths: Sequence[str], numbered_per_file: bool = False
) -> DataFrame:
    """Read and union several candidate files. Set ``numbered_per_file`` if IDs are only unique within a file.

    In that case, files are applied in the given order, batches are scoped to their file, and all IDs are reassigned.
    """
    file_dfs = [read_candidate_file(spark, path) for path in paths]
    if not numbered_per_file:
        return union_all(file_dfs)
    df = union_all(
        file_df.withColumn("file_no", lit(index))
        for index, file_df in enumerate(file_dfs)
    )
    require_unique_ids(df, "source_file")
    return materialize(_assign_global_ids(df, "file_no"))


def refresh_seeds(
    inputs: Inputs,
    warehouse: Warehouse,
    submitted_df: DataFrame,
    kinds: Iterable[EvidenceKind] = EVIDENCE_KINDS.values(),
) -> DataFrame:
    """Validate candidates, upsert valid batches into the seeds for ``kinds``, and return a per-batch report.

    Writes the validation issues, the report and, for each seed, the merged table, a ``<seed>_csv`` export and
    ``<seed>_changes`` with the before and after values of added or updated rows. For candidates read from files,
    ``candidate_lineage`` records their source and outcome. Duplicate IDs raise an error before any write.
    """
    require_unique_ids(submitted_df)
    issues_df = warehouse.replace(
        REJECTIONS_TABLE, find_candidate_issues(submitted_df, inputs["brand_rules"])
    )
    accepted_df = materialize(filter_accepted_candidates(submitted_df, issues_df))
    base_dfs = {kind.name: inputs.as_stored(kind.name) for kind in kinds}

    def upsert_seed(name: str, base_df: DataFrame) -> DataFrame:
        kind = EVIDENCE_KINDS[name]
        candidates_df = upsert.select_candidates_by_kind(accepted_df, base_df, kind)
        warehouse.replace(
            f"{name}_changes", upsert.get_upsert_changes(base_df, candidates_df, kind)
        )
        merged_df = warehouse.replace(name, upsert.upsert(base_df, candidates_df, kind))
        sorted_df = merged_df.orderBy(asc_nulls_last(kind.precedence), *kind.key)
        warehouse.save_files(f"{name}_csv", partial(write_csv, sorted_df))
        return upsert.build_upsert_steps(base_df, candidates_df, kind)

    outcomes_df = upsert.classify_upsert_outcomes(
        union_all(run_concurrently(inputs.spark, base_dfs, upsert_seed).values())
    )
    row_counts_df = union_all(
        df.selectExpr(f"'{name}' AS kind", "count(*) AS base_rows")
        for name, df in base_dfs.items()
    )
    is_excluded_kind = col("kind").isin(sorted(set(EVIDENCE_KINDS) - set(base_dfs)))
    included_df = submitted_df.filter(~is_excluded_kind)
    if set(LINEAGE_COLUMNS) <= set(submitted_df.columns):
        lineage_df = included_df.join(
            outcomes_df, ["kind", "candidate_id"], "left"
        ).fillna({"outcome": "rejected"})
        outcomes_df = warehouse.replace(
            LINEAGE_TABLE,
            lineage_df.select(
                *LINEAGE_COLUMNS, "kind", "batch_id", "candidate_id", "outcome"
            ),
        )
    report_df = upsert.build_batch_report(
        included_df,
        issues_df,
        outcomes_df.select("kind", "candidate_id", "outcome"),
        row_counts_df,
    )
    return warehouse.replace(REPORT_TABLE, report_df)


def refresh_from_file(
    inputs: Inputs, warehouse: Warehouse, kind: EvidenceKind, path: str
) -> DataFrame:
    """Run ``refresh_seeds`` on a CSV file without metadata columns and return the merged table."""
    refresh_seeds(
        inputs, warehouse, read_candidate_file(inputs.spark, path, kind), [kind]
    )
    return warehouse.read(kind.name)


def preview_refreshed_seeds(inputs: Inputs) -> dict[str, DataFrame]:
    """Dry-run a refresh and return each merged evidence table with string values. Nothing is written."""
    accepted_df = _get_accepted_candidates(inputs)
    base_dfs = {kind: inputs.as_stored(kind.name) for kind in EVIDENCE_KINDS.values()}
    return {
        kind.name: upsert.upsert(
            base_df, upsert.select_candidates_by_kind(accepted_df, base_df, kind), kind
        )
        for kind, base_df in base_dfs.items()
    }


def summarize_refresh(inputs: Inputs) -> DataFrame:
    """Count the candidates of each kind that a refresh would reject, add, update or leave unchanged."""
    accepted_df = _get_accepted_candidates(inputs)
    base_dfs = {kind: inputs.as_stored(kind.name) for kind in EVIDENCE_KINDS.values()}
    steps_df = union_all(
        upsert.build_upsert_steps(
            df, upsert.select_candidates_by_kind(accepted_df, df, kind), kind
        )
        for kind, df in base_dfs.items()
    )
    events_df = union_all(
        [
            inputs.spark.range(1).select(
                explode(lit(list(EVIDENCE_KINDS))).alias("kind")
            ),
            *(
                df.selectExpr(f"'{kind.name}' AS kind", "'present' AS outcome")
                for kind, df in base_dfs.items()
            ),
            get_submitted_candidates(inputs).selectExpr(
                "kind", "'submitted' AS outcome"
            ),
            upsert.classify_upsert_outcomes(steps_df),
        ]
    )
    outcomes = upsert.OUTCOMES
    return (
        events_df.filter(col("kind").isin(*EVIDENCE_KINDS))
        .groupBy("kind")
        .agg(
            *(
                expr(f"count_if(outcome = '{name}') AS {name}")
                for name in ("present", "submitted", *outcomes)
            )
        )
        .selectExpr(
            "kind",
            "submitted - added - updated - unchanged AS rejected",
            *outcomes,
            "present + added AS total_rows",
        )
    )


def preview_refreshed_markets(models: Models) -> DataFrame:
    """Return the valued markets after a dry-run refresh of the unit counts. No stored table is modified."""
    merged_df = preview_refreshed_seeds(models.inputs)[COUNTRY_UNITS.name]
    published_df = evidence.published_markets(
        models.admitted_evidence(cast_to_declared_types(COUNTRY_UNITS.name, merged_df))
    )
    models.share_market_figures()
    return markets.compute_gap_values(
        markets.build_market_positions(
            published_df, models.internal_footprint, models.value_benchmark
        )
    )


def preview_refresh(models: Models) -> DataFrame:
    """Return the markets whose gaps would change if the unit counts were refreshed."""
    refreshed_df = preview_refreshed_markets(models)
    return markets.diff_whitespace(models.valued_markets, refreshed_df)
