"""Evidence refresh for version-controlled seeds, keeping each seed in a single CSV file with a minimal diff."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gapatlas.errors import SchemaError
from gapatlas.operators import seed_edits
from gapatlas.operators.candidates import (
    EVIDENCE_KINDS,
    EvidenceKind,
    filter_accepted_candidates,
    find_candidate_issues,
    require_unique_ids,
)
from gapatlas.operators.joins import union_all
from gapatlas.plans.evidence_refresh import REJECTIONS_TABLE, get_updatable_columns
from gapatlas.sources import files
from gapatlas.sources.concurrency import run_concurrently
from gapatlas.sources.scratch import materialize
from gapatlas.sources.seed_records import write_staging_file, read_records
from gapatlas.sources.warehouse import Warehouse

DIFF_TABLE = "seed_file_review"


def edit_seed_files(
    submitted_df: DataFrame,
    rules_df: DataFrame,
    warehouse: Warehouse,
    seed_dir: str,
    output_dir: str,
) -> DataFrame:
    """Upsert valid batches into ``seed_dir/<seed>.csv``, and publish a cell-level diff and the validation issues.

    Edited files are written to ``output_dir``; pass ``seed_dir`` to edit in place. All files are staged
    in scratch space and read back before any is replaced. Each replacement is atomic, so a failed or
    interrupted run never leaves a partially written seed. Reapplying the same candidates gives byte-identical files.
    """
    spark = warehouse.spark
    require_unique_ids(submitted_df)
    issues_df = warehouse.replace(
        REJECTIONS_TABLE, find_candidate_issues(submitted_df, rules_df)
    )
    accepted_df = materialize(filter_accepted_candidates(submitted_df, issues_df))

    def stage_seed_file(name: str, kind: EvidenceKind) -> tuple[str, DataFrame]:
        seed = read_records(spark, f"{seed_dir}/{name}.csv")
        if sorted(map(str, seed.header)) != sorted(get_updatable_columns(name)):
            raise SchemaError(
                f"{seed_dir}/{name}.csv has the header {seed.header}; expected {get_updatable_columns(name)}."
            )
        edits = seed_edits.get_proposed_edits(
            seed, accepted_df.filter(col("kind") == name), kind
        )
        staging_path = write_staging_file(seed_edits.apply_edits(seed, edits))
        changes_df = seed_edits.diff_cells(
            seed, read_records(spark, staging_path), edits
        )
        return staging_path, changes_df.select(lit(name).alias("seed"), "*")

    staged_seeds = run_concurrently(spark, EVIDENCE_KINDS, stage_seed_file)
    diff_df = warehouse.replace(
        DIFF_TABLE, union_all(changes_df for _, changes_df in staged_seeds.values())
    )
    for name, (staging_path, _) in staged_seeds.items():
        files.concat_files(spark, [staging_path], f"{output_dir}/{name}.csv")
    return diff_df
