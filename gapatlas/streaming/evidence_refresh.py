"""Validate and upsert evidence candidates as researchers submit them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gapatlas.operators import upsert
from gapatlas.operators.candidates import (
    FRANCHISEES,
    EvidenceKind,
    filter_accepted_candidates,
    find_candidate_issues,
)
from gapatlas.operators.joins import lookup_join
from gapatlas.plans.models import Models
from gapatlas.sources.scratch import materialize
from gapatlas.streaming.job import StreamJob
from gapatlas.streaming.running_table import IncrementalTable


def get_rejected_batches(candidates_df: DataFrame, issues_df: DataFrame) -> DataFrame:
    """Return all rows of the batches that failed validation, each with its own ``issues``, if any."""
    candidate_issues_df = issues_df.groupBy("candidate_id").agg(
        expr("sort_array(collect_set(issue)) AS issues")
    )
    rejected_df = lookup_join(
        candidates_df, issues_df.select("batch_id").distinct(), "batch_id", "left_semi"
    )
    return rejected_df.join(candidate_issues_df, "candidate_id", "left")


class EvidenceRefreshStream(StreamJob):
    """Upserts accepted candidates into a stored copy of an evidence table.

    Each proposed value is versioned by its ``candidate_id``, so a late-arriving batch cannot
    overwrite a newer candidate. All rows of a submitted batch must arrive in the same file.
    """

    follows = "evidence_candidates"

    def __init__(self, models: Models, kind: EvidenceKind = FRANCHISEES):
        super().__init__(models)
        self.name = f"live_{kind.name}"
        self.quarantine = f"{self.name}_quarantine"
        self._kind = kind
        self._base = models.inputs.as_stored(kind.name)
        reducer = partial(upsert.newest_values, columns=self._base.columns)
        self._table = IncrementalTable(self.warehouse, self.name, reducer)
        self._table.start_from(upsert.build_versioned_base(self._base, kind))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        issues_df = materialize(
            find_candidate_issues(batch_df, self.models.inputs["brand_rules"])
        )
        self.warehouse.replace_partitions(
            self.quarantine, get_rejected_batches(batch_df, issues_df), lit(batch_id)
        )
        accepted_df = upsert.select_candidates_by_kind(
            filter_accepted_candidates(batch_df, issues_df), self._base, self._kind
        )
        self._table.add(
            batch_id,
            upsert.build_versioned_candidates(accepted_df, self._base, self._kind),
        )

    def result(self) -> DataFrame:
        return upsert.strip_value_versions(self._table.read(), self._base.columns)
