"""Incrementally update served-store counts as outlet records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.operators.countries import Countries
from gapatlas.operators.footprint import COUNT_BITS, MARKET, build_market_members
from gapatlas.operators.resolution import (
    IS_CLAIM,
    get_hits_and_records,
    explode_merchants,
    remove_excluded_merchants,
)
from gapatlas.operators.staging import IDENTITY_COLUMNS, stage_outlets
from gapatlas.plans.models import Models
from gapatlas.streaming.job import StreamJob
from gapatlas.streaming.running_table import IncrementalTable
from gapatlas.streaming.state import facts_before_and_after, totals_and_changes

_POOL_KEY = (*IDENTITY_COLUMNS, "country")
_MEMBER_KEY = (*MARKET, "member")
_COUNT_COLUMNS = (*COUNT_BITS, "members")


def _extract_pool_facts(staged_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Extract rule matches and record flags. A pool's distinct facts are bounded by merchant count, not record count."""
    records_df = staged_df.select(
        *_POOL_KEY, "match_text", "is_decommissioned", "opportunity_id"
    )
    return get_hits_and_records(
        records_df.filter("country IS NOT NULL"), rules_df
    ).selectExpr(
        *_POOL_KEY,
        f"if({IS_CLAIM}, merchant, NULL) AS claimed",
        "if(rule_type = 'include', merchant, NULL) AS direct",
        "if(rule_type = 'exclude', merchant, NULL) AS vetoed",
        "struct(is_decommissioned, nvl2(opportunity_id, 'any', NULL) AS opportunity_id) AS record",
    )


def _compute_refcount_deltas(
    pool_changes_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Resolve changed pools into member reference count deltas: -1 for the previous state, +1 for the new state."""
    match_exprs = (
        f"array_compact(facts.{name}) AS {name}"
        for name in ("claimed", "direct", "vetoed")
    )
    pools_df = remove_excluded_merchants(
        pool_changes_df.selectExpr(
            *_POOL_KEY, "side", "array_distinct(facts.record) AS records", *match_exprs
        )
    )
    members_df = build_market_members(
        explode_merchants(
            pools_df.selectExpr("* EXCEPT (records)", "inline(records)"), rules_df
        ),
        "side",
    )
    delta_exprs = (
        f"if(counts & {bit} != 0, side, 0) AS {name}"
        for name, bit in COUNT_BITS.items()
    )
    return members_df.selectExpr(*_MEMBER_KEY, *delta_exprs, "side AS members")


def _compute_count_deltas(refcounts_df: DataFrame) -> DataFrame:
    """Compute distinct count deltas per market from members whose reference count changes to or from zero."""
    delta_exprs = (
        f"int(sum(if(is_total, {name}, 0)) > 0) - int(sum(if(is_total, {name}, -{name})) > 0) AS {name}"
        for name in _COUNT_COLUMNS
    )
    return _sum_counts_by_market(
        refcounts_df.groupBy(*_MEMBER_KEY).agg(*map(expr, delta_exprs))
    )


def _sum_counts_by_market(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MARKET).agg(
        *(expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS)
    )


class InternalFootprintStream(StreamJob):
    """Maintains distinct counts with retractions, since a late record may exclude an earlier match.

    Spark's state store holds each pool's facts and the number of pools that reference each outlet, city
    and account in its market. A batch resolves only the pools with new facts, before and after adding them,
    and applies the difference to the reference counts. Duplicate records are dropped after one state lookup.
    """

    name = "internal_footprint"
    follows = "outlets"
    output_mode = "update"

    def __init__(self, models: Models):
        super().__init__(models)
        self._countries = Countries(
            self.pinned("country_regions", lambda: models.inputs["country_regions"])
        )
        self._rules = self.pinned("brand_rules", lambda: models.inputs["brand_rules"])
        self._counts = IncrementalTable(
            self.warehouse, self.state_name("counts"), _sum_counts_by_market
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        facts_df = _extract_pool_facts(
            stage_outlets(stream_df, self._countries), self._rules
        )
        return totals_and_changes(
            _compute_refcount_deltas(
                facts_before_and_after(facts_df, _POOL_KEY), self._rules
            ),
            _MEMBER_KEY,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.add(batch_id, _compute_count_deltas(batch_df))
        self.warehouse.replace(
            self.name, self._counts.read().filter("members > 0").drop("members")
        )
