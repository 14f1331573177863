"""Incrementally update the revenue-per-store benchmark as revenue records arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, coalesce, col, expr, isnotnull, lit

from gapatlas.functions.money import total
from gapatlas.operators.bloom import apply_bloom_filter
from gapatlas.operators.countries import Countries
from gapatlas.operators.footprint import MARKET
from gapatlas.operators.joins import union_all
from gapatlas.operators.resolution import get_outlet_merchants
from gapatlas.operators.revenue import REVENUE_PER_STORE, TRAILING_MONTHS
from gapatlas.operators.staging import stage_revenue
from gapatlas.plans.models import Models
from gapatlas.streaming.job import StreamJob
from gapatlas.streaming.running_table import IncrementalTable
from gapatlas.streaming.state import facts_before_and_after, running_maxima

_STORE_KEY = ("uid", "country")


def _aggregate_by_month(rows: DataFrame, key: tuple[str, ...] = MARKET) -> DataFrame:
    return rows.groupBy(*key, "datemonth").agg(
        total("revenue").alias("revenue"), expr("sum(stores) AS stores")
    )


def _in_window(ledger_df: DataFrame) -> Column:
    """Return whether ``datemonth`` is after the start of the trailing window. Always true if the ledger has no months."""
    window_start = add_months(
        ledger_df.selectExpr("max(datemonth)").scalar(), -TRAILING_MONTHS
    )
    return coalesce(col("datemonth") > window_start, lit(True))


class ValueBenchmarkStream(StreamJob):
    """Maintains exact distinct store counts over a sliding window without reprocessing earlier input.

    The window always ends at the latest month seen, so it contains a store if and only if it contains
    that store's latest revenue month. A small ledger holds, per market and month, the revenue and the
    number of stores whose latest revenue falls in that month. A batch adds its revenue and reassigns
    its stores to their new latest month; the benchmark sums the ledger's trailing twelve months.
    Spark's state store holds only the months that were a store's latest after some batch. A batch reads
    state only for its own stores, and a store with only late rows costs a single state lookup.
    """

    name = "value_benchmark"
    follows = "outlet_revenue"
    output_mode = "update"

    def __init__(self, models: Models):
        super().__init__(models)
        self._countries = Countries(
            self.pinned("country_regions", lambda: models.inputs["country_regions"])
        )
        self._merchants = self.pinned(
            "outlet_merchants", lambda: get_outlet_merchants(models.served_outlets)
        )
        self._ledger = IncrementalTable(
            self.warehouse, self.state_name("ledger"), _aggregate_by_month
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        staged_df = stage_revenue(stream_df).filter("datemonth IS NOT NULL")
        revenue_df = staged_df.selectExpr(
            *_STORE_KEY, "datemonth", "total_revenue AS revenue"
        )
        prefiltered_df = apply_bloom_filter(
            revenue_df.filter("revenue IS NOT NULL"), self._merchants, "uid"
        )
        # The latest month is tracked per raw country spelling, so a store's latest month is the maximum across spellings.
        latest_months_df = self._countries.canonicalize(
            running_maxima(prefiltered_df, _STORE_KEY, "datemonth")
        ).filter("country IS NOT NULL")
        store_deltas_df = facts_before_and_after(
            latest_months_df, _STORE_KEY
        ).selectExpr(
            *_STORE_KEY, "array_max(facts.datemonth) AS datemonth", "side AS stores"
        )
        return union_all([store_deltas_df, self._countries.canonicalize(revenue_df)])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # The window only moves forward, so expired months can be dropped.
        in_window_df = (
            batch_df.filter(_in_window(self._ledger.read())) if batch_id else batch_df
        )
        # Rows without an amount or a merchant still advance the window, so record their month under a null market.
        has_contribution = (
            "country IS NOT NULL AND (revenue IS NOT NULL OR stores != 0)"
        )
        keyed_df = in_window_df.withColumns(
            {name: expr(f"if({has_contribution}, {name}, NULL)") for name in _STORE_KEY}
        )
        attributed_df = _aggregate_by_month(keyed_df, _STORE_KEY).join(
            self._merchants, "uid", "left"
        )
        self._ledger.add(
            batch_id,
            _aggregate_by_month(
                attributed_df.withColumn(
                    "country", expr("nvl2(merchant, country, NULL)")
                )
            ),
        )
        self.warehouse.replace(self.name, self._benchmark())

    def _benchmark(self) -> DataFrame:
        ledger_df = self._ledger.read()
        return (
            ledger_df.filter(isnotnull("merchant") & _in_window(ledger_df))
            .groupBy(*MARKET)
            .agg(
                total("revenue").alias("ttm_revenue"),
                expr("sum(stores) AS revenue_stores"),
            )
            .selectExpr("*", REVENUE_PER_STORE)
        )
