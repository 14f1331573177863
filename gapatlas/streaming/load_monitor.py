"""Monitor the revenue feed with hourly load metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.functions.instants import utc_date, utc_hour
from gapatlas.functions.money import sum_or_zero
from gapatlas.plans.models import Models
from gapatlas.streaming.job import StreamJob
from gapatlas.streaming.running_table import IncrementalTable, make_upsert_reducer

LATE_THRESHOLD_MONTHS = 2


def hourly_load_metrics(revenue_df: DataFrame) -> DataFrame:
    """Compute volume, null count, lateness and freshness metrics for the rows loaded in each UTC hour."""
    is_late = f"trunc(loaded_on, 'month') >= add_months(trunc(datemonth, 'month'), {LATE_THRESHOLD_MONTHS})"
    return (
        revenue_df.withColumn("loaded_on", utc_date("loaded_at"))
        .groupBy(utc_hour("loaded_at").alias("hour_start"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(uid IS NULL) AS missing_uid"),
            expr("count_if(datemonth IS NULL) AS missing_month"),
            expr("count_if(total_revenue IS NULL) AS missing_revenue"),
            expr(f"count_if({is_late}) AS late_rows"),
            sum_or_zero("total_revenue").alias("revenue"),
            expr("max(datemonth) AS newest_month"),
        )
    )


class LoadMonitorStream(StreamJob):
    """Maintains ``hourly_load_metrics`` in Spark's state store.

    There is no watermark, because a row must count toward its load hour however late it arrives. The state
    holds one row per hour regardless of input volume, and a batch writes only the hours it changed.
    """

    name = "revenue_load_metrics"
    follows = "outlet_revenue"
    output_mode = "update"

    def __init__(self, models: Models):
        super().__init__(models)
        self._hours = IncrementalTable(
            self.warehouse, self.name, make_upsert_reducer("hour_start")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return hourly_load_metrics(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._hours.read()
