"""Maintain a directory of published stores as locator fetches arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, rank

from gapatlas.operators.locators import route_fetches
from gapatlas.operators.store_lists import STORE_FIELDS
from gapatlas.plans.models import Models
from gapatlas.sources.scratch import materialize
from gapatlas.streaming.job import StreamJob
from gapatlas.streaming.running_table import IncrementalTable

UNPARSED_FETCHES_TABLE = "unparsed_fetches"

_LISTING_COLUMNS = (
    "merchant",
    "url",
    "position",
    "capture_id",
    "fetched_at",
    *STORE_FIELDS,
)


def current_lists(stores: DataFrame) -> DataFrame:
    """Return the stores in each locator's latest store list."""
    latest_first_window = Window.partitionBy("merchant", "url").orderBy(
        desc("fetched_at"), desc("capture_id")
    )
    return (
        stores.withColumn("age", rank().over(latest_first_window))
        .filter("age = 1")
        .selectExpr(*_LISTING_COLUMNS)
    )


class StoreDirectoryStream(StreamJob):
    """Replaces all of a locator's stores when a newer list arrives, and quarantines fetches that yield no list."""

    name = "store_directory"
    follows = "locator_pages"

    def __init__(self, models: Models):
        super().__init__(models)
        self._directory = IncrementalTable(self.warehouse, self.name, current_lists)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        routed_df = route_fetches(
            stream_df,
            self.models.settings.allowed_hosts,
            self.models.settings.page_limits,
        )
        return routed_df.selectExpr(*_LISTING_COLUMNS, "row_kind", "raw_content")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        routed_df = materialize(batch_df)
        unparsed_df = routed_df.filter("row_kind != 'STORE'").drop(
            "position", *STORE_FIELDS
        )
        self.warehouse.replace_partitions(
            UNPARSED_FETCHES_TABLE, unparsed_df, lit(batch_id)
        )
        self._directory.add(
            batch_id, current_lists(routed_df.filter("row_kind = 'STORE'"))
        )

    def result(self) -> DataFrame:
        return self._directory.read()
