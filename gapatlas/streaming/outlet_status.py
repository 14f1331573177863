"""Track whether each terminal is active and count its closures and reopenings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.functions.instants import utc_hour
from gapatlas.operators.staging import flag_decommissioned, drop_unnamed_outlets
from gapatlas.plans.models import Models
from gapatlas.streaming.job import StreamJob
from gapatlas.streaming.running_table import IncrementalTable, make_upsert_reducer

# The `stretch` struct summarizes a time interval. These build one for a single timestamp and merge two consecutive ones.
_POINT_INTERVAL_SQL = """named_struct(
    'first_at', loaded_at, 'began_closed', is_decommissioned, 'is_closed', is_decommissioned,
    'since', loaded_at, 'closures', 0L, 'reopenings', 0L
)"""
_MERGE_INTERVALS_SQL = """(early, late) -> named_struct(
    'first_at', early.first_at, 'began_closed', early.began_closed, 'is_closed', late.is_closed,
    'since', if(late.since = late.first_at AND early.is_closed = late.began_closed, early.since, late.since),
    'closures', early.closures + late.closures + int(late.began_closed AND NOT early.is_closed),
    'reopenings', early.reopenings + late.reopenings + int(early.is_closed AND NOT late.began_closed)
)"""


def _merge_intervals(intervals_df: DataFrame, *key_columns: str) -> DataFrame:
    """Merge each key's intervals in ``slot`` order, using the lowest ``rank`` per slot. ``entries`` counts distinct inputs."""
    first_per_slot_expr = "filter(known, (entry, place) -> place = 0 OR NOT (entry.slot <=> known[place - 1].slot)).stretch"
    return (
        intervals_df.groupBy(*key_columns)
        .agg(expr("sort_array(collect_set(struct(slot, rank, stretch))) AS known"))
        .selectExpr(
            *key_columns, "size(known) AS entries", f"{first_per_slot_expr} AS parts"
        )
        .selectExpr(
            *key_columns,
            "entries",
            f"aggregate(slice(parts, 2, size(parts)), parts[0], {_MERGE_INTERVALS_SQL}) AS stretch",
        )
    )


def terminal_status(records: DataFrame) -> DataFrame:
    """Return each terminal's latest status, its start time and transition counts, from batch or streaming input.

    A terminal is decommissioned at a timestamp only if all its records with that timestamp agree. Records are
    aggregated by hour and then by terminal, which spreads hot keys across tasks and limits a late record to
    recomputing one hour. A stream re-emits an hour's summary as it grows; the one with the most entries is used.
    """
    points_df = records.withColumn("hour", utc_hour("loaded_at")).selectExpr(
        "uid",
        "hour",
        "loaded_at AS slot",
        "is_decommissioned AS rank",
        f"{_POINT_INTERVAL_SQL} AS stretch",
    )
    hourly_df = _merge_intervals(points_df, "uid", "hour").selectExpr(
        "uid", "hour AS slot", "-entries AS rank", "stretch"
    )
    return _merge_intervals(hourly_df, "uid").selectExpr(
        "uid",
        "if(stretch.is_closed, 'DECOMMISSIONED', 'ACTIVE') AS status",
        "stretch.since AS status_since",
        "stretch.first_at AS first_loaded_at",
        "stretch.closures",
        "stretch.reopenings",
    )


class OutletStatusStream(StreamJob):
    """Maintains ``terminal_status`` in Spark's state store. A batch reads and writes only the terminals it contains."""

    name = "outlet_status"
    follows = "outlets"
    output_mode = "update"

    def __init__(self, models: Models):
        super().__init__(models)
        self._status = IncrementalTable(
            self.warehouse, self.name, make_upsert_reducer("uid")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return terminal_status(
            flag_decommissioned(
                drop_unnamed_outlets(stream_df).filter("uid IS NOT NULL")
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._status.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._status.read()
