"""A merge-on-read table that a stream updates incrementally, without a full rewrite per batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from gapatlas.errors import MissingTableError
from gapatlas.sources import files
from gapatlas.sources.warehouse import Warehouse

BATCH_COLUMN = "micro_batch"
COMPACTION_INTERVAL = 32

Reducer = Callable[[DataFrame], DataFrame]


def make_upsert_reducer(*key_columns: str) -> Reducer:
    """Return a reducer that keeps each key's rows from the latest batch that wrote that key."""
    batch_rank = rank().over(
        Window.partitionBy(*key_columns).orderBy(desc(BATCH_COLUMN))
    )
    return lambda df: df.withColumn("_age", batch_rank).filter("_age = 1").drop("_age")


class IncrementalTable:
    """Stores each micro-batch's changes separately and merges them on read with ``reducer``.

    A batch replayed after a restart overwrites its own changes, so no rows are lost or duplicated.
    Changes are periodically compacted into a base snapshot to limit the number of files to read.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        reducer: Reducer,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._parts = Warehouse(warehouse.spark, f"{warehouse.folder}/{name}")
        self._fold = reducer
        self._compact_every = compact_every
        self._schema: StructType | None = None

    def start_from(self, initial_df: DataFrame) -> None:
        """Write the initial base snapshot, unless the table is already initialized."""
        if not self._live_parts():
            self._store(_part_name(0, "base"), initial_df, -1)

    def add(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write one batch's changes, compacting earlier batches first when due."""
        base_part = _part_name(batch_id, "base")
        if (
            batch_id
            and batch_id % self._compact_every == 0
            and not self._parts.has(base_part)
        ):
            self._store(base_part, self.read(), batch_id - 1)
        self._store(_part_name(batch_id, "changes"), changes_df, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        paths = self._live_parts()
        if not paths:
            raise MissingTableError(f"Nothing has arrived in {self._parts.folder} yet.")
        return self._fold(self._parts.read_folders(paths, self._schema)).drop(
            BATCH_COLUMN
        )

    def _store(self, part: str, df: DataFrame, batch_id: int) -> None:
        df = df.selectExpr("*", f"{batch_id:d}L AS {BATCH_COLUMN}")
        self._schema = df.schema
        self._parts.save_files(part, df.write.parquet)

    def _live_parts(self) -> list[str]:
        """Return the paths of the latest committed base snapshot and all subsequent changes."""
        active_paths = []
        for part in reversed(
            files.list_children(self._parts.spark, self._parts.folder)
        ):
            path = next(self._parts.versions(part), None)
            if path:
                active_paths.append(path)
                if part.endswith("base"):
                    break
        return active_paths


def _part_name(batch_id: int, part_type: str) -> str:
    """Build a part name so that a batch's base snapshot, which covers all earlier batches, sorts before its changes."""
    return f"{batch_id:012d}-{part_type}"
