"""Base class for streaming jobs that read from a source directory and write warehouse tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gapatlas.plans.models import Models
from gapatlas.sources.schemas import SCHEMAS
from gapatlas.sources.scratch import scratch_scope
from gapatlas.streaming.state import state_settings


class StreamJob(ABC):
    """Streams one input table from Parquet files as they arrive in a directory.

    Results, state and the checkpoint are stored in the warehouse of ``models``, which also provides
    the static inputs. A job restarted on the same warehouse resumes from its checkpoint.
    """

    name: str
    follows: str
    output_mode = "append"

    def __init__(self, models: Models):
        self.models = models
        self.warehouse = models.warehouse

    def start(
        self,
        source_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with ``trigger_interval`` (e.g. "10 minutes"), or an available-now trigger if omitted."""
        reader = self.warehouse.spark.readStream.schema(SCHEMAS[self.follows])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.prepare(reader.parquet(str(source_dir)))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option(
                "checkpointLocation",
                f"{self.warehouse.folder}/{self.state_name('checkpoint')}",
            )
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with state_settings(
            self.warehouse.spark, self.models.settings.state_partitions
        ):
            return writer.start()

    def catch_up(
        self, source_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all new files, stop, and return the result."""
        self.start(source_dir, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Implementations must be idempotent.

        If ``prepare`` aggregates, consume the entire batch exactly once, since that updates Spark's state.
        """

    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""
        return self.warehouse.read(self.name)

    def state_name(self, suffix: str) -> str:
        """Return the warehouse-relative path for a piece of the job's internal state."""
        return f"{self.name}_state/{suffix}"

    def pinned(self, input_name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a snapshot of a static input, fixed at the first start because the stored state depends on it."""
        name = self.state_name(input_name)
        return (
            self.warehouse.read(name)
            if self.warehouse.has(name)
            else self.warehouse.replace(name, build_fn())
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.warehouse.spark):
            self.absorb(batch_df, batch_id)
