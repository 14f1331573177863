"""Call a user-supplied text model from executors, caching replies to avoid paying for duplicate calls.

Every result is written to an append-only ledger table. A run sends only the distinct prompts with no
cached reply, in batches that are each committed before the next starts. Failed calls are retried with
exponential backoff, then recorded as error rows and retried on the next run.
"""

import json
import logging
import math
import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, sha2, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from gapatlas.operators.joins import get_shuffle_partitions
from gapatlas.operators.skew import skew_join
from gapatlas.sources import files
from gapatlas.sources.scratch import materialize, new_scratch_path
from gapatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LEDGER = "model_replies"

# Each entry holds either a reply, or the last error and the prompt that caused it.
_LEDGER_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("model", "prompt_id", "reply", "error", "failed_prompt"), pa.string()
        ),
        "attempts": pa.int32(),
    }
)


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Read the replies and errors recorded in the warehouse for all models."""
    return warehouse.read_appended(LEDGER, from_arrow_schema(_LEDGER_SCHEMA))


def _call_with_retries(
    complete: Callable[[str], str | None], attempts: int, first_wait: float, prompt: str
) -> dict:
    """Call the model until it succeeds, up to ``attempts`` times. A reply that is not valid text is a failure."""
    for attempt in range(attempts):
        if attempt:
            # Add jitter so that calls that failed together do not retry at the same time.
            time.sleep(first_wait * 2 ** (attempt - 1) * random.uniform(0.75, 1.25))
        try:
            reply = normalize_reply(complete(prompt))
            return {"reply": reply and reply.encode(), "attempts": attempt + 1}
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}".encode(errors="replace")
    return {"error": error, "failed_prompt": prompt, "attempts": attempts}


def _iter_prompt_batches(prompts: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split materialized prompts into independently readable batches of about ``batch_size`` rows."""
    spark = prompts.sparkSession
    num_batches = math.ceil(prompts.count() / batch_size)
    if num_batches <= 1:
        yield from [prompts] * num_batches
        return
    scratch_path = new_scratch_path(spark)
    batch_id = pmod(xxhash64("prompt_id"), lit(num_batches))
    prompts.withColumn("lot", batch_id).hint("rebalance", "lot").write.partitionBy(
        "lot"
    ).parquet(scratch_path)
    partition_dirs = (
        name
        for name in files.list_children(spark, scratch_path)
        if name.startswith("lot=")
    )
    yield from (
        spark.read.schema(prompts.schema).parquet(f"{scratch_path}/{name}")
        for name in partition_dirs
    )


@dataclass(frozen=True)
class TextModel:
    """A picklable completion function with its concurrency, retry and caching settings.

    Prompts are distributed across ``tasks`` Spark tasks (by default, one per shuffle partition), each making
    ``calls_per_task`` concurrent calls. Tune both to fit the service's rate limit. Each prompt is tried
    up to ``attempts`` times, with a backoff that starts at about ``first_wait`` seconds and doubles.

    ``ledger`` is the warehouse directory that caches results by ``name`` and prompt, so use a new name when
    the model changes. Without a ledger, results are not reused across invocations. An interrupted run loses
    at most one batch of about ``prompts_per_commit`` replies.
    """

    name: str
    complete: Callable[[str], str | None]
    tasks: int | None = None
    calls_per_task: int = 1
    attempts: int = 3
    first_wait: float = 1.0
    ledger: str | None = None
    prompts_per_commit: int = 10_000

    def __post_init__(self):
        if min(self.attempts, self.calls_per_task, self.prompts_per_commit) < 1:
            raise ValueError(
                "Attempts, calls per task and prompts per commit are each at least 1."
            )

    def _ask_all(self, prompts: DataFrame) -> DataFrame:
        name = self.name
        calls_per_task = self.calls_per_task
        call_model = partial(
            _call_with_retries, self.complete, self.attempts, self.first_wait
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(calls_per_task) as pool:
                for batch in batches:
                    outcomes = zip(
                        batch["prompt_id"].to_pylist(),
                        pool.map(call_model, batch["prompt"].to_pylist()),
                    )
                    entries = [
                        {"model": name, "prompt_id": prompt_id, **outcome}
                        for prompt_id, outcome in outcomes
                    ]
                    yield pa.RecordBatch.from_pylist(entries, _LEDGER_SCHEMA)

        repartitioned = prompts.repartition(
            self.tasks or get_shuffle_partitions(prompts), "prompt_id"
        )
        return repartitioned.mapInArrow(
            process_partition, from_arrow_schema(_LEDGER_SCHEMA)
        )

    def outcomes(self, prompts: DataFrame) -> DataFrame:
        """Return the normalized ``reply`` or the ``model_error`` per distinct ``prompt_id`` from ``with_prompt_id``."""
        warehouse = Warehouse(prompts.sparkSession, self.ledger)
        requested = prompts.select("prompt_id", "prompt").dropna()

        def read_model_entries() -> DataFrame:
            return read_ledger(warehouse).where(col("model") == self.name)

        cached_ids = read_model_entries().where("error IS NULL").select("prompt_id")
        pending = materialize(
            requested.distinct().join(cached_ids, "prompt_id", "left_anti")
        )
        for batch in _iter_prompt_batches(pending, self.prompts_per_commit):
            if (
                error_count := warehouse.append(LEDGER, self._ask_all(batch))
                .where("error IS NOT NULL")
                .count()
            ):
                log.warning(
                    "%s failed on %d prompts. See %s in %s.",
                    self.name,
                    error_count,
                    LEDGER,
                    warehouse.folder,
                )

        # Prefer a successful reply, falling back to the latest error. Version paths sort in write order.
        outcome_expr = "max_by(struct(reply, error AS model_error), struct(error IS NULL, written_to)) AS outcome"
        return materialize(
            read_model_entries()
            .selectExpr("*", "_metadata.file_path AS written_to")
            .join(requested.select("prompt_id").distinct(), "prompt_id", "left_semi")
            .groupBy("prompt_id")
            .agg(expr(outcome_expr))
            .select("prompt_id", "outcome.*")
        )

    def answer(self, df: DataFrame, prompt: str, reply_column: str) -> DataFrame:
        """Run the model on the ``prompt`` column, adding ``reply_column`` and ``model_error`` (null for null prompts)."""
        with_ids = with_prompt_id(df, prompt)
        outcomes = self.outcomes(
            with_ids.select("prompt_id", col(prompt).alias("prompt"))
        )
        return skew_join(
            with_ids, [outcomes.withColumnRenamed("reply", reply_column)], "prompt_id"
        ).drop("prompt_id")


def with_prompt_id(df: DataFrame, prompt: str) -> DataFrame:
    """Add the ledger key ``prompt_id``, a SHA-256 hash of the ``prompt`` column, and materialize the result."""
    return materialize(df.withColumn("prompt_id", sha2(prompt, 256)))


def normalize_reply(reply: str | None) -> str | None:
    """Trim a reply and decode it once if it is a JSON-encoded string."""
    if reply is None:
        return None
    text = reply.strip()
    try:
        return json.loads(text) if text.startswith('"') else text
    except json.JSONDecodeError:
        return text


def _echo(prompt: str) -> str:
    return f" {json.dumps('Briefing: ' + prompt)} "


# Stub for dry runs and tests. Echoes the prompt as a padded JSON string, a format hosted models often return.
STUB_BRIEFING_MODEL = TextModel("stand-in", _echo)
