"""Scratch space on the cluster's shared storage, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gapatlas.errors import GapAtlasError
from gapatlas.sources import files

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise GapAtlasError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        folder = f"{checkpoint_dir}/gapatlas-{uuid.uuid4().hex}"
        files.make_temp_folder(spark, folder)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` exits or otherwise on application exit."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created within the block on exit. Intended for long-lived sessions."""
    folder = new_scratch_path(spark)
    cleanup = files.make_temp_folder(spark, folder)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        cleanup()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, allows column pruning downstream, and
    gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
