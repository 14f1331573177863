"""Versioned storage for derived tables, with atomic overwrites.

Every write goes to a new directory ``<table>/v<number>-<tag>`` and is committed by its ``_SUCCESS``
marker. Readers use the latest committed version. Nothing is renamed or deleted, so writes are also
atomic on object stores, and a table can be rebuilt from its own previous version.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapatlas.errors import MissingTableError
from gapatlas.sources import files
from gapatlas.sources.concurrency import run_concurrently
from gapatlas.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")
_SUCCESS_MARKER = "_SUCCESS"
_PARTITION = "partition"


def _get_committed_versions(entries: list[tuple[str, str]]) -> set[str]:
    return {
        version
        for version, child in entries
        if child == _SUCCESS_MARKER and _VERSION_PATTERN.fullmatch(version)
    }


class Warehouse:
    """Stores named tables under ``folder``, or in scratch space when no folder is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.is_scratch = not folder
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return next(self.versions(name), None) is not None

    def versions(self, name: str) -> Iterator[str]:
        """Return the paths of the table's committed versions, newest first."""
        paths = (
            f"{self.folder}/{name}/{version}"
            for version in reversed(self._attempts(name))
        )
        return (
            path
            for path in paths
            if files.exists(self.spark, f"{path}/{_SUCCESS_MARKER}")
        )

    def location(self, name: str) -> str:
        """Return the path of the table's current version."""
        path = next(self.versions(name), None)
        if path is None:
            raise MissingTableError(
                f"Table {name} has not been built in {self.folder}."
            )
        return path

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table and lowercase its column names."""
        df = self.spark.read.parquet(self.location(name))
        return df.toDF(*(column.lower() for column in df.columns))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's next version and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.save_files(name, df.write.parquet)
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run ``replace`` concurrently for several independent tables."""
        return run_concurrently(self.spark, tables, self.replace)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically append to a table that is read as the union of its versions. Return the rows written."""
        return self.replace(name, df)

    def read_appended(self, name: str, schema: StructType) -> DataFrame:
        """Read all rows written by ``append``, or return an empty DataFrame if there are none."""
        entries = files.list_grandchildren(self.spark, f"{self.folder}/{name}")
        return self.read_folders(
            (
                f"{self.folder}/{name}/{version}"
                for version in _get_committed_versions(entries)
            ),
            schema,
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        cleared: Iterable[str] = (),
    ) -> DataFrame:
        """Atomically overwrite the partitions present in ``df`` and those listed in ``cleared``.

        Return the rows written.
        """

        def write_partitions(path: str) -> None:
            for value in cleared:
                files.make_folder(self.spark, f"{path}/{_PARTITION}={value}")
            partitioned_df = df.withColumn(
                _PARTITION, partition_expr.cast("string")
            ).hint("rebalance", _PARTITION)
            partitioned_df.write.mode("append").partitionBy(_PARTITION).parquet(path)

        return self.read_folders([self.save_files(name, write_partitions)], df.schema)

    def partitions(self, name: str) -> dict[str, str]:
        """Map each partition value to its latest committed path, for a table written by ``replace_partitions``."""
        entries = files.list_grandchildren(self.spark, f"{self.folder}/{name}")
        committed_versions = _get_committed_versions(entries)
        return {
            child.partition("=")[2]: f"{self.folder}/{name}/{version}/{child}"
            for version, child in entries
            if version in committed_versions and child.startswith(f"{_PARTITION}=")
        }

    def read_partitions(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table's current ``partitions``. Pass ``schema`` if there may be no rows to infer it from."""
        return self.read_folders(
            self.partitions(name).values() or [self.location(name)], schema
        )

    def save_files(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write the next version with ``write_fn`` (in any format), commit it, and return its path."""
        attempts = self._attempts(name)
        next_version = (
            int(_VERSION_PATTERN.fullmatch(attempts[-1]).group(1)) + 1
            if attempts
            else 1
        )
        path = f"{self.folder}/{name}/v{next_version:08d}-{uuid.uuid4().hex[:8]}"
        write_fn(path)
        files.touch(self.spark, f"{path}/{_SUCCESS_MARKER}")
        log.info("Stored %s in %s", name, path)
        return path

    def read_folders(
        self, paths: Iterable[str], schema: StructType | None
    ) -> DataFrame:
        """Recursively read the Parquet files under the given version or partition directories."""
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def _attempts(self, name: str) -> list[str]:
        return list(
            filter(
                _VERSION_PATTERN.fullmatch,
                files.list_children(self.spark, f"{self.folder}/{name}"),
            )
        )
