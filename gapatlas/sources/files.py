"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import SparkSession

from gapatlas.errors import GapAtlasError


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    # Join the paths in the JVM to avoid several Py4J calls per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _extract_paths(spark, fs.listStatus(hadoop_path))
    )


def list_grandchildren(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Return the sorted (child, grandchild) name pairs under ``folder``, using a constant number of JVM calls."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    child_paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(
        tuple(path.split("/")[-2:])
        for path in _extract_paths(spark, fs.listStatus(child_paths))
    )


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the Spark part files in ``folder``, in partition order."""
    names = [name for name in list_children(spark, folder) if name.startswith("part-")]
    return [
        f"{folder}/{name}"
        for name in sorted(names, key=lambda name: int(name.split("-")[1]))
    ]


def concat_files(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Concatenate ``parts`` in order and atomically replace ``path`` with the result.

    The parts are streamed to a temporary file in the same directory, which is then renamed, so readers never
    see a partial write. If the file system cannot rename over an existing file, raise and leave it unchanged.
    """
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{target_path.getParent()}/.{uuid.uuid4().hex}.draft"
    )
    # Avoid writing a checksum file, which would make the output unreadable after a manual edit.
    raw_fs = fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    try:
        with closing(raw_fs.create(temp_path, False)) as sink:
            for part in parts:
                part_fs, part_path = _get_fs_and_path(spark, part)
                with closing(part_fs.open(part_path)) as source:
                    source.transferTo(sink)
        if not raw_fs.rename(temp_path, target_path):
            raise GapAtlasError(
                f"{path} cannot be replaced in one step on this store. Write to another folder."
            )
    finally:
        raw_fs.delete(temp_path, False)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a temporary directory, which must not already exist, and return a callback that deletes it.

    If the callback is never called, the directory is deleted on application exit.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the lowercase column names of a Parquet file or directory.

    For a single file, read the footer directly to avoid a Spark schema inference job.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return [name.lower() for name in spark.read.parquet(path).columns]
    input_file_class = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file_class.fromPath(hadoop_path, fs.getConf())
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        return [
            schema.getFieldName(index).lower()
            for index in range(schema.getFieldCount())
        ]
    finally:
        reader.close()
