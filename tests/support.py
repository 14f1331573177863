"""Test helpers for building small input tables and comparing results against reference SQL."""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapatlas.plans.models import Models
from gapatlas.settings import DEFAULTS, Settings
from gapatlas.sources.inputs import Inputs
from gapatlas.sources.schemas import SCHEMAS
from gapatlas.sources.warehouse import Warehouse
from tests.samples import REGIONS


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    rows = list(rows)
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS[name], rows))


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        make_arrow_table(
            schema, (dict(zip(schema.names, row, strict=True)) for row in rows)
        )
    )


def make_models(
    spark: SparkSession, settings: Settings = DEFAULTS, **tables: Iterable[Mapping]
) -> Models:
    """Build ``Models`` from in-memory input tables."""
    input_dfs = {
        name: table(spark, name, rows)
        for name, rows in {"country_regions": REGIONS, **tables}.items()
    }
    return Models(Inputs(spark, tables=input_dfs), Warehouse(spark), settings)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_metrics(spark: SparkSession, log_folder: Path) -> Iterator[list[dict]]:
    """Capture task metrics for the block's jobs in a dedicated event log. The yielded list is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    metrics = []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(log_folder.as_uri()),
        log_conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_folder / log_name).read_bytes().splitlines())
    metrics += (event["Task Metrics"] for event in events if event.get("Task Metrics"))


@contextmanager
def rows_moved(spark: SparkSession, log_folder: Path) -> Iterator[Counter]:
    """Count the shuffle (``shuffled``) and output (``stored``) rows written in the block. Populated on exit."""
    row_counts = Counter()
    with task_metrics(spark, log_folder) as tasks:
        yield row_counts
    for task in tasks:
        row_counts["shuffled"] += task["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        row_counts["stored"] += task["Output Metrics"]["Records Written"]


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), path)


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of individual values if a single column is requested."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return Counter(
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    )


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn.sql(sql)


def _normalize_rows(rows: Iterable[tuple]) -> Counter:
    """Return a multiset of rows with doubles rounded to 36 significant bits.

    Rounding in binary keeps decimal halfway values from landing on a rounding boundary.
    """

    def round_float(value):
        if not isinstance(value, float) or value != value:
            return value
        scaled = value * (2**17 + 1)
        return scaled - (scaled - value)

    return Counter(tuple(map(round_float, row)) for row in rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    unexpected = actual - expected
    missing = expected - actual
    message = f"surplus: {sorted(unexpected, key=str)[:3]}\nmissing: {sorted(missing, key=str)[:3]}"
    assert (unexpected.total(), missing.total()) == (0, 0), message


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.columns
    assert_same_rows(collect_rows(df).elements(), expected.fetchall())
