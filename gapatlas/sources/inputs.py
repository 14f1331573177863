"""Read a run's input tables with their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapatlas.errors import MissingTableError, SchemaError
from gapatlas.functions.text import strip_whitespace
from gapatlas.sources import files
from gapatlas.sources.schemas import SCHEMAS, STRING
from gapatlas.sources.warehouse import Warehouse


class Inputs:
    """Resolves input tables and validates them against their declared schemas.

    Resolution order: a DataFrame passed in ``tables`` (such as ``spark.table(...)``), then the
    version written to ``folder`` by a seed load or evidence refresh, then ``folder/<name>.parquet``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else None
        self._given = dict(tables or {})
        self._opened: dict[str, tuple[DataFrame, list[str]]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table's declared columns, cast to their declared types."""
        return cast_to_declared_types(name, self.as_stored(name))

    def as_stored(self, name: str) -> DataFrame:
        """Return the table's declared columns without casting, leaving refreshed evidence as strings."""
        self.require(name)
        return self._opened[name][0]

    def undeclared_columns(self, name: str) -> list[str]:
        """Return the stored table's columns that are not in its declared schema."""
        self.require(name)
        return self._opened[name][1]

    def require(self, *names: str) -> None:
        """Raise if any of the named tables or their declared columns are missing."""
        for name in names:
            if name in self._opened:
                continue
            df, actual_columns = self._find(name)
            declared_columns = SCHEMAS[name].names
            missing_columns = [
                column for column in declared_columns if column not in actual_columns
            ]
            if missing_columns:
                raise SchemaError(
                    f"Input table {name} lacks the columns {missing_columns}."
                )
            if df.columns != declared_columns:
                df = df.toDF(*actual_columns).select(*declared_columns)
            self._opened[name] = df, [
                column for column in actual_columns if column not in declared_columns
            ]

    def _find(self, name: str) -> tuple[DataFrame, list[str]]:
        path = f"{self.folder}/{name}.parquet"
        if name in self._given:
            df = self._given[name]
        elif self.folder and Warehouse(self.spark, self.folder).has(name):
            df = Warehouse(self.spark, self.folder).read(name)
        elif self.folder and files.exists(self.spark, path):
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                path
            ), files.read_parquet_column_names(self.spark, path)
        else:
            raise MissingTableError(
                f"Input table {name} was not given and is not in {self.folder}."
            )
        return df, [column.lower() for column in df.columns]


def cast_to_declared_types(name: str, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the types declared for input ``name``.

    Refreshed evidence is stored as the raw strings that researchers entered. Whitespace is trimmed from
    ``merchant`` and from the strings being cast, and unparseable values such as '13+' become null.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {}
    for field in SCHEMAS[name]:
        if actual_types[field.name] == STRING != field.dataType:
            casts[field.name] = strip_whitespace(field.name).try_cast(field.dataType)
            casts.update(
                {"merchant": strip_whitespace("merchant")}
                if "merchant" in actual_types
                else {}
            )
        elif actual_types[field.name] != field.dataType:
            casts[field.name] = col(field.name).cast(field.dataType)
    return df.withColumns(casts) if casts else df
