"""Tests for input loading, CSV I/O and warehouse tables."""

import csv
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from gapatlas.errors import MissingTableError, SchemaError
from gapatlas.sources import files
from gapatlas.sources.csv_files import read_csv, write_csv
from gapatlas.sources.inputs import Inputs
from gapatlas.sources.schemas import SCHEMAS
from gapatlas.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from gapatlas.sources.seeds import load_seeds
from gapatlas.sources.warehouse import Warehouse
from tests.samples import make_brand_totals
from tests.support import make_arrow_table, make_df, collect_rows

JOB_EXCEPTIONS = (Py4JJavaError, PySparkException)
TOTALS_HEADER = ",".join(SCHEMAS["brand_totals"].names)


def test_missing_table_or_column_raises(spark, tmp_path):
    pq.write_table(
        make_arrow_table(SCHEMAS["outlets"], []).drop_columns("uid"),
        tmp_path / "outlets.parquet",
    )
    with pytest.raises(MissingTableError, match="brand_rules"):
        Inputs(spark, tmp_path).require("brand_rules")
    with pytest.raises(SchemaError, match="uid"):
        Inputs(spark, tmp_path).require("outlets")


def test_inputs_ignore_column_case_order_and_extra_columns(spark, tmp_path):
    expected_table = make_arrow_table(
        SCHEMAS["brand_totals"], [make_brand_totals("Acme", 1, 2)]
    )
    names = expected_table.column_names[::-1]
    source_table = (
        expected_table.select(names)
        .rename_columns([name.upper() for name in names])
        .append_column("Extra", [[0]])
    )
    spark.createDataFrame(source_table).write.parquet(
        str(tmp_path / "brand_totals.parquet")
    )
    inputs = Inputs(spark, tmp_path)
    assert inputs["brand_totals"].toArrow() == expected_table
    assert inputs.undeclared_columns("brand_totals") == ["extra"]


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "𝔘",
        "a",
        "null",
        "'",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(1500)] + [
        None,
        "long " * 20_000,
    ]
    rows = list(zip(texts, range(len(texts)), reversed(texts)))
    expected = Counter(
        (first or None, number, last or None) for first, number, last in rows
    )
    original_df = make_df(spark, "first string, number long, last string", rows)

    write_csv(original_df, str(tmp_path / "ours"))
    assert (
        collect_rows(read_csv(spark, str(tmp_path / "ours"), original_df.schema))
        == expected
    )

    with (tmp_path / "theirs.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([original_df.columns, *rows])
    assert (
        collect_rows(read_csv(spark, str(tmp_path / "theirs.csv"), original_df.schema))
        == expected
    )


def test_spreadsheet_exported_seed_loads_with_declared_types(spark, tmp_path):
    (tmp_path / "brand_totals.csv").write_bytes(
        f'\ufeff{TOTALS_HEADER}\r\n"A, Inc.",,007,,"", ,u,2024,A\r\n'.encode()
    )
    load_seeds(tmp_path, Warehouse(spark, tmp_path / "tables"), ["brand_totals"])
    loaded_df = Inputs(spark, tmp_path / "tables")["brand_totals"]
    assert collect_rows(loaded_df) == {
        ("A, Inc.", None, 7, None, None, " ", "u", "2024", "A"): 1
    }


def test_pipe_delimited_seed_field_loads_as_array(spark, tmp_path):
    lines = [
        "country,iso2,region,tax_refund,aliases",
        "NORLAND,NL,WEST,TRUE,NL|N.L.",
        "ISLA,,ISLANDS,,",
    ]
    (tmp_path / "country_regions.csv").write_text("\n".join(lines))
    loaded_df = load_seeds(tmp_path, Warehouse(spark), ["country_regions"])[
        "country_regions"
    ]
    assert list(map(tuple, loaded_df.select("tax_refund", "aliases").collect())) == [
        (True, ["NL", "N.L."]),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("text", "failure"),
    [
        (
            f"{TOTALS_HEADER.replace('unit_type', 'kind')}\nB,,1,1,,,u,2024,A\n",
            SchemaError,
        ),
        (f"{TOTALS_HEADER}\nB,,many,1,,,u,2024,A\n", JOB_EXCEPTIONS),
        (f"{TOTALS_HEADER}\nB,,1\n", JOB_EXCEPTIONS),
    ],
)
def test_invalid_seed_raises_and_leaves_table_unchanged(spark, tmp_path, text, failure):
    warehouse = Warehouse(spark)
    warehouse.replace("brand_totals", make_df(spark, "merchant string", [("A",)]))
    (tmp_path / "brand_totals.csv").write_text(text)
    with pytest.raises(failure):
        load_seeds(tmp_path, warehouse, ["brand_totals"])
    assert collect_rows(warehouse.read("brand_totals"), "merchant") == {"A": 1}


def test_partially_written_version_is_never_read(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("numbers", spark.range(2).toDF("ID"))

    def simulate_interrupted_write(directory: str) -> None:
        Path(directory).mkdir()
        Path(directory, "part-0.parquet").write_text("made-up bytes of a torn file")
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        warehouse.save_files("numbers", simulate_interrupted_write)
    assert warehouse.read("numbers").columns == ["id"]
    warehouse.replace("numbers", warehouse.read("numbers").selectExpr("id + 10 AS id"))
    assert collect_rows(warehouse.read("numbers"), "id") == {10: 1, 11: 1}


def test_replace_partitions_preserves_other_partitions(spark):
    warehouse = Warehouse(spark)
    schema = "part string, value long"
    warehouse.replace_partitions(
        "log", make_df(spark, schema, [("a", 1), ("b", 1), ("c", 1)]), col("part")
    )
    warehouse.replace_partitions(
        "log", make_df(spark, schema, [("b", 2), ("d", 2)]), col("part"), cleared=["c"]
    )
    assert set(collect_rows(warehouse.read_partitions("log"))) == {
        ("a", 1),
        ("b", 2),
        ("d", 2),
    }


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert get_checkpoint_folder(spark).removeprefix("file:") in scoped_file
    assert not files.exists(spark, scoped_file)
    assert outer_df.count() == 3
