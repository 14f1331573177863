"""Tests for multi-file candidate ingestion and in-place seed file edits. All data is synthetic."""

import csv
import io
import random

import pytest

from gapatlas import cli
from gapatlas.errors import SchemaError
from gapatlas.operators.candidates import BRAND_TOTALS, EVIDENCE_KINDS
from gapatlas.plans import evidence_refresh
from gapatlas.queries import evidence
from gapatlas.settings import Settings
from gapatlas.sources.seed_records import write_staging_file, read_records
from gapatlas.sources.warehouse import Warehouse
from tests.samples import CITATION_FIELDS, SAMPLE_TABLES, make_candidate
from tests.support import collect_rows, write_inputs

URL = CITATION_FIELDS["source_url"]
TOTALS_HEADER = "candidate_id,batch_id,kind,merchant,unit_type,source_url,as_of_period,source_tier\n"


def write_totals_file(path, *unit_types: str, tier: str = "A") -> str:
    rows = (
        f"{candidate_id},1,brand_totals,Acme,{unit},{URL},2026,{tier}\n"
        for candidate_id, unit in enumerate(unit_types, 1)
    )
    path.write_text(TOTALS_HEADER + "".join(rows))
    return str(path)


@pytest.fixture
def world(tmp_path):
    candidates = [
        make_candidate(1, "franchisees", country="Sudia", operator_name="Zed"),
        make_candidate(
            2,
            "franchisees",
            country="Norland",
            operator_name="North Co",
            evidence='said "yes",\nlate',
        ),
        make_candidate(
            3, "franchisees", country="Isla", operator_name="Abe", operator_role="agent"
        ),
        make_candidate(
            4,
            "franchisees",
            country="Isla",
            operator_name="Same Co",
            operator_role="changed",
        ),
        make_candidate(
            5,
            "franchisees",
            country="Isla",
            operator_name="Same Co",
            operator_role="owner",
        ),
        make_candidate(
            6,
            "franchisees",
            country="SUDIA",
            operator_name="Zed",
            source_url=None,
            batch_id=7,
        ),
        make_candidate(
            7, "franchisees", country="Isla", operator_name="Rejected with its batch"
        ),
        make_candidate(8, "franchisees", country="Sudia", operator_name="zed"),
    ]
    return write_inputs(
        tmp_path / "inputs", **SAMPLE_TABLES, evidence_candidates=candidates
    )


def test_candidate_ids_can_overlap_across_kinds(spark, world, tmp_path):
    (franchisees_file := tmp_path / "other.csv").write_text(
        "candidate_id,batch_id,kind,merchant,country,operator_name,source_url,as_of_period\n"
        + "".join(
            f"{candidate_id},1,franchisees,Acme,Isla,New,{URL},2026\n"
            for candidate_id in (1, 2)
        )
    )
    files = [
        write_totals_file(tmp_path / "totals.csv", "shops", "cafés"),
        str(franchisees_file),
    ]
    assert set(
        collect_rows(evidence.evidence_refresh(spark, world, candidate_files=files))
    ) == {
        ("brand_totals", 1, "MERGED", 2, 0, 0, 2, 0, 2),
        ("franchisees", 1, "MERGED", 2, 0, 1, 0, 1, 4),
    }


def test_duplicate_ids_across_files_raise_unless_numbered_per_file(
    spark, world, tmp_path
):
    files = [
        write_totals_file(tmp_path / "z.csv", "shops", "cafés"),
        write_totals_file(tmp_path / "m.csv", "bad", tier="X"),
        write_totals_file(tmp_path / "a.csv", "cafés"),
    ]
    output = tmp_path / "warehouse"
    with pytest.raises(
        SchemaError,
        match=r"3 candidates for brand_totals have the id 1: .*a\.csv and .*z\.csv",
    ):
        evidence.evidence_refresh(spark, world, str(output), files)
    assert not output.exists()

    evidence.evidence_refresh(spark, world, str(output), files, numbered_per_file=True)
    lineage_df, rejections_df = map(
        Warehouse(spark, str(output)).read,
        (evidence_refresh.LINEAGE_TABLE, evidence_refresh.REJECTIONS_TABLE),
    )
    file_name_expr = "right(source_file, 5) AS file"
    assert set(
        collect_rows(
            lineage_df.selectExpr(file_name_expr, "id_in_file", "batch_id", "outcome")
        )
    ) == {
        ("z.csv", 1, 1, "updated"),
        ("z.csv", 2, 1, "updated"),
        ("m.csv", 1, 3, "rejected"),
        ("a.csv", 1, 4, "unchanged"),
    }
    assert set(collect_rows(rejections_df.selectExpr(file_name_expr, "issue"))) == {
        ("m.csv", "bad_tier")
    }


def test_assigns_one_batch_per_file_when_id_columns_are_missing(spark, tmp_path):
    for name, units in (("1.csv", "a"), ("2.csv", "bc")):
        rows = "".join(f"Acme,{unit},{URL},2026,A\n" for unit in units)
        (tmp_path / name).write_text(TOTALS_HEADER.partition("kind,")[2] + rows)
    candidates_df = evidence_refresh.read_candidate_file(spark, tmp_path, BRAND_TOTALS)
    assert set(
        collect_rows(
            candidates_df, "unit_type", "candidate_id", "batch_id", "id_in_file"
        )
    ) == {
        ("a", 1, 1, 1),
        ("b", 2, 2, 1),
        ("c", 3, 2, 2),
    }


def test_read_records_preserves_order_values_and_bytes_across_splits(
    spark, configure, many_partitions, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    rng, buffer = random.Random(37), io.StringIO()
    rows = [
        ["".join(rng.choices('ab ,"\n\r\\é𝔘#', k=rng.randint(0, 6))) for _ in range(3)]
        for _ in range(300)
    ]
    csv.writer(buffer).writerows([["x", "y", "z"], *rows])
    (tmp_path / "seed.csv").write_bytes(buffer.getvalue().encode())
    seed = read_records(spark, str(tmp_path / "seed.csv"))
    assert (seed.header, seed.size) == (["x", "y", "z"], 300)
    actual = [
        record.cells for record in seed.records.orderBy("record_no").collect()[1:]
    ]
    assert actual == [[cell or None for cell in row] for row in rows]
    assert (
        spark.read.text(write_staging_file(seed.records), wholetext=True).first()[0]
        == buffer.getvalue()
    )


# Mimics a spreadsheet export: byte-order mark, reordered columns, unnecessary quotes and a blank line.
FRANCHISEES_CSV = (
    "\ufeffoperator_name,merchant,country,operator_role,existing_relationship,evidence,"
    "source_name,source_url,as_of_period",
    f'"North Co",Acme,Norland,,TRUE,"two\nlines",,{URL},2025',
    f'"North Co",Acme,Norland,,TRUE,,,{URL},2026\r\n',
    f'"Same Co","Acme",Isla,owner,"",,,{URL},2026',
)


@pytest.fixture
def seed_dir(tmp_path):
    (directory := tmp_path / "seeds").mkdir()
    for name in EVIDENCE_KINDS:
        (directory / f"{name}.csv").write_text(
            ",".join(evidence_refresh.get_updatable_columns(name)) + "\n"
        )
    (directory / "franchisees.csv").write_bytes(
        "".join(f"{record}\r\n" for record in FRANCHISEES_CSV).encode()
    )
    return directory


def read_folder_contents(directory) -> dict[str, str]:
    return {file.name: file.read_bytes().decode() for file in directory.iterdir()}


def test_in_place_edit_rewrites_only_changed_records_and_is_idempotent(
    spark, world, seed_dir, tmp_path
):
    before = read_folder_contents(seed_dir)
    diff_df = evidence.seed_file_review(
        spark,
        world,
        edited_dir=str(seed_dir),
        settings=Settings(seed_dir=str(seed_dir)),
    )
    expected_records = (
        *FRANCHISEES_CSV[:2],
        f'North Co,Acme,Norland,,TRUE,"said ""yes"",\nlate",,{URL},2026\r\n',
        FRANCHISEES_CSV[3],
        f"zed,Acme,Sudia,,,,,{URL},2026",
        f"Abe,Acme,Isla,agent,,,,{URL},2026",
    )
    expected_files = {
        **before,
        "franchisees.csv": "".join(f"{record}\r\n" for record in expected_records),
    }
    assert read_folder_contents(seed_dir) == expected_files
    assert set(
        collect_rows(
            diff_df.filter("record_no < 4 OR column_name = 'operator_name'").drop(
                "seed"
            )
        )
    ) == {
        (2, "evidence", "UPDATED", None, 'said "yes",\nlate', 2),
        (4, "operator_name", "ADDED", None, "zed", 8),
        (5, "operator_name", "ADDED", None, "Abe", 3),
    }
    cli_options = {
        "--input": world,
        "--output": tmp_path / "review",
        "--seeds": seed_dir,
        "--edited": seed_dir,
    }
    assert (
        cli.main(
            [
                "edit-seeds",
                *(f"{option}={directory}" for option, directory in cli_options.items()),
            ]
        )
        == 0
    )
    assert read_folder_contents(seed_dir) == expected_files
    assert Warehouse(spark, str(tmp_path / "review")).read("seed_file_review").isEmpty()


def test_invalid_seed_leaves_all_files_unchanged(spark, world, seed_dir):
    (seed_dir / "brand_totals.csv").write_text("merchant,colour\n")
    before = read_folder_contents(seed_dir)
    with pytest.raises(SchemaError, match="header"):
        evidence.seed_file_review(
            spark,
            world,
            edited_dir=str(seed_dir),
            settings=Settings(seed_dir=str(seed_dir)),
        )
    assert read_folder_contents(seed_dir) == before


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "empty"),
        ('a,b\n1,27"\n', "never closed"),
        ("a,b\n1,2\n3\n", "Record 2"),
        ('a,b\n1,"x"y\n', "Record 1"),
    ],
)
def test_malformed_file_raises_descriptive_error(spark, tmp_path, text, message):
    (tmp_path / "seed.csv").write_text(text)
    with pytest.raises(SchemaError, match=message):
        read_records(spark, str(tmp_path / "seed.csv"))
