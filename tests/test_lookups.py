"""Tests for lookups and locator targets loaded from CSV seed files. All data is synthetic."""

from decimal import Decimal

import pytest

from gapatlas.errors import MissingTableError, QualityError, SchemaError
from gapatlas.queries import crosssell, locators, outlets, quality
from gapatlas.settings import Settings
from gapatlas.sources.lookups import LOOKUPS
from gapatlas.sources.seeds import load_seeds
from gapatlas.sources.warehouse import Warehouse
from tests.samples import SAMPLE_TABLES, day, make_fetch, make_outlet
from tests.support import get_final_plan, collect_rows, write_inputs

FILES = {
    "corrections": 'raw_brand,brand\nAcme,"Acme, Inc"\nBolt,Bolt\nidle,Idle\n',
    "channels": "pattern,channel\n%KIOSK%,CARD_PRESENT\napp_%,ECOM\n%idle%,ECOM\n",
    "eligibility": (
        "vertical,product_family,is_eligible,rationale\n"
        "Retail,Gateway,TRUE,\nRetail,Loyalty,true,has fans\nRetail,PMS,FALSE,no\nF&B,PMS,true,\n"
    ),
}


@pytest.fixture
def world(tmp_path):
    base_payment = {
        "feed": "gateway",
        "location_no": "a1",
        "transaction_month": "202606",
        "amount": Decimal(5),
    }
    payments = [
        {**base_payment, "terminal_type_name": name}
        for name in ("Kiosk", "Kiosk", "App kiosk", "My app", None)
    ]
    return write_inputs(tmp_path / "inputs", **SAMPLE_TABLES, payment_volumes=payments)


@pytest.fixture
def seeds(tmp_path):
    for name, text in FILES.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return Settings(seed_dir=str(tmp_path))


def test_queries_use_seed_files_and_reflect_edits(spark, world, seeds, tmp_path):
    assert collect_rows(outlets.brand_corrections(spark, world, seeds), "brand") == {
        "Acme, Inc": 3,
        "Bolt": 1,
    }
    assert collect_rows(
        crosssell.channel_position(spark, world, seeds), "channel_position", "volume"
    ) == {("BOTH", 25): 1}
    assert set(
        collect_rows(
            crosssell.product_rationale(spark, world, seeds),
            "product_family",
            "status",
            "rationale",
        )
    ) == {
        ("Gateway", "IN_USE", None),
        ("Loyalty", "GAP", "has fans"),
        ("PMS", "NOT_ELIGIBLE", "no"),
    }
    (tmp_path / "channels.csv").write_text("pattern,channel\n%kiosk,ECOM\n")
    assert set(
        collect_rows(
            crosssell.channel_position(spark, world, seeds), "channel_position"
        )
    ) == {"ECOM_ONLY"}


def test_loaded_lookups_are_reused_without_seed_files(spark, world, seeds):
    load_seeds(seeds.seed_dir, Warehouse(spark, world), LOOKUPS)
    assert set(
        collect_rows(crosssell.product_eligibility(spark, world), "product_family")
    ) == {"Gateway", "Loyalty"}
    with pytest.raises(MissingTableError):
        crosssell.product_eligibility(
            spark, world, Settings(seed_dir=f"{world}/mistyped")
        )


def test_seed_audit_counts_affected_rows_per_entry(spark, world, seeds, tmp_path):
    audit_df = quality.lookup_seed_audit(
        spark, world, str(tmp_path / "warehouse"), seeds
    )
    assert set(collect_rows(audit_df.drop("seed"))) == {
        ("Acme", "Acme, Inc", 3, 3),
        ("Bolt", "Bolt", 1, 0),
        ("idle", "Idle", 0, 0),
        ("%KIOSK%", "CARD_PRESENT", 3, 2),
        ("app_%", "ECOM", 1, 1),
        ("%idle%", "ECOM", 0, 0),
        ("Retail|Gateway", "true", 2, 0),
        ("Retail|Loyalty", "true", 2, 2),
        ("Retail|PMS", "false", 2, 0),
        ("F&B|PMS", "true", 0, 0),
    }
    assert all(map(Warehouse(spark, str(tmp_path / "warehouse")).has, LOOKUPS))


@pytest.mark.parametrize(
    ("name", "text", "error", "message"),
    [
        ("corrections", "brand,raw_brand\n", SchemaError, "header"),
        (
            "corrections",
            FILES["corrections"] + "Bolt,Bolt\n",
            QualityError,
            "'Bolt'. has several rows",
        ),
        ("corrections", FILES["corrections"] + "Crux,\n", QualityError, "has no brand"),
        (
            "channels",
            FILES["channels"] + "%fax%,POST\n",
            QualityError,
            "the channel 'POST'",
        ),
        (
            "eligibility",
            FILES["eligibility"] + "F&B,DCC,maybe,\n",
            QualityError,
            "the is_eligible 'maybe'",
        ),
    ],
)
def test_invalid_seed_file_is_rejected_before_any_write(
    spark, seeds, tmp_path, name, text, error, message
):
    (tmp_path / f"{name}.csv").write_text(text)
    with pytest.raises(error, match=message):
        load_seeds(
            seeds.seed_dir, Warehouse(spark, str(tmp_path / "warehouse")), LOOKUPS
        )
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BroadcastHashJoin"), ("100k", "SortMergeJoin")]
)
def test_corrections_join_strategy_follows_broadcast_threshold(
    spark, configure, tmp_path, threshold, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    data_dir = write_inputs(
        tmp_path,
        outlets=[
            make_outlet("u", brand) for brand in (*["b7"] * 200, "b99999", "B7", None)
        ],
    )
    (tmp_path / "corrections.csv").write_text(
        "raw_brand,brand\n" + "".join(f"b{n},b{n + 1}\n" for n in range(100_000))
    )
    corrected_df = outlets.brand_corrections(spark, data_dir)
    assert collect_rows(corrected_df, "brand") == {
        "b8": 200,
        "b100000": 1,
        "B7": 1,
        None: 1,
    }
    assert join in get_final_plan(corrected_df)


def test_every_target_has_status_and_unfetched_targets_have_error_rows(spark, tmp_path):
    pages = [
        make_fetch(
            1,
            [{}] * 3,
            url="https://a.test/list",
            fetched_at=day(2),
            merchant="Other",
            scrape_method="HTML",
        ),
        make_fetch(2, [{}], url="https://a.test/list"),
        make_fetch(3, "{}", url="https://a.test/none"),
        make_fetch(4, "", url="https://a.test/down", http_status=500),
    ]
    data_dir = write_inputs(tmp_path, locator_pages=pages)
    line_suffixes = [
        "list,API",
        "list,API",
        "list,HTML",
        "list,MODEL_ONLY",
        "none,API,surplus",
        "down,API",
        "new",
    ]
    lines = ["merchant,url,scrape_method", "Acme,,API", "Acme,no url,API"]
    lines += [f"Acme,https://a.test/{suffix}" for suffix in line_suffixes]
    (tmp_path / "locator_targets.csv").write_text("\n".join(lines))
    status_df = locators.locator_target_status(
        spark, data_dir, str(tmp_path / "warehouse")
    )
    assert sorted(
        collect_rows(status_df, "status", "fetches", "capture_id", "stores").elements()
    ) == [
        ("HTTPError", 1, 4, None),
        ("HostNotAllowed", 0, None, None),
        ("MARKER", 0, None, None),
        ("MARKER", 2, 1, None),
        ("NotCaptured", 0, None, None),
        ("RAW", 2, 1, None),
        ("STORE", 1, 3, 0),
        ("STORE", 2, 1, 3),
    ]
    harvest_df = Warehouse(spark, str(tmp_path / "warehouse")).read("target_harvest")
    assert collect_rows(harvest_df, "row_kind") == {
        "STORE": 3,
        "RAW": 1,
        "MARKER": 2,
        "ERROR": 3,
    }
    assert "ERROR: NotCaptured: https://a.test/new" in collect_rows(
        harvest_df, "raw_content"
    )


def test_locator_queries_default_to_all_hosts_and_no_truncation(spark, tmp_path):
    large_page = make_fetch(
        1, [{"name": "x" * 1000}] * 600, url="https://stores.acme.test/all"
    )
    assert (
        locators.locator_stores(
            spark, write_inputs(tmp_path, locator_pages=[large_page])
        ).count()
        == 600
    )
