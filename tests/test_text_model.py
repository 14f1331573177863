"""Tests for model retries, the response ledger and store discovery, using fake models, prompts and failures."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from gapatlas.operators import text_model
from gapatlas.operators.text_model import TextModel, read_ledger
from gapatlas.plans.store_discovery import FAILURES_TABLE
from gapatlas.queries import example_provider, locators
from gapatlas.settings import Settings
from gapatlas.sources.warehouse import Warehouse
from tests.samples import REGIONS, day, make_fetch, make_outlet, make_rule
from tests.support import make_df, collect_rows, write_inputs


def make_recording_model(log_path: Path, complete):
    """Build a fake model that logs each prompt to a file and returns ``complete(prompt, call_count)``."""
    log_path.touch()

    def record_and_complete(prompt: str):
        with log_path.open("a") as log:
            log.write(json.dumps(prompt) + "\n")
        return complete(
            prompt, log_path.read_text().splitlines().count(json.dumps(prompt))
        )

    return TextModel("made-up", record_and_complete, tasks=2, first_wait=0)


def count_recorded_prompts(log_path: Path) -> Counter:
    return Counter(map(json.loads, log_path.read_text().splitlines()))


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(text_model.time, "sleep", delays.append)
    assert (
        text_model._call_with_retries(lambda prompt: 1 / 0, 4, 10, "any")["error"]
        == b"ZeroDivisionError: division by zero"
    )
    assert delays == pytest.approx([10, 20, 40], rel=0.25)


def test_failed_prompts_produce_error_rows_and_rerun_retries_only_failures(
    spark, tmp_path
):
    def complete(prompt: str, call_count: int):
        if call_count <= {"flaky": 2, "down": 6}.get(prompt, 0):
            raise TimeoutError(f"call {call_count}")
        return {"silent": None, "garbled": '"\\ud800"'}.get(prompt, prompt.upper())

    model = replace(
        make_recording_model(tmp_path / "calls", complete),
        ledger=str(tmp_path / "warehouse"),
    )
    prompts_df = make_df(
        spark,
        "text string",
        zip(["fine", "fine", "flaky", "down", "silent", "garbled", None]),
    )
    first_run_rows = collect_rows(
        model.answer(prompts_df, "text", "said").selectExpr(
            "text", "said", "left(model_error, 20) AS error"
        )
    )
    assert first_run_rows == {
        ("fine", "FINE", None): 2,
        ("flaky", "FLAKY", None): 1,
        ("down", None, "TimeoutError: call 3"): 1,
        ("silent", None, None): 1,
        ("garbled", None, "UnicodeEncodeError: "): 1,
        (None, None, None): 1,
    }
    for expected in ((None, "TimeoutError: call 6"), ("DOWN", None), ("DOWN", None)):
        assert ("down", *expected) in collect_rows(
            model.answer(prompts_df.filter("text != 'garbled'"), "text", "said")
        )
    assert count_recorded_prompts(tmp_path / "calls") == {
        "fine": 1,
        "flaky": 3,
        "down": 7,
        "silent": 1,
        "garbled": 3,
    }
    assert collect_rows(
        read_ledger(Warehouse(spark, model.ledger)), "failed_prompt"
    ) == {None: 4, "down": 2, "garbled": 1}

    replace(model, name="newer").answer(
        prompts_df.filter("text = 'fine'"), "text", "said"
    )
    assert count_recorded_prompts(tmp_path / "calls")["fine"] == 2


def test_interrupted_run_resumes_without_repeating_committed_batches(
    spark, tmp_path, monkeypatch
):
    model = make_recording_model(tmp_path / "calls", lambda prompt, _: prompt)
    model = replace(model, ledger=str(tmp_path / "warehouse"), prompts_per_commit=10)
    prompts_df = spark.range(40).selectExpr("string(id) AS text")
    original_append = Warehouse.append

    def interrupt_after_two_appends(warehouse, table_name, df):
        if len(list(warehouse.versions(table_name))) == 2:
            raise InterruptedError
        return original_append(warehouse, table_name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", interrupt_after_two_appends)
        model.answer(prompts_df, "text", "said")
    assert 0 < len(count_recorded_prompts(tmp_path / "calls")) < 40
    assert model.answer(prompts_df, "text", "said").filter("said = text").count() == 40
    assert count_recorded_prompts(tmp_path / "calls") == Counter(map(str, range(40)))


def test_discovery_prefers_api_results_resumes_after_failures_and_feeds_fuzzy_match(
    spark, tmp_path
):
    base_store = {"country": "nl", "city": "Oslé", "address": "1 Quay"}

    def complete(prompt: str, call_count: int):
        if "Bolt" in prompt and call_count <= 3:
            raise ConnectionError("refused")
        store_name = "Known" if "know of" in prompt else "Read"
        return json.dumps(
            [
                {**base_store, "name": store_name},
                {"country": "Norland", "city": "Bergan", "name": store_name, "lat": 1},
            ]
        )

    latest_api_stores = [
        {**base_store, "name": "First"},
        {**base_store, "name": "Listed", "lat": 5},
        {"city": ""},
        {},
    ]
    pages = [
        make_fetch(1, latest_api_stores, fetched_at=day(2)),
        make_fetch(2, [{**base_store, "name": "Older"}]),
        make_fetch(
            3,
            "<p>Shops",
            scrape_method="HTML",
            url="https://acme.example/",
            fetched_at=day(3),
            source_tier="B",
        ),
        make_fetch(
            4, None, scrape_method="MODEL_ONLY", http_status=None, fetched_at=day(4)
        ),
        make_fetch(5, None, merchant="Bolt", url=None),
        make_fetch(6, "", http_status=503),
    ]
    outlets = [make_outlet("7", "Acme", city="Bergen")]
    rules = [make_rule("Acme", "acme%")]
    data_dir = write_inputs(
        tmp_path,
        locator_pages=pages,
        country_regions=REGIONS,
        outlets=outlets,
        brand_rules=rules,
    )
    output_dir = str(tmp_path / "warehouse")
    settings = Settings(
        extraction_model=make_recording_model(tmp_path / "calls", complete)
    )

    discovered_df = locators.store_discovery(spark, data_dir, output_dir, settings)
    api_provenance = pages[0]["url"], None, day(2)
    assert set(collect_rows(discovered_df.drop("merchant", "longitude"))) == {
        ("NORLAND", "Oslé", "1 Quay", "Listed", 5, "API", 1, *api_provenance, 5),
        (
            "NORLAND",
            "Bergan",
            None,
            "Read",
            None,
            "PAGE",
            3,
            "https://acme.example/",
            "B",
            day(3),
            2,
        ),
        (None, "", None, None, None, "API", 1, *api_provenance, 1),
        (None, None, None, None, None, "API", 1, *api_provenance, 1),
    }
    assert set(
        collect_rows(
            Warehouse(spark, output_dir).read(FAILURES_TABLE),
            "capture_id",
            "step",
            "error",
        )
    ) == {
        (5, "MODEL", "ConnectionError: refused"),
        (6, "FETCH", "HTTPError"),
    }

    resumed_df = locators.store_discovery(spark, data_dir, output_dir, settings)
    assert collect_rows(
        resumed_df.filter("merchant = 'Bolt'"), "method", "source_url"
    ) == {("MODEL", None): 2}
    assert sorted(count_recorded_prompts(tmp_path / "calls").values()) == [1, 1, 4]
    matches_df = locators.fuzzy_location_match(
        spark, data_dir, Settings(discovery_dir=output_dir)
    )
    assert collect_rows(
        matches_df.filter("match_status = 'MATCHED'"), "city", "matched_city"
    ) == {("Bergan", "Bergen"): 1}


def test_discovery_retains_all_sightings_despite_page_limits(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    parsed_count = locators.locator_stores(
        spark, data_dir, Settings(allowed_hosts=(".example",))
    ).count()
    assert parsed_count > example_provider.locator_stores(spark, data_dir).count()
    model_extracted_count = (
        example_provider.model_store_extraction(spark, data_dir)
        .filter("outcome = 'FOUND'")
        .count()
    )
    discovered_df = example_provider.store_discovery(spark, data_dir)
    assert (
        discovered_df.selectExpr("sum(sightings)").first()[0]
        == parsed_count + model_extracted_count
    )
    assert set(
        collect_rows(discovered_df, "merchant", "country", "city", "address").values()
    ) == {1}
