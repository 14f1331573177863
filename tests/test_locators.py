"""Tests for fetch routing and store extraction, using synthetic valid and malformed pages."""

import json
from collections import Counter

from gapatlas.operators import locators, model_extraction
from gapatlas.operators.text_model import TextModel
from gapatlas.settings import EXAMPLE_PROVIDER
from tests.samples import day, make_fetch
from tests.support import make_df, collect_rows, table

HOSTS = (".example", "stores.test")
LIMITS = EXAMPLE_PROVIDER.page_limits


def parse_locator_stores(spark, bodies, limits=locators.UNLIMITED):
    pages_df = table(
        spark, "locator_pages", [make_fetch(i, body) for i, body in enumerate(bodies)]
    )
    return locators.locator_stores(pages_df, HOSTS, limits)


def test_finds_store_list_at_supported_json_paths(spark):
    expected = [{"name": "right"}]
    ignored = [{"name": "wrong"}]
    with_list = [
        expected,
        {"items": ignored, "hotels": expected},
        {"stores": json.dumps(ignored), "data": expected},
        {
            "stores": [],
            "results": ignored,
            "result": {"stores": "none", "locations": expected},
        },
        {"result": expected},
    ]
    without_list = [
        {"stores": [], "results": ignored},
        {"Stores": ignored},
        {"result": {"stores": [], "results": ignored}},
    ]
    stores_df = parse_locator_stores(
        spark, [*with_list, *without_list, json.dumps(json.dumps(ignored))]
    )
    assert collect_rows(stores_df, "capture_id", "store_name") == {
        (i, "right"): 1 for i in range(len(with_list))
    }


def test_fields_use_first_key_with_valid_value(spark):
    cases = [
        (
            {
                "city": None,
                "town": "B",
                "locality": "A",
                "latitude": "x",
                "lat": " 1.5 ",
            },
            ("A", 1.5),
        ),
        (
            {
                "city": "",
                "town": "B",
                "latitude": True,
                "lat": "NaN",
                "geo": {"lat": "-2e1"},
            },
            ("", -20.0),
        ),
        (
            {"geo": [1], "city": {"z": 1.0, "a": [True, "é"]}, "lat": 999},
            ('{"z":1.0,"a":[true,"é"]}', 999.0),
        ),
        ({"City": "wrong case", "town": 12, "lat": "1d", "geo.lat": 3}, ("12", None)),
        ('{"city": "in a string"}', (None, None)),
        ([{"city": "in a list"}], (None, None)),
        (None, (None, None)),
    ]
    actual = collect_rows(
        parse_locator_stores(spark, [[entry for entry, _ in cases]]),
        "position",
        "city",
        "latitude",
    )
    assert actual == {
        (position, *fields): 1 for position, (_, fields) in enumerate(cases, 1)
    }


def test_store_list_is_truncated_at_limit(spark):
    assert set(
        collect_rows(parse_locator_stores(spark, [[{}] * 501], LIMITS), "position")
    ) == set(range(1, 501))


def test_large_page_is_fully_parsed_without_limits_or_host_allowlist(spark):
    page = make_fetch(
        1, [{"name": f"{i:0120d}"} for i in range(5000)], url="https://shops.acme.test"
    )
    assert len(page["body"]) > LIMITS.page_chars
    assert (
        locators.locator_stores(table(spark, "locator_pages", [page]), None).count()
        == 5000
    )


def test_reports_truncated_fetches_and_dropped_stores(spark):
    limits = locators.PageLimits(page_chars=20, stores_per_list=2, raw_chars=10)
    bodies = [
        "[1,2]".ljust(20),
        "[1,2]".ljust(21),
        "[1,2,3]",
        '[{"name": "Far too long"}]',
        "x" * 10,
        "x" * 11,
    ]
    pages = [
        *(make_fetch(i, body) for i, body in enumerate(bodies)),
        make_fetch(9, "x" * 99, http_status=500),
    ]
    truncated_df = locators.find_truncated_fetches(
        table(spark, "locator_pages", pages), HOSTS, limits
    )
    columns = (
        "capture_id",
        "body_cut",
        "list_cut",
        "raw_cut",
        "stores_listed",
        "stores_kept",
        "stores_lost",
    )
    assert set(collect_rows(truncated_df, *columns)) == {
        (1, True, False, False, 2, 2, 0),
        (2, False, True, False, 3, 2, 1),
        (3, True, False, True, 1, 0, 1),
        (5, False, False, True, 0, 0, 0),
    }
    dropped_stores = collect_rows(
        locators.lost_stores(truncated_df), "capture_id", "position", "store_name"
    )
    assert set(dropped_stores) == {(2, 3, None), (3, 1, "Far too long")}


def test_routes_every_fetch_without_failing_job(spark):
    malformed_bodies = [
        "",
        "[{}",
        "[{}] trailing",
        "[{}]]",
        "1,2",
        "{'stores': []}",
        "[NaN]",
        "[" * 5000,
    ]
    oversized_body = json.dumps([{"name": "𝔘" * 500_000}], ensure_ascii=False)
    cases = [
        (make_fetch(0, [{}]), "STORE", None),
        (make_fetch(0, [{}], url="http://STORES.test"), "STORE", None),
        (make_fetch(0, [{}], url=""), "MARKER", "MODEL_REQUIRED:Acme"),
        (
            make_fetch(0, [{}], scrape_method="MODEL_ONLY", http_status=500),
            "MARKER",
            "MODEL_REQUIRED:Acme",
        ),
        (
            make_fetch(0, [{}], url="ftp://a.example"),
            "ERROR",
            "ERROR: HostNotAllowed: ftp://a.example",
        ),
        (
            make_fetch(0, [{}], url="http://a.example@b.test"),
            "ERROR",
            "ERROR: HostNotAllowed: http://a.example@b.test",
        ),
        (
            make_fetch(0, [{}], url="http://a.example", http_status=None),
            "ERROR",
            "ERROR: NoResponse: http://a.example",
        ),
        (
            make_fetch(0, [{}], url="http://a.example", http_status=400),
            "ERROR",
            "ERROR: HTTPError: http://a.example",
        ),
        (make_fetch(0, "[{}]", scrape_method="api"), "RAW", "[{}]"),
        (make_fetch(0, None), "RAW", ""),
        (make_fetch(0, oversized_body), "RAW", oversized_body[:100_000]),
        *((make_fetch(0, body), "RAW", body) for body in malformed_bodies),
    ]
    pages = [page | {"capture_id": i} for i, (page, _, _) in enumerate(cases)]
    harvest_df = locators.build_harvest_table(
        table(spark, "locator_pages", [*pages, make_fetch(99, "null")]), HOSTS, LIMITS
    )
    expected = {(i, kind, content): 1 for i, (_, kind, content) in enumerate(cases)}
    assert collect_rows(harvest_df, "capture_id", "row_kind", "raw_content") == expected


def test_returns_latest_fetch_per_url_even_if_it_failed(spark):
    pages = [
        make_fetch(1, "new", url="http://a.example", fetched_at=day(2)),
        make_fetch(2, "old", url="http://a.example"),
        make_fetch(3, "fine", url="http://b.example"),
        make_fetch(4, "oops", url="http://b.example", http_status=503),
    ]
    urls_df = make_df(
        spark,
        "url string",
        zip(["http://a.example", "http://c.example", " ", "", None]),
    )
    assert set(
        collect_rows(
            locators.get_latest_pages(
                urls_df, table(spark, "locator_pages", pages), HOSTS
            ),
            "content",
        )
    ) == {
        "new",
        "ERROR: HTTPError: http://b.example",
        "ERROR: NotCaptured: http://c.example",
        "ERROR: HostNotAllowed:  ",
    }


def test_empty_fetch_does_not_mark_stores_closed(spark):
    snapshots = [
        [{"address": "1 A St"}, {"address": "2 B St"}],
        [],
        [{"address": " 2 b st"}, {"address": "3 C St"}, {"address": "3 C St"}],
        [{"city": "no address"}],
    ]
    assert collect_rows(
        locators.detect_locator_changes(parse_locator_stores(spark, snapshots)),
        "capture_id",
        "address",
        "change",
    ) == Counter(
        [
            (2, "1 a st", "CLOSED"),
            (2, "3 c st", "OPENED"),
            (3, "2 b st", "CLOSED"),
            (3, "3 c st", "CLOSED"),
        ]
    )


def test_model_extracts_all_stores_from_long_page(spark):
    stores = [
        (f"A&B {i}", f"Unit 2, {i} Quay", "Oslé", "Norland") for i in range(9_000)
    ]
    items = "".join(
        f"<li><b>{name.replace('&', '&amp;')}</b><br>{', '.join(address)}</li>\n"
        for name, *address in stores
    )
    head = "<head><style>a | b, c, d</style><!-- <p>e | f, g, h</p> --></head>"
    body = f"<html>{head}<body><ul>{items}</ul></body></html>"
    pages = [
        make_fetch(1, body, scrape_method="HTML"),
        make_fetch(2, None, url=None),
        make_fetch(3, [{"name": "already parsed"}]),
        make_fetch(4, body, scrape_method="HTML", http_status=404),
    ]
    assert len(body) > LIMITS.page_chars
    prompts_df = model_extraction.build_extraction_prompts(
        table(spark, "locator_pages", pages), HOSTS
    )
    extracted_df = model_extraction.extract_stores_with_model(
        prompts_df, model_extraction.STUB_EXTRACTION_MODEL
    )
    assert collect_rows(
        extracted_df,
        "capture_id",
        "outcome",
        "store_name",
        "address",
        "city",
        "country",
    ) == Counter(
        [*((1, "FOUND", *store) for store in stores), (2, "NO_STORES", *[None] * 4)]
    )


def test_model_extraction_reports_outcome_for_every_unparsed_page(spark):
    json_ld = json.dumps(
        {"@type": "Store", "name": "In head", "address": {"streetAddress": "2 Quay"}}
    )
    bodies = [
        "<html><head><title>Shops</title><body><p>No head end<br>1 Quay, Oslé, Norland",
        f'<head><script type="application/ld+json">{json_ld}</script></head><body></body>',
        {
            "padding": "x" * LIMITS.page_chars,
            "stores": [{"name": "Late A"}, {"name": "Late B"}],
        },
        "",
        None,
    ]
    pages_df = table(
        spark, "locator_pages", [make_fetch(i, body) for i, body in enumerate(bodies)]
    )
    assert collect_rows(
        locators.build_harvest_table(pages_df, HOSTS, LIMITS), "row_kind"
    ) == {"RAW": 5}
    prompts_df = model_extraction.build_extraction_prompts(pages_df, HOSTS, LIMITS)
    extracted_df = model_extraction.extract_stores_with_model(
        prompts_df, model_extraction.STUB_EXTRACTION_MODEL
    )
    assert set(
        collect_rows(
            extracted_df.filter("outcome != 'NO_STORES'"),
            "capture_id",
            "outcome",
            "store_name",
        )
    ) == {
        (0, "FOUND", "No head end"),
        (1, "FOUND", "In head"),
        (2, "FOUND", "Late A"),
        (2, "FOUND", "Late B"),
        (3, "EMPTY_PAGE", None),
        (4, "EMPTY_PAGE", None),
    }


def test_page_without_newlines_is_chunked_without_data_loss(spark):
    pages_df = table(spark, "locator_pages", [make_fetch(1, "é𝔘" * 10_000)])
    prompts = list(
        collect_rows(
            model_extraction.build_extraction_prompts(pages_df, HOSTS), "prompt"
        ).elements()
    )
    assert sorted(prompt.count("é𝔘") for prompt in prompts) == [2_000, 4_000, 4_000]


def test_prompts_are_deduplicated_and_invalid_responses_are_retained(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def fake_complete(prompt: str) -> str:
        with call_log_path.open("a") as log:
            log.write("x")
        return '```json\n[{"name": "Known"}]\n```' if "know of" in prompt else "Sorry."

    pages = [
        make_fetch(1, None, url=None),
        make_fetch(2, None, scrape_method="MODEL_ONLY"),
        make_fetch(3, "<p>Hello</p>"),
    ]
    prompts_df = model_extraction.build_extraction_prompts(
        table(spark, "locator_pages", pages), HOSTS
    )
    extracted_df = model_extraction.extract_stores_with_model(
        prompts_df, TextModel("scripted", fake_complete)
    )
    assert set(
        collect_rows(extracted_df, "capture_id", "basis", "outcome", "store_name")
    ) == {
        (1, "MODEL_KNOWLEDGE", "FOUND", "Known"),
        (2, "MODEL_KNOWLEDGE", "FOUND", "Known"),
        (3, "PAGE_TEXT", "BAD_REPLY", None),
    }
    assert call_log_path.read_text() == "xx"
