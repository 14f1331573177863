"""Tests that the Bloom cascade is exact and verdicts match a brute-force rule search. All URLs are fictional."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from gapatlas.errors import GapAtlasError
from gapatlas.llm import queries
from gapatlas.llm.bloom_cascade import build_cascade, contains
from gapatlas.llm.statements import get_sql_statement
from gapatlas.llm.url_filter import filter_urls
from tests.llm.support import assert_matches_statement, add_conflicting_columns
from tests.support import get_final_plan, make_df, collect_rows


def run_url_filter(spark, pages, rules, **options):
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id long, url string", pages),
        ("host", "path", "key", "best", "verdict"),
    )
    return filter_urls(
        pages_df,
        make_df(spark, "host string, path string, verdict string", rules),
        **options,
    )


def test_later_cascade_levels_remove_first_level_false_positives(spark):
    universe = spark.range(0, 30_000, 1, 2).selectExpr("id", "'key' || id AS key")
    cascade = build_cascade(universe.filter("id % 10 = 0"), universe)
    keys = pa.array(f"key{i}" for i in range(30_000))
    expected = [i % 10 == 0 for i in range(30_000)]
    assert len(cascade) > 2
    assert contains(cascade[:1], keys).tolist() != expected
    assert contains(cascade, keys).tolist() == expected
    assert sum(bitset.nbytes for bitset, _ in cascade) < 2 * 3000
    with pytest.raises(GapAtlasError):
        build_cascade(universe, universe, max_bytes=1000)


def test_edge_case_urls_and_rules(spark):
    rules = [
        *queries.URL_RULES,
        ("Both.Test", None, "allow"),
        ("both.test", "", "block"),
        ("x.tie", "/", "allow"),
        ("tie", "/ab", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("co", "m/", "block"),
        ("com", "/", None),
    ]
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?to=/x", "a.net", "", None, "allow"),
        ("http://NET/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "http://É.Example.NET/en/a#b",
            "É.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://a.com/?u=http://b.net/", "a.com", "/", None, "allow"),
        ("http://both.test", "both.test", "", "both.test", "block"),
        ("http://x.tie/abc", "x.tie", "/abc", "x.tie/", "allow"),
        (
            f"http://{'a.' * 20_000}org/fr/\n",
            f"{'a.' * 20_000}org",
            "/fr/\n",
            "org/fr/",
            "allow",
        ),
    ]
    pages = [(page_id, url) for url, *_ in cases for page_id in (1, 1, None)]
    result = run_url_filter(spark, pages, rules)
    assert collect_rows(result) == Counter(
        (page_id, *expected) for _, *expected in cases for page_id in (1, 1, None)
    )
    assert "Join" not in get_final_plan(result)


def test_two_pass_filtering_matches_brute_force_verdicts(spark):
    rng = random.Random(2)

    def make_host_path() -> tuple[str, str]:
        return ".".join(rng.choices("abcde", k=rng.randint(2, 4))), "/" + "".join(
            rng.choices("xyz", k=rng.randint(0, 3))
        )

    rules = {make_host_path(): rng.choice(["allow", "block"]) for _ in range(400)}
    urls = [make_host_path() for _ in range(1500)]
    expected = Counter()
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected[
            page_id, best_rule and "".join(best_rule), rules.get(best_rule, "block")
        ] += 1
    pages = enumerate(f"https://{host}{path}" for host, path in urls)
    result = run_url_filter(
        spark,
        pages,
        [(*rule, verdict) for rule, verdict in rules.items()],
        default="block",
        rules_per_pass=200,
    )
    assert collect_rows(result, "page_id", "rule", "verdict") == expected


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], queries.URL_RULES).isEmpty()
    assert collect_rows(
        run_url_filter(spark, [(1, "http://a.net/")], []), "rule", "verdict"
    ) == {(None, "allow"): 1}


def test_query_matches_sql_statement(spark, corpus):
    assert_matches_statement(
        queries.url_verdicts(spark, corpus), corpus, get_sql_statement("url_verdicts")
    )
