"""Tests for briefing prompts and text model response handling, using stubbed responses."""

from decimal import Decimal

import pytest

from gapatlas.operators import briefings
from gapatlas.operators.text_model import (
    STUB_BRIEFING_MODEL,
    TextModel,
    normalize_reply,
)
from gapatlas.plans.models import DEFAULT_RUN_TIME
from gapatlas.queries import example_provider, marts
from gapatlas.queries.statements import load_statement
from gapatlas.settings import Settings
from tests.samples import SAMPLE_TABLES, day
from tests.support import assert_same_rows, make_df, make_models, collect_rows, run_sql


@pytest.mark.parametrize(
    ("reply", "text"),
    [
        (' "two\\nlines" \n', "two\nlines"),
        (r'"\"twice\""', '"twice"'),
        ('"Acme" leads, says "Bolt"', '"Acme" leads, says "Bolt"'),
        (" [1] ", "[1]"),
        (None, None),
    ],
)
def test_normalize_reply_unquotes_at_most_once(reply, text):
    assert normalize_reply(reply) == text


def test_prompt_includes_all_merchant_facts(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    by_merchant = {
        row["merchant"]: row
        for row in marts.merchant_briefings(spark, data_dir).toArrow().to_pylist()
    }
    facts = run_sql(data_dir, load_statement("briefing_facts")).fetchall()
    assert len(by_merchant) == len(facts)
    for row in facts:
        briefing = by_merchant[row[0]]
        assert all(
            str(fact) in briefing["grounding_prompt"]
            for fact in row
            if fact is not None
        )
        assert all(
            phrase in briefing["grounding_prompt"]
            for phrase in ("140-word", "planning case", "ceiling")
        )
        assert briefing["narrative"] == "Briefing: " + briefing["grounding_prompt"]
        assert (briefing["model_used"], briefing["generated_at"]) == (
            "stand-in",
            DEFAULT_RUN_TIME,
        )


def test_briefings_use_configured_model_and_run_time(spark):
    model = TextModel(
        "terse", lambda prompt: prompt.split("\n")[1], tasks=2, calls_per_task=4
    )
    briefings_df = make_models(
        spark, Settings(briefing_model=model, run_time=day(9)), **SAMPLE_TABLES
    ).merchant_briefings
    assert set(
        collect_rows(briefings_df, "narrative", "model_used", "generated_at")
    ) == {
        ("Merchant: Acme", "terse", day(9)),
        ("Merchant: Bolt", "terse", day(9)),
    }


def test_truncated_location_list_is_prefix_of_full_list(spark):
    locations = [chr(0x4E00 + i) for i in range(400)]
    report = make_df(
        spark,
        "merchant string, location_detail string, annual_gateway_volume decimal(38,2), has_open_opportunity boolean",
        [
            *(("Many", location, None, False) for location in locations * 2),
            ("None", None, Decimal("2.50"), False),
            ("Busy", "x", None, True),
        ],
    ).selectExpr(
        "*",
        "string(NULL) AS missing_product",
        "1 AS location_gap_count",
        "0 AS product_gap_count",
    )
    by_merchant = {
        row["merchant"]: row
        for row in briefings.generate_crosssell_briefings(
            report, STUB_BRIEFING_MODEL, 500
        ).collect()
    }
    assert set(by_merchant) == {"Many", "None"}
    assert by_merchant["Many"]["gap_locations"] == "; ".join(locations)[:500]
    assert by_merchant["None"]["gap_locations"] is None
    assert "Where they are: none known" in by_merchant["None"]["prompt"]
    assert by_merchant["None"]["prompt"].endswith("EUR: 3")


def test_long_location_list_splits_across_prompts_when_no_limit_is_set(spark):
    locations = sorted([*(f"place {i}" for i in range(300)), "place 5" + "x" * 700])
    rows = [
        *(("Many", location) for location in locations * 2),
        ("Few", "here"),
        ("None", None),
    ]
    fact_exprs = (
        "false AS has_open_opportunity",
        "'PMS' AS missing_product",
        "1 AS annual_gateway_volume",
    )
    report = make_df(spark, "merchant string, location_detail string", rows).selectExpr(
        "*", *fact_exprs, "1 AS location_gap_count", "1 AS product_gap_count"
    )
    few, *many, none = (
        briefings.build_crosssell_prompts(report, part_chars=200)
        .orderBy("merchant", "part")
        .collect()
    )
    assert [(row.part, row.gap_locations) for row in (few, none)] == [
        (1, "here"),
        (1, None),
    ]
    assert [row.part for row in many] == list(range(1, len(many) + 1))
    assert "; ".join(row.gap_locations for row in many) == "; ".join(locations)
    assert all(len(row.gap_locations.rpartition("; ")[0]) < 200 for row in many)
    assert all(row.gap_locations in row.prompt and "PMS" in row.prompt for row in many)


def test_crosssell_briefings_cover_merchants_without_open_opportunities(
    spark, sample_tables
):
    data_dir = str(sample_tables / "sf0.01")
    expected = run_sql(data_dir, load_statement("unattended_merchants")).fetchall()
    briefings_df = example_provider.crosssell_briefings(spark, data_dir)
    assert_same_rows(
        collect_rows(briefings_df.drop("prompt", "narrative")).elements(), expected
    )
    assert briefings_df.filter("NOT narrative <=> 'Briefing: ' || prompt").isEmpty()
