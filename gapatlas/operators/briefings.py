"""Generate sales briefings by aggregating facts per merchant and prompting a text model with them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, desc_nulls_last, length, lit

from gapatlas.functions.instants import instant
from gapatlas.functions.text import truncate_text, concat_ordered
from gapatlas.operators.joins import lookup_join, union_all
from gapatlas.operators.leads import get_priority_order
from gapatlas.operators.ordering import get_top_per_group, with_running_total
from gapatlas.operators.text_model import TextModel

ENTRIES_PER_LIST = 5

# Location lists are split across prompts in chunks of about this many characters.
PART_CHARS = 8_000

_MERCHANT_INSTRUCTIONS = (
    "Write a 140-word briefing for the sales team of a payments provider. Use only the facts given below "
    "and add no place, company or figure of your own. Lead with the first lead: the list is in calling "
    "order. Call the 25% value a planning case. Call the full value a ceiling, never expected revenue. "
    "Both values cover just the sized countries."
)

# Each entry is (prompt label, column or SQL expression, fallback text for nulls).
_MERCHANT_FACTS = (
    ("Merchant", "merchant", "unnamed"),
    ("Vertical", "vertical", "unknown"),
    ("Stores served", "served_stores", "none"),
    ("Countries served", "served_countries", "none"),
    ("Units worldwide", "brand_total_units", "not published"),
    ("Countries worldwide", "brand_total_countries", "not published"),
    ("Published in", "source_name", "an unnamed source"),
    ("Published for", "as_of_period", "an unknown period"),
    (
        "Country coverage in percent",
        "CAST(country_coverage_pct AS decimal(24,1))",
        "unknown",
    ),
    ("Countries not served yet", "country_whitespace_count", "unknown"),
    ("Sized countries", "sized_countries", "none"),
    ("Planning case at 25% capture in EUR", "total_value_25pct", "not valued"),
    ("Ceiling at full capture in EUR", "total_value_full", "not valued"),
    ("Largest gaps", "top_gaps", "none sized"),
    ("Countries to win back", "winback_countries", "none"),
    ("Leads", "top_operators", "none known"),
)

_CROSSSELL_INSTRUCTIONS = (
    "Write three or four sentences that tell an account manager at a payments provider where to start with "
    "this merchant. Use only the facts given below."
)

_CROSSSELL_FACTS = (
    ("Merchant", "merchant", "unnamed"),
    ("Unserved locations", "location_gap_count", "none"),
    ("Where they are", "gap_locations", "none known"),
    ("Unused products", "product_gap_count", "none"),
    ("Which they are", "missing_products", "none"),
    ("Gateway volume per year in EUR", "round(annual_gateway_volume, 0)", "unknown"),
)


def _build_prompt(instructions: str, facts: tuple[tuple[str, str, str], ...]) -> Column:
    lines = (
        F.expr(f"'{label}: ' || coalesce(string({expr}), '{fallback}')")
        for label, expr, fallback in facts
    )
    return concat_ws("\n", lit(instructions), *lines)


def gap_totals(whitespace: DataFrame) -> DataFrame:
    """Count each merchant's markets with a gap and sum their value at 25% and at full capture."""
    return (
        whitespace.filter("gap_units > 0")
        .groupBy("merchant")
        .agg(
            F.expr("count(*) AS sized_countries"),
            F.expr("sum(value_25pct) AS total_value_25pct"),
            F.expr("sum(value_full) AS total_value_full"),
        )
    )


def format_winback_countries(whitespace: DataFrame) -> DataFrame:
    """Format the countries where each merchant has churned as one line, by descending former store count."""
    entry_expr = "concat(country, ' (', former_stores, ' former terminals)')"
    return (
        whitespace.filter("gap_kind = 'WIN_BACK'")
        .groupBy("merchant")
        .agg(
            concat_ordered(entry_expr, "-former_stores, country", "; ").alias(
                "winback_countries"
            )
        )
    )


def format_top_gaps(whitespace: DataFrame, top_n: int = ENTRIES_PER_LIST) -> DataFrame:
    """Format each merchant's highest-value gaps as one line, omitting gaps without a value."""
    entry_expr = """concat(
        country, ' [', decode(gap_kind, 'NEW_COUNTRY', 'new country', 'WIN_BACK', 'win-back', 'depth'), '] ',
        gap_units, ' units, EUR ', value_25pct, ' at 25% (ceiling EUR ', value_full, ')')"""
    order_by = [desc_nulls_last("value_25pct"), "country"]
    return (
        get_top_per_group(
            whitespace.filter("gap_units > 0"), "merchant", order_by, top_n
        )
        .groupBy("merchant")
        .agg(concat_ordered(entry_expr, "position", "; ").alias("top_gaps"))
    )


def format_top_leads(leads: DataFrame, top_n: int = ENTRIES_PER_LIST) -> DataFrame:
    """Format each merchant's top winnable leads as one line. The input does not need to be ranked."""
    entry_expr = """concat(
        operator_name, ' (', coalesce(country, '?'), ') [',
        CASE opportunity_type
            WHEN 'EXPAND_EXISTING_RELATIONSHIP' THEN 'existing client'
            WHEN 'WARM_INTRO_EXISTING_OPERATOR' THEN 'warm: served in ' || coalesce(served_in, '?')
            ELSE 'new relationship' END,
        if(gap_status = 'UNSIZED', '] [unsized]', ']'))"""
    winnable = leads.filter("gap_status IN ('OPEN_GAP', 'UNSIZED')")
    return (
        get_top_per_group(winnable, "merchant", get_priority_order(), top_n)
        .groupBy("merchant")
        .agg(concat_ordered(entry_expr, "position", "; ").alias("top_operators"))
    )


def briefing_facts(
    coverage: DataFrame, whitespace: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return one row per merchant with all the facts used to ground its briefing."""
    facts = coverage.selectExpr(
        "merchant",
        "vertical",
        "served_stores",
        "served_countries",
        "brand_total_units",
        "brand_total_countries",
        "country_coverage_pct",
        "country_whitespace_count",
        "source_name",
        "as_of_period",
    )
    for summary in (
        gap_totals(whitespace),
        format_top_gaps(whitespace),
        format_winback_countries(whitespace),
        format_top_leads(leads),
    ):
        facts = facts.join(summary, "merchant", "left")
    return facts


def build_merchant_prompts(
    facts: DataFrame, instructions: str = _MERCHANT_INSTRUCTIONS
) -> DataFrame:
    """Add a ``grounding_prompt`` column that uses only the facts in each row."""
    return facts.withColumn(
        "grounding_prompt", _build_prompt(instructions, _MERCHANT_FACTS)
    )


def merchant_briefings(
    facts: DataFrame, model: TextModel, run_time: datetime
) -> DataFrame:
    """Generate a narrative per merchant (null on model failure), keeping the prompt for auditing."""
    return model.answer(
        build_merchant_prompts(facts), "grounding_prompt", "narrative"
    ).select(
        "merchant",
        "vertical",
        "served_countries",
        "served_stores",
        "country_whitespace_count",
        "total_value_25pct",
        "total_value_full",
        "top_gaps",
        "winback_countries",
        "top_operators",
        "grounding_prompt",
        "narrative",
        lit(model.name).alias("model_used"),
        instant(run_time).alias("generated_at"),
    )


def _build_truncated_location_list(locations: DataFrame, max_chars: int) -> DataFrame:
    # A location plus its separator takes at least three characters, so any further rows would be truncated anyway.
    top_locations = get_top_per_group(
        locations, "merchant", ["location_detail"], max_chars // 3 + 2
    )
    location_list = truncate_text(
        concat_ordered("location_detail", "location_detail", "; "), max_chars
    )
    return top_locations.groupBy("merchant").agg(location_list.alias("gap_locations"))


def _build_chunked_location_list(locations: DataFrame, part_chars: int) -> DataFrame:
    """Split each merchant's location list into numbered chunks.

    Locations are assigned by start offset, so a chunk exceeds ``part_chars`` by at most one location.
    """
    with_lengths = locations.withColumn("chars", length("location_detail") + len("; "))
    return (
        with_running_total(
            with_lengths, "merchant", ["location_detail"], "chars", "chars_so_far"
        )
        .groupBy(
            "merchant", F.expr(f"(chars_so_far - chars) div {part_chars:d} AS stretch")
        )
        .agg(
            concat_ordered("location_detail", "location_detail", "; ").alias(
                "gap_locations"
            )
        )
        .withColumn("parts", lit(1))
        .transform(with_running_total, "merchant", ["stretch"], "parts", "part")
        .select("merchant", "part", "gap_locations")
    )


def build_crosssell_prompts(
    report: DataFrame,
    max_chars: int | None = None,
    instructions: str = _CROSSSELL_INSTRUCTIONS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Build a gap summary and ``prompt`` for each merchant in the report without an open opportunity.

    ``gap_locations`` lists the merchant's distinct unserved cities. If ``max_chars`` is set, the list is
    truncated to that length and each merchant has one row. Otherwise, a list longer than ``part_chars``
    is split across rows, numbered by ``part`` from 1, that repeat the merchant's other facts.
    """
    without_opportunity = report.filter("NOT has_open_opportunity")
    summary = without_opportunity.groupBy(
        "merchant", "location_gap_count", "product_gap_count"
    ).agg(
        F.expr(
            "nullif(array_join(sort_array(collect_set(missing_product)), ', '), '') AS missing_products"
        ),
        F.expr("max(annual_gateway_volume) AS annual_gateway_volume"),
    )
    locations = (
        without_opportunity.select("merchant", "location_detail").dropna().distinct()
    )
    if max_chars is not None:
        gaps = summary.join(
            _build_truncated_location_list(locations, max_chars), "merchant", "left"
        )
        return gaps.withColumn("prompt", _build_prompt(instructions, _CROSSSELL_FACTS))
    chunks = _build_chunked_location_list(locations, part_chars)
    without_locations = summary.join(
        chunks.filter("part = 1"), "merchant", "left_anti"
    ).withColumn("part", lit(1))
    gaps = union_all(
        [lookup_join(chunks, summary, "merchant", "inner"), without_locations]
    )
    facts = (*_CROSSSELL_FACTS, ("Part of the list of locations", "part", "1"))
    return gaps.select(
        *summary.columns,
        "part",
        "gap_locations",
        _build_prompt(instructions, facts).alias("prompt"),
    )


def generate_crosssell_briefings(
    report: DataFrame, model: TextModel, max_chars: int | None = None
) -> DataFrame:
    """Generate a narrative for each prompt from ``build_crosssell_prompts`` (null on model failure)."""
    return model.answer(
        build_crosssell_prompts(report, max_chars), "prompt", "narrative"
    ).drop("model_error")
