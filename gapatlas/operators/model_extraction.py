"""Extract stores with a text model when a store locator has no machine-readable list."""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    when,
)

from gapatlas.operators.joins import salted_lookup
from gapatlas.operators.locators import UNLIMITED, Hosts, PageLimits, classify_fetches
from gapatlas.operators.store_lists import (
    STORE_FIELDS,
    TEXT_KEYS,
    explode_store_lists,
    parse_payloads,
)
from gapatlas.operators.text_model import TextModel, with_prompt_id

PASSAGE_CHARS = 8_000

_REPLY_FORMAT = (
    'Reply with a JSON array only, one object per store, with the keys "name", "address", "city" and '
    '"country". Leave out what you do not know, and reply with [] if there is no store.'
)
_PAGE_HEADING = "\nPage text:\n"
_FIELD_SEPARATOR = " | "

# Applied in order, these produce one line per HTML block (with its line breaks as " | ") and one per
# JSON array element. Only styles and comments are dropped, since <head> or <script> may contain store data.
_MARKUP_REPLACEMENTS = (
    (r"(?is)<style\b.*?(?:</style\s*>|\z)|<!--.*?(?:-->|\z)", ""),
    (r"\s+", " "),
    (r"(\[|\} ?,) ?(?=\{)", "$1\n"),
    (r"(?i)<br\s*/?>|</t[dh]\s*>", _FIELD_SEPARATOR),
    (
        r"(?i)</?(?:li|p|div|tr|ul|ol|table|section|article|address|script|title|h[1-6])\b[^<>]*>",
        "\n",
    ),
    (r"</?[A-Za-z!][^<>]*>", ""),
    (r"&nbsp;", " "),
    (r"&quot;", '"'),
    (r"&#39;|&apos;", "'"),
    (r"&amp;", "&"),
    (r" ?\n\s*", "\n"),
)


def _extract_page_text(body_col: str) -> Column:
    text = col(body_col)
    for pattern, replacement in _MARKUP_REPLACEMENTS:
        text = regexp_replace(text, pattern, replacement)
    return text


def build_extraction_prompts(
    pages: DataFrame,
    allowed_hosts: Hosts,
    limits: PageLimits = UNLIMITED,
    passage_chars: int = PASSAGE_CHARS,
) -> DataFrame:
    """Build at least one prompt row for each fetch classified as RAW or MARKER under ``limits``.

    Each page yields one ``prompt`` per passage, split at line ends to keep store records intact. The
    full page is read regardless of the limits. A page without text yields one row with a null prompt.
    """
    fetches = classify_fetches(pages, allowed_hosts, limits).selectExpr(
        "*",
        "decode(row_kind, 'MARKER', 'MODEL_KNOWLEDGE', 'RAW', 'PAGE_TEXT') AS basis",
    )
    has_page = expr("basis = 'PAGE_TEXT'")
    passage_pattern = (
        rf"(?s)\S(?:.{{0,{passage_chars - 1}}}(?=\n|\z)|.{{{passage_chars - 1}}})"
    )
    passages = when(
        has_page,
        regexp_extract_all(_extract_page_text("body"), lit(passage_pattern), 0),
    )
    page_prompt = format_string(
        f"List the stores of %s that this page names. {_REPLY_FORMAT}{_PAGE_HEADING}%s",
        "merchant",
        "passage",
    )
    knowledge_prompt = format_string(
        f"List the stores of %s that you know of. {_REPLY_FORMAT}", "merchant"
    )
    return (
        fetches.filter("row_kind IN ('MARKER', 'RAW')")
        .select("*", posexplode_outer(passages).alias("offset", "passage"))
        .select(
            "capture_id",
            "merchant",
            when(has_page, col("url")).alias("source_url"),
            "basis",
            expr("coalesce(offset, 0) + 1 AS passage_no"),
            when(~has_page, knowledge_prompt)
            .when(isnotnull("passage"), page_prompt)
            .alias("prompt"),
        )
    )


def extract_stores_with_model(prompts: DataFrame, model: TextModel) -> DataFrame:
    """Send the prompts from ``build_extraction_prompts`` to the model and parse stores from its replies.

    Each distinct prompt is sent once, however often its page was fetched. Store rows have ``outcome``
    FOUND. A passage without stores yields one row: EMPTY_PAGE, MODEL_ERROR, NO_STORES or BAD_REPLY.
    """
    keyed_prompts = with_prompt_id(prompts, "prompt")
    cleaned_reply = regexp_replace("reply", r"\A```(?:json)?|```\z", "")
    payloads = model.outcomes(keyed_prompts).select(
        "prompt_id", "model_error", cleaned_reply.alias("payload")
    )
    stores = explode_store_lists(parse_payloads(payloads))
    return salted_lookup(
        keyed_prompts.drop("prompt"), stores, "prompt_id", spread_by="capture_id"
    ).select(
        "capture_id",
        "passage_no",
        "position",
        "merchant",
        "source_url",
        "basis",
        expr("""CASE WHEN prompt_id IS NULL THEN 'EMPTY_PAGE'
                    WHEN model_error IS NOT NULL THEN 'MODEL_ERROR'
                    WHEN position IS NOT NULL THEN 'FOUND'
                    WHEN is_json THEN 'NO_STORES'
                    ELSE 'BAD_REPLY' END AS outcome"""),
        *STORE_FIELDS,
        lit(model.name).alias("model_used"),
        "model_error",
    )


# Candidate keys for each store field in locator JSON and schema.org markup.
_JSON_KEYS = {
    "name": TEXT_KEYS["store_name"],
    "address": TEXT_KEYS["address"],
    "city": (*TEXT_KEYS["city"], "addressLocality"),
    "country": (*TEXT_KEYS["country"], "addressCountry"),
}
_JSON_PAIR_PATTERN = re.compile(
    r'"(\w+)" ?: ?("(?:[^"\\]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*")'
)


def _parse_store_line(line: str) -> dict[str, str]:
    pairs = {
        key: json.loads(value, strict=False)
        for key, value in _JSON_PAIR_PATTERN.findall(line)
    }
    if pairs:
        return {
            field: pairs[key]
            for field, keys in _JSON_KEYS.items()
            for key in reversed(keys)
            if key in pairs
        }
    name, _, location = line.partition(_FIELD_SEPARATOR)
    parts = [part.strip() for part in location.rsplit(",", 2)]
    return (
        {"name": name.strip(), **dict(zip(("address", "city", "country"), parts))}
        if len(parts) == 3
        else {}
    )


def _parse_stores_from_prompt(prompt: str) -> str:
    return json.dumps(
        list(
            filter(
                None,
                map(_parse_store_line, prompt.partition(_PAGE_HEADING)[2].split("\n")),
            )
        )
    )


# Stub for dry runs and tests. Parses lines of JSON or of the form "name | address, city, country".
# It has no built-in knowledge, so it returns no stores for prompts without page text.
STUB_EXTRACTION_MODEL = TextModel("stand-in", _parse_stores_from_prompt)
