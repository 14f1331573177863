"""Test line rules on synthetic pages, and base metrics against a pure-Python reference."""

import random
import re
from collections import Counter

import pandas as pd

from gapatlas.llm import queries
from gapatlas.llm.line_rules import BOILERPLATE_PHRASES, NAVIGATION_LABELS, clean_lines
from gapatlas.llm.statements import get_sql_statement
from tests.llm.support import (
    assert_matches_statement,
    documents,
    make_edge_case_rows,
    read_rows,
    words_of,
)
from tests.support import get_final_plan, collect_rows

PROSE = "The ferry leaves at nine and returns well before the evening tide."


def reference_base_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def is_removed(line: str) -> bool:
    n_menu_items = len(re.split(" [|>»›·•] ", line))
    noise_chars = sum(character in "#*$%&|<>" for character in line) + sum(
        map(len, re.findall("[!?][!?]+", line))
    )
    has_sentence_end = any(mark in line for mark in "。！？") or any(
        word.rstrip("\"')]”’»").endswith(tuple(".!?…:؟।")) for word in words_of(line)
    )
    failures = (
        len(line) <= 300
        and any(phrase in line.lower() for phrase in BOILERPLATE_PHRASES),
        len(line) <= 30 and line.strip(" \t\r.!<>«»").lower() in NAVIGATION_LABELS,
        n_menu_items >= 3 and len(line) <= 30 * n_menu_items,
        10 * noise_chars > len(line) or not has_sentence_end,
    )
    return bool(words_of(line)) and any(failures)


def reference_verdict(text: str | None) -> tuple[int, bool]:
    removed_chars = sum(map(len, filter(is_removed, (text or "").split("\n"))))
    return removed_chars, not reference_base_metrics(text)[
        -1
    ] and 2 * removed_chars <= len(text)


def test_line_cleaning_query_matches_reference(spark, corpus, tmp_path):
    rng = random.Random(9)
    fragments = [
        " | ",
        "!!",
        "$",
        ". ",
        ".”",
        "。",
        "\n",
        "\n",
        "\nNext »\n",
        " Terms of Use ",
        "\r",
    ]
    fragments += [f" word{number}" for number in range(30)]
    rows = [*read_rows(corpus, "documents", "doc_id", "text"), *make_edge_case_rows()]
    rows += [(-size, "".join(rng.choices(fragments, k=size))) for size in range(1, 200)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(
        queries.line_cleaning(spark, str(tmp_path)), "doc_id", "lost_chars", "kept"
    )
    assert actual == Counter(
        (doc_id, *reference_verdict(text)) for doc_id, text in rows
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(8)
    fragments = ["a ", "a ", "b ", "A\t", "𝔘|", "\n", " \n", "\r\n", "\xa0"]
    rows = [
        *make_edge_case_rows(),
        *((100 + size, "".join(rng.choices(fragments, k=size))) for size in range(150)),
    ]
    for n_filler_words in (39, 40):
        rows.append(
            (
                n_filler_words,
                "a b c d e " + " ".join(map(str, range(n_filler_words))) + " a b c d e",
            )
        )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    cleaned_df = clean_lines(documents(spark, rows))
    assert collect_rows(cleaned_df, *columns) == Counter(
        (doc_id, *reference_base_metrics(text)) for doc_id, text in rows
    )
    assert cleaned_df.where("base_failed AND kept").isEmpty()


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    rule_by_line = {
        "Home | News | Sport | Contact.": "navigation",
        "  Read more...": "navigation",
        "© 2031 Harbour Ltd. All Rights Reserved.": "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big*** today.": "punctuation",
        "": None,
        PROSE: None,
        "Is it “late?”\r": None,
        "船は九時に出ます。戻りは": None,
        "Fares rose by 5% for cars & vans. The rest was cut": None,
        f"{PROSE * 5} The privacy policy was debated at length.": None,
    }
    (row,) = clean_lines(documents(spark, [(1, "\n".join(rule_by_line))])).collect()
    assert row.clean_text == "\n".join(
        line for line, rule in rule_by_line.items() if not rule
    )
    assert (
        row.n_boilerplate_lines,
        row.n_navigation_lines,
        row.n_punctuation_lines,
    ) == (1, 2, 3)
    assert row.lost_chars == sum(
        len(line) for line, rule in rule_by_line.items() if rule
    )


def test_document_is_rejected_when_over_half_its_characters_are_removed(spark):
    rows = [(extra, f"{PROSE}\n{'x' * (len(PROSE) + extra)}") for extra in (1, 2)]
    assert set(collect_rows(clean_lines(documents(spark, rows)), "doc_id", "kept")) == {
        (1, True),
        (2, False),
    }
    assert clean_lines(documents(spark, [])).isEmpty()


def test_query_keeps_prose_without_shuffles_or_python_udfs(spark, corpus):
    cleaned_df = queries.line_cleaning(spark, corpus)
    assert_matches_statement(cleaned_df, corpus, get_sql_statement("text_figures"))
    assert not re.search("Exchange|Python|Arrow", get_final_plan(cleaned_df))
    labeled_pdf = (
        cleaned_df.where("NOT base_failed")
        .toPandas()
        .merge(pd.read_parquet(f"{corpus}/labels.parquet"))
    )
    assert (labeled_pdf.kept == (labeled_pdf.quality == 1)).mean() > 0.99
