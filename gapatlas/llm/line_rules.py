"""Line-level text cleaning: remove non-prose lines, then reject documents that lose too much content.

All logic uses built-in row-level expressions, so it runs in a single scan with no shuffle or Python
UDFs. The most expensive step is no worse than sorting one document's words.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    col,
    concat_ws,
    expr,
    get,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gapatlas.llm.documents import WORD_PATTERN, select_id_and_text

# Phrases found in legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "spdx-license-identifier",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

# Link and button labels, matched only when they make up the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "share this",
    "log in",
    "sign in",
    "sign up",
    "contact us",
)

LINE_RULES = ("boilerplate", "navigation", "punctuation")

_SYMBOL_PATTERN = "[#*$%&|<>]+"
_NOISE_PATTERN = _SYMBOL_PATTERN + "|[!?]{2,}"
_MENU_SEPARATOR_PATTERN = " [|>»›·•] "
_SPECIAL_CHAR_PATTERN = "[#*$%&|<>!?»›·•]"
_SENTENCE_END_PATTERN = r"""[.!?…:。！？؟।](?:(?<=[。！？])|["')\]”’»]*+(?:\s|\z))"""


@dataclass(frozen=True)
class CleaningRules:
    """Line-level and document-level thresholds. Ratios are given as percentages.

    A non-blank line is removed by the first rule it fails:

    - boilerplate: it has at most ``max_notice_chars`` characters and contains a ``boilerplate`` phrase;
    - navigation: it matches a ``navigation`` label or is a menu, i.e. three or more delimited
      items averaging at most ``max_menu_item_chars`` characters;
    - punctuation: it has no sentence terminator, or symbols and runs of ``!`` and ``?`` make up more
      than ``max_noise_percent`` of it.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams of ``repeat_window`` words. It is also
    rejected if removed lines account for more than ``max_lost_percent`` of its characters.
    """

    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation: tuple[str, ...] = NAVIGATION_LABELS
    max_notice_chars: int = 300
    max_menu_item_chars: int = 30
    max_noise_percent: int = 10
    max_lost_percent: int = 50
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. The optimizer may inline a plain column into a lambda and recompute it per element."""
    return transform(array(value), body)[0]


def _count_matching_chars(text: Column, pattern: str) -> Column:
    """Count the characters matched by ``pattern``, which must match only ASCII."""
    return (octet_length(text) - octet_length(regexp_replace(text, pattern, ""))).cast(
        "long"
    )


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _first_failed_rule(line: Column, rules: CleaningRules) -> Column:
    """Return the name of the first rule the line fails, or null if it fails none."""

    def contains_boilerplate(lowercased: Column) -> Column:
        return reduce(
            or_,
            (lowercased.contains(phrase.lower()) for phrase in rules.boilerplate),
            lit(False),
        )

    def apply_rules(n_chars: Column, has_special: Column) -> Column:
        label = lower(btrim(line, lit(" \t\r.!<>«»")))
        is_label = (n_chars <= rules.max_menu_item_chars) & label.isin(
            [name.lower() for name in rules.navigation]
        )
        is_menu = has_special & _let(
            regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)).cast("long") + 1,
            lambda n_items: (n_items >= 3)
            & (n_chars <= n_items * rules.max_menu_item_chars),
        )
        is_noisy = has_special & (
            100 * _count_matching_chars(line, _NOISE_PATTERN)
            > rules.max_noise_percent * n_chars
        )
        return (
            when(~_has_word(line), None)
            .when(
                (n_chars <= rules.max_notice_chars)
                & _let(lower(line), contains_boilerplate),
                "boilerplate",
            )
            .when(is_label | is_menu, "navigation")
            .when(
                is_noisy | ~(line.endswith(".") | line.rlike(_SENTENCE_END_PATTERN)),
                "punctuation",
            )
        )

    # Most prose has no menu separators or noise characters, so one regex test short-circuits both checks.
    length = F.length(line).cast("long")
    special_match = line.rlike(_SPECIAL_CHAR_PATTERN)
    return _let(
        length,
        lambda n_chars: _let(
            special_match, lambda has_special: apply_rules(n_chars, has_special)
        ),
    )


def _adjacent_duplicates(
    sorted_entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries of a sorted array that share a key with an adjacent entry."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return (key(entry) == key(get(sorted_entries, i - 1))) | (
            key(entry) == key(get(sorted_entries, i + 1))
        )

    return F.filter(sorted_entries, is_duplicate)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once.

    Hashing finds candidate n-grams cheaply. Candidates are then compared as text, so the count is exact.
    """

    def find_candidate_starts(hashes: Column) -> Column:
        # Pack the hash (high bits) and position (low bits) into a long, which sorts much faster than a struct.
        packed = sort_array(
            transform(
                hashes, lambda ngram_hash, start: shiftleft(ngram_hash, 32) + start
            )
        )
        candidates = _let(
            packed,
            lambda entries: _adjacent_duplicates(
                entries, lambda entry: shiftright(entry, 32)
            ),
        )
        return transform(
            candidates, lambda entry: entry.bitwiseAND(2**32 - 1).cast("int")
        )

    def verify_candidates(starts: Column) -> Column:
        def build_ngram(start: Column) -> Column:
            return struct(
                concat_ws(" ", F.slice(words, start + 1, ngram_size)).alias("text"),
                start.alias("start"),
            )

        duplicates = _let(
            sort_array(transform(starts, build_ngram)),
            lambda ngrams: _adjacent_duplicates(ngrams, itemgetter("text")),
        )
        return sort_array(duplicates["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            _let(verify_candidates(find_candidate_starts(hashes)), count_covered_words)
        )

    ngram_hashes = transform(
        sequence(lit(0), size(words) - ngram_size),
        lambda start: xxhash64(
            *(get(words, start + offset) for offset in range(ngram_size))
        ),
    )
    return when(size(words) <= ngram_size, 0).otherwise(
        _let(ngram_hashes, count_from_hashes)
    )


def _word_stats(text: Column, ngram_size: int) -> Column:
    return _let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            F.length(concat_ws("", words)).cast("long").alias("word_chars"),
            _count_repeated_words(words, ngram_size)
            .cast("long")
            .alias("n_repeat_words"),
        ),
    )


def clean_lines(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Return each row's ``doc_id``, metrics on the full original ``text``, filter results and ``clean_text``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words``. ``n_<rule>_lines`` counts the lines removed by each
    rule, and ``lost_chars`` their total characters. ``kept`` is true unless ``base_failed`` is set or too
    much text was removed. Text is split on line feeds, and blank lines are kept to preserve paragraphs.

    Null text is treated as empty: its metrics are 0 and ``kept`` is false. Long texts are not truncated.
    Each row is evaluated independently, even with a null or duplicate ``doc_id``. Other columns are
    ignored, and empty input produces empty output.
    """
    text, lines = col("text"), col("lines")

    def classify_line(line: Column) -> Column:
        return struct(
            line.alias("text"), _first_failed_rule(line, rules).alias("failed")
        )

    def count_failed_lines(rule: str) -> Column:
        return (
            size(F.filter(lines, lambda line: line["failed"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    non_blank_lines = F.filter(lines["text"], _has_word)
    removed_lines = F.filter(lines, lambda line: line["failed"].isNotNull())["text"]
    metrics = (
        select_id_and_text(docs)
        .select(
            "*",
            transform(split(text, "\n"), classify_line).alias("lines"),
            _word_stats(text, rules.repeat_window).alias("words"),
        )
        .select(
            "doc_id",
            "words.n_words",
            "words.word_chars",
            _count_matching_chars(text, _SYMBOL_PATTERN).alias("n_symbols"),
            _let(non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr)))
            .cast("long")
            .alias("n_dup_lines"),
            "words.n_repeat_words",
            *map(count_failed_lines, LINE_RULES),
            F.length(text).cast("long").alias("n_chars"),
            F.length(concat_ws("", removed_lines)).cast("long").alias("lost_chars"),
            concat_ws(
                "\n", F.filter(lines, lambda line: line["failed"].isNull())["text"]
            ).alias("clean_text"),
        )
    )
    base_failed = f"n_words < {rules.min_words:d} OR 100 * n_repeat_words > {rules.max_repeat_percent:d} * n_words"
    return metrics.withColumn("base_failed", expr(base_failed)).withColumn(
        "kept",
        expr(
            f"NOT base_failed AND 100 * lost_chars <= {rules.max_lost_percent:d} * n_chars"
        ),
    )
