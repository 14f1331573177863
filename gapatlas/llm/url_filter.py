"""Allow or block pages using host and path rules, without joining the pages to the rules.

Each URL is expanded into a few candidate keys (a host suffix plus a path prefix) that could match a rule.
The keys of all pages form the universe of a Bloom filter cascade, which tests exactly which of them are
rules. A second cascade identifies the blocking rules. Pages are then classified in the scan stage.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    translate,
    xxhash64,
)

from gapatlas.llm.batches import list_array, lengths_to_offsets
from gapatlas.llm.bloom_cascade import build_cascade, contains
from gapatlas.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return the distinct valid rules as ``key``, shape (counts of host ``labels``, path ``chars``) and ``blocks``."""
    return (
        rules.select(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        )
        .filter("verdict IN ('allow', 'block')")
        .filter("host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')")
        .selectExpr(
            "host || path AS key",
            "size(split(host, '[.]')) AS labels",
            "length(path) AS chars",
            "verdict",
        )
        .groupBy("key", "labels", "chars")
        .agg(expr("bool_or(verdict = 'block') AS blocks"))
    )


def _candidate_keys(rule_keys: DataFrame) -> Column:
    """Build candidate keys from ``host`` and ``path`` for every rule shape, highest precedence first."""
    # Safe to collect: shapes are pairs of small integers, so millions of rules yield only a few hundred.
    shapes = sorted(
        map(tuple, rule_keys.select("labels", "chars").distinct().collect()),
        reverse=True,
    ) or [(1, 0)]
    keys = expr(
        f"transform(array({', '.join(f'array{shape}' for shape in shapes)}),"
        " shape -> substring_index(host, '.', -shape[0]) || left(path, shape[1]))"
    )
    return array_sort(
        array_distinct(keys), lambda left, right: length(right) - length(left)
    )


def _first_matching_rule(
    candidates: Column, rule_keys: DataFrame, universe: DataFrame
) -> Column:
    """Return the ``place``, ``rule`` and ``blocks`` of the first candidate key that matches a rule, or null."""
    cascades = rule_keys.sparkSession.sparkContext.broadcast(
        {
            "listed": build_cascade(rule_keys, universe),
            "blocks": build_cascade(rule_keys.filter("blocks"), rule_keys),
        }
    )

    @arrow_udf("array<struct<place long, rule string, blocks boolean>>")
    def match_rules(key_lists: pa.Array) -> pa.Array:
        keys = key_lists.flatten()
        starts = lengths_to_offsets(key_lists.value_lengths().to_numpy())
        hits = np.flatnonzero(contains(cascades.value["listed"], keys))
        rules = keys.take(hits)
        offsets = np.searchsorted(hits, starts)
        fields = [
            hits - np.repeat(starts[:-1], np.diff(offsets)),
            rules,
            contains(cascades.value["blocks"], rules),
        ]
        return list_array(
            pa.StructArray.from_arrays(fields, ["place", "rule", "blocks"]), offsets
        )

    return get(match_rules(candidates), 0)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 20_000_000,
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, the matched ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties going to the longer host. A rule listed with both verdicts blocks. If no rule matches, ``rule``
    is null and the verdict is ``default``. A null path matches every path. Rules with a missing host, an
    unknown verdict, or a non-empty path that does not start with a slash are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Each page produces
    one output row regardless of its id or length; other columns are ignored. Rule sets larger than
    ``rules_per_pass`` are processed in multiple passes to limit the size of the broadcast cascades.
    """
    if default not in ("allow", "block"):
        raise ValueError("The default verdict is allow or block.")
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_pages = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rule_keys = materialize(_build_rule_keys(rules))
    candidates = _candidate_keys(rule_keys)
    universe = parsed_pages.select(explode(candidates).alias("key"))
    n_passes = max(math.ceil(rule_keys.count() / rules_per_pass), 1)
    classified_pages = parsed_pages
    for pass_index in range(n_passes):
        best_match = _first_matching_rule(
            candidates,
            rule_keys.filter(pmod(xxhash64("key"), lit(n_passes)) == pass_index),
            universe,
        )
        if pass_index:
            classified_pages = materialize(classified_pages)
            best_match = least("best", best_match)
        classified_pages = classified_pages.withColumn("best", best_match)
    verdict = (
        f"decode(best.blocks, true, 'block', false, 'allow', '{default}') AS verdict"
    )
    return classified_pages.selectExpr("page_id", "host", "path", "best.rule", verdict)
