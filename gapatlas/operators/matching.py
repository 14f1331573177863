"""Match brand rules to records without a cross join.

Any text that matches a rule must contain the longest literal substring of its pattern. Rules are therefore
indexed by anchors (byte n-grams of that literal), and each record probes the index with an equi-join on the
n-grams of its text. A long literal has anchors at three consecutive byte offsets, so probing every third byte
finds exactly one of them wherever the literal occurs. A short literal is its own anchor and is probed at every
byte. In large rule sets, each rule uses the span of its literal that is least frequent across all rules, so that
rules with a common stem do not share anchors.

The cost scales with text length rather than with records times rules. Up to a measured size limit the rules are
broadcast, in chunks if needed, so the records are scanned once and the probes are never shuffled. Above that
limit, only the probes that pass a Bloom filter on the anchors are shuffled for the join.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from gapatlas.operators.sizing import BROADCAST_LIMIT_BYTES, measure_table
from gapatlas.operators.skew import skew_join
from gapatlas.sources.scratch import materialize

MATCH_MODES = ("ilike", "word", "prefix", "leading")

# Every executor holds all anchor chunks at once, so their total broadcast size is capped.
ANCHORS_LIMIT_BYTES = 64 * 2**20

# A span is the number of bytes of a literal that its anchors cover. Each span adds a set of probes per record,
# so it is only used if it has this minimum number of rules. Other rules fall back to the next shorter span in
# use, and rules at span 0 are evaluated against every record.
_MIN_RULES_BY_SPAN = {8: 2000, 5: 1, 4: 32, 3: 32, 2: 32, 1: 32, 0: 0}

# Below this rule count, too few rules can share an anchor to justify ranking anchors by frequency.
_MIN_RULES_TO_RANK = 500

# Spans of at least this length have three anchors; shorter spans have one.
_MIN_STRIDED_SPAN = 5
_STRIDE = 3
_ANCHOR_WIDTH_EXPR = f"if(_span >= {_MIN_STRIDED_SPAN}, _span - {_STRIDE - 1}, _span)"

_LITERALS_EXPR = (
    "if(match_mode = 'ilike', split(lower(pattern), '[%_]'), array(lower(pattern)))"
)
_LONGEST_LITERAL_EXPR = f"array_max(transform({_LITERALS_EXPR}, run -> struct(octet_length(run), run AS run))).run"
_ESCAPED_PATTERN_EXPR = (
    r"regexp_replace(lower(pattern), r'[\\.\[\]{}()*+?^$|]', r'\\$0')"
)

# Matching the first occurrence of a segment between two % wildcards is enough, so atomic groups prevent backtracking.
_ATOMIC_GROUPS_EXPR = "regexp_replace(_escaped, '%([^%]*)(?=%)', '(?>.*?$1)')"
_RULE_REGEX_EXPR = rf"""
    CASE match_mode
        WHEN 'word' THEN concat('(?<![a-z0-9])', _escaped, '(?![a-z0-9])')
        WHEN 'prefix' THEN concat('(?<![a-z0-9])', _escaped)
        WHEN 'leading' THEN concat(r'(?:\A|\| )', _escaped)
        ELSE concat(r'(?s)\A', replace(replace({_ATOMIC_GROUPS_EXPR}, '%', '.*'), '_', '.'), r'\z')
    END
"""

# Only the literal's first occurrence counts, so a rule matches each record at most once.
_MATCH_CONDITION = """
    _probe = _anchor AND CASE
        WHEN _offset = 0 AND NOT coalesce(contains(_bytes, _literal), false) THEN false
        WHEN _offset > 0 AND (_offset <= _shift OR substring(_bytes, _offset - _shift, length(_literal)) != _literal)
            THEN false
        WHEN _offset > 0 AND contains(substring(_bytes, 1, _offset - _shift + length(_literal) - 2), _literal)
            THEN false
        WHEN _scope IS NOT NULL AND NOT coalesce(array_contains(_scope, country), false) THEN false
        ELSE _is_substring_test OR match_text RLIKE _regex
    END
"""


def _index_rules(rules: DataFrame) -> DataFrame:
    """Return the rules with a supported match mode, each with its longest literal, regex and country scope."""
    return (
        rules.filter(col("match_mode").isin(*MATCH_MODES))
        .selectExpr(
            "*",
            f"{_LONGEST_LITERAL_EXPR} AS _run",
            f"{_ESCAPED_PATTERN_EXPR} AS _escaped",
        )
        .selectExpr("*", "CAST(_run AS binary) AS _literal")
        .selectExpr(
            f"struct({', '.join(rules.columns)}) AS _rule",
            "_literal",
            "match_mode = 'ilike' AND lower(pattern) = concat('%', _run, '%') AS _is_substring_test",
            f"{_RULE_REGEX_EXPR} AS _regex",
            "split(upper(country_scope), '[|]') AS _scope",
        )
    )


def _select_spans(length_counts: Counter) -> list[int]:
    """Given a histogram of literal lengths, return the spans with enough rules to justify probing, longest first."""
    spans = []
    for span, min_rules in _MIN_RULES_BY_SPAN.items():
        eligible_counts = Counter(
            {length: count for length, count in length_counts.items() if length >= span}
        )
        if eligible_counts.total() >= min_rules:
            spans.append(span)
            length_counts = length_counts - eligible_counts
    return spans


def _build_anchors(
    indexed_rules: DataFrame, spans: Sequence[int], by_rarity: bool
) -> DataFrame:
    """Return one row per rule and anchor, with the anchor's offset in the literal as ``_shift``.

    Anchors come from the literal's least frequent span if ``by_rarity`` is set, and from its first span otherwise.
    """
    span_cases = " ".join(
        f"WHEN length(_literal) >= {span} THEN {span}" for span in spans
    )
    search_length = "if(_span = 0, 0, length(_literal))" if by_rarity else "_span"
    ngrams = (
        indexed_rules.selectExpr("*", f"CASE {span_cases} END AS _span")
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, {search_length} - {_ANCHOR_WIDTH_EXPR})) AS _shift",
        )
        .selectExpr(
            "*",
            f"xxhash64(_span, substring(_literal, 1 + _shift, {_ANCHOR_WIDTH_EXPR})) AS _anchor",
        )
    )
    if not by_rarity:
        return ngrams
    span_window = f"PARTITION BY _literal ORDER BY _shift RANGE BETWEEN CURRENT ROW AND {_STRIDE - 1} FOLLOWING"
    rarest_span = "min(if(_shift + _span <= length(_literal), struct(_load, _shift), NULL)) OVER (PARTITION BY _literal)"
    return (
        ngrams.selectExpr("*", "count(*) OVER (PARTITION BY _anchor) AS _uses")
        .selectExpr(
            "*",
            f"if(_span >= {_MIN_STRIDED_SPAN}, sum(_uses) OVER ({span_window}), _uses) AS _load",
        )
        .selectExpr("*", f"{rarest_span} AS _rarest")
        .filter(f"_shift - _rarest._shift BETWEEN 0 AND _span - {_ANCHOR_WIDTH_EXPR}")
        .select(ngrams.columns)
    )


def _build_probes(records: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Explode each record into one row per span and candidate anchor ``_offset``; offset 0 means any position."""
    # Encode each offset and span as one integer, so a single explode over a flat array is enough.
    radix = max(_MIN_RULES_BY_SPAN) + 1

    def build_positions_expr(span: int) -> str:
        stride = _STRIDE if span >= _MIN_STRIDED_SPAN else 1
        max_offset = f"greatest(length(_bytes) - {span - stride}, {stride})"
        return (
            f"sequence({stride * radix + span}, {max_offset} * {radix} + {span}, {stride * radix})"
            if span
            else "array(0)"
        )

    return (
        records.selectExpr("*", "CAST(match_text AS binary) AS _bytes")
        .selectExpr(
            "*",
            f"explode_outer(concat({', '.join(map(build_positions_expr, spans))})) AS _place",
        )
        .selectExpr(
            "*", f"int(_place div {radix}) AS _offset", f"_place % {radix} AS _span"
        )
        .selectExpr(
            "* EXCEPT (_place, _span)",
            f"xxhash64(_span, substring(_bytes, _offset, {_ANCHOR_WIDTH_EXPR})) AS _probe",
        )
    )


def build_anchor_index(
    records: DataFrame, rules: DataFrame, chunk_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the record probes, the rule anchors and the number of anchor chunks of about ``chunk_bytes`` each."""
    indexed_rules, size_bytes = measure_table(
        _index_rules(rules), chunk_bytes // _STRIDE
    )
    n_chunks = max(math.ceil(size_bytes * _STRIDE / chunk_bytes), 1)
    indexed_rules = indexed_rules if n_chunks > 1 else indexed_rules.coalesce(1)
    length_counts = Counter(
        dict(
            indexed_rules.groupBy(
                expr(f"least(length(_literal), {max(_MIN_RULES_BY_SPAN)})")
            )
            .count()
            .collect()
        )
    )
    spans = _select_spans(length_counts)
    anchors = _build_anchors(
        indexed_rules, spans, by_rarity=length_counts.total() >= _MIN_RULES_TO_RANK
    )
    return (
        _build_probes(records, spans),
        materialize(anchors) if n_chunks > 1 else anchors,
        n_chunks,
    )


def _match_with_broadcast_join(
    probes: DataFrame, anchors: DataFrame, n_chunks: int
) -> DataFrame:
    """Match probes to anchors with one broadcast join per chunk.

    Each anchor belongs to one chunk, so a probe matches all its rules in one join and passes through the others.
    """
    matches = probes.selectExpr("*", "NULL AS _hit")
    for chunk_index in range(n_chunks):
        chunk = (
            anchors.filter(f"pmod(_anchor, {n_chunks}) = {chunk_index}")
            if n_chunks > 1
            else anchors
        )
        joined = matches.join(
            broadcast(chunk),
            expr(_MATCH_CONDITION),
            "left" if n_chunks > 1 else "inner",
        )
        matches = joined.selectExpr(*probes.columns, "coalesce(_hit, _rule) AS _hit")
    return matches.filter("_hit IS NOT NULL")


def _match_with_shuffle_join(probes: DataFrame, anchors: DataFrame) -> DataFrame:
    """Match probes to anchors with a skew join, broadcasting the rules for hot keys to avoid shuffling their probes."""
    candidates = skew_join(
        probes, [anchors.withColumn("_probe", col("_anchor"))], "_probe", "inner"
    )
    return candidates.filter(_MATCH_CONDITION).withColumnRenamed("_rule", "_hit")


def rule_hits(
    records: DataFrame,
    rules: DataFrame,
    chunk_bytes: int = BROADCAST_LIMIT_BYTES,
    limit_bytes: int = ANCHORS_LIMIT_BYTES,
) -> DataFrame:
    """Return one row per matching record and rule pair, with the columns of both.

    ``records`` must have a lowercase ``match_text`` and a canonical ``country``; ``rules`` must have
    ``match_mode``, ``pattern`` and ``country_scope``. The match modes are:

    * ``ilike``: the pattern matches the whole text, with ``%`` for any substring and ``_`` for any character;
    * ``word``: the pattern occurs with no ASCII letter or digit on either side;
    * ``prefix``: the pattern occurs with no ASCII letter or digit directly before it;
    * ``leading``: the pattern occurs at the start of one of the text's name fields.

    A rule with a scope only matches records in one of its ``|``-separated countries.
    """
    probes, anchors, n_chunks = build_anchor_index(records, rules, chunk_bytes)
    if n_chunks * chunk_bytes > limit_bytes:
        matches = _match_with_shuffle_join(probes, anchors)
    else:
        matches = _match_with_broadcast_join(probes, anchors, n_chunks)
    return matches.selectExpr(*records.columns, "_hit.*")
