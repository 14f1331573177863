"""Exact Jaro-Winkler nearest-neighbour search over names, using a distributed inverted index.

A name's ``letters`` is a 64-bit signature with a bit for each character and each repeat. A bit set in
only one of two signatures indicates an unmatchable character, which gives an upper bound on the score.
Names are assigned to posting lists by length and low-order signature bits, using enough bits to keep
each list short. The same bound therefore holds for a whole list and for all lists sharing a bit prefix.

Each probe traverses the directory tree of posting lists with one join per level, pruning branches whose
bound is too low. Only pairs that pass their own bound are scored. The search runs in passes with
decreasing thresholds, and a probe finishes once its best score exceeds every remaining bound.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, greatest, lit, xxhash64

from gapatlas.functions.similarity import (
    PREFIX_CHARS,
    jaro_winkler_score,
    score_upper_bound_sql,
)
from gapatlas.operators.joins import lookup_join, get_shuffle_partitions, union_all
from gapatlas.sources.scratch import materialize

NAMES_PER_LIST = 16

# The minimum upper bound considered in each search pass.
_SCORE_THRESHOLDS = (92, 84, 76, 60, 1)

# Signature bits consumed per directory level. The levels cover the character bits, but not the repeat bits.
_LEVEL_BITS = 4
_LEVELS = 8

# A common prefix raises the score, so each name is indexed under its initial and again for all other initials.
_OTHER_INITIALS = -1

_CODE_POINTS_EXPR = "transform(regexp_extract_all(name, '(?s).', 0), one -> ascii(one))"
_REPEAT_INDEX_EXPR = "(place + 1 - array_position(_sorted, code))"
_LETTER_BIT_EXPR = f"shiftleft(1L, int(if({_REPEAT_INDEX_EXPR} = 0, code % 32, 32 + (code + 7 * {_REPEAT_INDEX_EXPR}) % 32)))"
_PREFIX_CODE_EXPR = "shiftleft(bigint(code % 65536), 16 * place)"
_COMMON_PREFIX_LENGTH_EXPR = " + ".join(
    f"int(shiftleft(head ^ their_head, {16 * i}) = 0)" for i in range(PREFIX_CHARS)
)


def _compute_name_features(names: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each non-empty name's length (``chars``), signature (``letters``) and packed prefix (``head``).

    Each name yields two rows, one per ``scope``.
    """

    def bitmask_expr(codes_expr: str, bit_expr: str) -> str:
        return f"aggregate(transform({codes_expr}, (code, place) -> {bit_expr}), 0L, (found, bit) -> found | bit)"

    return (
        names.filter("name != ''")
        .selectExpr(
            "*", f"{_CODE_POINTS_EXPR} AS _codes", "array_sort(_codes) AS _sorted"
        )
        .selectExpr(
            *names.columns,
            "size(_codes) AS chars",
            f"{bitmask_expr('_sorted', _LETTER_BIT_EXPR)} AS letters",
            f"{bitmask_expr(f'slice(_codes, 1, {PREFIX_CHARS})', _PREFIX_CODE_EXPR)} AS head",
        )
        .selectExpr(
            "*", f"explode_outer(array(head & 65535, {_OTHER_INITIALS})) AS initial"
        )
        .withColumn("scope", xxhash64(*group_cols, "initial"))
    )


def _level_mask_expr(level: str) -> str:
    return f"(shiftleft(1L, {_LEVEL_BITS} * int({level})) - 1)"


def _node_hash_expr(level: str) -> str:
    return f"xxhash64(scope, chars, letters & {_level_mask_expr(level)})"


def _score_upper_bound(mask: str, prefix_length: str) -> Column:
    """Return the score upper bound for names of length ``their_chars`` matching ``their_letters`` under ``mask``."""
    max_matches = f"""least(
        chars - bit_count(letters & ~their_letters & {mask}),
        their_chars - bit_count(their_letters & ~letters & {mask}))"""
    return expr(
        score_upper_bound_sql(max_matches, "chars", "their_chars", prefix_length)
    )


def _scores(left_col: str, right_col: str) -> Column:
    @arrow_udf("int")
    def score_pairs(left_names: pa.Array, right_names: pa.Array) -> pa.Array:
        return pa.array(
            map(jaro_winkler_score, left_names.to_pylist(), right_names.to_pylist()),
            pa.int32(),
        )

    return score_pairs(left_col, right_col)


class NameIndex:
    """Inverted index over ``candidates``, which holds ``group_cols``, a ``name`` unique per group, and a ``rank``.

    Names are compared only within a group. Ties on score are broken by the lowest rank.
    """

    def __init__(
        self,
        candidates: DataFrame,
        group_cols: Sequence[str],
        names_per_list: int = NAMES_PER_LIST,
    ):
        self._group = list(group_cols)
        self._lowest_ranks = candidates.groupBy(*group_cols).agg(
            expr("min(rank) AS rank")
        )

        entries = materialize(_compute_name_features(candidates, group_cols))
        signature_cols = ["scope", "chars", "letters"]
        paths = (
            entries.groupBy(*signature_cols)
            .count()
            .selectExpr("*", f"explode(sequence(0, {_LEVELS - 1})) AS level")
            .withColumn("node", expr(_node_hash_expr("level")))
        )
        oversized = (
            paths.groupBy("level", "node")
            .agg(F.sum("count").alias("n"))
            .filter(col("n") > names_per_list)
        )
        depths = (
            lookup_join(paths, materialize(oversized), ["level", "node"], "inner")
            .groupBy(*signature_cols)
            .count()
        )
        self._postings = materialize(
            lookup_join(
                entries, depths.withColumnRenamed("count", "depth"), signature_cols
            )
            .fillna({"depth": 0})
            .withColumn("node", expr(_node_hash_expr("depth")))
        )

        # Beyond its own depth a leaf points to itself, so every traversal takes the same number of joins.
        self._depth = self._postings.selectExpr("coalesce(max(depth), 0)").first()[0]
        self._directory = materialize(
            self._postings.selectExpr(
                "*", f"explode(sequence(0, {self._depth})) AS level"
            )
            .selectExpr(
                "level",
                f"if(level = 0, scope, {_node_hash_expr('least(level - 1, depth)')}) AS node",
                f"{_node_hash_expr('least(level, depth)')} AS child",
                f"{_level_mask_expr('least(level, depth)')} AS decided",
                "chars AS their_chars",
                "letters & decided AS their_letters",
            )
            .distinct()
        )

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Pair each probe with every name in the posting lists that could reach its ``needed`` score."""
        # Probes are small but compute-heavy, so their partitions must not be coalesced by size.
        repartitioned = probes.repartition(
            get_shuffle_partitions(probes), *self._group, "name"
        )
        frontier = _compute_name_features(repartitioned, self._group).withColumnRenamed(
            "scope", "node"
        )
        can_match = _score_upper_bound(
            "decided", f"if(initial = {_OTHER_INITIALS}, 0, {PREFIX_CHARS})"
        ) >= col("needed")
        for level in range(self._depth + 1):
            branches = lookup_join(
                frontier, self._directory.filter(col("level") == level), "node", "inner"
            )
            frontier = (
                branches.filter(can_match)
                .withColumn("node", col("child"))
                .select(frontier.columns)
            )
        candidate_cols = (
            f"{column} AS their_{column}"
            for column in ("name", "chars", "letters", "head")
        )
        postings = self._postings.selectExpr(
            "node", *self._group, "rank", *candidate_cols
        )
        return lookup_join(frontier, postings, ["node", *self._group], "inner")

    def nearest(self, probes: DataFrame, min_score: int = 0) -> DataFrame:
        """Return the best match's ``score`` and ``rank`` for each distinct ``name`` in a group with candidates.

        Names whose best score is below ``min_score`` are omitted. Posting lists that cannot reach it are pruned.
        """
        key_cols = [*self._group, "name"]
        upper_bound = _score_upper_bound("-1L", _COMMON_PREFIX_LENGTH_EXPR)
        is_in_scope = (
            f"initial != {_OTHER_INITIALS} OR {_COMMON_PREFIX_LENGTH_EXPR} = 0"
        )
        # Scores are never negative, so start with the lowest rank at score 0 as the best match.
        pending = lookup_join(
            probes.select(key_cols), self._lowest_ranks, self._group, "inner"
        ).withColumn("score", lit(0))
        results, previous_threshold = [], 101
        for threshold in sorted(
            {max(threshold, min_score) for threshold in _SCORE_THRESHOLDS}, reverse=True
        ):
            scored = (
                self.pairs(
                    pending.select(
                        *key_cols, greatest("score", lit(threshold)).alias("needed")
                    )
                )
                .filter(
                    expr(is_in_scope)
                    & (upper_bound >= col("needed"))
                    & (upper_bound < previous_threshold)
                )
                .select(*key_cols, "rank", _scores("name", "their_name").alias("score"))
            )
            best_matches = materialize(
                pending.unionByName(scored)
                .groupBy(key_cols)
                .agg(expr("min(struct(-score, score, rank)) AS best"))
                .select(*key_cols, "best.score", "best.rank")
            )
            results.append(best_matches.filter(col("score") >= threshold))
            pending = best_matches.filter(col("score") < threshold)
            previous_threshold = threshold
            if pending.isEmpty():
                break
        return union_all([*results, pending.filter(col("score") >= min_score)])
