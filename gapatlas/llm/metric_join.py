"""Exact set-similarity self-join using Jaccard distance as the metric.

Pivots partition a region into Voronoi cells, and each set's home cell is that of its nearest pivot. If
two sets within distance r are in different cells, the triangle inequality puts each at most 2r farther
from the other's pivot than from its own. Sets in that window are replicated, so the region becomes one
self-join per cell and one two-sided join per pair of opposing windows. These are split recursively:
across the cluster until they fit in a task, then within the task. Each pair is evaluated at most once,
so links (similar pairs) can be counted without materializing them. See Jacox and Samet, "Metric space
similarity joins", 2008.

Pivots cannot split a dense cluster of near-duplicates. Sets generated from one template are equidistant
from every other set, so one representative replaces them. A cluster's core (the sets within r/2 of one
pivot) is a clique by the triangle inequality, so its links are counted without comparisons. When pivots
stop pruning effectively, the region is hash-partitioned into tiles, as in Das Sarma et al.,
"ClusterJoin", 2014. This keeps the result exact and bounds the work per task. Within its task, a tile is
partitioned by pivots like any other region.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gapatlas.llm.batches import lengths_to_offsets, concat_ranges, iter_sorted_groups
from gapatlas.llm.shingles import DIRECT_BUCKETS
from gapatlas.operators.components import merge_trees
from gapatlas.operators.joins import salted_lookup, union_all
from gapatlas.sources.scratch import materialize

# A set's join side within its region: _BOTH in a self-join, _LEFT or _RIGHT in a two-sided join.
_BOTH, _LEFT, _RIGHT = 0, 1, 2
_SET_COLUMNS = ("set_id", "size", "copies", "shingles")

# Fixed cost per set, in shingles, added to a task's load. This also caps the number of tiny sets per task.
_SET_OVERHEAD = 512
_LOAD_SQL = f"bigint(size(shingles) + {_SET_OVERHEAD})"
_MIN_PRUNING_RATIO = 0.25
_ROUNDING_MARGIN = 1e-9
_STRIP_SETS = 512
_STRIP_SHINGLES = 2048


@dataclass(frozen=True)
class JoinConfig:
    """Partitioning settings for the join. They affect performance only, never results.

    Each split uses up to ``pivots`` pivots. A region runs in a single task once it is down to about
    ``task_shingles`` shingles, and a cell with at most ``block_pairs`` pairs is not split further. Before the
    join, shingles are counted in buckets of ``bucket_shingles``; hot shingles, seen ``hot_count`` times, are
    salted instead. With more than ``direct_buckets`` buckets, shingles are shuffled in two stages.
    """

    pivots: int = 8
    task_shingles: int = 500_000
    block_pairs: int = 4096
    bucket_shingles: int = 750_000
    hot_count: int = 1000
    direct_buckets: int = DIRECT_BUCKETS


def _distance_window(threshold: Fraction) -> float:
    return 2 * float(1 - threshold) + _ROUNDING_MARGIN


class _Region:
    """In-memory similarity join over a region that fits in one task."""

    def __init__(self, members: pa.RecordBatch, threshold: Fraction, sizes: JoinConfig):
        self._threshold, self._sizes = threshold, sizes
        self._size = members["size"].to_numpy()
        self._lengths = members["shingles"].value_lengths().to_numpy()
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._shingles = (
            members["shingles"].flatten().dictionary_encode().indices.to_numpy()
        )

    def _entries(self, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[sets]
        return (
            np.repeat(np.arange(len(sets)), lengths),
            self._shingles[concat_ranges(self._starts[sets], lengths)],
        )

    def _overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact intersection and union sizes by multiplying binary matrices of the shared shingles."""
        entries = self._entries(left), self._entries(right)
        n_codes = self._shingles.max(initial=0) + 1
        is_shared = np.logical_and(
            *(np.bincount(shingle, minlength=n_codes) for _, shingle in entries)
        )
        column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
        n_columns = np.count_nonzero(is_shared)
        intersection = np.zeros((len(left), len(right)), dtype=np.int64)
        for start in range(0, n_columns, _STRIP_SHINGLES):
            width = min(_STRIP_SHINGLES, n_columns - start)
            matrices = [
                np.zeros((len(sets), width), dtype=np.float32) for sets in (left, right)
            ]
            for matrix, (row, shingle) in zip(matrices, entries):
                strip_column = column[shingle] - start
                in_strip = (strip_column >= 0) & (strip_column < width)
                matrix[row[in_strip], strip_column[in_strip]] = 1
            intersection += (matrices[0] @ matrices[1].T).astype(np.int64)
        return intersection, self._size[left, None] + self._size[right] - intersection

    def _compare(
        self, left: np.ndarray, right: np.ndarray, is_self_join: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(left), _STRIP_SETS):
            strip = left[start : start + _STRIP_SETS]
            intersection, union = self._overlaps(strip, right)
            is_similar = (
                intersection * self._threshold.denominator
                >= union * self._threshold.numerator
            )
            row, column = np.nonzero(
                is_similar & (strip[:, None] < right) if is_self_join else is_similar
            )
            yield strip[row], right[column]

    def _windows(self, sets: np.ndarray, pivots: np.ndarray) -> list[list[np.ndarray]]:
        """Return a grid where [i][j] holds cell i's sets in the window towards pivot j, and [i][i] all of cell i."""
        distance = 1 - np.divide(*self._overlaps(sets, pivots))
        # Break ties round-robin so that sets far from every pivot are still spread across cells.
        tiebreaker = (
            (sets[:, None] + np.arange(len(pivots))) % len(pivots) / len(pivots)
        )
        home_cell = np.argmin(distance + tiebreaker * _ROUNDING_MARGIN / 4, axis=1)
        in_window = distance <= distance.min(axis=1, keepdims=True) + _distance_window(
            self._threshold
        )
        return [
            [sets[(home_cell == i) & in_window[:, j]] for j in range(len(pivots))]
            for i in range(len(pivots))
        ]

    def links(
        self, left: np.ndarray, right: np.ndarray, is_self_join: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of similar pairs from a two-sided join or self-join. Each pair is emitted once.

        Even small inputs are partitioned by pivots first. Only a cell or two opposing windows are compared directly.
        """
        sets = np.union1d(left, right)
        n_pairs = len(left) * len(right)
        if not n_pairs:
            return
        n_pivots = min(max(math.isqrt(len(sets)), 2), self._sizes.pivots)
        pivots = np.random.default_rng(n_pairs).permutation(sets)[:n_pivots]
        left_windows = self._windows(left, pivots)
        right_windows = left_windows if is_self_join else self._windows(right, pivots)
        cells = range(len(pivots))
        for i, j in (
            combinations_with_replacement(cells, 2)
            if is_self_join
            else product(cells, cells)
        ):
            within_cell = is_self_join and i == j
            n_candidates = len(left_windows[i][j]) * len(right_windows[j][i])
            if n_candidates > within_cell:
                join_fn = (
                    self.links
                    if self._sizes.block_pairs < n_candidates <= n_pairs / 2
                    else self._compare
                )
                yield from join_fn(left_windows[i][j], right_windows[j][i], within_cell)


def _join_in_tasks(
    members: DataFrame, threshold: Fraction, sizes: JoinConfig
) -> DataFrame:
    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in iter_sorted_groups(batches, "region"):
            set_id, side, copies = (
                region[name].to_numpy() for name in ("set_id", "side", "copies")
            )
            left = np.flatnonzero(side != _RIGHT)
            right = np.flatnonzero(side != _LEFT)
            root = np.arange(len(region))
            n_links = np.zeros(len(region), dtype=np.int64)
            for src, dst in _Region(region, threshold, sizes).links(
                left, right, side[0] == _BOTH
            ):
                root = merge_trees(root, src, dst)
                np.add.at(n_links, src, copies[dst])
                np.add.at(n_links, dst, copies[src])
            if len(linked := np.flatnonzero(n_links)):
                yield pa.record_batch(
                    {
                        "set_id": set_id[linked],
                        "root": set_id[root[linked]],
                        "n_links": n_links[linked],
                    }
                )

    regions = members.select("region", "side", *_SET_COLUMNS).repartition("region")
    return regions.sortWithinPartitions("region", "set_id").mapInArrow(
        join_partition, "set_id long, root long, n_links long"
    )


def _expand_to_subregions(assignments: DataFrame) -> DataFrame:
    """Replicate each set to the join of its ``home`` cell with every cell in ``reach``. Cores have negative ids."""
    side = f"CASE WHEN side != {_BOTH} OR home = other THEN side WHEN home < other THEN {_LEFT} ELSE {_RIGHT} END"
    cell_pair = (
        f"if(side = {_RIGHT}, concat_ws('.', other, home), concat_ws('.', home, other))"
    )
    # With a plain explode, the optimizer would add a filter that recomputes all distances.
    return (
        assignments.withColumn("other", explode_outer("reach"))
        .withColumns({"side": expr(side), "is_core": expr("home = other AND home < 0")})
        .selectExpr(
            f"region || '/' || {cell_pair} AS region",
            "side",
            "is_core",
            "work AS parent_work",
            *_SET_COLUMNS,
        )
    )


def _link_cores(cores: DataFrame) -> DataFrame:
    """Compute roots and link counts for regions in which every pair is known to be similar."""
    totals = cores.groupBy("region").agg(
        F.min("set_id").alias("root"),
        expr(f"sum(if(side = {_RIGHT}, 0, copies)) AS left_copies"),
        expr(f"sum(if(side = {_LEFT}, 0, copies)) AS right_copies"),
    )
    n_links = f"decode(side, {_LEFT}, right_copies, {_RIGHT}, left_copies, left_copies - copies) AS n_links"
    linked = salted_lookup(cores, materialize(totals), "region", spread_by="set_id")
    return linked.selectExpr("set_id", "root", n_links).filter("n_links > 0")


def _partition_by_pivots(
    members: DataFrame, threshold: Fraction, seed: int
) -> DataFrame:
    pivots = materialize(
        members.withColumn("draw", xxhash64("set_id", lit(seed)))
        .groupBy("region", pmod("draw", "n_pivots"))
        .agg(expr("min(struct(draw, size, shingles)) AS pivot"))
        .groupBy("region")
        .agg(expr("sort_array(collect_list(pivot)) AS pivots"))
    )
    overlaps = (
        "transform(pivots, pivot -> size(array_intersect(shingles, pivot.shingles)))"
    )
    distances = f"zip_with({overlaps}, pivots.size, (common, other) -> 1 - common / (size + other - common))"
    cells = f"transform({distances}, (distance, cell) -> struct(distance, xxhash64(set_id, region, cell) AS tie, cell))"
    # Assign a set to the core of the first pivot within range, even if not the nearest. The window bound still holds.
    cores = f"filter(cells, c -> c.distance < {float(1 - threshold) / 2 - _ROUNDING_MARGIN}D).cell"
    in_window = f"filter(cells, c -> c.distance <= cells[0].distance + {_distance_window(threshold)}D).cell"
    return (
        salted_lookup(members, pivots, "region", spread_by="set_id")
        .withColumn("cells", expr(f"sort_array({cells})"))
        .withColumn("home", expr(f"coalesce(-1 - array_min({cores}), cells[0].cell)"))
        .withColumn(
            "reach",
            expr(f"flatten(transform({in_window}, cell -> array(cell, -1 - cell)))"),
        )
    )


def _partition_by_hash(members: DataFrame) -> DataFrame:
    own_slices, opposite_slices = (
        f"if(side = {side}, right_slices, left_slices)" for side in (_RIGHT, _LEFT)
    )
    return members.selectExpr(
        "*",
        f"pmod(xxhash64(set_id, region), {own_slices}) AS home",
        f"sequence(0, {opposite_slices} - 1) AS reach",
    )


def _find_oversized_regions(members: DataFrame, sizes: JoinConfig) -> DataFrame:
    """Return ``work``, ``n_pivots`` and slice counts for regions too large for a task or with an empty side.

    The pivot count is capped at the replication factor of hash tiling. It is 0 unless the parent split
    both halved the region's work and pruned enough pairs.
    """

    def side_load_sql(other_side: int) -> str:
        return f"sum(if(side = {other_side}, 0, {_LOAD_SQL}))"

    def slice_count_sql(other_side: int) -> str:
        return f"least(ceil(2 * {side_load_sql(other_side)} / {sizes.task_shingles:d}), count_if(side != {other_side}))"

    regions = members.groupBy("region").agg(
        expr(f"sum({_LOAD_SQL}) AS load"),
        expr(
            f"double({side_load_sql(_LEFT)}) * {side_load_sql(_RIGHT)} / if(max(side) = {_BOTH}, 2, 1) AS work"
        ),
        expr("max(parent_work) AS parent_work"),
        expr(f"{slice_count_sql(_RIGHT)} AS left_slices"),
        expr(f"{slice_count_sql(_LEFT)} AS right_slices"),
    )
    work_after_split = (
        "sum(work) OVER (PARTITION BY regexp_replace(region, '/[^/]*$', ''))"
    )
    is_stalled = f"2 * work > parent_work OR {work_after_split} > {1 - _MIN_PRUNING_RATIO} * parent_work"
    n_pivots = (
        f"if({is_stalled}, 0, least({sizes.pivots:d}, left_slices, right_slices))"
    )
    return (
        regions.withColumn("n_pivots", expr(n_pivots))
        .filter(f"load > {sizes.task_shingles:d} OR work = 0")
        .drop("load", "parent_work")
    )


def _split_and_join(
    members: DataFrame, threshold: Fraction, sizes: JoinConfig
) -> DataFrame:
    task_inputs, cores = [], []
    for depth in count():
        oversized = materialize(_find_oversized_regions(members, sizes))
        if oversized.isEmpty():
            task_inputs.append(members)
            break
        with_stats = salted_lookup(members, oversized, "region", spread_by="set_id")
        task_inputs.append(with_stats.filter("work IS NULL").select(members.columns))
        task_inputs.append(
            _expand_to_subregions(
                _partition_by_hash(with_stats.filter("work > 0 AND n_pivots < 2"))
            )
        )
        if oversized.filter("n_pivots >= 2").isEmpty():
            break
        subregions = materialize(
            _expand_to_subregions(
                _partition_by_pivots(
                    with_stats.filter("n_pivots >= 2"), threshold, depth
                )
            )
        )
        cores.append(subregions.filter("is_core"))
        members = subregions.filter("NOT is_core")
    return union_all(
        [
            _join_in_tasks(union_all(task_inputs), threshold, sizes),
            *map(_link_cores, cores),
        ]
    )


def _find_equivalent_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find groups of same-size sets within a region that differ only in shingles unique to each set.

    Sets in a group are equidistant from any other set and from each other. Each row has the group's
    representative (``head``), its total ``family_copies``, and whether its members are similar (``is_linked``).
    """
    sorted_shingles = sort_array("shingles")
    group_key = struct(
        *(xxhash64(lit(seed), "region", "size", sorted_shingles) for seed in range(2))
    )
    is_linked = f"{threshold.denominator}L * size(shingles) >= {threshold.numerator}L * (2 * size - size(shingles))"
    keyed_sets = materialize(
        members.select(
            "set_id",
            "copies",
            group_key.alias("family"),
            expr(is_linked).alias("is_linked"),
        )
    )
    groups = keyed_sets.groupBy("family").agg(
        F.min("set_id").alias("head"),
        F.sum("copies").alias("family_copies"),
        F.count("*").alias("n_twins"),
    )
    equivalent_sets = salted_lookup(
        keyed_sets,
        materialize(groups.filter("n_twins > 1")),
        "family",
        "set_id",
        "inner",
    )
    return materialize(equivalent_sets.drop("family", "n_twins"))


def _keep_representatives(members: DataFrame, equivalent_sets: DataFrame) -> DataFrame:
    with_groups = members.join(
        equivalent_sets.select("set_id", "head", "family_copies"), "set_id", "left"
    )
    representatives = with_groups.filter("head IS NULL OR head = set_id").withColumn(
        "copies", coalesce("family_copies", "copies")
    )
    return representatives.select(members.columns)


def _link_equivalent_sets(equivalent_sets: DataFrame, linked: DataFrame) -> DataFrame:
    """Propagate each representative's link count to the rest of its group, and add intra-group links."""
    link_counts = linked.groupBy(col("set_id").alias("head")).agg(
        F.sum("n_links").alias("inherited")
    )
    n_links = "if(set_id = head, 0, coalesce(inherited, 0)) + if(is_linked, family_copies - copies, 0) AS n_links"
    with_link_counts = salted_lookup(
        equivalent_sets, link_counts, "head", spread_by="set_id"
    )
    return with_link_counts.selectExpr("set_id", "head AS root", n_links).filter(
        "n_links > 0"
    )


def metric_join(
    sets: DataFrame, threshold: Fraction, sizes: JoinConfig = JoinConfig()
) -> DataFrame:
    """Link sets within each ``region`` whose Jaccard similarity is at least ``threshold``.

    Each row of ``sets`` has a unique ``set_id``, a positive ``size``, the number of ``copies`` it
    represents, and ``shingles``, which must include every shingle shared with another set. The result
    has one row per linked set and task. ``root`` is a set it is connected to in that task. Summing
    ``n_links`` over a set's rows gives the total copies of all sets it is linked to.
    """
    members = sets.selectExpr(
        "string(region) AS region",
        f"{_BOTH} AS side",
        "false AS is_core",
        "double(NULL) AS parent_work",
        *_SET_COLUMNS,
    )
    members = materialize(members)
    oversized = materialize(_find_oversized_regions(members, sizes))
    if oversized.isEmpty():
        return _join_in_tasks(members, threshold, sizes)
    equivalent_sets = _find_equivalent_sets(
        salted_lookup(members, oversized, "region", "set_id", "inner"), threshold
    )
    linked = materialize(
        _split_and_join(
            _keep_representatives(members, equivalent_sets), threshold, sizes
        )
    )
    return linked.unionByName(_link_equivalent_sets(equivalent_sets, linked))
