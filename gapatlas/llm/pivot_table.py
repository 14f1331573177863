"""Exact Hamming-distance self-join of 64-bit fingerprints using pivot distance tables.

A table stores the distance from each fingerprint to a set of reference fingerprints (pivots). By the
triangle inequality, the difference between two rows in any column is a lower bound on their Hamming
distance. Pairs whose largest difference exceeds the radius are pruned, and only the remaining
candidates are compared exactly (Micó, Oncina and Vidal, 1994). The table is sorted, so rows with a
common prefix are pruned together (Chávez, Marroquín and Navarro, 2001).

A corpus does not fit in one table, so fingerprints are first partitioned into cells, also by pivot
distance. Pivots in the same family differ only within one band of bits. Flipping a fingerprint bit
outside that band changes its distance to all of them equally, which preserves the differences between
those distances (its profile). A pair within the radius matches on at least one of radius + 1 disjoint
bands, so it shares that band's profile and cell. Oversized cells are split again using families that
vary in additional bits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.llm.batches import concat_ranges, run_offsets, mix64, iter_sorted_groups
from gapatlas.operators.components import merge_trees
from gapatlas.operators.joins import salted_lookup, union_all
from gapatlas.sources.scratch import materialize

FINGERPRINT_BITS = 64

_PIVOTS_PER_FAMILY = 24
_PAIR_BATCH_SIZE = 2**15

# Run key = parent index * _KEY_STEP + pivot distance. The step keeps range searches out of the next parent's keys.
_KEY_STEP = 4 * FINGERPRINT_BITS


@dataclass(frozen=True)
class PivotTableConfig:
    """Table dimensions: ``pivots`` columns and about ``rows`` rows (at most double). Neither affects the result."""

    pivots: int = 32
    rows: int = 1024


def reference_fingerprints(n_pivots: int) -> np.ndarray:
    """Generate uniformly distributed fingerprints that are deterministic across machines."""
    return mix64(np.arange(1, n_pivots + 1, dtype=np.uint64))


class PivotTable:
    """Sorted table of fingerprint-to-pivot distances. At each column, rows with the same prefix form a run."""

    def __init__(self, fingerprints: np.ndarray, pivots: np.ndarray):
        distances = np.bitwise_count(pivots[:, None] ^ fingerprints)
        order = np.lexsort(distances[::-1])
        self.fingerprints = fingerprints[order]

        # Per column: run keys, run lengths, and the offset of each parent's first run.
        self._columns = []
        parent = np.zeros(len(order), dtype=np.int64)
        for pivot_distances in distances[:, order]:
            keys = parent * _KEY_STEP + pivot_distances
            offsets = run_offsets(keys)
            self._columns.append(
                (
                    keys[offsets[:-1]],
                    np.diff(offsets),
                    run_offsets(parent[offsets[:-1]]),
                )
            )
            parent = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        # A final constant column splits the runs into individual rows.
        self._columns.append(
            (parent * _KEY_STEP, np.ones_like(parent), run_offsets(parent))
        )

    def survivors(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unique candidate row pairs that differ by at most ``radius`` in every column."""
        root_run = np.zeros(1, dtype=np.int64)
        stack = [(0, root_run, root_run)]
        while stack:
            column, left, right = stack.pop()
            if column == len(self._columns):
                yield left, right
                continue
            keys, n_rows, first_run = self._columns[column]
            n_runs = first_run[left + 1] - first_run[left]
            runs = concat_ranges(first_run[left], n_runs)
            probe_keys = np.repeat(right, n_runs) * _KEY_STEP + keys[runs] % _KEY_STEP
            first_match = np.maximum(
                np.searchsorted(keys, probe_keys - radius), runs + (n_rows[runs] == 1)
            )
            n_matches = np.maximum(
                np.searchsorted(keys, probe_keys + radius, "right") - first_match, 0
            )
            left = np.repeat(runs, n_matches)
            right = concat_ranges(first_match, n_matches)
            for start in range(0, len(left), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((column + 1, left[batch], right[batch]))

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs from ``survivors`` whose exact Hamming distance is at most ``radius``."""
        for left, right in self.survivors(radius):
            within_radius = (
                np.bitwise_count(self.fingerprints[left] ^ self.fingerprints[right])
                <= radius
            )
            yield left[within_radius], right[within_radius]


def _to_sql_literals(masks: np.ndarray) -> list[str]:
    return [f"{mask}L" for mask in masks.view(np.int64).tolist()]


def _band_masks(n_bands: int, depth: int) -> np.ndarray:
    """Return disjoint masks that cover all fingerprint bits, using a different bit permutation at each depth."""
    shuffled_bits = np.argsort(
        mix64(
            np.arange(
                depth * FINGERPRINT_BITS,
                (depth + 1) * FINGERPRINT_BITS,
                dtype=np.uint64,
            )
        )
    ).astype(np.uint64)
    return np.array(
        [
            np.bitwise_or.reduce(np.uint64(1) << shuffled_bits[band::n_bands])
            for band in range(n_bands)
        ]
    )


def _split_cells(assignments: DataFrame, radius: int, depth: int) -> DataFrame:
    """Replicate each fingerprint per pivot family and assign each replica to one of its cell's ``slices``.

    A cell covers the pairs that match on its ``settled`` bits, which are the bits its family's pivots vary in.
    """
    base_pivot, *flip_masks = _to_sql_literals(
        reference_fingerprints(_PIVOTS_PER_FAMILY + 1)
    )
    profile_exprs = (
        f"bit_count(fingerprint ^ {base_pivot} ^ ({mask} & settled)) - from_base"
        for mask in flip_masks
    )
    family_masks = ", ".join(
        f"settled | {band}" for band in _to_sql_literals(_band_masks(radius + 1, depth))
    )
    replicated = assignments.selectExpr(
        "* EXCEPT (settled)",
        f"bit_count(fingerprint ^ {base_pivot}) AS from_base",
        f"explode(array_distinct(array({family_masks}))) AS settled",
    )
    cell_expr = f"xxhash64(cell, settled, pmod(xxhash64(cell, {', '.join(profile_exprs)}), slices))"
    return replicated.selectExpr(f"{cell_expr} AS cell", "settled", "fingerprint")


def partition_into_cells(
    fingerprints: DataFrame, radius: int, target_rows: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to a few cells of about ``target_rows`` rows.

    Any two fingerprints within ``radius`` share at least one cell.
    """
    n_slices = math.ceil(fingerprints.count() / target_rows)
    assignments = fingerprints.selectExpr(
        "0L AS cell", "0L AS settled", "fingerprint", f"{n_slices:d}L AS slices"
    )
    finalized = []
    for depth in count():
        assignments = materialize(_split_cells(assignments, radius, depth))
        oversized_cells = materialize(
            assignments.filter(f"bit_count(~settled) > {radius:d}")
            .groupBy("cell")
            .agg(expr(f"ceil(count(*) / {target_rows:d}) AS slices"))
            .filter("slices > 2")
        )
        if oversized_cells.isEmpty():
            return union_all([*finalized, assignments]).select("cell", "fingerprint")
        with_slices = salted_lookup(
            assignments, oversized_cells, "cell", spread_by="fingerprint"
        )
        finalized.append(with_slices.filter("slices IS NULL"))
        assignments = with_slices.filter("slices IS NOT NULL")


def build_hamming_forest(
    fingerprints: DataFrame, radius: int, config: PivotTableConfig = PivotTableConfig()
) -> DataFrame:
    """Return edges (``source``, ``target``) that preserve the connected components of the distinct fingerprints.

    Two ``fingerprint`` values are adjacent if their Hamming distance is at most ``radius``. Each cell emits
    one tree per connected component, so the edge count of a dense cluster is roughly linear in its size.
    """

    def self_join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = reference_fingerprints(config.pivots)
        for cell in iter_sorted_groups(batches, "cell"):
            table = PivotTable(cell["fingerprint"].to_numpy().view(np.uint64), pivots)
            roots = np.arange(len(cell))
            for left, right in table.links(radius):
                roots = merge_trees(roots, left, right)
            node_ids = table.fingerprints.view(np.int64)
            has_parent = roots != np.arange(len(cell))
            yield pa.record_batch(
                {"source": node_ids[has_parent], "target": node_ids[roots[has_parent]]}
            )

    # Cells are small but CPU-intensive, so set the partition count explicitly to prevent size-based coalescing.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    cells = partition_into_cells(fingerprints, radius, config.rows).repartition(
        n_partitions, "cell"
    )
    return cells.sortWithinPartitions("cell", "fingerprint").mapInArrow(
        self_join_cells, "source long, target long"
    )
