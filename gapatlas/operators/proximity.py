"""Cluster store sightings by great-circle distance without comparing all nearby pairs.

Sightings are converted to 3D Cartesian points, avoiding special cases at the poles and the date line,
and assigned to grid cells small enough that all points in a cell are connected. Two neighbouring cells
are connected if any pair of their points is within the radius. Usually their bounding boxes rule this
out, or one representative point from each confirms it. Unresolved cells are subdivided and rechecked.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gapatlas.operators.components import connected_components
from gapatlas.operators.joins import (
    ROW_NUMBER,
    with_unique_row_id,
    salted_lookup,
    union_all,
)
from gapatlas.sources.scratch import materialize

EARTH_RADIUS_METRES = 6_371_000

_AXES = ("x", "y", "z")
_RESOLUTION_METRES = 1e-8
_BLOCK_BITS = 3
_SPLIT_BITS = 2
_SMALL_BOX_POINTS = 64


def _format_per_axis(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(axis=axis) for axis in _AXES)


_SQUARED_BOX_DISTANCE_EXPR = _format_per_axis(
    "pow(greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0), 2)",
    " + ",
)
_SQUARED_DISTANCE_EXPR = _format_per_axis("pow(a.{axis} - b.{axis}, 2)", " + ")


def _grid_cell_expr(bits: int) -> str:
    """Return the SQL for a point's grid cell, with each side of the unit cell halved ``bits`` times."""
    return f"struct({_format_per_axis(f'floor({{axis}} * {2**bits}D) AS {{axis}}')})"


def _to_cartesian_points(stores: DataFrame, cell_size_metres: float) -> DataFrame:
    """Convert valid coordinates to Cartesian points in units of the cell size. (0, 0) is treated as missing."""
    radius = f"{EARTH_RADIUS_METRES / cell_size_metres!r}D"
    return (
        stores.filter(
            "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"
        )
        .selectExpr(
            "capture_id",
            "position",
            "merchant",
            f"{radius} * cos(radians(latitude)) * cos(radians(longitude)) AS x",
            f"{radius} * cos(radians(latitude)) * sin(radians(longitude)) AS y",
            f"{radius} * sin(radians(latitude)) AS z",
        )
        .selectExpr(
            "*",
            f"concat_ws(' ', {_format_per_axis('floor({axis})')}, merchant) AS node",
        )
    )


def _compute_bounding_boxes(
    points: DataFrame, bits: int, *group_cols: str
) -> DataFrame:
    """Compute a ``box`` per occupied cell with its bounds, a representative point and the point count."""
    bounds = _format_per_axis(
        "min({axis}) AS low_{axis}, max({axis}) AS high_{axis}, first({axis}) AS {axis}"
    )
    return (
        points.selectExpr("*", f"{_grid_cell_expr(bits)} AS cube")
        .groupBy("node", "cube", *group_cols)
        .agg(expr(f"struct(node, cube, count(*) AS points, {bounds}) AS box"))
    )


def _find_neighbouring_boxes(points: DataFrame) -> DataFrame:
    """Return pairs (``a``, ``b``) of a merchant's unit cells in or next to the same 8 x 8 x 8 block."""
    boxes = _compute_bounding_boxes(points, 0, "merchant")
    block_cols = [f"block_{axis}" for axis in _AXES]
    left_boxes = boxes.selectExpr(
        "merchant",
        "box AS a",
        *(f"shiftright(cube.{axis}, {_BLOCK_BITS}) AS block_{axis}" for axis in _AXES),
    )
    right_boxes = boxes.withColumnRenamed("box", "b")
    for axis in _AXES:
        block_range = f"sequence(shiftright(cube.{axis} - 2, {_BLOCK_BITS}), shiftright(cube.{axis} + 2, {_BLOCK_BITS}))"
        right_boxes = right_boxes.selectExpr(
            "*", f"explode({block_range}) AS block_{axis}"
        )
    return (
        left_boxes.join(right_boxes, ["merchant", *block_cols])
        .filter("a.node < b.node")
        .select("a", "b")
    )


def _split_boxes(
    pairs: DataFrame, points: DataFrame, bits: int, next_bits: int
) -> DataFrame:
    """Replace each pair of cells with all pairs of their occupied child cells."""
    unresolved_nodes = pairs.selectExpr(
        "explode(array(a.node, b.node)) AS node"
    ).distinct()
    cell_points = salted_lookup(
        points, unresolved_nodes, "node", ROW_NUMBER, "left_semi"
    ).withColumn("parent", expr(_grid_cell_expr(bits)))
    child_boxes = _compute_bounding_boxes(cell_points, next_bits, "parent").select(
        "node", "parent", "box"
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            child_boxes, expr(f"{side}.node = node AND {side}.cube = parent")
        )
        pairs = pairs.withColumn(side, col("box")).select("a", "b")
    return pairs


def _build_cell_edges(
    points: DataFrame, max_distance: float, max_bits: int
) -> DataFrame:
    """Build edges between unit cells that contain points at most ``max_distance`` apart."""
    max_squared_distance = f"{max_distance**2!r}D"
    pairs = _find_neighbouring_boxes(points)
    bits = 0
    edges = []
    while True:
        candidate_pairs = materialize(
            pairs.filter(
                f"{_SQUARED_BOX_DISTANCE_EXPR} <= {max_squared_distance}"
            ).selectExpr(
                "*",
                "a.node AS source",
                "b.node AS target",
                f"{_SQUARED_DISTANCE_EXPR} <= {max_squared_distance} AS is_linked",
            )
        )
        edges.append(candidate_pairs.filter("is_linked").select("source", "target"))
        unresolved_pairs = candidate_pairs.join(
            edges[-1], ["source", "target"], "left_anti"
        )
        max_points = unresolved_pairs.selectExpr(
            "max(greatest(a.points, b.points))"
        ).first()[0]
        if max_points is None or bits >= max_bits:
            return union_all(edges)
        next_bits = max_bits if max_points <= _SMALL_BOX_POINTS else bits + _SPLIT_BITS
        pairs = _split_boxes(unresolved_pairs, points, bits, next_bits)
        bits = next_bits


def cluster_sightings(stores: DataFrame, radius_metres: float) -> DataFrame:
    """Assign each merchant's sightings to single-linkage clusters, with ``radius_metres`` as the threshold."""
    if radius_metres <= 0:
        raise ValueError("The radius must be positive.")
    chord_metres = (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(radius_metres / EARTH_RADIUS_METRES, math.pi) / 2)
    )
    # The distance threshold is slightly more than a cell's diagonal and less than two cell widths.
    max_distance = 1.75
    cell_size_metres = chord_metres / max_distance
    points = with_unique_row_id(_to_cartesian_points(stores, cell_size_metres))
    max_bits = math.ceil(math.log2(cell_size_metres / _RESOLUTION_METRES))
    components = connected_components(_build_cell_edges(points, max_distance, max_bits))

    labelled = materialize(
        salted_lookup(points, materialize(components), "node", ROW_NUMBER).selectExpr(
            ROW_NUMBER,
            "capture_id",
            "position",
            "merchant",
            "coalesce(component, node) AS cluster",
        )
    )
    clusters = labelled.groupBy("cluster").agg(
        expr("min(struct(capture_id, position)) AS first"),
        expr("count(*) AS sightings"),
    )
    return salted_lookup(
        labelled, materialize(clusters), "cluster", ROW_NUMBER
    ).selectExpr(
        "capture_id",
        "position",
        "merchant",
        "first.capture_id AS cluster_capture_id",
        "first.position AS cluster_position",
        "sightings",
    )
