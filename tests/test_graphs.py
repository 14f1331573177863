"""Test connected components and distance clustering against a pure-Python reference implementation."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from gapatlas.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from gapatlas.operators.proximity import EARTH_RADIUS_METRES, cluster_sightings
from tests.support import make_df, collect_rows

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_METRES)


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_components_handle_chains_hubs_and_cycles_across_partitions(
    spark, configure, many_partitions
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    rng = random.Random(17)
    edges = [
        *pairwise(f"chain {i:04d}" for i in range(400)),
        *(("hub", f"spoke {i}") for i in range(300)),
        *((f"é{rng.randrange(300)}", f"é{rng.randrange(300)}") for _ in range(200)),
        ("loop", "loop"),
        ("", "𝔘"),
        ("𝔘", ""),
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_df(spark, "source string, target string", edges), edges_per_chunk=50
    )
    assert collect_rows(actual) == Counter(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(
        make_df(spark, "source string, target string", [])
    ).isEmpty()


def test_edge_count_is_linear_in_nodes_sharing_a_value(spark):
    members = spark.range(1000).selectExpr(
        "if(id < 900, 'common', NULL) AS domain", "string(id) AS account"
    )
    assert build_edges_by_shared_value(members, "domain", "account").count() == 899


def reference_haversine_metres(point_a, point_b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * math.asin(min(1, math.sqrt(haversine)))


@pytest.mark.parametrize("radius", [50, 20])
def test_clusters_match_brute_force_reference(spark, radius):
    rng = random.Random(19)

    def generate_points(latitude, longitude, jitter_metres, count):
        for _ in range(count):
            lat_offset, lon_offset = (
                rng.uniform(-jitter_metres, jitter_metres) * DEGREES_PER_METRE
                for _ in range(2)
            )
            yield latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180

    # Dense clusters spaced so the distance between their closest points is just under or just over the radius.
    cluster_latitudes = [
        -33 + step * (radius + 5.8) * DEGREES_PER_METRE for step in range(5)
    ]
    points = [
        *generate_points(48, 11, 400, 200),
        *generate_points(0, 180, 200, 60),
        *(
            (90 - rng.uniform(0, 150) * DEGREES_PER_METRE, rng.uniform(-180, 180))
            for _ in range(30)
        ),
        *(
            point
            for latitude in cluster_latitudes
            for point in generate_points(latitude, 151, 3, 120)
        ),
        *[(1.0, 1.0)] * 50,
    ]
    sightings = {
        divmod(i, 7): ("Acme" if i % 10 else "Bolt", point)
        for i, point in enumerate(points)
    }
    edges = (
        (a, b)
        for (a, (merchant_a, point_a)), (b, (merchant_b, point_b)) in combinations(
            sightings.items(), 2
        )
        if merchant_a == merchant_b
        and reference_haversine_metres(point_a, point_b) <= radius
    )
    components = reference_components(sightings, edges)
    expected = Counter(
        (*key, sightings[key][0], *min(members), len(members))
        for key, members in components.items()
    )

    invalid_points = [
        (0.0, 0.0),
        (91.0, 0.0),
        (1.0, -181.0),
        (None, 1.0),
        (math.nan, 1.0),
    ]
    stores = make_df(
        spark,
        "capture_id long, position int, merchant string, latitude double, longitude double",
        [
            *((*key, merchant, *point) for key, (merchant, point) in sightings.items()),
            *(
                (-1, position, "Acme", *point)
                for position, point in enumerate(invalid_points)
            ),
        ],
    )
    assert collect_rows(cluster_sightings(stores, radius)) == expected
