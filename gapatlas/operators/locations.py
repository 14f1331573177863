"""Fuzzy-match the stores that merchants list to the cities where the provider serves them."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gapatlas.functions.similarity import best_matches
from gapatlas.operators.countries import Countries
from gapatlas.operators.joins import lookup_join, get_shuffle_partitions, union_all
from gapatlas.operators.markets import MARKET
from gapatlas.operators.name_index import NameIndex
from gapatlas.operators.resolution import filter_gateway_records
from gapatlas.sources.scratch import materialize

DISCOVERED_COLUMNS = (
    *MARKET,
    "city",
    "address",
    "store_name",
    "source_tier",
    "discovered_at",
)

MATCH_THRESHOLD = 80
NAMES_PER_TILE = 1_000

# Columns of a city's representative outlet. Score ties are broken by these in ascending order, nulls last.
_OUTLET_COLUMNS = ("location_no", "city", "store")
_OUTLET_ORDER = ", ".join(f"{column} IS NULL, {column}" for column in _OUTLET_COLUMNS)
_SCORED_SCHEMA = "merchant string, country string, name string, location_no string, city string, store string, score int"


def discovered_locations(stores: DataFrame, countries: Countries) -> DataFrame:
    """Deduplicate locator stores by market, city and address, keeping the latest capture."""
    latest_expr = "max_by(struct(store_name, source_tier, fetched_at AS discovered_at), struct(capture_id, position))"
    return (
        countries.canonicalize(stores)
        .groupBy(*MARKET, "city", "address")
        .agg(expr(f"{latest_expr} AS latest"))
        .select(*MARKET, "city", "address", "latest.*")
    )


def _score_tile(tile: pa.Table) -> pa.Table:
    probes = tile.filter(tile["is_probe"]).select([*MARKET, "name"])
    candidates = tile.filter(pc.invert(tile["is_probe"])).sort_by(
        [(column, "ascending") for column in _OUTLET_COLUMNS]
    )
    if not (probes.num_rows and candidates.num_rows):
        probes, matches = probes.slice(0, 0), []
    else:
        matches = best_matches(
            probes["name"].to_pylist(), candidates["name"].to_pylist()
        )
    matched_outlets = candidates.take(
        pa.array([index for _, index in matches], pa.int64())
    )
    for column in _OUTLET_COLUMNS:
        probes = probes.append_column(column, matched_outlets[column])
    return probes.append_column(
        "score", pa.array([score for score, _ in matches], pa.int32())
    )


def _find_best_matches_in_tiles(names: DataFrame) -> DataFrame:
    """Return the best match for each unserved name.

    A market's unserved names are hashed into ``tile_rows`` tiles, and its served names are replicated to each.
    """
    tile_key = [*MARKET, "tile_row"]
    outlet_fields = (f"outlet.{column}" for column in _OUTLET_COLUMNS)
    tile_row = "explode(if(outlet IS NULL, array(pmod(xxhash64(name), tile_rows)), sequence(0, tile_rows - 1)))"
    tiled = names.selectExpr(
        *MARKET,
        f"{tile_row} AS tile_row",
        "outlet IS NULL AS is_probe",
        "name",
        *outlet_fields,
    )
    # Tiles are small but expensive to score, so their partitions must not be coalesced by size.
    return (
        tiled.repartition(get_shuffle_partitions(names), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(_score_tile, _SCORED_SCHEMA)
    )


def _find_nearest_served_names(names: DataFrame, names_per_tile: int) -> DataFrame:
    """Find the most similar served name in the same market for each unserved discovered name.

    Markets whose served names fit in one tile are scored directly, at a bounded cost per discovered
    name. Larger markets are searched with a ``NameIndex``.
    """
    market_sizes = names.groupBy(*MARKET).agg(
        expr(f"ceil(count_if(outlet IS NULL) / {names_per_tile:d}) AS tile_rows"),
        expr("count(outlet) AS served"),
    )
    market_sizes = market_sizes.filter("tile_rows > 0 AND served > 0")
    is_large = col("served") > names_per_tile
    tile_matches = _find_best_matches_in_tiles(
        names.join(market_sizes.filter(~is_large), MARKET)
    )
    if market_sizes.filter(is_large).isEmpty():
        return tile_matches
    large_market_names = materialize(
        lookup_join(names, market_sizes.filter(is_large), MARKET, "left_semi")
    )
    index = NameIndex(
        large_market_names.filter("outlet IS NOT NULL").withColumnRenamed(
            "outlet", "rank"
        ),
        MARKET,
    )
    nearest = index.nearest(large_market_names.filter("outlet IS NULL"))
    return tile_matches.unionByName(
        nearest.select(
            *MARKET, "name", "score", *(f"rank.{column}" for column in _OUTLET_COLUMNS)
        )
    )


def find_possibly_unmatched(discovered: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return the locations that ``match_locations`` could mark UNMATCHED, without scoring any names.

    Markets whose gateway outlets all have an id are excluded, since any of them gives at least a weak match.
    """
    markets = (
        filter_gateway_records(resolved)
        .groupBy(*MARKET)
        .agg(expr("bool_and(location_no IS NOT NULL) AS settled"))
    )
    return lookup_join(discovered, markets.filter("settled"), MARKET, "left_anti")


def match_locations(
    discovered: DataFrame,
    resolved: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    names_per_tile: int = NAMES_PER_TILE,
) -> DataFrame:
    """Match each discovered location to the gateway outlet in its market with the most similar city name.

    Only distinct city names are compared, and exact matches skip scoring.
    """
    city_name = "lower(coalesce(city, '')) AS name"
    locations = discovered.selectExpr("*", city_name)
    names = materialize(
        filter_gateway_records(resolved)
        .selectExpr(*MARKET, city_name, f"struct({_OUTLET_ORDER}) AS outlet")
        .unionByName(locations.select(*MARKET, "name"), allowMissingColumns=True)
        .filter("country IS NOT NULL")
        .groupBy(*MARKET, "name")
        .agg(expr("min(outlet) AS outlet"))
    )
    exact_matches = names.filter("outlet IS NOT NULL AND name != ''").selectExpr(
        "*", "100 AS score"
    )
    # An empty name scores 0 against every candidate, so the tie-break picks the market's first outlet in sort order.
    empty_name_matches = (
        names.filter("outlet IS NOT NULL")
        .groupBy(*MARKET)
        .agg(expr("min(outlet) AS outlet"))
        .selectExpr("*", "'' AS name", "0 AS score")
    )
    matches = (
        exact_matches.unionByName(empty_name_matches)
        .selectExpr(
            *MARKET,
            "name",
            "score",
            *(f"outlet.{column}" for column in _OUTLET_COLUMNS),
        )
        .unionByName(
            _find_nearest_served_names(
                names.filter("outlet IS NOT NULL OR name != ''"), names_per_tile
            )
        )
        .withColumnsRenamed({column: f"matched_{column}" for column in _OUTLET_COLUMNS})
    )
    return lookup_join(locations, matches, [*MARKET, "name"]).selectExpr(
        *discovered.columns,
        *(f"matched_{column}" for column in _OUTLET_COLUMNS),
        "score AS city_similarity",
        f"""CASE WHEN matched_location_no IS NULL THEN 'UNMATCHED'
                 WHEN score >= {threshold:d} THEN 'MATCHED'
                 ELSE 'WEAK_MATCH' END AS match_status""",
    )


def location_gaps(
    matches: DataFrame, estate_weights: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Return the locations with a match status in ``statuses``, classified by whether their market is served."""
    served_counts = estate_weights.groupBy(*MARKET).agg(
        expr("sum(estate_rows) AS served")
    )
    return lookup_join(
        matches.filter(col("match_status").isin(list(statuses))), served_counts, MARKET
    ).selectExpr(
        *MARKET,
        "city",
        "address",
        "store_name",
        "source_tier",
        "discovered_at",
        "coalesce(served, 0) AS served_locations_in_country",
        "if(served > 0, 'NEW_LOCATION_IN_KNOWN_COUNTRY', 'NEW_COUNTRY') AS gap_type",
    )
