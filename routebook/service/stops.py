"""Service metrics per stop and station."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, monotonically_increasing_id

from routebook.functions.clocks import parse_clock_minutes
from routebook.functions.expressions import aliased_columns
from routebook.network.structure import station_clusters
from routebook.operators.graphs import encode_nodes, apply_per_network
from routebook.operators.proximity import (
    AXES,
    StopGrid,
    find_oversized_feeds,
    stop_points,
    proximity_matrix,
)
from routebook.operators.services import monday_stop_times, filter_trips_by_day
from routebook.operators.sets import deduplicate_sets
from routebook.operators.skew import find_hot_keys, lookup, top_n_per_group
from routebook.operators.visits import stop_visits
from routebook.schemas import FEED_KEY, STOP_KEY
from routebook.workspace import materialize, scratch

# Trips or routes per batch. Bounds the size of the incidence matrix a task holds in memory.
_OWNER_BATCH_SIZE = 2048


def _monday_stop_visits(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    return stop_visits(
        filter_trips_by_day(trips, calendar), stop_times, route_ids="route_id"
    )


def _counts(visits: DataFrame, keys: list[str], **extra_aggs: str) -> DataFrame:
    """Count ``trips`` and ``routes`` per key in the output of ``_monday_stop_visits``.

    Each trip must appear at most once per key.
    """
    count_aggs = {
        "trips": "sum(if(at > 0, 0, alike))",
        "routes": "count(DISTINCT route_id)",
    }
    visits_by_route = visits.selectExpr(
        "*", "posexplode_outer(route_ids) AS (at, route_id)"
    )
    return visits_by_route.groupBy(*keys).agg(
        *aliased_columns(**count_aggs, **extra_aggs)
    )


def busiest_stops(
    trips: DataFrame,
    calendar: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` stops in each feed with the most distinct Monday trips."""
    stop_counts = _counts(_monday_stop_visits(trips, calendar, stop_times), STOP_KEY)
    stop_names = stops.groupBy(*STOP_KEY).agg(
        *aliased_columns(stop_name="max_by(stop_name, row_no)")
    )
    return (
        top_n_per_group(stop_counts, FEED_KEY, [desc("trips"), "stop_id"], top_n)
        .join(stop_names.hint("merge"), STOP_KEY, "left")
        .select("feed_id", "rank", "stop_id", "stop_name", "trips", "routes")
    )


def walkable_service(
    trips: DataFrame,
    calendar: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    metres: float = 300,
) -> DataFrame:
    """Count the stops and distinct Monday trips and routes within ``metres`` of each stop.

    Only stops with coordinates are included. A feed with few stops and stop patterns is
    processed in a single task; larger feeds use distributed joins.
    """
    route_owners_sql = "transform(route_ids, id -> struct(false AS is_trip, id AS owner, 1L AS weight))"
    trip_owner_sql = "struct(true AS is_trip, trip_id AS owner, alike AS weight)"
    visits = _monday_stop_visits(trips, calendar, stop_times)
    with scratch(stops.sparkSession) as scratch_dir:
        owners = scratch_dir.save(
            visits.selectExpr(
                *STOP_KEY, f"inline({route_owners_sql} || array({trip_owner_sql}))"
            )
        )
        large_feeds = scratch_dir.save(
            find_oversized_feeds(stops).union(find_hot_keys(owners, FEED_KEY))
        ).hint("broadcast")
        rows = (
            stop_points(stops)
            .select(*STOP_KEY, *AXES)
            .unionByName(owners, allowMissingColumns=True)
        )
        counts = apply_per_network(
            rows.join(large_feeds, FEED_KEY, "left_anti"),
            FEED_KEY,
            partial(_count_walkable_service_local, metres=metres),
            "stop_id string, nearby_stops bigint, trips bigint, routes bigint",
        )
        if not large_feeds.isEmpty():
            large_feed_tables = (
                table.join(large_feeds, FEED_KEY, "left_semi")
                for table in (stops, owners)
            )
            counts = counts.unionByName(
                _count_walkable_service_distributed(*large_feed_tables, metres)
            )
        return materialize(counts)


def _count_walkable_service_local(rows: pa.Table, metres: float) -> dict:
    """Count walkable service for one feed in memory.

    ``rows`` holds the feed's stop coordinates and the stops of each ``owner`` (a trip or route).
    """
    points = rows.filter(rows["owner"].is_null())
    proximity = proximity_matrix(points, metres).astype(np.float32)
    stop_idx = pc.index_in(rows["stop_id"], points["stop_id"]).fill_null(-1).to_numpy()
    is_trip = rows["is_trip"].fill_null(False).to_numpy()
    is_valid_visit = (stop_idx >= 0) & rows["owner"].is_valid().to_numpy()

    def count_nearby_owners(mask: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(points), np.int64)
        if not mask.any():
            return totals
        owner_ids, (owner_idx,) = encode_nodes(rows["owner"].filter(mask))
        weights = np.zeros(len(owner_ids), np.int64)
        visited_stop_idx = stop_idx[mask]
        weights[owner_idx] = rows["weight"].filter(mask).to_numpy()
        for start in range(0, len(owner_ids), _OWNER_BATCH_SIZE):
            batch_weights = weights[start : start + _OWNER_BATCH_SIZE]
            in_batch = (owner_idx >= start) & (owner_idx < start + len(batch_weights))
            incidence = np.zeros((len(points), len(batch_weights)), np.float32)
            incidence[visited_stop_idx[in_batch], owner_idx[in_batch] - start] = 1
            totals += (proximity @ incidence > 0) @ batch_weights
        return totals

    return {
        "stop_id": points["stop_id"],
        "nearby_stops": np.count_nonzero(proximity, axis=1),
        "trips": count_nearby_owners(is_valid_visit & is_trip),
        "routes": count_nearby_owners(is_valid_visit & ~is_trip),
    }


def _count_walkable_service_distributed(
    stops: DataFrame, owners: DataFrame, metres: float
) -> DataFrame:
    """Count walkable service for large feeds using joins.

    Stops with the same neighbours, such as the platforms of one station, share one computation.
    Trips or routes with the same stops are likewise deduplicated, and are joined to the
    neighbourhoods as a single weighted bit in a bitmap.
    """
    grid = StopGrid.of(stops, metres)
    areas = deduplicate_sets(grid.surroundings(), FEED_KEY, ["position"], "place")
    area_key = ["feed_id", "set_id"]
    place_key = ["feed_id", "place"]
    area_places = materialize(areas.members.drop("size"))
    stop_counts = lookup(
        area_places, grid.places().groupBy(*place_key).count(), place_key
    )
    stop_counts = stop_counts.groupBy(*area_key).agg(
        *aliased_columns(nearby_stops="sum(count)")
    )
    stop_bitmaps = lookup(_distinct_stop_sets(owners), grid.places(), STOP_KEY)
    word_key = ["word", "trips", "routes"]
    bit_or_agg = aliased_columns(bits="bit_or(bits)")
    service_counts = (
        lookup(
            area_places,
            stop_bitmaps.groupBy(*place_key, *word_key).agg(*bit_or_agg),
            place_key,
        )
        .groupBy(*area_key, *word_key)
        .agg(*bit_or_agg)
        .groupBy(*area_key)
        .agg(
            *aliased_columns(
                trips="sum(trips * bit_count(bits))",
                routes="sum(routes * bit_count(bits))",
            )
        )
    )
    return (
        lookup(grid.stops, areas.owners, ["feed_id", "position"])
        .transform(
            lookup,
            stop_counts.join(service_counts, area_key, "left").fillna(0),
            area_key,
        )
        .select(*STOP_KEY, "nearby_stops", "trips", "routes")
    )


def _distinct_stop_sets(owners: DataFrame) -> DataFrame:
    """Return the stops of each distinct stop set, with its ``trips`` and ``routes`` counts.

    Each set is assigned one bit (``bits``) of a 64-bit ``word``. Sets with the same two counts
    get adjacent bits.
    """
    stop_sets = deduplicate_sets(
        owners.distinct(), FEED_KEY, ["is_trip", "owner", "weight"], "stop_id"
    )
    indexed_sets = materialize(
        stop_sets.owners.groupBy("feed_id", "set_id")
        .agg(
            *aliased_columns(
                trips="sum(if(is_trip, weight, 0))", routes="count_if(NOT is_trip)"
            )
        )
        .orderBy("feed_id", "trips", "routes", "set_id")
        .withColumn("number", monotonically_increasing_id())
    )
    bitmap_columns = aliased_columns(
        word="number DIV 64", bits="shiftleft(1L, int(number % 64))"
    )
    weighted_stops = lookup(stop_sets.members, indexed_sets, ["feed_id", "set_id"])
    return weighted_stops.select(*STOP_KEY, *bitmap_columns, "trips", "routes")


def station_service(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return distinct Monday trip and route counts and first and last departure per served station.

    A trip that calls at several of a station's platforms counts once.
    """
    departure_sql = parse_clock_minutes("departure_time")
    service_hours = (
        monday_stop_times(trips, calendar, stop_times)
        .groupBy(*STOP_KEY)
        .agg(
            *aliased_columns(
                first=f"min({departure_sql})", last=f"max({departure_sql})"
            )
        )
    )
    visits = _monday_stop_visits(trips, calendar, stop_times).unionByName(
        service_hours, allowMissingColumns=True
    )
    station_columns = ["feed_id", "station_id", "station_name", "station_stops"]
    deduped_visits = (
        lookup(visits, station_clusters(stops).hint("merge"), STOP_KEY)
        .groupBy(*station_columns, "trip_id", "alike", "route_ids")
        .agg(*aliased_columns(first="min(first)", last="max(last)"))
    )
    return _counts(
        deduped_visits,
        station_columns,
        first_departure="min(first)",
        last_departure="max(last)",
    )
