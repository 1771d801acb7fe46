"""Network topology: stop patterns, route overlap, connected components and station clusters."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from routebook.functions.expressions import fingerprint, aliased_columns
from routebook.operators.calls import route_calls, trip_calls
from routebook.operators.graphs import (
    attach_components,
    min_reachable_nodes,
    encode_nodes,
    apply_per_network,
)
from routebook.operators.proximity import (
    AXES,
    StopGrid,
    find_oversized_feeds,
    stop_points,
    proximity_matrix,
)
from routebook.operators.routes import route_stops
from routebook.operators.sets import deduplicate_sets
from routebook.operators.skew import (
    has_hot_key,
    lookup,
    split_by_group_size,
    tiled_join,
)
from routebook.operators.walks import GroupWindow
from routebook.schemas import (
    FEED_KEY,
    ROUTE_KEY,
    ROUTE_DIRECTION_KEY,
    STOP_KEY,
    TRIP_KEY,
)
from routebook.workspace import materialize, scratch

_COMPONENT_KEY = ["feed_id", "component"]


def stop_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the distinct stop sequences of each route and direction, ranked by trip count.

    Trips are compared by fingerprint, and stops are collected for only one example trip per pattern.
    """
    numbered_calls = trip_calls(stop_times).along(position="n")
    calls = materialize(numbered_calls.rows.select(*TRIP_KEY, "n", "stop_id"))
    fingerprints = calls.groupBy(*TRIP_KEY).agg(
        *aliased_columns(pattern=fingerprint("n", "stop_id"))
    )
    distinct_trips = (
        trips.filter("route_id IS NOT NULL")
        .select(*ROUTE_DIRECTION_KEY, "trip_id")
        .distinct()
    )
    patterns = materialize(
        lookup(distinct_trips, fingerprints, TRIP_KEY)
        .groupBy(*ROUTE_DIRECTION_KEY, "pattern")
        .agg(*aliased_columns(trips="count(*)", trip_id="min(trip_id)"))
    )
    example_trips = (
        lookup(calls, patterns.select(*TRIP_KEY).distinct(), TRIP_KEY, "left_semi")
        .groupBy(*TRIP_KEY)
        .agg(
            *aliased_columns(
                stops="sort_array(collect_list(struct(n, stop_id))).stop_id"
            )
        )
    )
    rank_window = GroupWindow(
        ROUTE_DIRECTION_KEY,
        [desc("trips"), "trip_id"],
        position="pattern_no",
        total={"route_trips": "trips"},
    )
    ranked = rank_window.over(patterns, hot=has_hot_key(patterns, ROUTE_DIRECTION_KEY))
    return lookup(ranked, example_trips, TRIP_KEY).selectExpr(
        *ROUTE_DIRECTION_KEY,
        "int(pattern_no) AS pattern_no",
        "array_join(stops, '>') AS stop_list",
        "size(stops) AS stop_count",
        "trips",
        "trip_id AS example_trip_id",
        "trips / route_trips AS share",
    )


def route_overlap(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return every pair of routes that share a stop-to-stop segment, with their overlap ratio.

    Segments used by the same set of routes are grouped into a corridor, so routes are paired once
    per corridor rather than once per segment. Every generated pair appears in the result, and a
    tiled self-join spreads the pairs of a busy corridor across many tasks.
    """
    segment_key = ["from_stop_id", "to_stop_id"]
    legs = route_calls(stop_times, trips).legs().filter("from_stop_id != to_stop_id")
    route_segments = legs.by_route().select(*ROUTE_KEY, *segment_key).distinct()

    corridors = deduplicate_sets(route_segments, FEED_KEY, segment_key, "route_id")
    corridor_key = ["feed_id", "set_id"]
    corridor_lengths = corridors.owners.groupBy(*corridor_key).agg(
        *aliased_columns(length="count(*)")
    )
    corridor_routes = materialize(
        lookup(corridors.members, corridor_lengths, corridor_key)
    )
    route_totals = corridor_routes.groupBy(*ROUTE_KEY).agg(
        *aliased_columns(segments="sum(length)")
    )
    overlapping_routes = lookup(
        corridor_routes.filter("size > 1"), route_totals, ROUTE_KEY
    )
    left, right = (
        overlapping_routes.withColumnsRenamed(
            {"route_id": f"route_{side}", "segments": f"segments_{side}"}
        )
        for side in "ab"
    )
    return (
        tiled_join(
            left, right, [*corridor_key, "length"], "size", ("route_a", "route_b")
        )
        .filter("route_a < route_b")
        .groupBy("feed_id", "route_a", "route_b", "segments_a", "segments_b")
        .agg(*aliased_columns(shared_segments="sum(length)"))
        .select(
            "*",
            *aliased_columns(overlap="shared_segments / least(segments_a, segments_b)"),
        )
    )


def network_components(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Group each feed's served stops into connected components.

    Feeds that fit in one task are processed in memory, and larger ones with distributed joins.
    """
    with scratch(trips.sparkSession) as scratch_dir:
        small_df, large_df = split_by_group_size(
            scratch_dir.save(route_stops(trips, stop_times)), FEED_KEY, scratch_dir
        )
        components = apply_per_network(
            small_df,
            FEED_KEY,
            _find_components_local,
            "stop_id string, component_id string, component_stops bigint, "
            "component_routes bigint, is_main boolean",
        )
        if large_df is not None:
            components = components.unionByName(_find_components_distributed(large_df))
        return materialize(components)


def _find_components_local(served: pa.Table) -> dict:
    # Stops are indexed in sorted order and before all routes, so a component's lowest node is its id.
    served = served.sort_by("stop_id")
    stops, (stop_idx,) = encode_nodes(served["stop_id"])
    routes, (route_idx,) = encode_nodes(served["route_id"])
    labels = min_reachable_nodes(
        stop_idx, len(stops) + route_idx, len(stops) + len(routes)
    )
    stop_labels, route_labels = np.split(labels, [len(stops)])
    sizes = np.bincount(stop_labels)
    return {
        "stop_id": stops,
        "component_id": stops.take(stop_labels),
        "component_stops": sizes[stop_labels],
        "component_routes": np.bincount(route_labels)[stop_labels],
        "is_main": stop_labels == sizes.argmax(),
    }


def _find_components_distributed(served: DataFrame) -> DataFrame:
    """Find components on the much smaller route graph, linking each stop's routes to one anchor route."""
    anchors = served.groupBy(*STOP_KEY).agg(*aliased_columns(anchor="min(route_id)"))
    with_anchors = materialize(lookup(served, anchors, STOP_KEY))
    edges = with_anchors.selectExpr("feed_id", "route_id AS a", "anchor AS b").filter(
        "a != b"
    )
    members = attach_components(with_anchors, "route_id", edges.distinct(), FEED_KEY)
    components = materialize(
        members.groupBy(*_COMPONENT_KEY).agg(
            *aliased_columns(
                component_id="min(stop_id)",
                component_stops="count_if(route_id = anchor)",
                component_routes="count(DISTINCT route_id)",
            )
        )
    )
    largest_components = components.groupBy(*FEED_KEY).agg(
        *aliased_columns(
            main_id="min(struct(-component_stops, component_id)).component_id"
        )
    )
    component_stats = lookup(components, largest_components, FEED_KEY).select(
        "*", *aliased_columns(is_main="component_id = main_id")
    )
    stops = members.filter("route_id = anchor").select(*STOP_KEY, "component")
    return lookup(stops, component_stats, _COMPONENT_KEY).drop("component", "main_id")


def station_clusters(stops: DataFrame, metres: float = 150) -> DataFrame:
    """Group stops with coordinates into stations by single-linkage clustering within ``metres``.

    Each station takes the id and name of the stop with the smallest id. Feeds with few stops are
    processed in one task, and larger ones with distributed joins.
    """
    large_feeds = materialize(find_oversized_feeds(stops)).hint("broadcast")
    stations = apply_per_network(
        stop_points(stops.join(large_feeds, FEED_KEY, "left_anti")).select(
            *STOP_KEY, "stop_name", *AXES
        ),
        FEED_KEY,
        partial(_cluster_stations_local, metres=metres),
        "stop_id string, station_id string, station_name string, station_stops bigint",
    )
    if large_feeds.isEmpty():
        return stations
    return stations.unionByName(
        _cluster_stations_distributed(
            stops.join(large_feeds, FEED_KEY, "left_semi"), metres
        )
    )


def _cluster_stations_local(points: pa.Table, metres: float) -> dict:
    points = points.sort_by("stop_id")
    labels = min_reachable_nodes(
        *np.nonzero(np.triu(proximity_matrix(points, metres))), len(points)
    )
    return {
        "stop_id": points["stop_id"],
        "station_id": points["stop_id"].take(labels),
        "station_name": points["stop_name"].take(labels),
        "station_stops": np.bincount(labels)[labels],
    }


def _cluster_stations_distributed(stops: DataFrame, metres: float) -> DataFrame:
    grid = StopGrid.of(stops, metres)
    members = attach_components(grid.stops, "cell", grid.linked_cells(), FEED_KEY)
    stations = members.groupBy(*_COMPONENT_KEY).agg(
        *aliased_columns(
            station_id="min(stop_id)",
            station_name="min_by(stop_name, stop_id)",
            station_stops="count(*)",
        )
    )
    return lookup(
        members.select(*STOP_KEY, "component"), stations, _COMPONENT_KEY
    ).drop("component")
