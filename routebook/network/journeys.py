"""Shortest paths from a network's hub, by number of rides and by arrival time.

Networks that fit in one task are searched in memory, and larger ones with distributed joins; see
``operators.graphs``.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routebook.functions.clocks import CLOCK_MINUTES_LIMIT
from routebook.functions.expressions import aliased_columns
from routebook.operators.calls import Calls, trip_calls
from routebook.operators.graphs import (
    shortest_path_costs,
    encode_nodes,
    apply_per_network,
)
from routebook.operators.routes import route_stops
from routebook.operators.services import filter_trips_by_day
from routebook.operators.skew import lookup, split_by_group_size
from routebook.schemas import FEED_KEY, ROUTE_KEY, STOP_KEY, TRIP_KEY
from routebook.workspace import ScratchFolder, materialize, scratch

_COSTS_SCHEMA = "stop_id string, cost int"


def _most_frequent_stop(df: DataFrame, stop_col: str) -> DataFrame:
    """Return each feed's most frequent ``stop_col`` as ``origin``, breaking ties by smallest id."""
    return (
        df.groupBy("feed_id", stop_col)
        .count()
        .groupBy(*FEED_KEY)
        .agg(*aliased_columns(origin=f"min(struct(-count, {stop_col})).{stop_col}"))
    )


def _initial_costs(df: DataFrame, cost: int) -> DataFrame:
    return df.selectExpr("feed_id", "origin AS stop_id", f"{cost} AS cost").distinct()


def fewest_rides_from_hub(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the minimum rides to each stop from the one with the most routes; null if unreachable."""
    with scratch(trips.sparkSession) as scratch_dir:
        served = scratch_dir.save(route_stops(trips, stop_times))
        hubs = scratch_dir.save(_most_frequent_stop(served, "stop_id"))
        small_df, large_df = split_by_group_size(
            lookup(served, hubs, FEED_KEY), FEED_KEY, scratch_dir
        )
        rides = apply_per_network(small_df, FEED_KEY, _min_rides_local, _COSTS_SCHEMA)
        if large_df is not None:
            rides = rides.unionByName(_min_rides_distributed(large_df, scratch_dir))
        return materialize(
            lookup(rides, hubs, FEED_KEY).selectExpr(
                *STOP_KEY, "origin AS hub_stop_id", "cost AS rides"
            )
        )


def _min_rides_local(served: pa.Table) -> dict:
    stops, (stop_idx, hub_idx) = encode_nodes(served["stop_id"], served["origin"][:1])
    routes, (route_idx,) = encode_nodes(served["route_id"])
    rides = np.full(len(stops), -1, np.int32)
    depth, frontier = 0, hub_idx
    while len(frontier):
        rides[frontier] = depth
        boarded = np.zeros(len(routes), bool)
        boarded[route_idx[rides[stop_idx] == depth]] = True
        depth = depth + 1
        frontier = stop_idx[boarded[route_idx] & (rides[stop_idx] < 0)]
    return {"stop_id": stops, "cost": pa.array(rides, mask=rides < 0)}


def _min_rides_distributed(served: DataFrame, scratch_dir: ScratchFolder) -> DataFrame:
    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boarded = (
            lookup(served, frontier, STOP_KEY)
            .groupBy(*ROUTE_KEY)
            .agg(*aliased_columns(cost="min(cost) + 1"))
        )
        return lookup(served, boarded, ROUTE_KEY)

    rides = shortest_path_costs(
        _initial_costs(served, 0), STOP_KEY, expand_frontier, scratch_dir
    )
    return served.select(*STOP_KEY).distinct().join(rides, STOP_KEY, "left")


def earliest_arrivals(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame, leave_at: int = 8 * 60
) -> DataFrame:
    """Return the earliest Monday arrival at each stop from the stop with the most departing legs.

    Journeys start at minute ``leave_at``, with unlimited transfers and no walking between stops.
    """
    legs = (
        trip_calls(stop_times, filter_trips_by_day(trips, calendar))
        .filter("arr_time IS NOT NULL AND dep_time IS NOT NULL")
        .legs()
        .filter("arrives >= leaves")
    )
    with scratch(trips.sparkSession) as scratch_dir:
        legs_df = scratch_dir.save(legs.rows.drop("km"))
        origins = scratch_dir.save(_most_frequent_stop(legs_df, "from_stop_id"))
        small_df, large_df = split_by_group_size(
            lookup(legs_df, origins, FEED_KEY), FEED_KEY, scratch_dir
        )
        search_fn = partial(_earliest_arrivals_local, leave_at=leave_at)
        small_df = small_df.drop("shard", "trip_id", "stop_sequence")
        arrivals = apply_per_network(small_df, FEED_KEY, search_fn, _COSTS_SCHEMA)
        if large_df is not None:
            distributed_arrivals = _earliest_arrivals_distributed(
                replace(legs, rows=large_df), leave_at, scratch_dir
            )
            arrivals = arrivals.unionByName(distributed_arrivals)
        output_cols = aliased_columns(
            origin_stop_id="origin",
            arrival_minute="cost",
            travel_minutes=f"cost - {leave_at}",
        )
        return materialize(
            lookup(arrivals, origins, FEED_KEY).select(*STOP_KEY, *output_cols)
        )


def _earliest_arrivals_local(legs: pa.Table, leave_at: int) -> dict:
    stops, (src, dst, origin) = encode_nodes(
        legs["from_stop_id"], legs["to_stop_id"], legs["origin"][:1]
    )
    dep_times = legs["leaves"].to_numpy()
    arr_times = legs["arrives"].to_numpy()
    unreachable = max(CLOCK_MINUTES_LIMIT, leave_at + 1)
    earliest = np.full(len(stops), unreachable, np.int32)
    earliest[origin] = leave_at
    while (
        improved := (dep_times >= earliest[src]) & (arr_times < earliest[dst])
    ).any():
        np.minimum.at(earliest, dst[improved], arr_times[improved])
    return {
        "stop_id": stops.filter(earliest < unreachable),
        "cost": earliest[earliest < unreachable],
    }


def _earliest_arrivals_distributed(
    legs: Calls, leave_at: int, scratch_dir: ScratchFolder
) -> DataFrame:
    """Compute earliest arrivals with iterative joins, expanding along whole trips at a time.

    The number of iterations therefore depends on transfers rather than stops. Trips are split into
    continuous stretches wherever times run backwards and a rider could not stay on board. Legs are
    bucketed by stop and by stretch, so each iteration shuffles only the frontier.
    """
    is_continuous = "before.to_stop_id = from_stop_id AND before.arrives <= leaves"
    stretch_key = [*TRIP_KEY, "stretch"]
    eligible_legs = scratch_dir.save(
        legs.filter(f"leaves >= {leave_at}")
        .adding(leg="struct(to_stop_id, arrives)")
        .along(before={"before": "leg"})
        .adding(cut=f"int(({is_continuous}) IS NOT TRUE)")
        .along(running={"stretch": "cut"})
        .rows.drop("shard", "leg", "before", "cut", "origin")
    )
    from_stop_key = ["feed_id", "from_stop_id"]
    legs_by_stop = scratch_dir.bucket(
        eligible_legs.drop("to_stop_id", "arrives"), from_stop_key
    )
    legs_by_stretch = scratch_dir.bucket(
        eligible_legs.drop("from_stop_id", "leaves"), stretch_key
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boarding_stops = frontier.withColumnRenamed("stop_id", "from_stop_id")
        boarded = (
            legs_by_stop.join(boarding_stops.hint("shuffle_hash"), from_stop_key)
            .filter("leaves >= cost")
            .groupBy(*stretch_key)
            .agg(*aliased_columns(boards="min(stop_sequence)"))
        )
        return (
            legs_by_stretch.join(boarded.hint("shuffle_hash"), stretch_key)
            .filter("stop_sequence >= boards")
            .selectExpr("feed_id", "to_stop_id AS stop_id", "arrives AS cost")
        )

    return shortest_path_costs(
        _initial_costs(legs.rows, leave_at), STOP_KEY, expand_frontier, scratch_dir
    )
