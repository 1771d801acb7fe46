"""Test network jobs, using brute-force references for those that cannot be expressed in SQL."""

import random
from collections import defaultdict

import numpy as np
import pytest

from routebook.catalog import get_all_queries
from routebook.definitions import build_definition_sql
from routebook.network.importance import _propagate_scores, stop_importance
from routebook.operators.proximity import StopGrid
from routebook.operators.skew import GROUP_LIMIT_SETTING
from routebook.service.queries import walkable_service
from routebook.sources.tables import read_table
from tests.builders import Timetable, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.notation import offset_north, timetables


def run_reference_sql(tables_dir, name):
    return run_sql(tables_dir, build_definition_sql(name)).to_pylist()


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_stop_importance_matches_exact_pagerank(request, session, awkward):
    legs = [
        leg
        for leg in run_reference_sql(awkward, "legs")
        if leg["from_stop_id"] != leg["to_stop_id"]
    ]
    expected = []
    for (feed_id,), edges in group_rows(legs, "feed_id").items():
        stops = sorted(
            {
                edge[endpoint]
                for edge in edges
                for endpoint in ("from_stop_id", "to_stop_id")
            }
        )
        num_stops = len(stops)
        weights = np.zeros((num_stops, num_stops), int)
        for edge in edges:
            weights[
                stops.index(edge["from_stop_id"]), stops.index(edge["to_stop_id"])
            ] += 1
        transition_matrix = np.array(
            [row / row.sum() if row.any() else row + 1 / num_stops for row in weights]
        )
        scores = np.linalg.solve(
            np.eye(num_stops) - 0.85 * transition_matrix.T,
            np.full(num_stops, 0.15 / num_stops),
        )
        columns = (weights.sum(0).tolist(), weights.sum(1).tolist(), scores.tolist())
        expected += [(feed_id, *row) for row in zip(stops, *columns)]
    stop_times_df = read_table(request.getfixturevalue(session), awkward, "stop_times")
    assert_same_rows(stop_importance(stop_times_df), expected)


def test_pagerank_iteration_does_not_broadcast_scores(spark, capsys):
    stops_df = spark.range(9).selectExpr("1L AS feed_id", "string(id) AS stop_id")
    edges_df = stops_df.selectExpr("*", "'0' AS to_stop_id", "0.85D AS share")
    _propagate_scores(edges_df, stops_df.selectExpr("*", "1D AS total")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_walkable_service_matches_sql_for_dense_stops(spark, tmp_path):
    rng = random.Random(5)
    coords = [
        (offset_north(rng.uniform(0, 500))[0], rng.uniform(10, 10.006))
        for _ in range(600)
    ]
    coords += [(coords[0][0] + n * 1e-12, coords[0][1]) for n in range(30)]
    trips = [rng.sample(range(630), 3) for _ in range(200)]
    trips += trips[:60]
    feed = ";".join(
        f"{n} r{n % 25}: {', '.join(map(str, stop_ids))}"
        for n, stop_ids in enumerate(trips)
    )
    stops = [(1, n, str(n), None, *coord) for n, coord in enumerate(coords)]
    tables_dir = write_tables(tmp_path, timetables(feed, stops=stops))
    assert_matches_sql(
        walkable_service(spark, tables_dir),
        tables_dir,
        build_definition_sql("walkable_service"),
    )


@pytest.mark.parametrize(
    "name", ["walkable_service", "station_service", "station_clusters"]
)
def test_query_matches_sql_with_skewed_feed_sizes(spark, tmp_path, name):
    rng = random.Random(6)
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "400")
    feeds, stops = [], []
    for feed_id, num_stops in enumerate([400, 40], 1):
        trips = [
            ", ".join(map(str, rng.sample(range(num_stops), 3)))
            for _ in range(num_stops // 4)
        ] * 2
        feeds.append(
            ";".join(f"{n} r{n % 5}: {stop_ids}" for n, stop_ids in enumerate(trips))
        )
        coords = [
            (offset_north(rng.uniform(0, 900))[0], rng.uniform(10, 10.01))
            for _ in range(num_stops)
        ]
        stops += [
            (feed_id, n, str(n), f"Stop {n}", *coord) for n, coord in enumerate(coords)
        ]
    tables_dir = write_tables(tmp_path, timetables(*feeds, stops=stops))
    assert_matches_sql(
        get_all_queries()[name](session, tables_dir),
        tables_dir,
        build_definition_sql(name),
    )


def test_neighbourhood_size_scales_with_square_root_of_density(spark):
    def mean_neighbourhood_size(num_stops):
        stops_df = spark.range(num_stops, numPartitions=1).selectExpr(
            "1L AS feed_id",
            "id AS row_no",
            "string(id) AS stop_id",
            "'' AS stop_name",
            "50 + 0.005 * rand(1) AS stop_lat",
            "10 + 0.008 * rand(2) AS stop_lon",
        )
        return StopGrid.of(stops_df, 300).surroundings().count() / num_stops

    assert mean_neighbourhood_size(6400) < 2.5 * mean_neighbourhood_size(1600)


def max_matching_size(successors: dict) -> int:
    predecessor_of = {}

    def try_augment(trip, visited):
        for successor in successors[trip]:
            if successor not in visited:
                visited.add(successor)
                if successor not in predecessor_of or try_augment(
                    predecessor_of[successor], visited
                ):
                    predecessor_of[successor] = trip
                    return True
        return False

    return sum(try_augment(trip, set()) for trip in successors)


def total_wait(timetable, route_offsets):
    route_by_trip = {
        trip["trip_id"]: trip["route_id"] for trip in timetable.tables["trips"]
    }
    total = 0
    for stop_rows in group_rows(timetable.tables["stop_times"], "stop_id").values():
        arrivals = {
            (route_by_trip[row["trip_id"]], *map(int, row["arrival_time"].split(":")))
            for row in stop_rows
        }
        visits = [
            (route, 60 * hour + minute + route_offsets[route])
            for route, hour, minute, _ in arrivals
        ]
        for route, minute in visits:
            total += min(
                [
                    60,
                    *(
                        arrival - minute
                        for r, arrival in visits
                        if r != route and arrival >= minute + 2
                    ),
                ]
            )
    return total


def build_hub_routes(num_routes):
    rng = random.Random(num_routes)
    timetable = Timetable().feed(1)
    for route in range(num_routes):
        stops = ["hub", *rng.sample("abcdef", 2)]
        for start in rng.sample(range(2, 200), rng.randint(1, 5)):
            timetable.trip(str(route), stops, start)
    return timetable
