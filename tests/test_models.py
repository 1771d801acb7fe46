"""Test the ML models by held-out accuracy on synthetic timetables with a known structure."""

import math
import random
from collections import Counter, defaultdict
from itertools import chain, combinations

import numpy as np
import pytest

from routebook.definitions import build_definition_sql
from routebook.models import queries
from tests.builders import Timetable, write_tables
from tests.compare import assert_same_rows, run_sql

# Transport mode -> (stop spacing in km, speed in km/h).
MODES = {"bus": (0.9, 22), "tram": (0.5, 12), "rail": (3.0, 50)}


def build_model_timetable(num_publishers: int) -> Timetable:
    """Build a timetable with one feed per publisher.

    Each feed has a route for each of ``MODES``, a placeholder minibus route, an unlabelled
    route and a route with no trips.
    """
    rng, timetable = random.Random(5), Timetable()
    for publisher_id in range(num_publishers):
        timetable.feed(publisher_id, publisher_id=publisher_id - 7)
        labels = {
            "bus": " Bus",
            "tram": "tram",
            "rail": "rail" if publisher_id % 4 else "",
        }
        for mode, (spacing_km, speed) in MODES.items():
            timetable.route(mode, None, labels[mode])
            spacing_km *= rng.uniform(0.9, 1.1)
            for start in rng.sample(range(300, 1400), 6):
                minutes_per_leg = 60 * spacing_km / speed * rng.uniform(0.9, 1.1)
                timetable.trip(
                    mode, range(rng.randint(6, 14)), start, minutes_per_leg, spacing_km
                )
        timetable.route("junk", "К1").route("untimed", "", None, trips=1).route("idle")
        for _ in range(4):
            timetable.trip("junk", "ab", pace=0, km=math.nan)
    return timetable


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("world"), build_model_timetable(20).tables
    )


def test_run_time_model(spark, world):
    rows = queries.run_time_model(spark, world).collect()
    assert len(rows) == 20 * 3 * 6
    assert all(row.fold == (row.feed_id - 7) % 5 for row in rows)
    assert (
        np.median([abs(row.predicted_run_time / row.run_time - 1) for row in rows])
        < 0.08
    )


def test_transport_type_model_classifies_labelled_and_unlabelled_routes(spark, world):
    rows = queries.transport_type_model(spark, world).collect()
    assert Counter(row.label for row in rows) == {
        "bus": 40,
        "tram": 20,
        "rail": 15,
        None: 25,
    }
    assert {row.predicted_type for row in rows} == set(MODES)
    is_correct = [
        row.predicted_type == row.route_id for row in rows if row.route_id in MODES
    ]
    assert np.mean(is_correct) > 0.9


def test_no_label_leakage_from_held_out_fold(spark, tmp_path):
    timetable = build_model_timetable(2)
    for route in timetable.tables["routes"]:
        route["transport_type"] = f"mode of feed {route['feed_id']}"
    predictions_df = queries.transport_type_model(
        spark, write_tables(tmp_path, timetable.tables)
    )
    assert_same_rows(
        predictions_df.select("feed_id", "predicted_type").distinct(),
        [(0, "mode of feed 1"), (1, "mode of feed 0")],
    )


def test_junk_scores_separate_placeholder_routes_from_valid_routes(spark, world):
    rows = queries.junk_route_scores(spark, world).collect()
    assert all(row.is_minibus == (row.route_id == "junk") for row in rows)
    junk_scores = [row.junk_score for row in rows if row.is_minibus]
    valid_scores = [row.junk_score for row in rows if not row.is_minibus]
    assert (
        0 <= min(valid_scores)
        and max(valid_scores) < min(junk_scores)
        and max(junk_scores) <= 1
    )


@pytest.mark.parametrize(
    "query",
    [queries.run_time_model, queries.transport_type_model, queries.junk_route_scores],
)
def test_predictions_are_null_with_single_publisher(spark, tmp_path, query):
    rows = query(
        spark, write_tables(tmp_path, build_model_timetable(1).tables)
    ).collect()
    assert {row[-1] for row in rows} == {None}


def test_clustering_recovers_service_patterns(spark, tmp_path):
    band_patterns = [(0,), (1,), (2,), (3,), (0, 2), (0, 1, 2, 3)]
    rng = random.Random(6)
    timetable = Timetable().feed(1)
    for route_index in range(90):
        for band in [
            *band_patterns[route_index % 6] * 12,
            *rng.sample(range(4), rng.randint(0, 1)),
        ]:
            timetable.trip(str(route_index), "a", start=(599, 600, 1199, 1200)[band])
    rows = queries.route_service_clusters(
        spark, write_tables(tmp_path, timetable.tables)
    ).collect()
    assert [sum(row[2:6]) for row in rows] == pytest.approx([1] * 90)
    assert {row.cluster for row in rows} == set(range(6))
    assert len({(int(row.route_id) % 6, row.cluster) for row in rows}) == 6


def test_fitted_bands_are_optimal(spark, awkward):
    hours_by_feed = defaultdict(list)
    for run in run_sql(awkward, build_definition_sql("monday_runs")).to_pylist():
        if run["dep_time"] is not None:
            hours_by_feed[run["feed_id"]].append(run["dep_time"] // 60)
    rows = sorted(queries.fitted_time_bands(spark, awkward).collect())

    def compute_sse(counts, breakpoints):
        return sum(
            ((segment - segment.mean()) ** 2).sum()
            for segment in np.split(counts, breakpoints)
        )

    for feed_id, hours in hours_by_feed.items():
        counts = np.bincount(hours)[min(hours) :]
        bands = [row for row in rows if row.feed_id == feed_id]
        assert [row.band_no for row in bands] == (
            [1, 2, 3, 4] if len(counts) > 3 else []
        )
        if not bands:
            continue
        spans = [range(row.first_hour, row.last_hour + 1) for row in bands]
        assert list(chain(*spans)) == list(range(min(hours), max(hours) + 1))
        assert [row.trips for row in bands] == [
            sum(map(hours.count, span)) for span in spans
        ]
        segment_sse = {
            (a, b): compute_sse(counts[a:b], [])
            for a, b in combinations(range(len(counts) + 1), 2)
        }
        min_sse = min(
            segment_sse[0, a]
            + segment_sse[a, b]
            + segment_sse[b, c]
            + segment_sse[c, len(counts)]
            for a, b, c in combinations(range(1, len(counts)), 3)
        )
        assert compute_sse(
            counts, [span[0] - min(hours) for span in spans[1:]]
        ) == pytest.approx(min_sse)
        assert [row.feed_error for row in bands] == pytest.approx([min_sse] * 4)


def test_forecast_learns_change_persistence_without_target_leakage(spark, tmp_path):
    def run_forecast(scenario, volumes):
        timetable = Timetable()
        for day, volume in enumerate(volumes, 1):
            timetable.feed(day, day=day).route("a", trips=volume).route(
                f"new on day {day}"
            )
        tables_dir = write_tables(tmp_path / scenario, timetable.tables)
        (row,) = queries.route_volume_forecast(spark, tables_dir).collect()
        assert (row.previous_volume, row.volume) == volumes[-2:]
        return row.forecast

    assert run_forecast("lasting", (10, 10, 20, 20, 20, 20)) == pytest.approx(20)
    assert run_forecast("surprise", (10, 10, 20, 20, 20, 0)) == pytest.approx(20)
    assert run_forecast("passing", (12, 8, 12, 8, 12, 8, 12)) == pytest.approx(10)


def test_outliers_are_scored_per_transport_mode(spark, tmp_path):
    timetable = build_model_timetable(20).route("flying tram", mode="Tram")
    for start in range(300, 1400, 180):
        timetable.trip("flying tram", range(10), start, pace=0.6, km=0.5)
    rows = queries.route_profile_outliers(
        spark, write_tables(tmp_path, timetable.tables)
    ).collect()
    ranked = sorted(
        (row for row in rows if row.feed_id == 19), key=lambda row: row.rank
    )
    assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert (ranked[0].route_id, ranked[0].main_reason) == ("flying tram", "high speed")
    assert [row.route_id for row in ranked if row.is_unusual] == ["flying tram"]
