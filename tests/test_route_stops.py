"""Test the correctness and disk usage of route stops and their connected components."""

import random

from routebook.definitions import build_definition_sql
from routebook.network.queries import network_components
from routebook.operators.routes import route_stops
from routebook.operators.skew import GROUP_LIMIT_SETTING
from routebook.operators.visits import stop_visits
from routebook.sources.tables import read_tables
from tests.builders import Timetable, write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.traffic import measure_disk_usage


def test_stops_are_grouped_by_trip_before_shuffle(spark, tmp_path):
    timetable = Timetable().feed(1)
    for route in range(10):
        for _ in range(100):
            timetable.trip(str(route), range(10 * route, 10 * route + 20))
    tables_dir = write_tables(tmp_path / "tables", timetable.tables)

    def build_query(session):
        return route_stops(*read_tables(session, tables_dir, "trips", "stop_times"))

    rows, disk_bytes = measure_disk_usage(spark, build_query, tmp_path)
    assert len(rows) == 200
    assert disk_bytes / len(timetable.tables["stop_times"]) < 3


def test_stop_visits_merges_trip_rows_across_arrow_batches(spark, tmp_path):
    timetable = (
        Timetable()
        .feed(1)
        .trip("A", "abca")
        .trip("A", "cba")
        .trip("B", "ab")
        .trip("B", "")
    )
    random.Random(1).shuffle(timetable.tables["stop_times"])
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    tables = read_tables(
        session, write_tables(tmp_path, timetable.tables), "trips", "stop_times"
    )
    expected = [
        *((1, "t0", stop, 2) for stop in "abc"),
        *((1, "t2", stop, 1) for stop in "ab"),
    ]
    assert_same_rows(stop_visits(*tables), expected)


def test_components_of_small_feeds_are_computed_without_joins(spark, tmp_path):
    timetable, rng = Timetable(), random.Random(2)
    for feed_id in range(10):
        timetable.feed(feed_id)
        for route in range(100):
            timetable.trip(
                str(route),
                [f"{route // 4}-{stop}" for stop in rng.sample(range(20), 10)],
            )
    tables_dir = write_tables(tmp_path / "tables", timetable.tables)
    rows, disk_bytes = measure_disk_usage(
        spark, lambda session: network_components(session, tables_dir), tmp_path
    )
    assert_matches_sql(rows, tables_dir, build_definition_sql("network_components"))
    assert disk_bytes / len(timetable.tables["stop_times"]) < 80


def test_component_labels_and_ranks_are_consistent_for_small_and_large_feeds(
    spark, tmp_path
):
    timetable = Timetable()
    for feed_id in (1, 2):
        timetable.feed(feed_id).trip("A", ["9", "10"]).trip("B", "\U0001f68fｚ")
        timetable.trip("C", ["é", ""]).trip("9", ["é"])
    timetable.trip("D", ["9", "10"])
    session = spark.newSession()
    tables_dir = write_tables(tmp_path, timetable.tables)
    session.conf.set(GROUP_LIMIT_SETTING, "8")
    components_df = network_components(session, tables_dir)
    assert_matches_sql(
        components_df, tables_dir, build_definition_sql("network_components")
    )
