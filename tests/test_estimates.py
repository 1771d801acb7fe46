"""Test sketch-based estimates and stratified sampling against exact counts."""

import math
from collections import defaultdict

import numpy as np
import pytest

from routebook.definitions import build_definition_sql
from routebook.estimates import queries, sampling
from routebook.estimates.summaries import distinct_service
from routebook.sources.tables import read_tables
from tests.builders import Timetable, download, make_dataframe, write_tables
from tests.compare import assert_same_rows, run_sql


def test_distinct_service_is_exact_at_low_cardinality(spark, awkward):
    feeds_by_id = {
        row["feed_id"]: row for row in run_sql(awkward, "FROM feeds").to_pylist()
    }
    visits = defaultdict(list)
    for row in run_sql(awkward, build_definition_sql("timed_stop_times")).to_pylist():
        if row["feed_id"] in feeds_by_id and row["stop_id"] is not None:
            feed = feeds_by_id[row["feed_id"]]
            for month in (feed["snapshot_date"].replace(day=1), None):
                visits[feed["publisher_id"], month].append(
                    (row["stop_id"], row["dep_time"])
                )
    actual = {
        row[:2]: row[2:] for row in queries.distinct_service(spark, awkward).collect()
    }
    assert actual.keys() == visits.keys()
    for key, pairs in visits.items():
        distinct_departures = len({pair for pair in pairs if pair[1] is not None})
        assert actual[key][:2] == (len(pairs), len({stop_id for stop_id, _ in pairs}))
        assert actual[key][2] == pytest.approx(distinct_departures, rel=0.05)


def test_distinct_service_deduplicates_across_feeds(spark):
    feeds_df = make_dataframe(
        spark, "feeds", [download(feed_id=0), download(feed_id=1)]
    )
    stop_times_df = spark.range(120_000).selectExpr(
        "id % 2 AS feed_id",
        "string(id DIV 6) AS stop_id",
        "concat('8:0', id % 3) AS departure_time",
        "'' AS trip_id",
        "'' AS arrival_time",
        "0 AS stop_sequence",
        "0D AS shape_dist_traveled",
    )
    for row in distinct_service(feeds_df, stop_times_df).collect():
        assert row[2:] == pytest.approx((120_000, 20_000, 60_000), rel=0.05)


def test_sample_takes_ten_percent_per_stratum_regardless_of_session_config(
    spark, cramped, awkward
):
    strata = defaultdict(set)
    for run in run_sql(awkward, build_definition_sql("monday_runs")).to_pylist():
        if run["route_id"] is not None and run["band"]:
            strata[run["feed_id"], run["route_id"], run["band"]].add(run["trip_id"])
    rows = queries.stratified_trip_sample(spark, awkward).collect()
    expected = [
        (*stratum, draw_no, len(trips), len(trips) / math.ceil(len(trips) / 10))
        for stratum, trips in strata.items()
        for draw_no in range(1, math.ceil(len(trips) / 10) + 1)
    ]
    assert_same_rows([(*row[:4], *row[5:]) for row in rows], expected)
    assert all(row.trip_id in strata[row[:3]] for row in rows)
    assert len({(row[:3], row.trip_id) for row in rows}) == len(rows)
    assert_same_rows(queries.stratified_trip_sample(cramped, awkward), rows)


def test_sample_is_uniform_and_depends_on_seed(spark, tmp_path):
    timetable = Timetable().feed(1)
    for index in range(10_000):
        timetable.trip(str(index // 100), ["a"], start=600 + index % 100)
    tables_dir = write_tables(tmp_path, timetable.tables)
    tables = read_tables(spark, tables_dir, "trips", "calendar", "stop_times")
    samples = (sampling.stratified_trip_sample(*tables, seed=seed) for seed in (0, 1))
    first_ids, second_ids = (
        {int(row.trip_id[1:]) for row in sample.collect()} for sample in samples
    )
    assert len(first_ids) == 1000 and len(first_ids & second_ids) < 200
    assert np.mean([index % 100 for index in first_ids]) == pytest.approx(49.5, abs=3)
