"""Test the weekday, service volume and route profile reports against hand-calculated values."""

import re

import pytest

from routebook.operators.columns import order_by_source
from routebook.operators.routes import enrich_routes
from routebook.operators.trips import order_by_departure, trip_facts
from routebook.plans import reports
from routebook.sources.tables import read_tables
from tests import mini_feed
from tests.builders import download, make_dataframe
from tests.compare import assert_same_rows
from tests.mini_feed import EXPECTED_PROFILE


@pytest.fixture(scope="module")
def tables(spark):
    """Return the trips, calendar, routes and stop times of one feed, duplicated under two IDs."""
    return [
        make_dataframe(spark, name, mini_feed.rows(name, 1) + mini_feed.rows(name, 2))
        for name in ("trips", "calendar", "routes", "stop_times")
    ]


@pytest.fixture(scope="module")
def feeds(spark):
    return make_dataframe(spark, "feeds", [download(feed_id=1), download(feed_id=2)])


def get_report_columns(report_df, feed_id=1):
    rows = order_by_source(report_df.filter(f"feed_id = {feed_id}")).collect()
    return dict(list(zip(report_df.columns, zip(*rows)))[3:])


def test_weekday_report(tables):
    rows_per_feed = [
        (1, "1", "10", "bus", 9, 2, 11),
        (2, "2", "3", "tram", 3, 0, 3),
        (4, "4", "K7", "bus", 1, 2, 3),
        (6, "6", "14", "bus", 0, 0, 0),
    ]
    expected = [(feed_id, *row) for feed_id in (1, 2) for row in rows_per_feed]
    assert_same_rows(reports.weekday_trip_report(*tables[:3]), expected)


def test_weekday_report_with_custom_day_and_excluded_prefix(tables):
    report = get_report_columns(
        reports.weekday_trip_report(*tables[:3], day="sunday", excluded_prefix="1")
    )
    assert (report["route_short_name"], report["total"]) == (
        ("3", "К5", "K7"),
        (4, 0, 0),
    )


def test_service_volume_report(tables):
    assert get_report_columns(reports.service_volume_report(*tables[:3])) == dict(
        [*EXPECTED_PROFILE.items()][:8]
    )


def test_route_profile_is_identical_for_duplicate_feeds(spark, tables, feeds):
    routedata_df = spark.createDataFrame(
        [
            (1, "1", "North Depot", 1.125),
            (2, "2", "Tram Depot", 2.5),
            (3, "8", "Unmatched", 3.0),
        ],
        "row_no bigint, route_id string, operator string, fare double",
    )
    report_df = reports.route_profile_report(*tables, routedata_df, feeds)
    assert report_df.columns[3:] == list(EXPECTED_PROFILE)
    assert (
        get_report_columns(report_df, 1)
        == get_report_columns(report_df, 2)
        == EXPECTED_PROFILE
    )


def test_service_day_basis_computes_saturday_headways_from_saturday_trips(tables):
    default = get_report_columns(reports.operating_profile(*tables))
    service_day = get_report_columns(
        reports.operating_profile(*tables, basis="service_day")
    )
    assert {
        name: service_day[name]
        for name in service_day
        if service_day[name] != default[name]
    } == {
        "interval_satmorning": (60, 25, None, None, None, None),
        "interval_satmax": (300, 30, None, None, None, None),
    }


def test_band_edges_are_configurable(tables):
    profile = get_report_columns(
        reports.operating_profile(*tables, band_edges=(601, 960, 1200))
    )
    assert (profile["interval_morning"][0], profile["interval_day"][0]) == (7, 359)


def test_unknown_basis_raises(tables):
    with pytest.raises(ValueError, match="sunday"):
        reports.operating_profile(*tables, basis="sunday")


def test_attribute_column_names_are_preserved(spark, tables, feeds):
    column_names = ["Monday", "fare.net", "a`b", "Fare", "fare", "депо №"]
    routedata_df = spark.createDataFrame(
        [(1, 1, "1", 7, 1.005, "x", 2.0, 3.0, "y")]
    ).toDF("publisher_id", "row_no", "route_id", *column_names)
    report_df = reports.route_profile_report(*tables, routedata_df, feeds)
    assert report_df.columns[-6:] == column_names
    assert (7, 1.0, "x", 2.0, 3.0, "y") in [row[-6:] for row in report_df.collect()]


def test_conflicting_attribute_raises_with_column_name(spark, tables, feeds):
    routedata_df = spark.createDataFrame(
        [], "row_no bigint, route_id string, monday int"
    )
    with pytest.raises(ValueError, match="monday"):
        enrich_routes(reports.service_volume_report(*tables[:3]), routedata_df, feeds)


def test_order_by_departure_sorts_untimed_trips_last(tables):
    trips_df, calendar_df, _, stop_times_df = tables
    facts_df = trip_facts(trips_df, calendar_df, stop_times_df).filter(
        "feed_id = 1 AND route_id IN ('3', '4')"
    )
    trip_ids = [row.trip_id for row in order_by_departure(facts_df).collect()]
    assert trip_ids == ["t30", "t40", "t42", "t43", "t44", "t41"]


def test_profile_scans_stop_times_once_without_python_udfs(spark, awkward, capsys):
    table_names = ("trips", "calendar", "routes", "stop_times", "routedata", "feeds")
    reports.route_profile_report(*read_tables(spark, awkward, *table_names)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    (read_schema,) = re.findall(r"ReadSchema: .*arrival_time.*", plan)
    assert "stop_id" not in read_schema and "stop_sequence" not in read_schema
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def explain_without_broadcasts(spark, tables_dir, report_fn, *extra_tables, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    report_fn(
        *read_tables(session, tables_dir, "trips", "calendar", "routes", *extra_tables)
    ).explain()
    return re.sub(r"#\d+L?", "", capsys.readouterr().out)


@pytest.mark.parametrize(
    "report", [reports.weekday_trip_report, reports.service_volume_report]
)
def test_trips_are_partially_aggregated_before_first_shuffle(
    spark, awkward, capsys, report
):
    plan = explain_without_broadcasts(spark, awkward, report, capsys=capsys)
    plan_above_scan = plan[
        : plan.index("FileScan parquet [feed_id,route_id,service_id")
    ]
    assert "partial_count" in plan_above_scan.rpartition("Exchange")[2]


def test_trip_metrics_are_shuffled_once(spark, awkward, capsys):
    report_fn = reports.operating_profile
    plan = explain_without_broadcasts(
        spark, awkward, report_fn, "stop_times", capsys=capsys
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*feed_id, trip_id), \d+\)", plan
    )
    assert shuffle_keys == ["feed_id, trip_id"] * 2
