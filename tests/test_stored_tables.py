"""Test incrementally loaded tables against out-of-order, repeated and interrupted loads."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import expr

from routebook.definitions import build_definition_sql
from routebook.operators.snapshots import filter_to_feeds
from routebook.plans.backfill import Backfill
from routebook.plans.history import ReportHistory
from routebook.plans.route_versions import RouteVersions
from routebook.quality.stop_times import clean_stop_times
from routebook.sinks.tables import PartitionedTable, write_snapshot
from routebook.sources.tables import Timetables, read_table, read_tables
from tests.builders import (
    Timetable,
    download,
    make_dataframe,
    read_stored_rows,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_snapshot_rerun_overwrites_only_its_date_partition(spark, tmp_path):
    for day, row_count in ((4, 3), (5, 2), (4, 1)):
        write_snapshot(spark.range(row_count), str(tmp_path), date(2024, 3, day))
    saved_df = spark.read.parquet(str(tmp_path)).selectExpr("day(snapshot_date)", "id")
    assert_same_rows(saved_df, [(4, 0), (5, 0), (5, 1)])


def test_snapshot_rerun_preserves_other_feeds_in_same_partition(spark, tmp_path):
    downloads = [
        download(feed_id=1),
        download(2, feed_id=2),
        download(day=5, feed_id=3),
    ]
    for feed_ids, rows in (
        ("1, 2, 3", [(1, "old"), (2, "old"), (3, "old")]),
        ("1, 3", [(1, "new")]),
    ):
        feeds = make_dataframe(spark, "feeds", downloads).filter(
            f"feed_id IN ({feed_ids})"
        )
        write_snapshot(
            spark.createDataFrame(rows, ["feed_id", "note"]), str(tmp_path), feeds
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("snapshot_date"),
        [(1, "new"), (2, "old")],
    )


def test_accumulate_appends_small_batches_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("routebook.sinks.tables._LIGHT_PARTITION", 2 << 20)
    table = PartitionedTable(spark, str(tmp_path), "id int, part int", "part")
    file_sets = []
    for value in (1, 2, 1, 2, 3):
        table.accumulate(
            spark.createDataFrame([(value, 0)], table.schema), lambda df: df.distinct()
        )
        file_sets.append(list_parquet_files(tmp_path))
    assert (
        list(map(len, file_sets)) == [1, 2, 3, 1, 2]
        and file_sets[0] < file_sets[1] < file_sets[2]
    )
    assert_same_rows(table.read(), [(1, 0), (2, 0), (3, 0)])


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    schema = "id int, value string, part int"
    table = PartitionedTable(spark, str(tmp_path), schema, "part")
    table.upsert(
        spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "c", 1)], schema), ["id"]
    )

    def fail_during_overwrite(*_):
        for file in list_parquet_files(tmp_path / "part=0"):
            file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            "routebook.sinks.tables.overwrite_partitions", fail_during_overwrite
        )
        table.upsert(spark.createDataFrame([(1, "new", 0)], schema), ["id"])
    for row in ((4, "d", 0), (5, "e", 1)):
        table.upsert(spark.createDataFrame([row], schema), ["id"])
    assert_same_rows(
        table.read().drop("part"), enumerate(["new", "b", "c", "d", "e"], 1)
    )


@pytest.mark.parametrize(
    ("store_type", "name"),
    [(ReportHistory, "report_history_upsert"), (RouteVersions, "route_versions_merge")],
)
def test_loads_are_order_independent_and_idempotent(
    spark, awkward, tmp_path, monkeypatch, store_type, name
):
    monkeypatch.setattr("routebook.operators.snapshots.MAX_LISTED_FEEDS", 3)
    feeds = read_stored_rows(awkward, "feeds")
    random.Random(3).shuffle(feeds)
    tables = read_tables(spark, awkward, "trips", "calendar", "routes")
    store = store_type(spark, str(tmp_path))
    for batch in (feeds[:10], feeds[10:11], feeds[8:]):
        store.load(make_dataframe(spark, "feeds", batch), *tables)
    assert_matches_sql(store.read(), awkward, build_definition_sql(name))

    files_before = list_parquet_files(tmp_path)
    store.load(make_dataframe(spark, "feeds", feeds), *tables)
    assert list_parquet_files(tmp_path) == files_before


@pytest.mark.parametrize(("most_listed", "most_broadcast"), [(3, 0), (2, 3), (2, 2)])
def test_filter_to_feeds_keeps_only_requested_feeds(
    spark, monkeypatch, most_listed, most_broadcast
):
    monkeypatch.setattr("routebook.operators.snapshots.MAX_LISTED_FEEDS", most_listed)
    monkeypatch.setattr(
        "routebook.operators.snapshots.MAX_BROADCAST_FEEDS", most_broadcast
    )
    df = spark.range(9).toDF("feed_id")
    (filtered_df,) = filter_to_feeds(df.filter("feed_id IN (2, 3, 5)"), df)
    assert_same_rows(filtered_df, zip([2, 3, 5]))


def test_backfill_step_processes_only_its_feeds_when_ids_are_interleaved(
    spark, tmp_path
):
    builder = Timetable()
    for feed_id in range(2200):
        builder.feed(feed_id).route("a").trip("a", "xy")
    tables = Timetables.read(spark, write_tables(tmp_path / "tables", builder.tables))
    fail_on_odd_feed = expr(
        "if(feed_id % 2 = 0, shape_dist_traveled, raise_error('another feed'))"
    )
    tables = replace(
        tables,
        stop_times=tables.stop_times.withColumn(
            "shape_dist_traveled", fail_on_odd_feed
        ),
    )
    Backfill(spark, str(tmp_path)).store(
        "profile", tables.feeds.filter("feed_id % 2 = 0"), tables
    )
    assert (
        spark.read.parquet(str(tmp_path / "profile")).filter("km_day = 1").count()
        == 1100
    )


def test_latest_feed_without_routes_clears_its_date_despite_late_arrivals(
    spark, tmp_path
):
    builder = Timetable()
    builder.feed(1, hour=6).route("a").feed(2, hour=9).feed(3, hour=7).route("b")
    builder.feed(4, day=5).route("c")
    tables_dir = write_tables(tmp_path / "tables", builder.tables)
    feeds, *tables = read_tables(
        spark, tables_dir, "feeds", "trips", "calendar", "routes"
    )
    history = ReportHistory(spark, str(tmp_path / "history"))
    history.load(feeds.filter("feed_id IN (1, 4)"), *tables)
    other_partition_files = list_parquet_files(
        tmp_path / "history/snapshot_date=2024-03-05"
    )
    for feed_id in (2, 3):
        history.load(feeds.filter(f"feed_id = {feed_id}"), *tables)
    assert_same_rows(history.read().select("route_id"), [("c",)])
    assert other_partition_files and other_partition_files <= list_parquet_files(
        tmp_path
    )


def test_backfill_overwrites_unrecorded_output_and_is_idempotent(spark, tmp_path):
    builder = (
        Timetable().feed(1).route("a", trips=2).route("b", "К1", trips=3).feed(2, day=9)
    )
    tables = Timetables.read(spark, write_tables(tmp_path / "tables", builder.tables))
    stale_builder = Timetable().feed(2, day=9).route("gone", trips=7)
    stale_tables = Timetables.read(
        spark, write_tables(tmp_path / "stale", stale_builder.tables)
    )

    backfill = Backfill(spark, str(tmp_path / "out"))
    backfill.store("weekday", stale_tables.feeds, stale_tables)
    backfill.run(tables)
    assert_same_rows(
        backfill.summary().drop("snapshot_date"),
        [(1, "weekday", 1, 1, 2), (1, "volume", 1, 2, 5), (1, "profile", 1, 2, 5)]
        + [(2, report, 1, 0, 0) for report in ("weekday", "volume", "profile")],
    )
    files_before = list_parquet_files(tmp_path)
    backfill.run(tables)
    assert list_parquet_files(tmp_path) == files_before


def test_backfill_resumes_after_failure_without_rerunning_completed_steps(
    spark, tmp_path, monkeypatch
):
    builder = (
        Timetable()
        .feed(1, snapshot_date=date(2023, 1, 31))
        .route("a")
        .feed(2)
        .route("a")
    )
    tables = Timetables.read(spark, write_tables(tmp_path / "tables", builder.tables))
    backfill = Backfill(spark, str(tmp_path / "out"))
    original_record = Backfill.record
    monkeypatch.setattr("routebook.plans.backfill.REPORTS", {"volume": "monday_total"})

    def record_first_feed_or_fail(self, report, feeds, run_no):
        if feeds.first().feed_id != 1:
            raise ConnectionError
        original_record(self, report, feeds, run_no)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Backfill, "record", record_first_feed_or_fail)
        backfill.run(tables, step_months=1)
    backfill.run(tables)
    summary_df = backfill.summary().select("feed_id", "run_no", "rows_stored")
    assert_same_rows(summary_df, [(1, 1, 1), (2, 2, 1)])


def test_clean_stop_times_reconciles_row_counts(spark, tmp_path):
    def make_row(trip_id, sequence, stop_id):
        return {
            "feed_id": 1,
            "trip_id": trip_id,
            "stop_sequence": sequence,
            "stop_id": stop_id,
        }

    rows = [
        make_row("t", 1, "a"),
        make_row("t", 1, "a"),
        make_row("t", 1, None),
        make_row(None, 1, "a"),
    ]
    rows += [
        make_row("t", 2, "b"),
        make_row("t", 2, "b"),
        make_row("t", 2, "c"),
        make_row("t", 9, "d"),
    ]
    tables_dir = write_tables(tmp_path / "tables", {"stop_times": rows})
    cleaned = clean_stop_times(
        read_table(spark, tables_dir, "stop_times"), str(tmp_path / "out")
    )
    assert_same_rows(cleaned.kept.select("position", "stop_id"), [(1, "a"), (2, "d")])
    assert_same_rows(
        cleaned.quarantine.select("stop_id", "reason", "row_count"),
        [
            (None, "missing key", 1),
            ("a", "missing key", 1),
            ("b", "conflict", 2),
            ("c", "conflict", 1),
        ],
    )
    assert_same_rows(cleaned.counts, [(1, 8, 2, 4, 2)])
