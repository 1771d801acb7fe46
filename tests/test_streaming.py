"""Test streaming jobs with late data, duplicates and failures between write and checkpoint commit."""

from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from routebook.streaming.archives import ArchiveReports
from routebook.streaming.feeds import (
    CurrentRoutes,
    WeeklyDownloadStream,
    VolumeAlertStream,
)
from routebook.streaming.trips import TripCountStream, TripMetricsStream
from tests import mini_feed
from tests.builders import (
    Timetable,
    make_arrow_table,
    download,
    make_dataframe,
    write_tables,
    make_zip,
)
from tests.compare import assert_same_rows


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Return a helper that writes rows to a new landing file, runs the job and reads its output."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batch(job, rows, fail_once=False):
        file_index = len(list(landing_dir.iterdir()))
        pq.write_table(
            make_arrow_table(job.source, rows), landing_dir / f"{file_index}.parquet"
        )
        if fail_once:
            original_apply = job.apply

            def apply_and_fail(batch):
                original_apply(batch)
                raise ConnectionError("stopped before the batch was recorded")

            with monkeypatch.context() as patch:
                patch.setattr(job, "apply", apply_and_fail)
                with pytest.raises(
                    StreamingQueryException, match="before the batch was recorded"
                ):
                    job.catch_up(str(landing_dir))
        job.catch_up(str(landing_dir))
        return job.read()

    return run_batch


def test_trip_counts_are_idempotent_on_batch_replay(spark, tmp_path, deliver):
    calendar = make_dataframe(spark, "calendar", mini_feed.rows("calendar"))
    job = TripCountStream(spark, str(tmp_path / "job"), calendar)
    trips = mini_feed.rows("trips")
    deliver(job, trips[::2] + [{"feed_id": 1}])
    assert_same_rows(
        deliver(job, trips[1::2], fail_once=True).drop("feed_id"),
        [
            ("1", 17, 9, 5, 2, 1),
            ("2", 5, 3, 3, 0, 0),
            ("3", 1, 1, 0, 0, 0),
            ("4", 5, 1, 0, 1, 0),
            ("6", 1, 0, 0, 0, 0),
            ("9", 1, 1, 0, 0, 0),
        ],
    )


def test_trip_metrics_deduplicate_across_batches(spark, tmp_path, deliver):
    def make_stop(trip_id, sequence, time=None, km=None):
        fields = {
            "arrival_time": time,
            "departure_time": time,
            "shape_dist_traveled": km,
        }
        return {"feed_id": 1, "trip_id": trip_id, "stop_sequence": sequence, **fields}

    job = TripMetricsStream(spark, str(tmp_path / "job"))
    deliver(
        job,
        [
            make_stop("t", 64, "8:10", 4.0),
            make_stop("t", 63),
            make_stop("blank", None),
            make_stop(None, 1),
        ],
    )
    late_rows = [
        make_stop("t", 64, "8:10", 4.0),
        make_stop("t", 0, "8:00", 0.0),
        make_stop("t", -1),
        make_stop("t", None),
    ]
    assert_same_rows(
        deliver(job, late_rows, fail_once=True),
        [(1, "t", 4, 4.0, 480, 490, 10), (1, "blank", 0, None, None, None, None)],
    )


def test_late_feeds_retract_and_update_alerts(spark, tmp_path, deliver):
    builder = Timetable()
    builder.feed(1, day=1).route("a", trips=20).route("b", trips=10).route(
        "small", trips=9
    )
    builder.feed(2, day=9).route("a", trips=15)
    builder.feed(3, day=5).route("a", trips=16)
    builder.feed(4, day=5, hour=9).route("a", trips=16).route("b", trips=10)
    builder.feed(5, day=9, hour=9).route("a", trips=16).route("b", trips=8)
    feeds = builder.tables["feeds"]
    tables_dir = write_tables(tmp_path / "tables", builder.tables)
    job = VolumeAlertStream(spark, str(tmp_path / "job"), tables_dir)

    def run_alerts(rows, **kwargs):
        columns = (
            "day(previous_date)",
            "day(snapshot_date)",
            "route_id",
            "volume_after",
        )
        return deliver(job, rows, **kwargs).selectExpr(*columns)

    assert_same_rows(run_alerts(feeds[:2]), [(1, 9, "a", 15), (1, 9, "b", 0)])
    assert_same_rows(run_alerts(feeds[2:3], fail_once=True), [(1, 5, "b", 0)])
    assert_same_rows(run_alerts(feeds[3:]), [])


def test_older_feed_never_overwrites_current_routes(spark, tmp_path, deliver):
    builder = Timetable()
    builder.feed(1, day=5).route("a", None, trips=2)
    builder.feed(2, day=1).route("a", "old", trips=9).route("b", "closed")
    builder.feed(3, day=9)
    feeds = builder.tables["feeds"]
    tables_dir = write_tables(tmp_path / "tables", builder.tables)
    job = CurrentRoutes(spark, str(tmp_path / "job"), tables_dir)
    deliver(job, feeds[:1])
    march_1 = date(2024, 3, 1)
    march_5 = date(2024, 3, 5)
    assert_same_rows(
        deliver(job, feeds[1:2], fail_once=True),
        [
            (1, "a", 1, None, "bus", 2, march_1, march_5, True),
            (1, "b", 2, "closed", "bus", 0, march_1, march_1, False),
        ],
    )
    assert deliver(job, feeds[2:]).filter("active").isEmpty()


def test_weekly_downloads_use_utc_weeks_and_include_late_feeds(
    spark, tmp_path, deliver
):
    monday = datetime(2024, 3, 4, tzinfo=UTC)

    def make_feed(feed_id, publisher_id, offset_seconds, delay_seconds):
        fetched_at = monday + timedelta(seconds=offset_seconds)
        landed_at = fetched_at + timedelta(seconds=delay_seconds)
        return download(
            publisher_id, feed_id=feed_id, fetched_at=fetched_at, landed_at=landed_at
        )

    job = WeeklyDownloadStream(spark, str(tmp_path / "job"))
    deliver(
        job,
        [
            make_feed(1, 1, 0, 86400),
            make_feed(2, 1, -0.001, 1.9),
            make_feed(3, 1, 70 * 86400, -0.5),
        ],
    )
    assert_same_rows(
        deliver(
            job,
            [make_feed(4, 1, 60, 86400.001), make_feed(5, 2, 60, 9e6)],
            fail_once=True,
        ),
        [
            (date(2024, 2, 26), 1, 1, 0, 0, 1),
            (date(2024, 3, 4), 3, 2, 1, 2, 9_000_000),
            (date(2024, 5, 13), 1, 1, 0, 0, -1),
        ],
    )


def test_invalid_archive_never_replaces_valid_archive(spark, tmp_path, deliver):
    single_route_file = {
        "routes.txt": "route_id,route_short_name,transport_type\n2,3,tram"
    }
    job = ArchiveReports(spark, str(tmp_path / "job"))
    first_batch = [
        download(hour=6, archive_id=1, content=make_zip(mini_feed.members()))
    ]
    assert deliver(job, first_batch).count() == 6
    second_batch = [
        download(
            hour=7,
            archive_id=2,
            content=make_zip(mini_feed.members() | single_route_file),
        ),
        download(hour=8, archive_id=3, content=None),
    ]
    report = deliver(job, second_batch, fail_once=True)
    assert_same_rows(
        report.select("archive_id", "route_id", "monday_total"), [(2, "2", 3)]
    )
    assert_same_rows(
        job.quarantine().select("archive_id", "status"), [(3, "bad_archive")] * 3
    )
