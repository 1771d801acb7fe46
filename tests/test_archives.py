"""Tests for the ZIP archive jobs, checked against a reference parser run on the same bytes."""

import random
import zipfile
from pathlib import Path

import pytest
from routebook.plans.ingest import ArchiveStore
from tests import mini_feed
from tests.builders import download, make_dataframe, read_stored_rows, make_zip

MINI_FEED_MEMBERS = mini_feed.members()

# Synthetic archives; all but the first are deliberately corrupt or unusual.
EDGE_CASE_ARCHIVES = {
    -1: make_zip(MINI_FEED_MEMBERS),
    -2: None,
    -3: make_zip(MINI_FEED_MEMBERS)[:-30],
    -4: b"<html>Service unavailable</html>",
    -5: make_zip({f"feed/{name}": text for name, text in MINI_FEED_MEMBERS.items()}),
    -6: make_zip(
        MINI_FEED_MEMBERS
        | {"routes.txt": MINI_FEED_MEMBERS["routes.txt"].encode("cp1251")}
    ),
    -7: make_zip(MINI_FEED_MEMBERS, zipfile.ZIP_STORED).replace(b"GHOST", b"GHOSt"),
    -8: make_zip(MINI_FEED_MEMBERS | {"calendar.txt": ""}),
    -9: make_zip(
        MINI_FEED_MEMBERS | {"trips.txt": "route_id,service_id,trip_id,direction_id"}
    ),
    -10: make_zip(
        {
            name: text
            for name, text in MINI_FEED_MEMBERS.items()
            if name != "stop_times.txt"
        }
    ),
    -11: make_zip(
        {
            "calendar.txt": '\ufeff\r\n"service_id",monday,saturday,monday\r\n'
            "WK,1,01,0\r\n,1,1\r\nX,01",
            "routes.txt": "route_id,,route_short_name,x,y,transport_type\n"
            f'007,,"a\r\n""b""",{"n" * 200_000},,bus,surplus\n\n7\n""\n \n007,,Ünï;\U0001f68c',
            "trips.txt": "route_id,service_id,trip_id,direction_id\n007,WK,1,00\n7,X,2,0\n,,,0\n7",
            "stop_times.txt": "shape_dist_traveled,departure_time,arrival_time,trip_id\n"
            '"1,5",7:00,7:00,1\n2.5,7:10,7:10,1\n1e3,x,,2',
        },
        zipfile.ZIP_BZIP2,
    ),
}


@pytest.fixture(scope="module")
def archive_rows(data_dir):
    synthetic_rows = [
        download(archive_id=key, content=content)
        for key, content in EDGE_CASE_ARCHIVES.items()
    ]
    return read_stored_rows(data_dir / "sf0.01", "feed_archives") + synthetic_rows


@pytest.fixture(scope="module")
def archives(spark, archive_rows):
    return make_dataframe(spark, "feed_archives", archive_rows)


def test_uncommitted_load_is_not_visible_and_can_be_retried(
    spark, archives, tmp_path, monkeypatch
):
    store = ArchiveStore(spark, str(tmp_path))
    valid_archive = archives.filter("archive_id = -1")
    with monkeypatch.context() as patch:
        patch.setattr("routebook.sinks.tables.mark", lambda *_: None)
        store.load(valid_archive)
    assert store.table("routes").count() == 0
    store.load(valid_archive)
    assert store.table("routes").count() == 6
