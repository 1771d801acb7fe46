"""End-to-end CLI tests, from downloading a publisher's feed to writing the report files."""

from datetime import date
from itertools import cycle

import pytest

from routebook.cli import main
from routebook.operators.snapshots import snapshots
from routebook.sources.tables import read_table
from routebook.trends.queries import route_volume_changes
from tests import mini_feed
from tests.builders import make_zip


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("routebook.cli.build_session", lambda *_: spark)


def test_download_then_profile(tmp_path, capsys):
    source_zip = tmp_path / "published.zip"
    archive_dir = tmp_path / "archives"
    source_zip.write_bytes(make_zip(mini_feed.members()))
    sources_csv = tmp_path / "sources.csv"
    sources_csv.write_text(
        f"publisher_id,url\n7,{source_zip.as_uri()}\n8,{source_zip.as_uri()}.gone\n"
    )
    assert main(["download", str(sources_csv), str(archive_dir)]) == 1
    assert "URLError" in capsys.readouterr().out
    (downloaded_zip,) = archive_dir.glob("*/*")
    assert downloaded_zip == archive_dir / f"7/{date.today():%Y%m%d}.zip"

    source_zip.write_bytes(b"")
    sources_csv.write_text(f"publisher_id,url\n7,{source_zip.as_uri()}\n")
    assert main(["download", str(sources_csv), str(archive_dir)]) == 0

    (tmp_path / "routedata.csv").write_text(mini_feed.ROUTE_ATTRIBUTES_CSV)
    report_args = ["report", "profile", str(archive_dir), str(tmp_path / "out")]
    assert main([*report_args, "--attributes", str(tmp_path / "routedata.csv")]) == 0
    (report_path,) = tmp_path.glob(f"out/profile/*/DB{downloaded_zip.stem}.csv")
    header, first_row, *_, last_row = report_path.read_text().splitlines()
    assert header.startswith("route_id,route_short_name,")
    assert header.endswith(",hr_day,operator,fare")
    assert first_row == (
        "1,10,bus,9,5,2,1,11,6,18.76,23.0,1,3,10.0,180.0,120.0,135.5,359,"
        "60.0,180.0,300.0,240.0,300,31.11,40.0,12.0,9.0,126.0,6.0,North Depot,1.12"
    )
    assert last_row == "6,14,bus,0,0,0,0,0,0" + "," * 14 + ",0.0" * 6 + ",,"

    assert main(["download", str(sources_csv), str(archive_dir), "--refresh"]) == 0
    assert downloaded_zip.read_bytes() == b""


@pytest.mark.parametrize("kind", ["weekday", "volume", "profile"])
def test_unzipped_feed_with_mixed_line_endings_matches_zipped_report(tmp_path, kind):
    (tmp_path / "feed.zip").write_bytes(make_zip(mini_feed.members()))
    (tmp_path / "feeds/5").mkdir(parents=True)
    for name, text in mini_feed.members().items():
        lines = map("".join, zip(text.splitlines(), cycle(["\n", "\r\n"])))
        (tmp_path / "feeds/5" / name).write_text("".join(lines), newline="")
    assert main(["report", kind, str(tmp_path / "feed.zip"), str(tmp_path / "a")]) == 0
    assert (
        main(
            ["report", kind, str(tmp_path / "feeds"), str(tmp_path / "b"), "--unzipped"]
        )
        == 0
    )
    (expected,), (actual,) = tmp_path.glob(f"a/{kind}/*/*.csv"), tmp_path.glob(
        f"b/{kind}/5/*.csv"
    )
    assert (actual.name, actual.read_bytes()) == (expected.name, expected.read_bytes())


def test_unzipped_feed_with_missing_file_raises(tmp_path):
    (tmp_path / "5").mkdir()
    for name in ("routes.txt", "calendar.txt"):
        (tmp_path / "5" / name).write_text(mini_feed.members()[name])
    with pytest.raises(ValueError, match="feed 5 .* has no trips.txt"):
        main(["report", "volume", str(tmp_path), str(tmp_path / "out"), "--unzipped"])


def test_report_error_identifies_archive_and_missing_member(tmp_path, capsys):
    (tmp_path / "feed.zip").write_bytes(
        make_zip({"calendar.txt": "", "routes.txt": ""})
    )
    assert (
        main(["report", "weekday", str(tmp_path / "feed.zip"), str(tmp_path / "out")])
        == 1
    )
    assert "feed.zip|trips.txt|missing" in capsys.readouterr().out


def test_same_day_redownload_is_ingested_as_latest_snapshot(spark, tmp_path):
    archive_path = tmp_path / "7/20240304.zip"
    tables_dir = str(tmp_path / "tables")
    members = mini_feed.members()
    archive_path.parent.mkdir()
    for extra_trips in ("", "5,WK,t50,0\n5,WK,t51,0\n"):
        archive_path.write_bytes(
            make_zip(members | {"trips.txt": members["trips.txt"] + extra_trips})
        )
        assert main(["ingest", str(archive_path.parent), tables_dir]) == 0
    latest_df = snapshots(read_table(spark, tables_dir, "feeds"))
    assert (
        read_table(spark, tables_dir, "trips").join(latest_df, "feed_id").count()
        == 30 + 2
    )


def test_list_and_run(spark, awkward, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "feed_volume_anomalies" in capsys.readouterr().out
    assert (
        main(["run", "feed_volume_anomalies", awkward, "--out", str(tmp_path / "out")])
        == 0
    )
    assert "verdict" in spark.read.parquet(str(tmp_path / "out")).columns
