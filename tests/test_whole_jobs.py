"""End-to-end tests for the output of the timetable store and service map jobs."""

import random
import zipfile

import pytest

from routebook.definitions import build_definition_sql
from routebook.operators.columns import nullify_non_finite
from routebook.plans.map_tiles import ServiceMap, service_tiles
from routebook.plans.timetable_store import TimetableStore
from routebook.schemas import FEED_FILE_SCHEMAS
from routebook.sources.tables import read_table, read_tables
from tests.builders import write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.notation import timetables


def read_feed_tables(spark, tables_dir):
    return {name: read_table(spark, tables_dir, name) for name in FEED_FILE_SCHEMAS}


def test_store_round_trips_all_rows_and_deduplicates_timetables(
    spark, awkward, tmp_path
):
    feeds, stop_times = read_tables(spark, awkward, "feeds", "stop_times")
    store = TimetableStore(spark, str(tmp_path))
    for batch in (feeds.filter("feed_id % 3 = 0"), feeds, feeds):
        store.load(batch, stop_times)
    assert len(list(tmp_path.iterdir())) == 2
    assert_same_rows(
        store.restore(), nullify_non_finite(stop_times).join(feeds, "feed_id", "semi")
    )

    first_seen_df = store.reuse().filter(
        "feed_id = first_feed_id AND trip_id <=> first_trip_id"
    )
    stored_count = spark.read.parquet(f"{tmp_path}/*/timetables").count()
    assert (
        stored_count
        == first_seen_df.groupBy().sum("stop_rows").first()[0]
        < store.restore().count()
    )
    with pytest.raises(ValueError, match="differ"):
        store.verify(stop_times.distinct())


def test_rerun_overwrites_map_tiles_only_for_its_feeds(spark, tmp_path):
    service_map = ServiceMap(spark, str(tmp_path / "tiles"))
    for run_index, feeds in enumerate([["t A: a"] * 3, ["t A: a; u A: a", ""]]):
        stops = [
            (feed_id, 0, "a", None, 50.0, 10.0) for feed_id in range(1, len(feeds) + 1)
        ]
        tables_dir = write_tables(
            tmp_path / str(run_index), timetables(*feeds, stops=stops)
        )
        service_map.store(
            *read_tables(spark, tables_dir, "trips", "calendar", "stop_times", "stops")
        )
    tile_counts = service_map.read().groupBy("feed_id", "monday_trips").count()
    assert_same_rows(tile_counts, [(1, 2, 17), (3, 1, 17)])


def test_map_tiles_match_sql_for_trips_spanning_any_distance(spark, tmp_path):
    rng = random.Random(1)
    extents = [80 / 2 ** rng.randrange(16) for _ in range(150)]
    coords = [
        (rng.uniform(-extent, extent), rng.uniform(-2 * extent, 2 * extent))
        for extent in extents
    ]
    coords += [(85.0, 180.0), (-85.0, -180.0), (85.01, 1.0), (0.0, 90.0), (0.0, 0.0)]
    feed = ";".join(
        f"{n % 90} r{n % 7} 0 {rng.choice(['week', 'weekend'])}: "
        + ", ".join(map(str, rng.choices(range(len(coords)), k=9)))
        for n in range(120)
    )
    stops = [(1, n, str(n), None, *lat_lon) for n, lat_lon in enumerate(coords)]
    tables_dir = write_tables(tmp_path, timetables(feed, stops=stops))
    tiles = service_tiles(
        *read_tables(spark, tables_dir, "trips", "calendar", "stop_times", "stops")
    )
    assert_matches_sql(tiles, tables_dir, build_definition_sql("service_map_tiles"))
