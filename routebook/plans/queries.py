"""End-to-end jobs that read a folder of stored tables and write to a new shared folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from routebook.plans.backfill import Backfill
from routebook.plans.history import ReportHistory
from routebook.plans.ingest import ArchiveStore
from routebook.plans.map_tiles import ServiceMap
from routebook.plans.route_attributes import AttributeStore, attribute_schemas
from routebook.plans.route_versions import RouteVersions
from routebook.plans.timetable_store import TimetableStore
from routebook.schemas import FEED_FILE_SCHEMAS
from routebook.sources.tables import Timetables, read_table, read_tables
from routebook.workspace import new_temp_path


def archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all archives into four tables, replay the load, and return the stored stop times."""
    store = ArchiveStore(spark, new_temp_path(spark, "unpacked"))
    archives = read_table(spark, folder, "feed_archives")
    for batch in (archives, archives):
        store.load(batch)
    return store.table("stop_times")


def route_attribute_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each attribute upload's schema and flag names that collide with profile columns."""
    return attribute_schemas(read_table(spark, folder, "attribute_files"))


def _split_even_odd(df: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by id parity into two interleaved batches to simulate late-arriving data."""
    return df.filter(f"{id_column} % 2 = 0"), df.filter(f"{id_column} % 2 != 0")


def route_attributes_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all attribute uploads into one current-state table, in two batches."""
    store = AttributeStore(spark, new_temp_path(spark, "attributes"))
    for uploads in _split_even_odd(
        read_table(spark, folder, "attribute_files"), "file_id"
    ):
        store.load(uploads)
    return store.read()


def report_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily report history in two batches, replaying the second."""
    feeds, *tables = read_tables(spark, folder, "feeds", "trips", "calendar", "routes")
    history = ReportHistory(spark, new_temp_path(spark, "history"))
    first_batch, second_batch = _split_even_odd(feeds, "feed_id")
    for batch in (first_batch, second_batch, second_batch):
        history.load(batch, *tables)
    return history.read()


def route_versions_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the versioned route table in two batches, replaying the second."""
    feeds, *tables = read_tables(spark, folder, "feeds", "trips", "calendar", "routes")
    versions = RouteVersions(spark, new_temp_path(spark, "versions"))
    first_batch, second_batch = _split_even_odd(feeds, "feed_id")
    for batch in (first_batch, second_batch, second_batch):
        versions.load(batch, *tables)
    return versions.read()


def timetable_history_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store deduplicated trip timetables, verify the round trip, and return reuse statistics."""
    feeds, stop_times = read_tables(spark, folder, "feeds", "stop_times")
    store = TimetableStore(spark, new_temp_path(spark, "timetables"))
    first_batch, second_batch = _split_even_odd(feeds, "feed_id")
    for batch in (first_batch, second_batch, second_batch):
        store.load(batch, stop_times)
    store.verify(stop_times)
    return store.reuse()


def service_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store each feed's Monday and Saturday service as web map tiles, at zoom levels 0 to 16."""
    service_map = ServiceMap(spark, new_temp_path(spark, "map-tiles"))
    service_map.store(
        *read_tables(spark, folder, "trips", "calendar", "stop_times", "stops")
    )
    return service_map.read()


def report_backfill_resume(
    spark: SparkSession, folder: str, stop_at: date = date(2024, 4, 1)
) -> DataFrame:
    """Simulate an interrupted backfill of all reports, resume it, and return its ledger summary.

    The first run completes the feeds dated before ``stop_at``. The weekday reports of the remaining
    feeds are then written without being recorded in the ledger, the worst-case point of failure.
    """
    tables = Timetables.read(spark, folder)
    backfill = Backfill(spark, new_temp_path(spark, "backfill"))
    backfill.run(tables, before=stop_at)
    backfill.store("weekday", backfill.pending("weekday", tables.feeds), tables)
    backfill.run(tables)
    return backfill.summary()
