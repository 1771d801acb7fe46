"""Entry points that run the trend analyses on a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from routebook.sources.tables import read_tables
from routebook.trends import breakdown, identity, stops, timetables, volumes

_VOLUME_TABLES = ("feeds", "trips", "calendar", "routes")
_TIMETABLE_TABLES = ("feeds", "trips", "calendar", "stop_times")
_IDENTITY_TABLES = ("feeds", "trips", "routes", "stop_times")


def route_volume_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return routes that opened, closed or changed trip counts between consecutive snapshots."""
    return volumes.route_volume_changes(*read_tables(spark, folder, *_VOLUME_TABLES))


def mode_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekday volume over time per publisher and mode, as an index and a moving average."""
    history = volumes.volume_history(*read_tables(spark, folder, *_VOLUME_TABLES))
    return volumes.mode_volume_trend(history)


def top_service_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's five largest weekday cuts and gains since its first snapshot."""
    return volumes.top_service_changes(*read_tables(spark, folder, *_VOLUME_TABLES))


def route_volume_slopes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each route's weekday trips to distinguish steady change from noise."""
    history = volumes.volume_history(*read_tables(spark, folder, *_VOLUME_TABLES))
    return volumes.route_volume_slopes(history)


def timetable_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count Monday departures kept, added, removed and shifted between consecutive snapshots."""
    return timetables.timetable_diff(*read_tables(spark, folder, *_TIMETABLE_TABLES))


def route_speed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's scheduled run time and speed across snapshots."""
    return timetables.route_speed_history(
        *read_tables(spark, folder, *_TIMETABLE_TABLES)
    )


def monthly_vehicle_km(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's monthly trip count and vehicle-kilometres."""
    return timetables.monthly_vehicle_km(
        *read_tables(spark, folder, *_TIMETABLE_TABLES)
    )


def stop_service_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return stops that lost or gained weekday service between consecutive snapshots."""
    return stops.stop_service_changes(*read_tables(spark, folder, *_TIMETABLE_TABLES))


def stop_map_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return stops that were added, removed, moved or renamed between consecutive snapshots."""
    return stops.stop_map_changes(*read_tables(spark, folder, "feeds", "stops"))


def route_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return changes in each route's speed, headways, kilometres and hours between snapshots."""
    tables = read_tables(spark, folder, *_VOLUME_TABLES, "stop_times")
    return timetables.route_profile_changes(*tables)


def renumbered_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return routes that were assigned a new ID rather than closed or opened."""
    return identity.renumbered_routes(*read_tables(spark, folder, *_IDENTITY_TABLES))


def service_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down changes in daily vehicle-kilometres by cause, accounting for renumbered routes."""
    tables = read_tables(spark, folder, *_VOLUME_TABLES, "stop_times")
    return breakdown.service_change_breakdown(*tables)


def route_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each route a lineage ID that is stable across any number of renumberings."""
    return identity.route_lineage(*read_tables(spark, folder, *_IDENTITY_TABLES))


def similar_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate routes, such as branches and reissued lines, in a publisher's history."""
    return identity.similar_routes(
        *read_tables(spark, folder, "feeds", "trips", "stop_times")
    )
