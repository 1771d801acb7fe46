"""Entry points that run the timetable analyses on a folder of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from routebook.plans.reports import route_profile_report
from routebook.service import headways, rollups, run_times, stops
from routebook.sources.tables import read_tables
from routebook.workspace import materialize, new_temp_path

_TIMETABLE_TABLES = ("trips", "calendar", "stop_times")


def service_day_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headways per route, direction and time band, separately for each service day."""
    return headways.service_day_headways(
        *read_tables(spark, folder, *_TIMETABLE_TABLES)
    )


def stop_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headways at each stop across all routes, for each of the four time bands."""
    return headways.stop_headways(*read_tables(spark, folder, *_TIMETABLE_TABLES))


def headway_regularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Monday headway regularity and the expected wait for a rider arriving at random."""
    return headways.headway_regularity(*read_tables(spark, folder, *_TIMETABLE_TABLES))


def service_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's periods of continuous Monday service and the breaks between them."""
    return headways.service_periods(*read_tables(spark, folder, *_TIMETABLE_TABLES))


def departure_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Write each route's Monday and Saturday departures as CSV, one line per hour."""
    sheets = materialize(
        headways.departure_sheets(*read_tables(spark, folder, *_TIMETABLE_TABLES))
    )
    headways.write_departure_sheets(sheets, new_temp_path(spark, "sheets"))
    return sheets


def run_time_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute scheduled run times and speeds for each route by time band."""
    return run_times.run_time_by_band(*read_tables(spark, folder, *_TIMETABLE_TABLES))


def segment_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the scheduled speed between consecutive stops to identify slow segments."""
    return run_times.segment_speeds(*read_tables(spark, folder, *_TIMETABLE_TABLES))


def busiest_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten stops in each feed by Monday trip count."""
    return stops.busiest_stops(*read_tables(spark, folder, *_TIMETABLE_TABLES, "stops"))


def walkable_service(spark: SparkSession, folder: str) -> DataFrame:
    """Count the Monday trips and routes within walking distance of each stop."""
    return stops.walkable_service(
        *read_tables(spark, folder, *_TIMETABLE_TABLES, "stops")
    )


def station_service(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate Monday trips, routes and service hours per station rather than per platform."""
    return stops.station_service(
        *read_tables(spark, folder, *_TIMETABLE_TABLES, "stops")
    )


def operator_mode_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the route profile report by operator and mode, with subtotals."""
    table_names = ("trips", "calendar", "routes", "stop_times", "routedata", "feeds")
    return rollups.operator_mode_rollup(
        route_profile_report(*read_tables(spark, folder, *table_names))
    )
