"""Standalone queries for each step of the three reports, run on a directory of stored tables.

Use these to inspect a report's intermediate results when debugging an unexpected value.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from routebook.functions import clocks
from routebook.functions.expressions import aliased_columns
from routebook.operators import columns, metrics, routes, services, trips, volume
from routebook.plans.reports import operating_profile, service_volume_report
from routebook.schemas import TRIP_KEY
from routebook.sources.tables import read_table, read_tables

_ROUTE_ROW_KEY = ["feed_id", "row_no", "route_id"]


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, name and mode of each route."""
    column_names = ["route_id", "route_short_name", "transport_type"]
    return columns.project_columns(read_table(spark, data_dir, "routes"), column_names)


def dedupe_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate routes by id, keeping the latest name and mode and the first ``row_no``."""
    return routes.dedupe_routes(read_table(spark, data_dir, "routes"))


def exclude_route_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out minibus routes."""
    return routes.exclude_route_prefix(read_table(spark, data_dir, "routes"))


def distinct_trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct route ids referenced by trips."""
    return routes.distinct_trip_routes(read_table(spark, data_dir, "trips"))


def routes_with_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that have a trip on any day."""
    return routes.routes_with_trips(*read_tables(spark, data_dir, "routes", "trips"))


def active_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services that run on Mondays."""
    return services.active_services(read_table(spark, data_dir, "calendar"))


def trips_in_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose service runs on Mondays."""
    return services.filter_trips_by_day(
        *read_tables(spark, data_dir, "trips", "calendar")
    )


def attach_service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the Monday and Saturday flags of every calendar row for its service."""
    return services.attach_service_days(
        *read_tables(spark, data_dir, "trips", "calendar")
    )


def filter_service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that run on Saturdays, with their day flags."""
    return services.filter_service_day(attach_service_days(spark, data_dir), "saturday")


def filter_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips in direction 0."""
    return volume.filter_direction(read_table(spark, data_dir, "trips"), 0)


def classify_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each trip as outbound or not."""
    return volume.classify_direction(read_table(spark, data_dir, "trips"))


def count_trips_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outbound and other Monday trips for each route id referenced by trips."""
    all_trips = read_table(spark, data_dir, "trips")
    return volume.count_trips_by_direction(all_trips, active_services(spark, data_dir))


def count_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Monday and Saturday trips per direction for each route id referenced by trips."""
    return volume.count_trips_by_day(*read_tables(spark, data_dir, "trips", "calendar"))


def attach_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route row with its four trip counts, which are null if it has no trips."""
    route_rows = read_table(spark, data_dir, "routes").select(*_ROUTE_ROW_KEY)
    return volume.attach_trip_counts(route_rows, count_trips_by_day(spark, data_dir))


def fill_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route row with its four trip counts, which are 0 if it has no trips."""
    return volume.fill_missing_counts(attach_trip_counts(spark, data_dir))


def trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route row with its four trip counts and their daily totals."""
    return volume.trip_totals(fill_missing_counts(spark, data_dir))


def clock_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop times with their time strings parsed to minutes."""
    return trips.parse_stop_times(read_table(spark, data_dir, "stop_times")).drop("km")


def _load_trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_measures(read_table(spark, data_dir, "stop_times"))


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each trip."""
    return columns.rename_metrics(
        _load_trip_measures(spark, data_dir).select(*TRIP_KEY, "km")
    )


def trip_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure minute of each trip."""
    return _load_trip_measures(spark, data_dir).select(*TRIP_KEY, "dep_time")


def trip_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run time of each trip."""
    return columns.rename_metrics(
        _load_trip_measures(spark, data_dir).select(*TRIP_KEY, "run_time")
    )


def trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's speed, with the length and run time it is derived from."""
    speed = aliased_columns(speed=trips.trip_speed())
    return _load_trip_measures(spark, data_dir).select(
        *TRIP_KEY, "km", "run_time", *speed
    )


def rename_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's length, run time and speed under their published column names."""
    return columns.rename_metrics(trip_speed(spark, data_dir))


def time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time band in which each trip departs."""
    return trip_departure(spark, data_dir).select(
        "*", *aliased_columns(band=clocks.time_band("dep_time"))
    )


def attach_trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip row to the measures computed from its stop times."""
    return trips.attach_trip_measures(
        *read_tables(spark, data_dir, "trips", "stop_times")
    )


def trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table: service days, distance, departure, run time and speed."""
    return trips.trip_facts(
        *read_tables(spark, data_dir, "trips", "calendar", "stop_times")
    )


def order_by_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's trip facts sorted by departure time."""
    return trips.order_by_departure(trip_facts(spark, data_dir))


def trip_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its time band and its headway from the previous departure."""
    return trips.trip_headways(
        *read_tables(spark, data_dir, "trips", "calendar", "stop_times")
    )


def _compute_route_metrics(
    spark: SparkSession, data_dir: str, measures: list[Column]
) -> DataFrame:
    slots = metrics.departure_slots(
        *read_tables(spark, data_dir, "trips", "calendar", "stop_times")
    )
    return metrics.route_metrics(slots, measures)


def route_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's mean trip speed on Monday and on Saturday."""
    return _compute_route_metrics(spark, data_dir, metrics.route_mean_speed())


def modal_headway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's most frequent outbound Monday headway."""
    return _compute_route_metrics(spark, data_dir, metrics.modal_headway())


def modal_headway_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each route's most frequent outbound Monday headway."""
    return _compute_route_metrics(spark, data_dir, metrics.modal_headway_count())


def weekday_band_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's mean outbound Monday headway in the four time bands."""
    return _compute_route_metrics(spark, data_dir, metrics.weekday_band_headways())


def saturday_band_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's mean outbound Saturday headway in the four time bands."""
    return _compute_route_metrics(spark, data_dir, metrics.saturday_band_headways())


def max_headway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's maximum outbound headway on Monday and on Saturday."""
    return _compute_route_metrics(spark, data_dir, metrics.max_headway())


def route_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's mean Monday run time per direction."""
    return _compute_route_metrics(spark, data_dir, metrics.route_run_time())


def route_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's maximum Monday trip length per direction."""
    return _compute_route_metrics(spark, data_dir, metrics.route_length())


def attach_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route row with all profile metrics, which are null where data is missing."""
    route_rows = read_table(spark, data_dir, "routes").select(*_ROUTE_ROW_KEY)
    return metrics.attach_route_metrics(
        route_rows, _compute_route_metrics(spark, data_dir, metrics.all_measures())
    )


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route row with all metrics, filling null run times and lengths with 0."""
    return metrics.fill_missing_measures(attach_route_metrics(spark, data_dir))


def _build_operating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, "trips", "calendar", "routes", "stop_times")
    return operating_profile(*tables)


def daily_vehicle_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded Monday vehicle-kilometres for each route row."""
    return _build_operating_profile(spark, data_dir).select(*_ROUTE_ROW_KEY, "km_day")


def daily_vehicle_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded Monday vehicle-hours for each route row."""
    return _build_operating_profile(spark, data_dir).select(*_ROUTE_ROW_KEY, "hr_day")


def round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating profile rounded to two decimals, without user-defined attributes."""
    return columns.round_report(_build_operating_profile(spark, data_dir))


def _build_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_volume_report(
        *read_tables(spark, data_dir, "trips", "calendar", "routes")
    )


def enrich_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service volume report enriched with user-defined route attributes."""
    routedata, feeds = read_tables(spark, data_dir, "routedata", "feeds")
    return routes.enrich_routes(_build_volume_report(spark, data_dir), routedata, feeds)


def stamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service volume report with each feed's snapshot date."""
    return columns.stamp_snapshot(
        _build_volume_report(spark, data_dir), read_table(spark, data_dir, "feeds")
    )


def order_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service volume report sorted by each feed's original route order."""
    return columns.order_by_source(_build_volume_report(spark, data_dir))
