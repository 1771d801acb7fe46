"""Entry points that run the models on a folder of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from routebook.models import daily_shapes, forecasts, outliers, route_kinds, run_times
from routebook.sources.tables import read_tables

_TRAINING_TABLES = ("feeds", "trips", "routes", "stop_times")
_TIMETABLE_TABLES = ("trips", "calendar", "stop_times")


def run_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each trip's run time from its length, stop count, departure hour and mode."""
    return run_times.run_time_model(*read_tables(spark, folder, *_TRAINING_TABLES))


def transport_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each route's transport mode from its timetable."""
    features = route_kinds.timetable_features(
        *read_tables(spark, folder, *_TRAINING_TABLES)
    )
    return route_kinds.transport_type_model(features)


def junk_route_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how closely each route's timetable resembles a minibus placeholder timetable."""
    features = route_kinds.timetable_features(
        *read_tables(spark, folder, *_TRAINING_TABLES)
    )
    return route_kinds.junk_route_scores(features)


def route_service_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster routes by service profile, such as all-day, peak-only and night service."""
    return daily_shapes.route_service_clusters(
        *read_tables(spark, folder, *_TIMETABLE_TABLES)
    )


def fitted_time_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Fit four time bands to each network's departures."""
    return daily_shapes.fitted_time_bands(
        *read_tables(spark, folder, *_TIMETABLE_TABLES)
    )


def route_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forecast and published weekday trips in each publisher's latest snapshot."""
    tables = read_tables(spark, folder, "feeds", "trips", "calendar", "routes")
    return forecasts.route_volume_forecast(*tables)


def route_profile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank routes by outlier score, based on speed, length, headway and weekend service."""
    tables = read_tables(spark, folder, "trips", "calendar", "routes", "stop_times")
    return outliers.route_profile_outliers(*tables)
