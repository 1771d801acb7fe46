"""Summary and sampling queries that run on a folder of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from routebook.estimates import sampling, summaries
from routebook.sources.tables import read_tables


def headway_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weekday headway quantiles per mode and time band across all stored feeds."""
    tables = read_tables(spark, tables_dir, "trips", "calendar", "routes", "stop_times")
    return summaries.headway_quantiles(*tables)


def distinct_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct stops and departures per publisher."""
    return summaries.distinct_service(
        *read_tables(spark, tables_dir, "feeds", "stop_times")
    )


def heavy_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the stops that account for a large share of each publisher's stop times."""
    return summaries.heavy_stops(*read_tables(spark, tables_dir, "feeds", "stop_times"))


def stratified_trip_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of Monday trips, stratified by route and time band."""
    tables = read_tables(spark, tables_dir, "trips", "calendar", "stop_times")
    return sampling.stratified_trip_sample(*tables)
