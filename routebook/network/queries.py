"""Entry points that run the network analyses on a folder of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from routebook.network import importance, journeys, structure
from routebook.sources.tables import read_table, read_tables

_TIMETABLE_TABLES = ("trips", "calendar", "stop_times")


def stop_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """List each route's distinct stop sequences: its main pattern, short turns and variants."""
    return structure.stop_patterns(*read_tables(spark, folder, "trips", "stop_times"))


def route_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of routes that share stop-to-stop segments."""
    return structure.route_overlap(*read_tables(spark, folder, "trips", "stop_times"))


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of each network."""
    return structure.network_components(
        *read_tables(spark, folder, "trips", "stop_times")
    )


def station_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster nearby stops into stations."""
    return structure.station_clusters(read_table(spark, folder, "stops"))


def fewest_rides_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum number of rides from a network's main interchange to each stop."""
    return journeys.fewest_rides_from_hub(
        *read_tables(spark, folder, "trips", "stop_times")
    )


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the earliest arrival at each stop, leaving the busiest stop at 08:00 on a Monday."""
    return journeys.earliest_arrivals(*read_tables(spark, folder, *_TIMETABLE_TABLES))


def stop_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Score stops by PageRank, weighted by the number of scheduled trip legs."""
    return importance.stop_importance(read_table(spark, folder, "stop_times"))
