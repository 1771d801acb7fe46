"""Read the timetable Parquet tables stored in a folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from routebook.schemas import TABLE_SCHEMAS, to_ddl
from routebook.workspace import exists


def empty_route_attributes(spark: SparkSession) -> DataFrame:
    """Return an empty ``routedata`` table, for users with no route attributes."""
    return spark.createDataFrame(
        [], "publisher_id bigint, row_no bigint, route_id string"
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Only ``routedata`` is optional and has no fixed schema."""
    path = f"{folder}/{name}.parquet"
    if name == "routedata":
        return (
            spark.read.parquet(path)
            if exists(spark, path)
            else empty_route_attributes(spark)
        )
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, folder, name) for name in names]


@dataclass(frozen=True)
class Timetables:
    """The input tables of the three route reports."""

    feeds: DataFrame
    trips: DataFrame
    calendar: DataFrame
    routes: DataFrame
    stop_times: DataFrame
    routedata: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Timetables":
        """Read all input tables from ``folder``."""
        return cls(*read_tables(spark, folder, *cls.__dataclass_fields__))
