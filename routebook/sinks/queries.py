"""Entry points that build reports from a folder of stored tables and write them out."""

from pyspark.sql import DataFrame, SparkSession

from routebook.operators.skew import lookup
from routebook.plans.reports import service_volume_report
from routebook.schemas import FEED_KEY
from routebook.sinks import tables
from routebook.sources.tables import read_tables
from routebook.workspace import new_temp_path


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write each dated feed's service volume report by snapshot date, and read it back."""
    feeds, *inputs = read_tables(spark, folder, "feeds", "trips", "calendar", "routes")
    report = lookup(service_volume_report(*inputs), feeds, FEED_KEY, "left_semi")
    path = new_temp_path(spark, "snapshots")
    tables.write_snapshot(report, path, feeds)
    return tables.read_if_present(
        spark, path, f"{report.schema.toDDL()}, snapshot_date date"
    )
