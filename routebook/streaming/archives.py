"""Streaming job that builds daily reports from incoming archives."""

from pyspark.sql import DataFrame, SparkSession

from routebook.plans.history import ReportHistory
from routebook.schemas import to_ddl
from routebook.sinks.tables import append_new_rows, read_if_present
from routebook.sources.archives import FAULT_COLUMNS, faults, typed_members, unpack
from routebook.streaming.jobs import StreamJob
from routebook.workspace import materialize


class ArchiveReports(StreamJob):
    """Maintains the service volume report for the latest valid archive per publisher and day."""

    source = "feed_archives"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = ReportHistory(spark, f"{folder}/reports")

    def apply(self, batch_df: DataFrame) -> None:
        with unpack(batch_df, typed_members("trips", "calendar", "routes")) as unpacked:
            rejected_df = faults(unpacked.verdicts)
            append_new_rows(
                rejected_df, f"{self.folder}/quarantine", ["archive_id", "member"]
            )
            tables = unpacked.as_feeds()
            self._history.load(materialize(tables.pop("feeds")), **tables)

    def read(self) -> DataFrame:
        return self._history.read().withColumnRenamed("feed_id", "archive_id")

    def quarantine(self) -> DataFrame:
        """Return the quarantined archives, with each invalid member and its rejection reason."""
        return read_if_present(
            self.spark, f"{self.folder}/quarantine", to_ddl(FAULT_COLUMNS)
        )
