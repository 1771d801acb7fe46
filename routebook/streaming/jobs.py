"""Base class for the Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from routebook.schemas import TABLE_SCHEMAS, to_ddl


class StreamJob(ABC):
    """Streams the files of one ``source`` table, storing its checkpoint and output in ``folder``."""

    source: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        landing_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int = 1000,
    ) -> StreamingQuery:
        """Start streaming the Parquet files in ``landing_path``, resuming from the checkpoint.

        With a ``trigger_interval`` such as ``"5 minutes"``, the job keeps polling. Otherwise it
        processes all available files and stops.
        """
        stream_df = (
            self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[self.source]))
            .option("maxFilesPerTrigger", files_per_batch)
            # By default, Spark ignores files more than a week older than the newest it has seen.
            .option("maxFileAge", "36500d")
            .parquet(landing_path)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_path: str, files_per_batch: int = 1000) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(landing_path, files_per_batch=files_per_batch).awaitTermination()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``, for example with a stateful aggregation."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""
