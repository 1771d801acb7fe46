"""Build a SparkSession tuned for timetable jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE use a shuffled hash join when the build side fits, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Aggregated sets and sketches are small, so many fit in memory before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Cap listing tasks: with many small feed folders, task startup overhead would dominate.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Timetables compress to a few bytes per row, so even small inputs benefit from several tasks.
    "spark.sql.files.openCostInBytes": "192k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Loops, batches and related reports repeat the same stages, so let them reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs a dozen JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``, overridden by ``conf``.

    The library gives the same results on any session; these settings only affect performance.
    """
    builder = SparkSession.builder.appName("routebook").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
