"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

# Timetables compress so well that a default 128 MB row group would be too large for one task.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Active config overrides: (session, setting) -> (reference count, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_conf_overrides_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory under ``spark.checkpoint.dir``.

    A local session falls back to a temporary directory. On a cluster the setting is required,
    because a node-local directory is not visible to all executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="routebook-"))
    return sc.getCheckpointDir()


def generate_run_id() -> str:
    """Return a unique ID that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{generate_run_id()}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so downstream steps can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a ``path`` that must not exist yet, and read it back."""
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path, partitionBy=partition)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchFolder:
    """A directory of temporary Parquet tables scoped to a single job."""

    def __init__(self, spark: SparkSession, path: str, job: ExitStack):
        self.path, self._states = path, []
        shuffle_cleanup_override = holding(spark, _SHUFFLE_CLEANUP_CONF, "true")
        self._release_shuffles = cache(
            lambda: job.enter_context(shuffle_cleanup_override)
        )

    def save(self, df: DataFrame, partition: str | None = None) -> DataFrame:
        """Write ``df`` and read it back, truncating its lineage and giving accurate size statistics.

        Iterative jobs use this instead of a checkpoint, whose size estimate compounds at every join.
        """
        return write_table(df, f"{self.path}/{generate_run_id()}", partition)

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Like ``save``, but delete the previous iteration's output to keep disk usage bounded."""
        self._states.append(f"{self.path}/{generate_run_id()}")
        saved_df = write_table(state_df, self._states[-1])
        if len(self._states) > 1:
            file_system, previous_path = resolve_hadoop_path(
                state_df.sparkSession, self._states.pop(0)
            )
            file_system.delete(previous_path, True)
        return saved_df

    def settle(self, df: DataFrame) -> DataFrame:
        """Like ``save``, but have Spark clean up the shuffle files for ``df`` immediately.

        They otherwise remain until garbage collection, so large shuffles would accumulate on disk.
        The first call enables shuffle cleanup for the whole session until the job ends.
        """
        self._release_shuffles()
        return self.save(df)

    def bucket(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like ``settle``, but bucket by ``keys`` so later joins on them need not reshuffle ``df``."""
        spark = df.sparkSession
        table_name = f"routebook_scratch_{uuid.uuid4().hex}"
        limit_settings = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        num_buckets = min(int(spark.conf.get(setting)) for setting in limit_settings)
        writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
        self._release_shuffles()
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{self.path}/{table_name}",
            **_SMALL_ROW_GROUP_OPTIONS,
        )
        # Bucketing metadata requires a catalog entry, which can be dropped once the table is resolved.
        bucketed_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df


@contextmanager
def holding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session-level Spark setting.

    Overrides are reference-counted, so the last job to exit restores the original value.
    """
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get((spark, setting)) or (
            0,
            spark.conf.get(setting),
        )
        _conf_overrides[spark, setting] = ref_count + 1, original_value
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_value = _conf_overrides.pop((spark, setting))
            if ref_count > 1:
                _conf_overrides[spark, setting] = ref_count - 1, original_value
            else:
                spark.conf.set(setting, original_value)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a new scratch directory and delete it on exit."""
    scratch_dir = new_temp_path(spark, "scratch")
    try:
        with ExitStack() as exit_stack:
            yield ScratchFolder(spark, scratch_dir, exit_stack)
    finally:
        file_system, path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


def run_concurrently(spark: SparkSession, job: Callable, items: Sequence) -> list:
    """Run ``job`` on a small number of items, one thread each, so they share the cluster."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each table as Parquet to a new subdirectory named after it."""
    run_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), list(tables)
    )


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``, which may be a glob pattern."""
    file_system, pattern = resolve_hadoop_path(spark, location)
    return bool(file_system.globStatus(pattern))


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, using Spark's default scheme and host."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def glob_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified URIs matching a glob, or raise Spark's read error if none match."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    if not (statuses := file_system.globStatus(path)):
        spark.read.load(pattern, "binaryFile")
    return [status.getPath().toUri().toASCIIString() for status in statuses or []]


def to_spark_path(uri: str) -> str:
    """Convert a file ``uri`` to a Spark reader path: percent-decode it and escape glob characters."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def mark(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty marker file named ``marker`` in ``folder``."""
    file_system, path = resolve_hadoop_path(spark, f"{folder}/{marker}")
    file_system.create(path).close()


def list_subfolders_with_marker(
    spark: SparkSession, folder: str, marker: str
) -> list[str]:
    """Return the sorted names of the subdirectories that contain a file named ``marker``."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/*/{marker}")
    statuses = file_system.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)
