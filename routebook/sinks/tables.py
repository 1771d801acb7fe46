"""Partitioned Parquet tables that are updated by rewriting only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from routebook.functions.expressions import quoted
from routebook.operators.columns import stamp_snapshot
from routebook.operators.skew import lookup, estimate_task_count
from routebook.schemas import FEED_KEY
from routebook.workspace import (
    exists,
    resolve_hadoop_path,
    holding,
    mark,
    list_subfolders_with_marker,
    materialize,
    generate_run_id,
    write_tables,
)

# Partition columns for tables without a natural one. Consecutive ids share a bucket, so a growing
# table gets more buckets rather than larger ones, and a batch of new feeds affects only a few.
FEED_BUCKET_SQL = "int(pmod(feed_id DIV 256, 65536)) AS bucket"
PUBLISHER_BUCKET_SQL = "int(pmod(publisher_id DIV 32, 65536)) AS bucket"

# Up to this many partitions are read by explicit path, which avoids listing the whole table.
_MAX_NAMED_PARTITIONS = 1000

# A partition's weight is its size in bytes plus a per-file cost. Small ones are not worth compacting.
_FILE_OPEN_COST_BYTES = 1 << 20
_LIGHT_PARTITION = 16 << 20

# Concurrent writers let a task write up to this many partitions without sorting its rows.
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "8"

UpdateFn = Callable[[DataFrame], DataFrame]


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    reader = spark.read.schema(schema)
    return (
        reader.options(**options).parquet(path)
        if exists(spark, path)
        else reader.parquet()
    )


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Idempotently append the rows whose ``keys`` are not already in the table."""
    existing_df = read_if_present(df.sparkSession, path, df.schema)
    df.join(existing_df, list(keys), "left_anti").write.parquet(path, mode="append")


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged.

    ``df`` should already be materialized. Salted range partitioning balances the tasks, so a
    small partition becomes one file and a large one is written by many tasks.
    """
    num_salts = max(df.rdd.getNumPartitions(), 1)
    salt = expr(f"pmod(xxhash64({', '.join(map(quoted, df.columns))}), {num_salts})")
    _overwrite_partitions(
        df.repartitionByRange(estimate_task_count(df), partition_col, salt),
        path,
        partition_col,
    )


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    writer = df.write.partitionBy(partition_col).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")


def write_snapshot(
    report_df: DataFrame, path: str, date_source: DataFrame | date | None = None
) -> None:
    """Write a report partitioned by the snapshot date that ``stamp_snapshot`` assigns.

    Given a single date, a rerun overwrites that partition. Given a ``feeds`` table, only the rows
    of those feeds are replaced, and report rows for any other feed are dropped.
    """
    snapshot_df = stamp_snapshot(report_df, date_source)
    if not isinstance(date_source, DataFrame):
        overwrite_partitions(materialize(snapshot_df), path, "snapshot_date")
        return
    table = PartitionedTable(
        report_df.sparkSession, path, snapshot_df.schema, "snapshot_date"
    )
    table.replace_feeds(date_source, snapshot_df.filter("snapshot_date IS NOT NULL"))


@dataclass(frozen=True)
class AtomicLoadStore:
    """A group of append-only tables that are committed together atomically.

    Each load is written to a new subfolder, followed by a commit marker. Readers only see
    committed loads.
    """

    spark: SparkSession
    folder: str

    def add(self, **tables: DataFrame) -> None:
        """Append to all the named tables atomically. An interrupted load adds nothing."""
        load_path = f"{self.folder}/{generate_run_id()}"
        write_tables(self.spark, tables, load_path)
        mark(self.spark, load_path, "_LOADED")

    def read(self, name: str, schema: str) -> DataFrame:
        """Read one table across all committed loads."""
        load_ids = list_subfolders_with_marker(self.spark, self.folder, "_LOADED")
        paths = [f"{self.folder}/{load_id}/{name}" for load_id in load_ids]
        return self.spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class PartitionedTable:
    """A plain partitioned Parquet table that supports one writer at a time.

    The ``partition`` column must have low cardinality, such as dates or buckets. Spark swaps
    partitions one by one, so new data is first staged under ``_pending``. If the application
    fails during the swap, the next update completes it before reading anything.

    Set ``clustered`` if each task of an update holds few partitions, so the swap needs no shuffle
    or sort. Clustered updates that only fill empty partitions cannot lose data and skip staging.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition: str
    clustered: bool = False

    def read(self, partitions: list | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        prune_by_path = (
            partitions is not None and len(partitions) <= _MAX_NAMED_PARTITIONS
        )
        partition_glob = (
            "{" + ",".join(map(str, partitions)) + "}" if prune_by_path else "*"
        )
        df = read_if_present(
            self.spark, self._folder(partition_glob), self.schema, basePath=self.path
        )
        return (
            df
            if prune_by_path or not partitions
            else df.filter(df[self.partition].isin(partitions))
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self.partition).distinct().collect()]

    def replace(self, partitions: list, update_fn: UpdateFn) -> None:
        """Overwrite ``partitions`` with ``update_fn`` applied to their existing rows, if any."""
        self.recover()
        if not partitions:
            return
        existing_df = self.read(partitions)
        updated_df = update_fn(existing_df).selectExpr(
            *map(quoted, existing_df.columns)
        )
        is_new = existing_df.isEmpty()
        if is_new and self.clustered:
            self._write(updated_df)
            return
        staging_path = f"{self.path}/_pending/{generate_run_id()}"
        updated_df.write.parquet(staging_path)
        if not is_new:
            staged_partitions = self.partitions_of(
                self.spark.read.schema(self.schema).parquet(staging_path)
            )
            for value in set(partitions) - set(staged_partitions):
                mark(self.spark, f"{staging_path}/_emptied/{value}", "_EMPTY")
        mark(self.spark, staging_path, "_READY")
        self._apply(staging_path)
        file_system, hadoop_path = resolve_hadoop_path(self.spark, staging_path)
        file_system.delete(hadoop_path, True)

    def rewrite(self, affected_df: DataFrame, update_fn: UpdateFn) -> list:
        """Call ``replace`` on the partitions present in ``affected_df`` and return their values."""
        partitions = self.partitions_of(affected_df)
        self.replace(partitions, update_fn)
        return partitions

    def merge(self, df: DataFrame, combine_fn: UpdateFn) -> list:
        """Rewrite the affected partitions, applying ``combine_fn`` to existing rows plus ``df``."""
        return self.rewrite(
            df,
            lambda existing_df: combine_fn(
                existing_df.union(df.selectExpr(*existing_df.columns))
            ),
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list:
        """Upsert ``df`` on the non-null ``keys`` and return the affected partitions."""
        df = materialize(df)
        return self.rewrite(
            df,
            lambda existing_df: lookup(existing_df, df, keys, "left_anti").unionByName(
                df
            ),
        )

    def replace_feeds(self, feeds: DataFrame, df: DataFrame) -> list:
        """Replace all existing rows of ``feeds`` with ``df``, leaving other feeds unchanged."""
        return self.rewrite(
            feeds,
            lambda existing_df: lookup(
                existing_df, feeds, FEED_KEY, "left_anti"
            ).unionByName(df),
        )

    def accumulate(
        self, df: DataFrame, combine_fn: UpdateFn, affected_df: DataFrame | None = None
    ) -> None:
        """Append ``df`` to a merge-on-read table whose readers apply ``combine_fn`` per key.

        A partition is only compacted once it has doubled since its last compaction, so the
        amortized cost scales with the rows added rather than the table size. ``df`` is evaluated
        twice, unless ``affected_df`` provides a cheaper source of the same partition values.
        """
        self.recover()
        df.hint("rebalance", self.partition).write.parquet(
            self.path, "append", self.partition
        )

        def needs_compaction(partition) -> bool:
            recorded_weights = list_subfolders_with_marker(
                self.spark, f"{self._folder(partition)}/_weight", "_NOTED"
            )
            return self._weight(partition) > 2 * max(
                [_LIGHT_PARTITION, *map(int, recorded_weights)]
            )

        to_compact = list(
            filter(
                needs_compaction,
                self.partitions_of(df if affected_df is None else affected_df),
            )
        )
        self.replace(to_compact, combine_fn)
        for partition in to_compact:
            weight_path = f"{self._folder(partition)}/_weight/{self._weight(partition)}"
            mark(self.spark, weight_path, "_NOTED")

    def recover(self) -> None:
        """Complete any staged update that was interrupted during the partition swap."""
        staging_root = f"{self.path}/_pending"
        for run_id in list_subfolders_with_marker(self.spark, staging_root, "_READY"):
            if not exists(self.spark, f"{staging_root}/{run_id}/_APPLIED"):
                self._apply(f"{staging_root}/{run_id}")

    def _apply(self, staging_path: str) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(staging_path)
        self._write(staged_df)
        # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
        for value in list_subfolders_with_marker(
            self.spark, f"{staging_path}/_emptied", "_EMPTY"
        ):
            empty_df = staged_df.drop(self.partition).limit(0)
            empty_df.write.parquet(self._folder(value), mode="overwrite")
        mark(self.spark, staging_path, "_APPLIED")

    def _write(self, df: DataFrame) -> None:
        if not self.clustered:
            overwrite_partitions(df, self.path, self.partition)
            return
        with holding(self.spark, *_CONCURRENT_WRITERS_CONF):
            _overwrite_partitions(df, self.path, self.partition)

    def _folder(self, partition) -> str:
        return f"{self.path}/{self.partition}={partition}"

    def _weight(self, partition) -> int:
        file_system, partition_path = resolve_hadoop_path(
            self.spark, self._folder(partition)
        )
        summary = file_system.getContentSummary(partition_path)
        return summary.getLength() + _FILE_OPEN_COST_BYTES * summary.getFileCount()
