"""Extract archives once into typed tables shared by all downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from routebook.operators.skew import lookup
from routebook.operators.snapshots import filter_to_feeds
from routebook.schemas import FEED_KEY, FEED_FILE_SCHEMAS, TABLE_SCHEMAS, to_ddl
from routebook.sinks.tables import AtomicLoadStore, read_if_present
from routebook.sources.archives import (
    FAULT_COLUMNS,
    NEEDED_COLUMNS,
    VERDICT_COLUMNS,
    faults,
    typed_members,
    unpack,
)
from routebook.workspace import materialize, run_concurrently


class ArchiveStore:
    """Store for the ``calendar``, ``routes``, ``trips`` and ``stop_times`` of loaded archives.

    Loads are atomic: an archive is written to all four tables or to none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._loads = AtomicLoadStore(spark, folder)

    def load(self, archives: DataFrame) -> None:
        """Load new archives, skipping any that were previously accepted or rejected."""
        new_archives = _filter_new_archives(archives, self.verdicts())
        if new_archives is None:
            return
        with unpack(
            new_archives, typed_members(*NEEDED_COLUMNS, all_columns=True)
        ) as unpacked:
            validation_results = unpacked.verdicts
            self._loads.add(
                **unpacked.tables,
                verdicts=validation_results,
                quarantine=faults(validation_results),
            )

    def table(self, name: str) -> DataFrame:
        """Read one of the four tables, with ``archive_id`` and ``row_no`` as leading columns."""
        return self._loads.read(
            name, f"archive_id bigint, row_no bigint, {to_ddl(FEED_FILE_SCHEMAS[name])}"
        )

    def verdicts(self) -> DataFrame:
        """Return the validation status and record count of each file in every processed archive."""
        return self._loads.read("verdicts", to_ddl(VERDICT_COLUMNS))

    def quarantine(self) -> DataFrame:
        """Return the rejected archives, with each invalid file and its rejection reason."""
        return self._loads.read("quarantine", to_ddl(FAULT_COLUMNS))


def add_feeds(archives: DataFrame, folder: str) -> DataFrame:
    """Append new archives to the analysis tables in ``folder``, using the archive id as feed id.

    Stops, frequencies and calendar exceptions are also loaded when present. The ``feeds`` table
    is written last, and each table skips feeds it already contains, so an interrupted run is
    safe to retry. Returns the archive members that failed validation.
    """
    spark = archives.sparkSession

    def read_existing(name: str) -> DataFrame:
        return read_if_present(
            spark, f"{folder}/{name}.parquet", to_ddl(TABLE_SCHEMAS[name])
        )

    new_archives = _filter_new_archives(
        archives, read_existing("feeds").selectExpr("feed_id AS archive_id")
    )
    if new_archives is None:
        return spark.createDataFrame([], to_ddl(FAULT_COLUMNS))
    with unpack(
        new_archives, typed_members(*FEED_FILE_SCHEMAS, all_columns=True)
    ) as unpacked:
        tables = unpacked.as_feeds()
        existing_tables = dict(
            zip(tables, filter_to_feeds(tables["feeds"], *map(read_existing, tables)))
        )

        def append_table(name: str) -> None:
            new_rows = lookup(
                tables[name],
                existing_tables[name].select(*FEED_KEY).distinct(),
                FEED_KEY,
                "left_anti",
            )
            new_rows.select(*TABLE_SCHEMAS[name]).write.parquet(
                f"{folder}/{name}.parquet", mode="append"
            )

        run_concurrently(spark, append_table, list(FEED_FILE_SCHEMAS))
        append_table("feeds")
    return faults(unpacked.verdicts)


def _filter_new_archives(archives: DataFrame, processed: DataFrame) -> DataFrame | None:
    """Return the archives whose id is not in ``processed``, or None if there are none."""
    new_ids = materialize(
        archives.select("archive_id").join(processed, "archive_id", "left_anti")
    )
    if new_ids.isEmpty():
        return None
    # Compare ids first to avoid reading the content of most already processed archives.
    return filter_to_feeds(new_ids, archives, key="archive_id")[0]
