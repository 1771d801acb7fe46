"""Store one service volume report per publisher and day."""

from pyspark.sql import DataFrame, SparkSession

from routebook.operators.skew import lookup
from routebook.operators.snapshots import SNAPSHOT_COLUMNS, filter_to_feeds, snapshots
from routebook.operators.volume import DAY_COUNT_COLUMNS, DAY_TOTAL_COLUMNS
from routebook.plans.reports import VOLUME_COLUMNS, service_volume_report
from routebook.schemas import FEED_KEY, PUBLISHER_DAY_KEY, to_ddl
from routebook.sinks.tables import PartitionedTable
from routebook.workspace import materialize

_SCHEMA = (
    "publisher_id bigint, snapshot_date date, fetched_at timestamp, feed_id bigint, "
    "row_no bigint, route_id string, route_short_name string, transport_type string, "
    + to_ddl(dict.fromkeys([*DAY_COUNT_COLUMNS, *DAY_TOTAL_COLUMNS], "bigint"))
)


class ReportHistory:
    """A table, partitioned by day, holding the report of each publisher's latest fetch that day.

    Each stored report has a marker row with a null ``row_no`` that identifies its source fetch, so
    a late-arriving older fetch cannot overwrite a newer one, even if the newer feed has no routes.
    Loads are idempotent, and the result does not depend on how feeds are batched or ordered.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _SCHEMA, "snapshot_date")

    def load(
        self, feeds: DataFrame, trips: DataFrame, calendar: DataFrame, routes: DataFrame
    ) -> None:
        """Upsert the report of each publisher and day for which ``feeds`` has a newer snapshot.

        Reports are computed only for those snapshots.
        """
        self._table.recover()
        partitions = self._table.partitions_of(feeds)
        existing_snapshots = (
            self._table.read(partitions)
            .filter("row_no IS NULL")
            .select(*SNAPSHOT_COLUMNS)
        )
        new_snapshots = materialize(
            snapshots(
                feeds.select(*SNAPSHOT_COLUMNS).unionByName(existing_snapshots)
            ).join(existing_snapshots, SNAPSHOT_COLUMNS, "left_anti")
        )

        def upsert_reports(existing_df: DataFrame) -> DataFrame:
            report = service_volume_report(
                *filter_to_feeds(new_snapshots, trips, calendar, routes)
            )
            return (
                lookup(existing_df, new_snapshots, PUBLISHER_DAY_KEY, "left_anti")
                .unionByName(lookup(report, new_snapshots, FEED_KEY))
                .unionByName(new_snapshots, allowMissingColumns=True)
            )

        self._table.rewrite(new_snapshots, upsert_reports)

    def read(self) -> DataFrame:
        """Return the stored reports, with ``publisher_id`` and ``snapshot_date``."""
        return (
            self._table.read()
            .filter("row_no IS NOT NULL")
            .select(*PUBLISHER_DAY_KEY, "feed_id", *VOLUME_COLUMNS)
        )
