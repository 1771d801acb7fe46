"""Track route name, mode and weekday volume as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession

from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import lookup
from routebook.operators.snapshots import (
    SNAPSHOT_COLUMNS,
    filter_to_feeds,
    link_snapshots,
)
from routebook.operators.volume import weekday_volumes
from routebook.schemas import FEED_KEY, PUBLISHER_KEY, PUBLISHER_ROUTE_KEY
from routebook.sinks.tables import PUBLISHER_BUCKET_SQL, PartitionedTable
from routebook.workspace import materialize

_TRACKED_COLUMNS = ["route_short_name", "transport_type", "volume"]
_VERSION_COLUMNS = [
    *PUBLISHER_ROUTE_KEY,
    "version",
    "valid_from",
    "valid_to",
    *_TRACKED_COLUMNS,
]
_SPAN_COLUMNS = [*PUBLISHER_ROUTE_KEY, *_TRACKED_COLUMNS, "snapshot_date", "next_date"]
_SCHEMA = (
    "publisher_id bigint, route_id string, version int, valid_from date, valid_to date, "
    "route_short_name string, transport_type string, volume bigint, "
    "snapshot_date date, fetched_at timestamp, feed_id bigint, bucket int"
)


class RouteVersions:
    """SCD2 table with one row per route and run of consecutive snapshots without changes.

    The table also holds a marker row with a null ``route_id`` for each merged snapshot. Markers
    and versions together can reconstruct every stored day, so a late-arriving or refetched
    snapshot can split or merge versions without rereading earlier feeds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _SCHEMA, "bucket")

    def load(
        self, feeds: DataFrame, trips: DataFrame, calendar: DataFrame, routes: DataFrame
    ) -> None:
        """Merge ``feeds``, recomputing the versions of publishers that have a new snapshot."""
        self._table.recover()
        buckets = self._table.partitions_of(feeds.selectExpr(PUBLISHER_BUCKET_SQL))
        known_snapshots = (
            self._table.read(buckets)
            .filter("route_id IS NULL")
            .select(*SNAPSHOT_COLUMNS)
        )
        linked_snapshots = materialize(
            link_snapshots(
                known_snapshots.unionByName(feeds.select(*SNAPSHOT_COLUMNS))
            ).join(
                known_snapshots.select("*", *aliased_columns(is_known="true")),
                SNAPSHOT_COLUMNS,
                "left",
            )
        )
        new_snapshots = linked_snapshots.filter("is_known IS NULL")

        def merge_versions(existing: DataFrame) -> DataFrame:
            changed_publishers = new_snapshots.groupBy(*PUBLISHER_KEY).agg(
                *aliased_columns(first_new="min(snapshot_date)")
            )
            publisher_snapshots = linked_snapshots.join(
                changed_publishers, PUBLISHER_KEY
            )
            volumes = weekday_volumes(
                *filter_to_feeds(new_snapshots, trips, calendar, routes)
            )
            spans = _stored_spans(existing, publisher_snapshots).union(
                lookup(volumes, new_snapshots, FEED_KEY).select(*_SPAN_COLUMNS)
            )
            return (
                _merge_spans(spans)
                .unionByName(
                    publisher_snapshots.select(*SNAPSHOT_COLUMNS),
                    allowMissingColumns=True,
                )
                .selectExpr("*", PUBLISHER_BUCKET_SQL)
                .unionByName(
                    lookup(existing, changed_publishers, PUBLISHER_KEY, "left_anti")
                )
            )

        self._table.rewrite(
            new_snapshots.selectExpr(PUBLISHER_BUCKET_SQL), merge_versions
        )

    def read(self) -> DataFrame:
        """Return the route versions. ``valid_to`` is exclusive, and null for current versions."""
        return (
            self._table.read().filter("route_id IS NOT NULL").select(*_VERSION_COLUMNS)
        )


def _stored_spans(existing: DataFrame, publisher_snapshots: DataFrame) -> DataFrame:
    """Convert existing versions into the spans that are still valid for ``publisher_snapshots``.

    A version remains a single span up to the first new snapshot date. Beyond that date, which only
    applies to late-arriving feeds, it is split into one span per snapshot that was not refetched.
    """
    versions = existing.filter("route_id IS NOT NULL").select(*_VERSION_COLUMNS)
    spans_before = (
        lookup(
            versions,
            publisher_snapshots.filter("snapshot_date = first_new"),
            PUBLISHER_KEY,
        )
        .filter("valid_from < first_new")
        .selectExpr(
            *PUBLISHER_ROUTE_KEY,
            *_TRACKED_COLUMNS,
            "valid_from",
            "least(valid_to, first_new)",
        )
    )
    spans_after = (
        lookup(
            versions,
            publisher_snapshots.filter("is_known AND snapshot_date > first_new"),
            PUBLISHER_KEY,
        )
        .filter(
            "snapshot_date >= valid_from AND (snapshot_date < valid_to) IS NOT FALSE"
        )
        .select(*_SPAN_COLUMNS)
    )
    return spans_after.union(spans_before)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge contiguous, unchanged spans into versions. Expects at most one per route and day."""
    window_sql = "OVER (PARTITION BY publisher_id, route_id ORDER BY snapshot_date)"
    tracked_sql = f"struct({', '.join(_TRACKED_COLUMNS)})"
    is_continuation_sql = f"lag(next_date) {window_sql} <=> snapshot_date AND lag({tracked_sql}) {window_sql} <=> {tracked_sql}"
    return (
        spans.select("*", *aliased_columns(continues=is_continuation_sql))
        .select(
            "*", *aliased_columns(version=f"int(count_if(NOT continues) {window_sql})")
        )
        .groupBy(*PUBLISHER_ROUTE_KEY, "version", *_TRACKED_COLUMNS)
        .agg(
            *aliased_columns(
                valid_from="min(snapshot_date)",
                valid_to="max_by(next_date, snapshot_date)",
            )
        )
    )
