"""Streaming jobs on the ``feeds`` table. A feed's other tables must be written before its row."""

from pyspark.sql import DataFrame, SparkSession

from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import lookup
from routebook.operators.snapshots import (
    COMPARISON_KEY,
    SNAPSHOT_COLUMNS,
    comparison_sides,
    earlier,
    later,
    filter_to_feeds,
    link_snapshots,
)
from routebook.operators.volume import weekday_volumes
from routebook.schemas import (
    FEED_KEY,
    PUBLISHER_KEY,
    PUBLISHER_DAY_KEY,
    PUBLISHER_ROUTE_KEY,
)
from routebook.sinks.tables import PUBLISHER_BUCKET_SQL, PartitionedTable
from routebook.sources.tables import read_tables
from routebook.streaming.jobs import StreamJob
from routebook.workspace import materialize


class _RouteVolumeJob(StreamJob):
    """Base class for jobs that enrich feeds with route volumes from the ``tables`` folder."""

    source = "feeds"
    schema: str

    def __init__(self, spark: SparkSession, folder: str, tables: str):
        super().__init__(spark, folder)
        self._tables = tables
        self._stored = PartitionedTable(
            spark, f"{folder}/table", f"{self.schema}, bucket int", "bucket"
        )

    def _with_volumes(self, feeds: DataFrame) -> DataFrame:
        """Join ``feeds`` to per-route volumes, rereading the tables to pick up new files."""
        tables = read_tables(self.spark, self._tables, "trips", "calendar", "routes")
        return lookup(
            weekday_volumes(*filter_to_feeds(feeds, *tables)), feeds, FEED_KEY
        )


class CurrentRoutes(_RouteVolumeJob):
    """Maintains the latest state of every route ever published, and whether it is still active.

    A row with a null ``route_id`` tracks each publisher's latest feed, which may have no routes.
    """

    schema = (
        "publisher_id bigint, route_id string, first_seen date, last_seen date, "
        "fetched_at timestamp, feed_id bigint, route_short_name string, transport_type string, "
        "volume bigint"
    )

    def apply(self, batch_df: DataFrame) -> None:
        seen_date_exprs = ("snapshot_date AS first_seen", "snapshot_date AS last_seen")
        feeds = materialize(
            batch_df.selectExpr("*", PUBLISHER_BUCKET_SQL, *seen_date_exprs)
        )
        updates_df = self._with_volumes(feeds).unionByName(
            feeds, allowMissingColumns=True
        )
        route_state_sql = "struct(last_seen, fetched_at, feed_id, route_short_name, transport_type, volume)"
        self._stored.merge(
            materialize(updates_df),
            lambda df: df.groupBy("bucket", *PUBLISHER_ROUTE_KEY)
            .agg(
                *aliased_columns(
                    first_seen="min(first_seen)", latest=f"max({route_state_sql})"
                )
            )
            .select("*", "latest.*"),
        )

    def read(self) -> DataFrame:
        state_df = self._stored.read()
        latest_feeds = state_df.filter("route_id IS NULL").selectExpr(
            "publisher_id", "feed_id AS last_id"
        )
        return lookup(
            state_df.filter("route_id IS NOT NULL"), latest_feeds, PUBLISHER_KEY
        ).selectExpr(
            *PUBLISHER_ROUTE_KEY,
            "feed_id",
            "route_short_name",
            "transport_type",
            "volume",
            "first_seen",
            "last_seen",
            "feed_id = last_id AS active",
        )


class VolumeAlertStream(_RouteVolumeJob):
    """Maintains alerts for routes whose Monday trips dropped sharply since the previous snapshot.

    Rows with a null ``route_id`` record the pair of feeds compared for each day. When a late or
    re-downloaded feed changes that pair, the day's alerts are retracted and recomputed.
    """

    schema = (
        "publisher_id bigint, snapshot_date date, route_id string, previous_date date, "
        "volume_before bigint, volume_after bigint, "
        "fetched_at timestamp, feed_id bigint, previous_feed_id bigint"
    )
    is_sharp_cut = "volume_before >= 10 AND 4 * volume_after <= 3 * volume_before"

    def apply(self, batch_df: DataFrame) -> None:
        feeds = materialize(batch_df.select(*SNAPSHOT_COLUMNS))
        buckets = feeds.selectExpr(PUBLISHER_BUCKET_SQL)
        self._stored.rewrite(
            buckets, lambda existing_df: self._revise(existing_df, feeds)
        )

    def _revise(self, existing_df: DataFrame, feeds: DataFrame) -> DataFrame:
        existing_pairs = existing_df.filter("route_id IS NULL")
        current_pairs = link_snapshots(
            existing_pairs.select(*SNAPSHOT_COLUMNS).union(feeds)
        ).drop("next_date")
        changed_pairs = materialize(
            current_pairs.subtract(existing_pairs.select(*current_pairs.columns))
        )
        alerts = (
            self._with_volumes(comparison_sides(changed_pairs))
            .groupBy(*COMPARISON_KEY, "route_id")
            .agg(
                *aliased_columns(
                    volume_before=earlier("volume"), volume_after=later("volume")
                )
            )
            .fillna(0)
            .filter(self.is_sharp_cut)
        )
        updates_df = alerts.unionByName(changed_pairs, allowMissingColumns=True)
        unchanged_df = lookup(
            existing_df, changed_pairs, PUBLISHER_DAY_KEY, "left_anti"
        )
        return unchanged_df.unionByName(
            updates_df.selectExpr("*", PUBLISHER_BUCKET_SQL)
        )

    def read(self) -> DataFrame:
        return (
            self._stored.read()
            .filter("route_id IS NOT NULL")
            .select(
                *PUBLISHER_DAY_KEY,
                "route_id",
                "previous_date",
                "volume_before",
                "volume_after",
            )
        )


class WeeklyDownloadStream(StreamJob):
    """Maintains exact download metrics by fetch week, with weeks starting Monday 00:00 UTC.

    Streaming aggregations do not support exact distinct counts, so the stream aggregates per
    publisher and day, and each micro-batch rolls those counts up again for the affected weeks.
    """

    source = "feeds"
    late_after_seconds = 24 * 3600

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        common_ddl = "late_downloads bigint, max_delay_seconds bigint, month date"
        self._days = PartitionedTable(
            spark,
            f"{folder}/days",
            f"week_start date, publisher_id bigint, snapshot_date date, downloads bigint, {common_ddl}",
            "month",
        )
        self._weeks = PartitionedTable(
            spark,
            f"{folder}/weeks",
            f"week_start date, downloads bigint, publishers bigint, reruns bigint, {common_ddl}",
            "month",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        utc_date_sql = (
            "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))"
        )
        delay_sql = "(unix_micros(landed_at) - unix_micros(fetched_at)) / 1e6"
        return stream_df.groupBy(
            *aliased_columns(week_start=f"trunc({utc_date_sql}, 'week')"),
            *PUBLISHER_DAY_KEY,
        ).agg(
            *aliased_columns(
                downloads="count(*)",
                late_downloads=f"count_if({delay_sql} > {self.late_after_seconds})",
                max_delay_seconds=f"floor(max({delay_sql}))",
            )
        )

    def apply(self, batch_df: DataFrame) -> None:
        daily_df = batch_df.select(
            "*", *aliased_columns(month="trunc(week_start, 'month')")
        )
        affected_months = self._days.upsert(
            daily_df, ["week_start", *PUBLISHER_DAY_KEY]
        )
        weekly_df = (
            self._days.read(affected_months)
            .groupBy("month", "week_start")
            .agg(
                *aliased_columns(
                    reruns="sum(downloads - 1)",
                    downloads="sum(downloads)",
                    publishers="count(DISTINCT publisher_id)",
                    late_downloads="sum(late_downloads)",
                    max_delay_seconds="max(max_delay_seconds)",
                )
            )
        )
        self._weeks.replace(affected_months, lambda _: weekly_df)

    def read(self) -> DataFrame:
        return self._weeks.read().drop("month")
