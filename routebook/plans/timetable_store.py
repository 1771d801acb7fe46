"""Store the stop times of every download, deduplicating trip timetables per publisher.

Most trips are unchanged between consecutive downloads, so the full history needs little more
storage than the changes alone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unhex

from routebook.functions.expressions import fingerprint, aliased_columns
from routebook.operators.columns import nullify_non_finite
from routebook.operators.shards import Shards
from routebook.operators.skew import lookup
from routebook.operators.snapshots import filter_to_feeds
from routebook.schemas import (
    FEED_KEY,
    FEED_FILE_SCHEMAS,
    TABLE_SCHEMAS,
    TRIP_KEY,
    to_ddl,
)
from routebook.sinks.tables import AtomicLoadStore
from routebook.workspace import materialize, scratch

_CONTENT_TYPES = {
    name: dtype
    for name, dtype in FEED_FILE_SCHEMAS["stop_times"].items()
    if name != "trip_id"
}
_TIMETABLE_KEY = ["publisher_id", "timetable_id"]
_SCHEMAS = {
    "feeds": "feed_id bigint",
    "timetables": f"publisher_id bigint, timetable_id string, {to_ddl(_CONTENT_TYPES)}",
    "trips": (
        "feed_id bigint, trip_id string, publisher_id bigint, fetched_at timestamp, "
        "timetable_id string, stop_rows bigint"
    ),
}


class TimetableStore:
    """Content-addressed store in which each trip references a timetable by 128-bit fingerprint.

    A timetable is the multiset of a trip's rows: order is ignored and duplicates are preserved.
    Loads are idempotent, and the result does not depend on how feeds are batched or ordered.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._loads = AtomicLoadStore(spark, folder)

    def load(self, feeds: DataFrame, stop_times: DataFrame) -> None:
        """Load new feeds, writing only the timetables that are not already stored."""
        new_feeds = materialize(feeds.join(self._table("feeds"), FEED_KEY, "left_anti"))
        if new_feeds.isEmpty():
            return
        (new_stop_times,) = filter_to_feeds(new_feeds, nullify_non_finite(stop_times))
        trip_aggregates = aliased_columns(
            timetable_id=fingerprint(*_CONTENT_TYPES), stop_rows="count(*)"
        )
        feed_metadata = new_feeds.select("feed_id", "publisher_id", "fetched_at")
        with scratch(feeds.sparkSession) as scratch_dir:
            trips = scratch_dir.save(
                lookup(
                    new_stop_times.groupBy(*TRIP_KEY).agg(*trip_aggregates),
                    feed_metadata,
                    FEED_KEY,
                )
            )
            existing_keys = self._table("trips").selectExpr(
                *_TIMETABLE_KEY, "true AS is_stored"
            )
            all_trips = _ids_to_binary(
                trips.unionByName(existing_keys, allowMissingColumns=True)
            )
            representative_trips = (
                all_trips.groupBy(*_TIMETABLE_KEY)
                .agg(
                    *aliased_columns(
                        trip="min(struct(feed_id, trip_id))", stored="count(is_stored)"
                    )
                )
                .filter("stored = 0")
                .selectExpr(
                    "trip.*", "publisher_id", "lower(hex(timetable_id)) AS timetable_id"
                )
            )
            timetables = (
                Shards.of(new_stop_times)
                .join(
                    new_stop_times.select(*TRIP_KEY, *_CONTENT_TYPES),
                    representative_trips,
                )
                .drop(*TRIP_KEY)
            )
            self._loads.add(
                feeds=new_feeds.select(*FEED_KEY), trips=trips, timetables=timetables
            )

    def restore(self, feeds: DataFrame | None = None) -> DataFrame:
        """Reconstruct the stop times of ``feeds`` (all feeds by default) from the store."""
        trips = (
            self._table("trips")
            if feeds is None
            else filter_to_feeds(feeds, self._table("trips"))[0]
        )
        trips = _ids_to_binary(trips)
        timetables = _ids_to_binary(self._table("timetables"))
        shards = Shards.of(
            timetables.select(*_TIMETABLE_KEY).union(trips.select(*_TIMETABLE_KEY)),
            _TIMETABLE_KEY,
        )
        return shards.join(timetables, trips.select(*_TIMETABLE_KEY, *TRIP_KEY)).select(
            *TABLE_SCHEMAS["stop_times"]
        )

    def verify(self, stop_times: DataFrame) -> None:
        """Verify that ``restore`` reproduces ``stop_times``, using a fingerprint per stored feed.

        Raises:
            ValueError: If the fingerprints differ. The message names one mismatched feed.
        """
        (original,) = filter_to_feeds(
            self._table("feeds"), nullify_non_finite(stop_times)
        )
        digest = aliased_columns(digest=fingerprint(*FEED_FILE_SCHEMAS["stop_times"]))
        expected, actual = (
            df.groupBy(*FEED_KEY).agg(*digest) for df in (original, self.restore())
        )
        if (
            mismatch := expected.union(actual)
            .groupBy(*expected.columns)
            .count()
            .filter("count = 1")
            .first()
        ):
            raise ValueError(
                f"the stored stop times of feed {mismatch.feed_id} differ from the input"
            )

    def reuse(self) -> DataFrame:
        """Return each trip's row count and its timetable's use count and first use per publisher."""
        trips = _ids_to_binary(self._table("trips"))
        shards = Shards.of(trips, _TIMETABLE_KEY)
        usage_aggregates = {
            "uses": "count(*)",
            "first": "min(struct(fetched_at, feed_id, isnull(trip_id), trip_id))",
        }
        if shards.hot:
            trips_with_usage = lookup(
                trips,
                trips.groupBy(*_TIMETABLE_KEY).agg(
                    *aliased_columns(**usage_aggregates)
                ),
                _TIMETABLE_KEY,
            )
        else:
            window_sql = f"OVER (PARTITION BY shard, {', '.join(_TIMETABLE_KEY)})"
            window_exprs = (
                f"{aggregate} {window_sql} AS {name}"
                for name, aggregate in usage_aggregates.items()
            )
            trips_with_usage = shards.deal(trips).selectExpr("*", *window_exprs)
        first_use_columns = aliased_columns(
            first_feed_id="first.feed_id", first_trip_id="first.trip_id"
        )
        return trips_with_usage.select(
            *TRIP_KEY, "publisher_id", "stop_rows", "uses", *first_use_columns
        )

    def _table(self, name: str) -> DataFrame:
        return self._loads.read(name, _SCHEMAS[name])


def _ids_to_binary(df: DataFrame) -> DataFrame:
    """Convert hex ``timetable_id`` to binary to shrink shuffles, as fingerprints do not compress."""
    return df.withColumn("timetable_id", unhex("timetable_id"))
