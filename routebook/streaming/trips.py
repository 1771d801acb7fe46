"""Streaming jobs that incrementally aggregate a feed's trips and stop times."""

from pyspark.sql import DataFrame, SparkSession

from routebook.functions.expressions import aliased_columns
from routebook.operators.columns import rename_metrics
from routebook.operators.services import sum_service_flags
from routebook.operators.skew import lookup
from routebook.operators.snapshots import filter_to_feeds
from routebook.operators.trips import (
    parse_stop_times,
    trip_departure,
    trip_distance,
    trip_run_time,
)
from routebook.operators.volume import DAY_COUNT_COLUMNS, DIRECTION_SUFFIXES
from routebook.schemas import ROUTE_KEY, SERVICE_KEY, TRIP_KEY, TYPICAL_DAYS, to_ddl
from routebook.sinks.tables import FEED_BUCKET_SQL, PartitionedTable
from routebook.streaming.jobs import StreamJob
from routebook.workspace import materialize

_TRIP_COUNT_COLUMNS = ("trip_rows", *DAY_COUNT_COLUMNS)


class TripCountStream(StreamJob):
    """Maintains running Monday and Saturday trip counts per route, using a static ``calendar``.

    Spark's state store counts trips per route and service, so only the aggregated rows are joined
    to the calendar. Each micro-batch upserts totals rather than increments, so replay is idempotent.
    """

    source = "trips"

    def __init__(self, spark: SparkSession, folder: str, calendar: DataFrame):
        super().__init__(spark, folder)
        counts_ddl = to_ddl(dict.fromkeys(_TRIP_COUNT_COLUMNS, "bigint"))
        schema = f"feed_id bigint, route_id string, service_id string, {counts_ddl}, bucket int"
        self._stored = PartitionedTable(spark, f"{folder}/table", schema, "bucket")
        self._calendar = calendar

    def transform(self, stream: DataFrame) -> DataFrame:
        direction_counts = {
            f"trips{suffix}": f"count_if(direction_id = {i})"
            for i, suffix in enumerate(DIRECTION_SUFFIXES)
        }
        return (
            stream.filter("route_id IS NOT NULL")
            .groupBy(*ROUTE_KEY, "service_id")
            .agg(*aliased_columns(trip_rows="count(*)", **direction_counts))
        )

    def apply(self, batch: DataFrame) -> None:
        totals = materialize(batch.selectExpr("*", FEED_BUCKET_SQL))
        service_flags = sum_service_flags(*filter_to_feeds(totals, self._calendar))
        day_counts = {
            day + suffix: f"coalesce({day} * trips{suffix}, 0)"
            for suffix in DIRECTION_SUFFIXES
            for day in TYPICAL_DAYS
        }
        keys = ["bucket", *ROUTE_KEY, "service_id"]
        updates = lookup(totals, service_flags, SERVICE_KEY, "left").select(
            *keys, "trip_rows", *aliased_columns(**day_counts)
        )
        # Totals never decrease, so the row with the highest trip count is the latest.
        latest_counts = aliased_columns(
            newest=f"max(struct({', '.join(_TRIP_COUNT_COLUMNS)}))"
        )
        self._stored.merge(
            updates,
            lambda rows: rows.groupBy(*keys)
            .agg(*latest_counts)
            .select(*keys, "newest.*"),
        )

    def read(self) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in _TRIP_COUNT_COLUMNS}
        return (
            self._stored.read().groupBy(*ROUTE_KEY).agg(*aliased_columns(**sum_exprs))
        )


class TripMetricsStream(StreamJob):
    """Maintains each trip's stop count, distance, departure time and run time.

    The stored table is the only state. Stop sequence numbers are tracked in a bitmap, 64 bits per
    row, and all other values are min or max aggregates, so duplicate stop times have no effect.
    Each micro-batch therefore upserts by appending, and rows are merged on read and on compaction.
    """

    source = "stop_times"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "feed_id bigint, trip_id string, word int, bits bigint, "
            "km double, dep_time int, arr_time int, bucket int"
        )
        self._stored = PartitionedTable(spark, f"{folder}/table", schema, "bucket")

    def apply(self, batch: DataFrame) -> None:
        bitmap_columns = aliased_columns(
            word="coalesce(shiftright(stop_sequence, 6), 0)",
            bits="coalesce(shiftleft(1L, stop_sequence & 63), 0)",
        )
        stop_times = parse_stop_times(batch.filter("trip_id IS NOT NULL")).selectExpr(
            "*", FEED_BUCKET_SQL
        )
        self._stored.accumulate(
            _merge_trip_aggregates(stop_times.select("*", *bitmap_columns)),
            _merge_trip_aggregates,
            stop_times,
        )

    def read(self) -> DataFrame:
        # Few rows remain per trip, so repartition once and reuse the shuffle for both aggregations.
        metrics = (
            _merge_trip_aggregates(self._stored.read().repartition(*TRIP_KEY))
            .groupBy(*TRIP_KEY)
            .agg(
                *trip_run_time(),
                *trip_departure(),
                *trip_distance(),
                *aliased_columns(stop_count="sum(bit_count(bits))"),
            )
        )
        return rename_metrics(
            metrics.select(
                *TRIP_KEY, "stop_count", "km", "dep_time", "arr_time", "run_time"
            )
        )


def _merge_trip_aggregates(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket", *TRIP_KEY, "word").agg(
        *trip_distance(),
        *trip_departure(),
        *aliased_columns(arr_time="max(arr_time)", bits="bit_or(bits)"),
    )
