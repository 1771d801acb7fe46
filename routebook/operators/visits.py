"""Map trips to the stops they serve, grouping trips that serve the same set of stops."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.shards import trip_shards
from routebook.operators.skew import lookup
from routebook.schemas import FEED_KEY, TRIP_KEY


def stop_visits(
    trips: DataFrame, stop_times: DataFrame, **set_columns: str
) -> DataFrame:
    """Return one row per ``stop_id`` and representative ``trip_id`` of a group of equivalent trips.

    ``alike`` is the number of trips in the group, and each distinct trip is counted in exactly
    one group. ``set_columns`` maps new column names to columns of ``trips`` whose distinct non-null
    values are collected per trip. Trips in the same group also match on these columns::

        stop_visits(trips, stop_times, route_ids="route_id")
    """
    shards = trip_shards(stop_times)
    trip_stops = stop_times.select(*TRIP_KEY, "stop_id").dropna()
    valid_trips = trips.select(*TRIP_KEY, *set_columns.values()).dropna(subset=TRIP_KEY)
    set_aggs = aliased_columns(
        **{
            name: f"sort_array(collect_set({source}))"
            for name, source in set_columns.items()
        }
    )
    if shards.hot:
        distinct_trips = valid_trips.groupBy(*TRIP_KEY).agg(
            *set_aggs, *aliased_columns(alike="1L")
        )
        return lookup(trip_stops.distinct(), distinct_trips, TRIP_KEY)
    stops_sql = "sort_array(array_distinct(flatten(collect_list(stop_ids))))"
    trip_aggs = aliased_columns(stops=stops_sql, is_listed="any(stop_ids IS NULL)")
    return (
        shards.deal(
            _collect_stop_lists(trip_stops).unionByName(
                valid_trips, allowMissingColumns=True
            )
        )
        .groupBy("shard", *TRIP_KEY)
        .agg(*trip_aggs, *set_aggs)
        .filter("is_listed")
        .groupBy("shard", *FEED_KEY, "stops", *set_columns)
        .agg(*aliased_columns(trip_id="min(trip_id)", alike="count(*)"))
        .selectExpr(*TRIP_KEY, "explode(stops) AS stop_id", *set_columns, "alike")
    )


def _collect_stop_lists(trip_stops: DataFrame) -> DataFrame:
    """Collect ``stop_ids`` per trip within each Arrow batch, so they are shuffled as one row.

    This step needs no shuffle or sort. A trip that spans several batches gets several lists.
    """
    schema = trip_stops.selectExpr(
        *TRIP_KEY, "array(stop_id) AS stop_ids"
    ).schema.toNullable()
    return trip_stops.mapInArrow(_group_stops_by_trip, schema)


def _group_stops_by_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_trip = pa.Table.from_batches([batch]).group_by(
            list(TRIP_KEY), use_threads=False
        )
        stop_lists = by_trip.aggregate([("stop_id", "list")]).select(
            [*TRIP_KEY, "stop_id_list"]
        )
        yield from stop_lists.rename_columns([*TRIP_KEY, "stop_ids"]).to_batches()
