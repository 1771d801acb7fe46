"""Summary statistics over the full feed history: quantiles, distinct counts and heavy hitters."""

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.metrics import departure_slots
from routebook.operators.routes import attach_mode
from routebook.operators.skew import lookup
from routebook.operators.trips import parse_stop_times
from routebook.schemas import FEED_KEY, PUBLISHER_KEY, STOP_KEY

QUANTILES = {"p50": 50, "p90": 90, "p99": 99}

# 2^12 registers give HyperLogLog a standard error of 1.6% in a sketch of 4 kB.
SKETCH_BITS = 12


def headway_quantiles(
    trips: DataFrame, calendar: DataFrame, routes: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute the ``QUANTILES`` of outbound Monday headways per mode and band, across all feeds.

    Headways are whole minutes, so a histogram is as small as a quantile sketch and is exact.
    """
    slots = departure_slots(trips, calendar, stop_times).filter(
        "monday = 1 AND direction_id = 0"
    )
    partition_clause = "PARTITION BY transport_type, band"
    quantile_exprs = {
        name: f"min(headway) FILTER (WHERE 100 * up_to >= {percentile} * total)"
        for name, percentile in QUANTILES.items()
    }
    return (
        attach_mode(slots, routes)
        .selectExpr(
            "transport_type",
            "band",
            "stack(2, monday_gap, 1L, 0, monday_zeros) AS (headway, n)",
        )
        .filter("headway IS NOT NULL AND n > 0")
        .groupBy("transport_type", "band", "headway")
        .agg(*aliased_columns(n="sum(n)"))
        .select(
            "*",
            *aliased_columns(
                up_to=f"sum(n) OVER ({partition_clause} ORDER BY headway)",
                total=f"sum(n) OVER ({partition_clause})",
            ),
        )
        .groupBy("transport_type", "band")
        .agg(*aliased_columns(headways="sum(n)", **quantile_exprs))
    )


def distinct_service(feeds: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Estimate distinct stops and (stop, minute) departures per publisher and month.

    A null month marks the rollup over the publisher's full history. HyperLogLog sketches are built
    once per feed and merged for both levels, so stop times are never shuffled.
    """
    sketches = (
        parse_stop_times(stop_times.filter("stop_id IS NOT NULL"))
        .groupBy(*FEED_KEY)
        .agg(
            *aliased_columns(
                rows="count(*)",
                stops=f"hll_sketch_agg(xxhash64(stop_id), {SKETCH_BITS})",
                departures=f"""hll_sketch_agg(xxhash64(stop_id, dep_time), {SKETCH_BITS})
                               FILTER (WHERE dep_time IS NOT NULL)""",
            )
        )
    )
    return (
        sketches.join(feeds, FEED_KEY)
        .select(
            "*",
            *aliased_columns(
                month="explode(array(trunc(snapshot_date, 'month'), NULL))"
            ),
        )
        .groupBy("publisher_id", "month")
        .agg(
            *aliased_columns(
                stop_time_rows="sum(rows)",
                stops="hll_sketch_estimate(hll_union_agg(stops))",
                departures="hll_sketch_estimate(hll_union_agg(departures))",
            )
        )
    )


def heavy_stops(
    feeds: DataFrame, stop_times: DataFrame, one_in_n: int = 50
) -> DataFrame:
    """Return the stops that account for more than ``1 / one_in_n`` of a publisher's stop times.

    Partial aggregation per stop already shrinks the data before the shuffle, so counts are exact.
    """
    feed_stop_counts = (
        stop_times.filter("stop_id IS NOT NULL").groupBy(*STOP_KEY).count()
    )
    with_publisher = lookup(feed_stop_counts, feeds, FEED_KEY)
    publisher_totals = with_publisher.groupBy(*PUBLISHER_KEY).agg(
        *aliased_columns(publisher_rows="sum(count)")
    )
    stop_totals = with_publisher.groupBy("publisher_id", "stop_id").agg(
        *aliased_columns(estimated_rows="sum(count)")
    )
    return (
        lookup(stop_totals, publisher_totals, PUBLISHER_KEY)
        .filter(f"{one_in_n} * estimated_rows > publisher_rows")
        .select("publisher_id", "stop_id", "publisher_rows", "estimated_rows")
    )
