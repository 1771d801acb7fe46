"""Headway metrics for routes and stops.

Departures are pre-aggregated per minute before sorting. The number of distinct minutes is
bounded, so every window partition stays small, even for the busiest route or station.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebook.functions.clocks import time_band
from routebook.functions.expressions import aliased_columns
from routebook.operators.calls import trip_calls
from routebook.operators.services import explode_trips_by_day, filter_trips_by_day
from routebook.operators.trips import attach_trip_measures, trip_measures_for_day
from routebook.operators.volume import filter_directed_trips
from routebook.schemas import ROUTE_DIRECTION_KEY, STOP_KEY

ROUTE_DAY_KEY = [*ROUTE_DIRECTION_KEY, "service_day"]


def minute_gaps(departures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count departures per group and ``dep_time``, with the ``gap`` since the previous departure.

    When departures share a minute, one has that gap as its headway and the rest have 0.
    """
    gap_sql = f"dep_time - lag(dep_time) OVER (PARTITION BY {', '.join(keys)} ORDER BY dep_time)"
    minute_counts = (
        departures.filter("dep_time IS NOT NULL").groupBy(*keys, "dep_time").count()
    )
    return minute_counts.select("*", *aliased_columns(gap=gap_sql))


def band_headways(departures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute departure and headway counts and the mean and max headway per group and time band."""
    headway_count_sql = "sum(count) - count_if(gap IS NULL)"
    return (
        minute_gaps(departures, keys)
        .groupBy(*keys, *aliased_columns(band=time_band("dep_time")))
        .agg(
            *aliased_columns(
                departures="sum(count)",
                headways=headway_count_sql,
                mean_headway=f"try_divide(coalesce(sum(gap), 0), {headway_count_sql})",
                max_headway="max(coalesce(gap, if(count > 1, 0, NULL)))",
            )
        )
    )


def service_day_headways(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute headways per route, direction and time band, separately for each service day."""
    departures = attach_trip_measures(
        explode_trips_by_day(filter_directed_trips(trips), calendar), stop_times
    )
    return band_headways(departures, ROUTE_DAY_KEY).withColumnRenamed(
        "departures", "trips"
    )


def stop_headways(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute Monday headways per stop and time band across all routes.

    The last call of a trip is excluded because it is not a departure.
    """
    calls = trip_calls(stop_times, filter_trips_by_day(trips, calendar))
    departures = calls.along(after={"onward": "stop_sequence"}).filter(
        "onward IS NOT NULL"
    )
    return band_headways(departures.rows, STOP_KEY).drop("headways")


def headway_regularity(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Measure how evenly Monday departures are spaced for each route and direction.

    ``bunched`` counts headways under a quarter of the median. ``expected_wait`` is the mean wait
    for a rider who arrives at a random time between the first and last departure.
    """
    gaps = minute_gaps(
        trip_measures_for_day(filter_directed_trips(trips), calendar, stop_times),
        ROUTE_DIRECTION_KEY,
    )
    partition_sql = f"PARTITION BY {', '.join(ROUTE_DIRECTION_KEY)}"
    median_sql = f"min(if(2 * up_to >= total, headway, NULL)) OVER ({partition_sql})"
    return (
        gaps.selectExpr(
            *ROUTE_DIRECTION_KEY, "stack(2, gap, 1L, 0, count - 1) AS (headway, n)"
        )
        .filter("headway IS NOT NULL AND n > 0")
        .select(
            "*",
            *aliased_columns(
                up_to=f"sum(n) OVER ({partition_sql} ORDER BY headway)",
                total=f"sum(n) OVER ({partition_sql})",
            ),
        )
        .select("*", *aliased_columns(median=median_sql))
        .groupBy(*ROUTE_DIRECTION_KEY)
        .agg(
            *aliased_columns(
                headways="sum(n)",
                mean_headway="sum(n * headway) / sum(n)",
                median_headway="min(median)",
                p90_headway="min(headway) FILTER (WHERE 10 * up_to >= 9 * total)",
                bunched="sum(if(4 * headway < median, n, 0))",
                expected_wait="try_divide(sum(n * headway * headway), 2 * sum(n * headway))",
            )
        )
    )


def service_periods(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame, max_gap: int = 60
) -> DataFrame:
    """Sessionize each route's Monday departures, splitting on gaps over ``max_gap`` minutes."""
    gaps = minute_gaps(
        trip_measures_for_day(filter_directed_trips(trips), calendar, stop_times),
        ROUTE_DIRECTION_KEY,
    )
    window_sql = (
        f"OVER (PARTITION BY {', '.join(ROUTE_DIRECTION_KEY)} ORDER BY dep_time)"
    )
    return (
        gaps.select(
            "*",
            *aliased_columns(
                period_no=f"1 + int(count_if(gap > {max_gap}) {window_sql})"
            ),
        )
        .groupBy(*ROUTE_DIRECTION_KEY, "period_no")
        .agg(
            *aliased_columns(
                first_departure="min(dep_time)",
                last_departure="max(dep_time)",
                trips="sum(count)",
                break_before="min_by(gap, dep_time)",
            )
        )
    )


def departure_sheets(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Build one timetable row per route, direction, day and hour, such as ``05 17 29``.

    Each hour's minutes are aggregated into a bitmask, which allows partial aggregation before
    the shuffle and yields them sorted and deduplicated.
    """
    departures = attach_trip_measures(
        explode_trips_by_day(filter_directed_trips(trips), calendar), stop_times
    )
    minutes_sql = "transform(sequence(0, 59), m -> if(getbit(bits, m) = 1, lpad(m, 2, '0'), NULL))"
    return (
        departures.filter("dep_time IS NOT NULL")
        .groupBy(*ROUTE_DAY_KEY, *aliased_columns(hour="int(dep_time DIV 60)"))
        .agg(*aliased_columns(bits="bit_or(shiftleft(1L, dep_time % 60))"))
        .select(
            *ROUTE_DAY_KEY,
            "hour",
            *aliased_columns(
                minutes=f"array_join({minutes_sql}, ' ')",
                departures="bigint(bit_count(bits))",
            ),
        )
    )


def write_departure_sheets(sheets: DataFrame, folder: str) -> None:
    """Write the sheets to a new folder as CSV part files, globally sorted in file name order."""
    sheets.orderBy(*ROUTE_DAY_KEY, "hour").write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
