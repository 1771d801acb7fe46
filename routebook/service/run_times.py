"""Scheduled run times and speeds, by time band and by network segment."""

from pyspark.sql import DataFrame

from routebook.functions.clocks import time_band
from routebook.functions.expressions import aliased_columns
from routebook.operators.calls import trip_calls
from routebook.operators.services import filter_trips_by_day
from routebook.operators.trips import trip_measures_for_day
from routebook.operators.volume import filter_directed_trips
from routebook.schemas import ROUTE_DIRECTION_KEY


def run_time_by_band(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute Monday run times and speed per route, direction and time band.

    ``relative_speed`` is relative to the fastest band. The exact median is cheap here because
    Spark keeps one count per distinct value and run times are whole minutes.
    """
    max_speed_sql = f"max(speed) OVER (PARTITION BY {', '.join(ROUTE_DIRECTION_KEY)})"
    return (
        trip_measures_for_day(filter_directed_trips(trips), calendar, stop_times)
        .filter("km > 0 AND run_time > 0")
        .groupBy(*ROUTE_DIRECTION_KEY, *aliased_columns(band=time_band("dep_time")))
        .agg(
            *aliased_columns(
                trips="count(*)",
                min_run_time="min(run_time)",
                median_run_time="median(run_time)",
                max_run_time="max(run_time)",
                speed="60 * sum(km) / sum(run_time)",
            )
        )
        .select(
            "*", *aliased_columns(relative_speed=f"try_divide(speed, {max_speed_sql})")
        )
    )


def segment_speeds(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute Monday speeds between consecutive stops from legs with a valid time and distance."""
    legs = trip_calls(stop_times, filter_trips_by_day(trips, calendar)).legs().rows
    return (
        legs.filter("arrives >= leaves AND km >= 0")
        .groupBy("feed_id", "from_stop_id", "to_stop_id")
        .agg(
            *aliased_columns(
                legs="count(*)", minutes="sum(arrives - leaves)", km="sum(km)"
            )
        )
        .select("*", *aliased_columns(speed="try_divide(60 * km, minutes)"))
    )
