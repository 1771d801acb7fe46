"""Aggregate stop times to one row per trip, and order trips by departure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last

from routebook.functions.clocks import parse_clock_minutes, time_band
from routebook.functions.expressions import aliased_columns
from routebook.functions.numbers import finite, round_scaled
from routebook.operators.columns import rename_metrics
from routebook.operators.services import attach_service_days, filter_trips_by_day
from routebook.operators.skew import lookup, has_hot_key_cached
from routebook.operators.walks import GroupWindow
from routebook.schemas import ROUTE_DIRECTION_KEY, TRIP_KEY

# The route profile measures headway from the previous trip with the same Monday flag.
HEADWAY_GROUP_KEY = [*ROUTE_DIRECTION_KEY, "monday"]


def stop_measures() -> list[Column]:
    """Return the stop time columns ``arr_time`` and ``dep_time`` (in minutes) and ``km``."""
    return aliased_columns(
        arr_time=parse_clock_minutes("arrival_time"),
        dep_time=parse_clock_minutes("departure_time"),
        km=finite("shape_dist_traveled"),
    )


def parse_stop_times(stop_times: DataFrame) -> DataFrame:
    """Parse the times and distances in ``stop_times`` into the ``stop_measures`` columns."""
    return stop_times.select(*TRIP_KEY, "stop_sequence", "stop_id", *stop_measures())


def trip_distance() -> list[Column]:
    """Aggregate ``km`` as the maximum cumulative distance, without subtracting the minimum."""
    return aliased_columns(km="max(km)")


def trip_departure() -> list[Column]:
    """Aggregate ``dep_time`` as the earliest departure minute, regardless of stop order."""
    return aliased_columns(dep_time="min(dep_time)")


def trip_run_time() -> list[Column]:
    """Aggregate ``arr_time`` (the latest arrival) and ``run_time`` (may be zero or negative)."""
    return aliased_columns(
        run_time="max(arr_time) - min(dep_time)", arr_time="max(arr_time)"
    )


def trip_measures(stop_times: DataFrame) -> DataFrame:
    """Compute ``km``, ``dep_time``, ``arr_time``, ``run_time`` and ``stop_rows`` per trip.

    For most jobs this is the only scan of the largest table. Rows are partially aggregated before
    the shuffle, and Spark prunes the source columns of measures that are not used downstream.
    """
    return (
        stop_times.filter("trip_id IS NOT NULL")
        .select(*TRIP_KEY, *stop_measures())
        .groupBy(*TRIP_KEY)
        .agg(
            *trip_run_time(),
            *trip_departure(),
            *trip_distance(),
            *aliased_columns(stop_rows="count(*)"),
        )
    )


def attach_trip_measures(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Left join ``trip_measures`` to the trips. Trips without stop times get null measures."""
    return lookup(trips, trip_measures(stop_times), TRIP_KEY, "left")


def trip_measures_for_day(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame, day: str = "monday"
) -> DataFrame:
    """Return the trips that run on ``day``, with their measures."""
    return attach_trip_measures(filter_trips_by_day(trips, calendar, day), stop_times)


def trip_speed(km: str = "km", run_time: str = "run_time") -> str:
    """Build SQL for the speed in km/h, rounded to one decimal. Null if the run time is zero."""
    return round_scaled(f"try_divide({km}, {run_time}) * 60", 1)


def trip_facts(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return day flags, distance, departure, run time and speed per trip and calendar row."""
    facts = attach_trip_measures(
        attach_service_days(trips, calendar), stop_times
    ).selectExpr(
        *TRIP_KEY,
        "route_id",
        "service_id",
        "direction_id",
        "monday",
        "saturday",
        "km",
        "dep_time",
        "run_time",
        f"{trip_speed()} AS speed",
    )
    return rename_metrics(facts)


def departure_order() -> list[Column]:
    """Return the sort keys: departure minute, trip id and Saturday flag, with nulls last."""
    return [asc_nulls_last(name) for name in ("dep_time", "trip_id", "saturday")]


def order_by_departure(facts: DataFrame) -> DataFrame:
    """Sort each feed's trips by ``departure_order``."""
    return facts.orderBy("feed_id", *departure_order())


def trip_headways(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute each trip's time band and minutes since the previous trip by ``HEADWAY_GROUP_KEY``.

    Trips departing in the same minute are 0 minutes apart. Headway is null for the first trip of
    a group, for a trip without a departure, or where the route, direction or Monday flag is null.
    """
    trips_with_days = attach_service_days(trips, calendar)
    facts = attach_trip_measures(trips_with_days, stop_times).select(
        *HEADWAY_GROUP_KEY, "saturday", "trip_id", "dep_time"
    )
    window = GroupWindow(
        HEADWAY_GROUP_KEY, departure_order(), before={"previous": "dep_time"}
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in HEADWAY_GROUP_KEY)
    return window.over(
        facts, hot=has_hot_key_cached(trips_with_days, HEADWAY_GROUP_KEY)
    ).select(
        *facts.columns,
        *aliased_columns(
            band=time_band("dep_time"),
            headway=f"if({keys_not_null}, dep_time - previous, NULL)",
        ),
    )
