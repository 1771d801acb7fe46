"""Detect wrong distance units and midnight wraps, which silently corrupt route profile metrics."""

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.functions.geography import great_circle_metres
from routebook.operators.calls import route_calls, trip_calls
from routebook.operators.proximity import get_geolocated_stops
from routebook.operators.skew import lookup
from routebook.schemas import ROUTE_KEY, TRIP_KEY

MINUTES_PER_DAY = 24 * 60

# Plausible range for the ratio of route distance to great-circle distance between its stops.
PLAUSIBLE_DETOUR_RANGE = (0.5, 5)


def audit_distance_units(
    trips: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Infer each route's distance unit by comparing listed and great-circle distances.

    Each stop-to-stop segment is counted once, using its minimum positive listed length. ``unit``
    is ``kilometres``, ``metres`` or ``implausible``; it is ``missing`` for a route without any
    distances and ``unknown`` for one without usable stop coordinates.
    """
    segments = (
        route_calls(stop_times, trips)
        .legs()
        .by_route()
        .groupBy(*ROUTE_KEY, "from_stop_id", "to_stop_id")
        .agg(*aliased_columns(listed="min(km) FILTER (WHERE km > 0)"))
    )
    geolocated_stops = get_geolocated_stops(stops).hint("merge")
    for endpoint in ("from", "to"):
        endpoint_coords = geolocated_stops.selectExpr(
            "feed_id",
            f"stop_id AS {endpoint}_stop_id",
            f"struct(stop_lat, stop_lon) AS {endpoint}_place",
        )
        segments = lookup(
            segments, endpoint_coords, ["feed_id", f"{endpoint}_stop_id"], "left"
        )

    min_ratio, max_ratio = PLAUSIBLE_DETOUR_RANGE
    unit_sql = f"""CASE WHEN measured_stretches = 0 THEN 'missing'
                    WHEN ratio IS NULL THEN 'unknown'
                    WHEN ratio BETWEEN {min_ratio} AND {max_ratio} THEN 'kilometres'
                    WHEN ratio / 1000 BETWEEN {min_ratio} AND {max_ratio} THEN 'metres'
                    ELSE 'implausible' END"""
    comparable_filter = "FILTER (WHERE listed > 0 AND metres > 0)"
    return (
        segments.select(
            "*", *aliased_columns(metres=great_circle_metres("from_place", "to_place"))
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                stretches="count(*)",
                measured_stretches="count(listed)",
                ratio=f"1000 * sum(listed) {comparable_filter} / sum(metres) {comparable_filter}",
            )
        )
        .select("*", *aliased_columns(unit=unit_sql))
    )


def find_midnight_wraps(stop_times: DataFrame) -> DataFrame:
    """Find trips whose times wrap to ``00:00``, with their listed and corrected timing.

    The reports treat such a trip as departing just after midnight and running for almost a day.
    A time that decreases by more than twelve hours within a trip is assigned to the next day.
    """
    wrap_flag_sql = f"int(({{}} < {{}} - {MINUTES_PER_DAY // 2}) IS TRUE)".format
    calls = (
        trip_calls(stop_times)
        .adding(
            leaves="coalesce(dep_time, arr_time)",
            while_stopped=wrap_flag_sql("dep_time", "arr_time"),
        )
        .along(before={"last_time": "leaves"})
        .adding(
            wraps=f"while_stopped + {wrap_flag_sql('coalesce(arr_time, dep_time)', 'last_time')}"
        )
        .along(running={"days": "wraps"})
    )
    start_sql = f"min(dep_time + {MINUTES_PER_DAY} * days)"
    end_sql = f"max(arr_time + {MINUTES_PER_DAY} * (days - while_stopped))"
    return (
        calls.rows.groupBy(*TRIP_KEY)
        .agg(
            *aliased_columns(
                wraps="sum(wraps)",
                listed_start="min(dep_time)",
                listed_run_time="max(arr_time) - min(dep_time)",
                true_start=start_sql,
                true_run_time=f"{end_sql} - {start_sql}",
            )
        )
        .filter("wraps > 0")
    )
