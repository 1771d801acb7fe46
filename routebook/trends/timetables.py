"""Trends in departure times, headways, speeds and vehicle-kilometres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns, quoted
from routebook.operators.columns import round_report
from routebook.operators.routes import dedupe_routes
from routebook.operators.services import explode_trips_by_day
from routebook.operators.skew import lookup
from routebook.operators.snapshots import (
    COMPARISON_KEY,
    earlier,
    join_comparisons,
    join_snapshots,
    later,
    link_snapshots,
)
from routebook.operators.trips import attach_trip_measures, trip_measures_for_day
from routebook.operators.volume import filter_directed_trips
from routebook.plans.reports import operating_profile
from routebook.schemas import FEED_KEY, PUBLISHER_DAY_KEY, ROUTE_KEY

TRACKED_MEASURES = ("avg_speed", "interval", "interval_max", "km_day", "hr_day")


def timetable_diff(
    feeds: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    stop_times: DataFrame,
    max_shift: int = 5,
) -> DataFrame:
    """Count Monday departure times ``kept``, ``added`` and ``removed`` since the previous snapshot.

    An added time within ``max_shift`` minutes of a removed one also counts as ``shifted``. Times
    have minute granularity, so the collected sets stay small regardless of the number of trips.
    """
    departures = trip_measures_for_day(
        filter_directed_trips(trips), calendar, stop_times
    ).filter("dep_time IS NOT NULL")
    is_shifted_sql = (
        f"arrays_overlap(gone, sequence(minute - {max_shift}, minute + {max_shift}))"
    )
    return (
        join_comparisons(departures, feeds)
        .groupBy(*COMPARISON_KEY, "route_id", "direction_id")
        .agg(
            *aliased_columns(
                old="collect_set(dep_time) FILTER (WHERE NOT is_later)",
                new="collect_set(dep_time) FILTER (WHERE is_later)",
            )
        )
        .select(
            "*",
            *aliased_columns(
                fresh="array_except(new, old)", gone="array_except(old, new)"
            ),
        )
        .select(
            *PUBLISHER_DAY_KEY,
            "route_id",
            "direction_id",
            "previous_date",
            *aliased_columns(
                kept="bigint(size(new) - size(fresh))",
                added="bigint(size(fresh))",
                removed="bigint(size(gone))",
                shifted=f"bigint(size(filter(fresh, minute -> {is_shifted_sql})))",
            ),
        )
        .filter("added + removed > 0")
    )


def route_speed_history(
    feeds: DataFrame, trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return each route's scheduled Monday run time and speed per snapshot.

    ``speed_ratio`` is relative to the route's previous snapshot.
    """
    speeds = (
        trip_measures_for_day(trips, calendar, stop_times)
        .filter("route_id IS NOT NULL AND km > 0 AND run_time > 0")
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                trips="count(*)",
                mean_run_time="avg(run_time)",
                speed="60 * sum(km) / sum(run_time)",
            )
        )
    )
    window_sql = "OVER (PARTITION BY publisher_id, route_id ORDER BY snapshot_date)"
    return join_snapshots(speeds, feeds).select(
        *PUBLISHER_DAY_KEY,
        "route_id",
        "trips",
        "mean_run_time",
        "speed",
        *aliased_columns(
            previous_date=f"lag(snapshot_date) {window_sql}",
            speed_ratio=f"try_divide(speed, lag(speed) {window_sql})",
        ),
    )


def monthly_vehicle_km(
    feeds: DataFrame, trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return each route's monthly trips and kilometres, using the snapshot in effect on each day.

    Weekdays use the Monday timetable and weekends the Saturday timetable. Days are pre-aggregated
    per snapshot and trips per route before the join, so trips are never exploded by date.
    """
    effective_dates_sql = (
        "explode(sequence(snapshot_date, coalesce(next_date - 1, snapshot_date)))"
    )
    day_counts = (
        link_snapshots(feeds)
        .select("feed_id", "publisher_id", *aliased_columns(day=effective_dates_sql))
        .groupBy(
            "feed_id",
            "publisher_id",
            *aliased_columns(
                month="trunc(day, 'month')",
                service_day="if(weekday(day) < 5, 'monday', 'saturday')",
            ),
        )
        .agg(*aliased_columns(days="count(*)"))
    )
    active_trips = explode_trips_by_day(trips.filter("route_id IS NOT NULL"), calendar)
    daily_totals = (
        attach_trip_measures(active_trips, stop_times)
        .groupBy(*ROUTE_KEY, "service_day")
        .agg(*aliased_columns(trips="count(*)", km="coalesce(sum(km), 0)"))
    )
    return (
        lookup(daily_totals, day_counts, ["service_day", *FEED_KEY])
        .groupBy("publisher_id", "month", "route_id")
        .agg(
            *aliased_columns(
                service_days="sum(days)", trips="sum(days * trips)", km="sum(days * km)"
            )
        )
    )


def route_profile_changes(
    feeds: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    stop_times: DataFrame,
    measures: Sequence[str] = TRACKED_MEASURES,
) -> DataFrame:
    """Return one row per route and profile ``measure`` that changed since the previous snapshot.

    Values are compared after report rounding. Routes that opened or closed are excluded.
    """
    profile = round_report(
        operating_profile(trips, calendar, dedupe_routes(routes), stop_times)
    )
    measures_struct = f"struct({', '.join(map(quoted, measures))})"
    stack_args = ", ".join(
        f"'{name}', double(old.{name}), double(new.{name})" for name in measures
    )
    group_keys = [*PUBLISHER_DAY_KEY, "route_id", "previous_date"]
    return (
        join_comparisons(profile, feeds)
        .groupBy(*group_keys)
        .agg(*aliased_columns(old=earlier(measures_struct), new=later(measures_struct)))
        .filter("old != new")
        .selectExpr(
            *group_keys,
            f"stack({len(measures)}, {stack_args}) AS (measure, before, after)",
        )
        .filter("NOT before <=> after")
    )
