"""Determine which trips run on each day of the week, ignoring calendar validity dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.columns import project_columns
from routebook.operators.shards import trip_shards
from routebook.operators.skew import lookup
from routebook.schemas import SERVICE_KEY, TRIP_KEY, TYPICAL_DAYS


def filter_service_day(df: DataFrame, day: str) -> DataFrame:
    """Keep the calendar rows, or trips with day flags, whose flag for ``day`` is exactly 1."""
    return df.filter(f"{day} = 1")


def active_services(calendar: DataFrame, day: str = "monday") -> DataFrame:
    """Return the distinct services with at least one calendar row active on ``day``."""
    return filter_service_day(calendar, day).select(*SERVICE_KEY).dropna().distinct()


def trips_in_services(trips: DataFrame, services: DataFrame) -> DataFrame:
    """Filter trips to the given services, using a semi join to avoid duplicating rows."""
    return lookup(trips, services, SERVICE_KEY, "left_semi")


def filter_trips_by_day(
    trips: DataFrame, calendar: DataFrame, day: str = "monday"
) -> DataFrame:
    """Return the trips that run on ``day``."""
    return trips_in_services(trips, active_services(calendar, day))


def monday_stop_times(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return Monday stop times with a non-null ``stop_id``, once per distinct route of their trip."""
    monday_trips = (
        filter_trips_by_day(trips, calendar)
        .select(*TRIP_KEY, "route_id")
        .dropna(subset=TRIP_KEY)
    )
    return trip_shards(stop_times).join(
        stop_times.dropna(subset=["trip_id", "stop_id"]), monday_trips
    )


def explode_trips_by_day(
    trips: DataFrame, calendar: DataFrame, days: Sequence[str] = TYPICAL_DAYS
) -> DataFrame:
    """Return one row per trip for each of ``days`` it runs on, with the day in ``service_day``."""
    service_days = (
        calendar.unpivot(SERVICE_KEY, list(days), "service_day", "flag")
        .filter("flag = 1")
        .select(*SERVICE_KEY, "service_day")
        .distinct()
    )
    return lookup(trips, service_days, SERVICE_KEY)


def attach_service_days(
    trips: DataFrame, calendar: DataFrame, days: Sequence[str] = TYPICAL_DAYS
) -> DataFrame:
    """Left join each trip to the day flags of every calendar row for its service.

    Trips with an unknown service are kept with null flags.
    """
    return lookup(
        trips, project_columns(calendar, ["service_id", *days]), SERVICE_KEY, "left"
    )


def sum_service_flags(
    calendar: DataFrame, days: Sequence[str] = TYPICAL_DAYS
) -> DataFrame:
    """Aggregate the calendar to one row per service, summing each day's flags.

    Joining trips to this gives the same trip totals as joining to the raw calendar, but avoids
    join fan-out when a service has many calendar rows.
    """
    return calendar.groupBy(*SERVICE_KEY).agg(
        *aliased_columns(**{day: f"sum({day})" for day in days})
    )
