"""Trip counts per route."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from routebook.functions.expressions import aliased_columns
from routebook.operators.routes import dedupe_routes
from routebook.operators.services import attach_service_days, sum_service_flags
from routebook.operators.skew import lookup
from routebook.schemas import ROUTE_KEY, SERVICE_KEY, TYPICAL_DAYS

# Day columns without a suffix count direction 0; ``_return`` columns count direction 1.
DIRECTION_SUFFIXES = ("", "_return")
DAY_COUNT_COLUMNS = tuple(
    day + suffix for suffix in DIRECTION_SUFFIXES for day in TYPICAL_DAYS
)
DAY_TOTAL_COLUMNS = {f"{day}_total": (day, f"{day}_return") for day in TYPICAL_DAYS}


def filter_direction(trips: DataFrame, *directions: int) -> DataFrame:
    """Keep the trips in one of ``directions``. A null direction never matches."""
    return trips.filter(col("direction_id").isin(*directions))


def filter_directed_trips(trips: DataFrame) -> DataFrame:
    """Keep the outbound (0) and return (1) trips that have a non-null ``route_id``."""
    return filter_direction(trips, 0, 1).filter("route_id IS NOT NULL")


def classify_direction(trips: DataFrame) -> DataFrame:
    """Add ``is_outbound``: true for direction 0, false for anything else, including null."""
    return trips.select("*", *aliased_columns(is_outbound="direction_id <=> 0"))


def count_trips_per_service(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per route, service and direction.

    Aggregating first reduces the number of rows shuffled for the calendar join.
    """
    trips_with_route = trips.filter("route_id IS NOT NULL")
    return trips_with_route.groupBy(*ROUTE_KEY, "service_id", "direction_id").agg(
        *aliased_columns(trips="count(*)")
    )


def count_trips_by_direction(trips: DataFrame, services: DataFrame) -> DataFrame:
    """Count ``outbound`` and ``inbound`` trips per route for the given distinct services.

    A route whose trips all belong to other services gets zeros.
    """
    active_services = services.withColumn("runs", lit(True))
    return (
        classify_direction(
            lookup(count_trips_per_service(trips), active_services, SERVICE_KEY, "left")
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                outbound="sum(if(runs AND is_outbound, trips, 0))",
                inbound="sum(if(runs AND NOT is_outbound, trips, 0))",
            )
        )
    )


def day_count_aggregates(flag_exprs: Sequence[str]) -> list[Column]:
    """Build the four ``DAY_COUNT_COLUMNS`` aggregates from Monday and Saturday flag expressions."""
    return aliased_columns(
        **{
            day + suffix: f"coalesce(sum(if(direction_id = {direction}, {flag}, 0)), 0)"
            for direction, suffix in enumerate(DIRECTION_SUFFIXES)
            for day, flag in zip(TYPICAL_DAYS, flag_exprs)
        }
    )


def count_trips_by_day(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum the Monday and Saturday flags of each route's trips in each direction."""
    service_counts = attach_service_days(
        count_trips_per_service(trips), sum_service_flags(calendar)
    )
    return service_counts.groupBy(*ROUTE_KEY).agg(
        *day_count_aggregates([f"{day} * trips" for day in TYPICAL_DAYS])
    )


def attach_trip_counts(routes: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join ``counts`` to ``routes``. Counts without a matching route are dropped."""
    return lookup(routes, counts, ROUTE_KEY, "left")


def fill_missing_counts(
    report: DataFrame, counts: Sequence[str] = DAY_COUNT_COLUMNS
) -> DataFrame:
    """Fill null counts with 0 for routes without trips. Null names and modes are left as is."""
    return report.fillna(0, subset=list(counts))


def trip_totals(
    report: DataFrame, totals: Mapping[str, tuple[str, str]] = DAY_TOTAL_COLUMNS
) -> DataFrame:
    """Add columns that each sum an outbound and a return count."""
    return report.select(
        "*",
        *aliased_columns(
            **{name: " + ".join(count_cols) for name, count_cols in totals.items()}
        ),
    )


def route_volumes(
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    days: Sequence[str] = TYPICAL_DAYS,
) -> DataFrame:
    """Return one row per route in ``routes`` with its name, mode and ``<day>_total`` for ``days``.

    The totals cover directions 0 and 1, as in the service volume report.
    """
    totals = {f"{day}_total": f"sum({day} * trips)" for day in days}
    counts = (
        attach_service_days(
            count_trips_per_service(filter_directed_trips(trips)),
            sum_service_flags(calendar, days),
            days,
        )
        .groupBy(*ROUTE_KEY)
        .agg(*aliased_columns(**totals))
    )
    return fill_missing_counts(
        dedupe_routes(routes).join(counts, ROUTE_KEY, "left"), list(totals)
    )


def weekday_volumes(
    trips: DataFrame, calendar: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return one row per route in ``routes`` with its name, mode and Monday total as ``volume``."""
    return route_volumes(trips, calendar, routes, ["monday"]).selectExpr(
        *ROUTE_KEY, "route_short_name", "transport_type", "monday_total AS volume"
    )
