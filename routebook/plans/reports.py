"""Build the three route reports for any number of feeds. Each feed is processed independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebook.functions.clocks import BAND_EDGES, TIME_BANDS
from routebook.operators import metrics
from routebook.operators.columns import project_columns, round_report
from routebook.operators.routes import (
    MINIBUS_PREFIX,
    dedupe_routes,
    enrich_routes,
    exclude_route_prefix,
)
from routebook.operators.services import active_services
from routebook.operators.volume import (
    DAY_COUNT_COLUMNS,
    DAY_TOTAL_COLUMNS,
    attach_trip_counts,
    count_trips_by_day,
    count_trips_by_direction,
    day_count_aggregates,
    fill_missing_counts,
    trip_totals,
)
from routebook.schemas import ROUTE_KEY

ROUTE_COLUMNS = ("row_no", "route_id", "route_short_name", "transport_type")
VOLUME_COLUMNS = (*ROUTE_COLUMNS, *DAY_COUNT_COLUMNS, *DAY_TOTAL_COLUMNS)
PROFILE_COLUMNS = (
    *VOLUME_COLUMNS,
    "avg_speed",
    "avg_speed_sat",
    "interval",
    "interval_count",
    *(f"interval_{suffix}" for suffix in (*TIME_BANDS, "max")),
    *(f"interval_sat{suffix}" for suffix in (*TIME_BANDS, "max")),
    *metrics.ZERO_FILLED_COLUMNS,
    "km_day",
    "hr_day",
)


def weekday_trip_report(
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    day: str = "monday",
    excluded_prefix: str = MINIBUS_PREFIX,
) -> DataFrame:
    """Count ``outbound``, ``inbound`` and ``total`` trips per route on a weekday.

    Routes are deduplicated by id. Minibus routes and routes with no trips on any day are excluded.
    Any direction other than 0 counts as inbound, and duplicate services do not inflate the counts.
    """
    included_routes = exclude_route_prefix(dedupe_routes(routes), excluded_prefix)
    counts = count_trips_by_direction(trips, active_services(calendar, day))
    report = trip_totals(
        included_routes.join(counts, ROUTE_KEY), {"total": ("outbound", "inbound")}
    )
    return project_columns(report, [*ROUTE_COLUMNS, "outbound", "inbound", "total"])


def service_volume_report(
    trips: DataFrame, calendar: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count Monday and Saturday trips in each direction for every row of ``routes``.

    Only directions 0 and 1 are included. A trip is counted once per calendar row of its service.
    """
    routes_with_counts = attach_trip_counts(routes, count_trips_by_day(trips, calendar))
    return project_columns(
        trip_totals(fill_missing_counts(routes_with_counts)), VOLUME_COLUMNS
    )


def operating_profile(
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    stop_times: DataFrame,
    basis: str = "monday",
    band_edges: Sequence[int] = BAND_EDGES,
) -> DataFrame:
    """Extend the service volume report with speeds, headways, run times and daily km and hours.

    Values are not rounded, and each table is scanned once. ``basis`` and ``band_edges`` are passed
    to ``departure_slots``.
    """
    slots = metrics.departure_slots(trips, calendar, stop_times, basis, band_edges)
    aggregates = [
        *day_count_aggregates(["monday_flags", "saturday_flags"]),
        *metrics.all_measures(),
    ]
    profile = (
        metrics.attach_route_metrics(routes, metrics.route_metrics(slots, aggregates))
        .transform(fill_missing_counts)
        .transform(trip_totals)
        .transform(metrics.fill_missing_measures)
        .transform(metrics.daily_vehicle_km)
        .transform(metrics.daily_vehicle_hours)
    )
    return project_columns(profile, PROFILE_COLUMNS)


def route_profile_report(
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    stop_times: DataFrame,
    routedata: DataFrame,
    feeds: DataFrame,
    basis: str = "monday",
    band_edges: Sequence[int] = BAND_EDGES,
) -> DataFrame:
    """Enrich ``operating_profile`` with the user's route attributes and round to two decimals."""
    profile = operating_profile(trips, calendar, routes, stop_times, basis, band_edges)
    return round_report(enrich_routes(profile, routedata, feeds))
