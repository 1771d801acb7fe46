"""Data quality checks that measure the bias caused by simplifications in the three reports."""

from pyspark.sql import DataFrame

from routebook.functions.clocks import parse_compact_date
from routebook.functions.expressions import aliased_columns
from routebook.operators.routes import dedupe_routes, name_starts_with
from routebook.operators.services import filter_service_day
from routebook.operators.skew import lookup
from routebook.operators.trips import trip_measures_for_day
from routebook.operators.volume import filter_directed_trips
from routebook.schemas import FEED_KEY, ROUTE_KEY, ROUTE_DIRECTION_KEY, SERVICE_KEY

VALIDITY_CLASSES = ("current", "undated", "future", "expired")


def report_reconciliation(
    trips: DataFrame, calendar: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return routes whose Monday total differs between the weekday and service volume reports.

    ``left_out`` gives the reason a route is excluded from the weekday report. For other routes,
    ``weekday_total = volume_total + undirected - calendar_excess``, where ``calendar_excess``
    comes from duplicate services and invalid day flags.
    """
    services = calendar.groupBy(*SERVICE_KEY).agg(
        *aliased_columns(runs="bool_or(monday = 1)", weight="sum(monday)")
    )
    trip_counts = (
        lookup(trips, services, SERVICE_KEY, "left")
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                running="count_if(runs)",
                running_directed="count_if(runs AND direction_id IN (0, 1))",
                weighted="sum(weight) FILTER (WHERE direction_id IN (0, 1))",
            )
        )
    )
    return (
        dedupe_routes(routes)
        .withColumn("is_minibus", name_starts_with())
        .join(trip_counts, ROUTE_KEY, "left")
        .select(
            *ROUTE_KEY,
            *aliased_columns(
                weekday_total="if(is_minibus, NULL, running)",
                volume_total="coalesce(weighted, 0)",
                left_out="if(running IS NULL, 'no_trips', if(is_minibus, 'minibus', NULL))",
                undirected="coalesce(running - running_directed, 0)",
                calendar_excess="coalesce(weighted, 0) - coalesce(running_directed, 0)",
            ),
        )
        .filter("NOT weekday_total <=> volume_total")
    )


def out_of_date_share(
    feeds: DataFrame, trips: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count each route's Monday trips by the validity of their service on the snapshot date."""
    periods = filter_service_day(calendar, "monday").select(
        *SERVICE_KEY,
        *aliased_columns(
            starts=parse_compact_date("start_date"), ends=parse_compact_date("end_date")
        ),
    )
    validity_sql = """CASE WHEN bool_or(snapshot_date BETWEEN starts AND ends) THEN 'current'
                       WHEN bool_or(starts IS NULL OR ends IS NULL) THEN 'undated'
                       WHEN bool_or(starts > snapshot_date) THEN 'future'
                       ELSE 'expired' END"""
    services = (
        lookup(periods, feeds, FEED_KEY)
        .groupBy(*SERVICE_KEY)
        .agg(*aliased_columns(validity=validity_sql))
    )
    validity_aggs = {
        f"{name}_trips": f"count_if(validity = '{name}')" for name in VALIDITY_CLASSES
    }
    return (
        lookup(trips.filter("route_id IS NOT NULL"), services, SERVICE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(*aliased_columns(monday_trips="count(*)", **validity_aggs))
        .select(
            "*",
            *aliased_columns(
                out_of_date_share="(future_trips + expired_trips) / monday_trips"
            ),
        )
    )


def vehicle_km_overstatement(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compare nominal Monday vehicle-km with summed trip lengths, per route and direction.

    The nominal figure is the trip count multiplied by the length of the longest trip.
    """
    length_counts = (
        trip_measures_for_day(filter_directed_trips(trips), calendar, stop_times)
        .groupBy(*ROUTE_DIRECTION_KEY, "km")
        .count()
    )
    measured_trips_sql = "sum(if(km IS NULL, 0, count))"
    return (
        length_counts.groupBy(*ROUTE_DIRECTION_KEY)
        .agg(
            *aliased_columns(
                trips="sum(count)",
                measured_trips=measured_trips_sql,
                short_trips=f"{measured_trips_sql} - coalesce(max_by(count, km), 0)",
                nominal_km="sum(count) * coalesce(max(km), 0)",
                summed_km="coalesce(sum(count * km), 0)",
            )
        )
        .select("*", *aliased_columns(ratio="try_divide(nominal_km, summed_km)"))
    )
