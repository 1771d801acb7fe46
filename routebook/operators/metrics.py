"""Route profile metrics: speeds, headways, run times and lengths.

Trips are pre-aggregated into *slots*, one per route, direction, Monday flag and departure
minute. The headway of a slot's first trip is the *gap* since the previous slot; its other trips
have a headway of zero. All metrics can be derived from slots, and the number of slots per route
is bounded regardless of trip count, so window partitions stay small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from routebook.functions.clocks import (
    BAND_EDGES,
    TIME_BANDS,
    CLOCK_MINUTES_LIMIT,
    time_band,
)
from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import lookup
from routebook.operators.trips import HEADWAY_GROUP_KEY, trip_measures, trip_speed
from routebook.schemas import ROUTE_KEY, SERVICE_KEY, TRIP_KEY, TYPICAL_DAYS

ZERO_FILLED_COLUMNS = (
    "probeg",
    "probeg_rt",
    "shape_dist_traveled",
    "shape_dist_traveled_rt",
)
_MONDAY_DIRECTION_FILTERS = {
    "": "FILTER (WHERE monday = 1 AND direction_id = 0)",
    "_rt": "FILTER (WHERE monday = 1 AND direction_id = 1)",
}


def departure_slots(
    trips: DataFrame,
    calendar: DataFrame,
    stop_times: DataFrame,
    basis: str = "monday",
    band_edges: Sequence[int] = BAND_EDGES,
) -> DataFrame:
    """Return each route's slots with the outbound gap and zero-headway count per typical day.

    With ``basis="monday"``, a Saturday trip's headway is measured from the previous trip with the
    same Monday flag, even if that trip does not run on Saturdays; saved profiles use this
    definition. With ``basis="service_day"``, it is measured from the previous Saturday trip.
    """
    direction = aliased_columns(
        direction_id="if(direction_id IN (0, 1), direction_id, NULL)"
    )
    deduped_trips = trips.groupBy(
        *ROUTE_KEY, "service_id", "trip_id", *direction
    ).count()
    flagged_trips = lookup(
        deduped_trips.filter("route_id IS NOT NULL"),
        _day_patterns(calendar, basis),
        SERVICE_KEY,
    )
    # After deduplication no trip is a hot key, so this join needs no skew handling.
    facts = flagged_trips.join(trip_measures(stop_times), TRIP_KEY, "left")
    slots = _aggregate_by_minute(
        facts.withColumn("copies", facts["copies"] * facts["count"])
    )
    return _add_headway_columns(slots).select(
        "*", *aliased_columns(band=time_band("dep_time", band_edges))
    )


def _aggregate_by_minute(facts: DataFrame) -> DataFrame:
    """Compute the partial aggregates for all metrics, weighting ``facts`` rows by ``copies``.

    ``saturday_first`` indicates whether the slot's first trip, whose headway is the gap, runs on
    Saturdays.
    """
    with_speed = facts.select(
        "*", *aliased_columns(tenths=f"rint({trip_speed()} * 10)")
    )
    return with_speed.groupBy(*HEADWAY_GROUP_KEY, "dep_time").agg(
        *aliased_columns(
            trips="sum(copies)",
            **{f"{day}_flags": f"sum({day} * copies)" for day in TYPICAL_DAYS},
            saturday_trips="sum(if(saturday = 1, copies, 0))",
            saturday_first="min(struct(trip_id, isnull(saturday), saturday)).saturday <=> 1",
            speed_tenths="sum(tenths * copies)",
            speed_trips="sum(copies) FILTER (WHERE tenths IS NOT NULL)",
            speed_tenths_sat="sum(tenths * copies) FILTER (WHERE saturday = 1)",
            speed_trips_sat="sum(copies) FILTER (WHERE tenths IS NOT NULL AND saturday = 1)",
            run_minutes="sum(run_time * copies)",
            run_trips="sum(copies) FILTER (WHERE run_time IS NOT NULL)",
            km="max(km)",
        )
    )


def _add_headway_columns(slots: DataFrame) -> DataFrame:
    """Add each day's outbound ``_gap`` and ``_zeros``, and the Monday gap's frequency per route."""
    prev_departure = f"lag(dep_time) OVER (PARTITION BY {', '.join(HEADWAY_GROUP_KEY)} ORDER BY dep_time)"
    is_outbound = "direction_id = 0 AND monday IS NOT NULL AND dep_time IS NOT NULL"
    return (
        # Repartition by route so both windows and the later aggregation share one shuffle.
        slots.repartition(*ROUTE_KEY)
        .select("*", *aliased_columns(gap=f"dep_time - {prev_departure}"))
        .select(
            "*",
            *aliased_columns(
                monday_gap=f"if({is_outbound} AND monday = 1, gap, NULL)",
                monday_zeros=f"if({is_outbound} AND monday = 1, trips - 1, 0)",
                saturday_gap=f"if({is_outbound} AND saturday_first, gap, NULL)",
                saturday_zeros=f"if({is_outbound}, saturday_trips - int(saturday_first), 0)",
            ),
        )
        .select(
            "*",
            *aliased_columns(
                gap_count="count(monday_gap) OVER (PARTITION BY feed_id, route_id, monday_gap)"
            ),
        )
    )


def _day_patterns(calendar: DataFrame, basis: str) -> DataFrame:
    """Return each service's distinct day-flag pairs, weighted by their calendar row count."""
    if basis == "service_day":
        # Split each row in two so that Monday flag 0 contains exactly the Saturday trips.
        stack_expr = (
            "stack(2, nullif(monday, 0), 0, if(saturday = 1, 0, NULL), saturday)"
        )
        calendar = calendar.selectExpr(
            *SERVICE_KEY, f"{stack_expr} AS (monday, saturday)"
        )
    elif basis != "monday":
        raise ValueError(f"basis must be 'monday' or 'service_day', not {basis!r}")
    return calendar.groupBy(*SERVICE_KEY, *TYPICAL_DAYS).agg(
        *aliased_columns(copies="count(*)")
    )


def route_mean_speed() -> list[Column]:
    """Return the mean Monday and Saturday trip speeds across all directions.

    Speeds are summed as whole tenths, so the result does not depend on summation order.
    """
    monday_filter = "FILTER (WHERE monday = 1)"
    return aliased_columns(
        avg_speed=f"sum(speed_tenths) {monday_filter} / sum(speed_trips) {monday_filter} / 10",
        avg_speed_sat="sum(speed_tenths_sat) / sum(speed_trips_sat) / 10",
    )


def modal_headway() -> list[Column]:
    """Return the most frequent outbound Monday headway, breaking ties by the smallest value."""
    mode_is_zero = "sum(monday_zeros) >= greatest(max(gap_count), 1)"
    modal_gap = f"max_by(monday_gap, gap_count * {CLOCK_MINUTES_LIMIT} - monday_gap)"
    return aliased_columns(interval=f"if({mode_is_zero}, 0, {modal_gap})")


def modal_headway_count() -> list[Column]:
    """Return the number of occurrences of the most frequent outbound Monday headway."""
    return aliased_columns(
        interval_count="nullif(greatest(max(gap_count), sum(monday_zeros)), 0)"
    )


def _band_headway_means(day: str, prefix: str) -> list[Column]:
    mean_exprs = {}
    for band in TIME_BANDS:
        total_minutes = f"sum(if(band = '{band}', coalesce({day}_gap, 0), 0))"
        headway_count = (
            f"sum(if(band = '{band}', {day}_zeros + int({day}_gap IS NOT NULL), 0))"
        )
        mean_exprs[prefix + band] = f"try_divide({total_minutes}, {headway_count})"
    return aliased_columns(**mean_exprs)


def weekday_band_headways() -> list[Column]:
    """Return the mean outbound Monday headway per time band, using the later trip's band."""
    return _band_headway_means("monday", "interval_")


def saturday_band_headways() -> list[Column]:
    """Return the mean outbound Saturday headway per time band."""
    return _band_headway_means("saturday", "interval_sat")


def max_headway() -> list[Column]:
    """Return the maximum outbound headway on Monday and on Saturday."""
    template = "max(coalesce({0}_gap, if({0}_zeros > 0, 0, NULL)))"
    return aliased_columns(
        interval_max=template.format("monday"),
        interval_satmax=template.format("saturday"),
    )


def route_run_time() -> list[Column]:
    """Return the mean Monday run time in minutes, outbound and inbound (``_rt``)."""
    return aliased_columns(
        **{
            f"probeg{suffix}": f"sum(run_minutes) {filter_clause} / sum(run_trips) {filter_clause}"
            for suffix, filter_clause in _MONDAY_DIRECTION_FILTERS.items()
        }
    )


def route_length() -> list[Column]:
    """Return the length of the longest Monday trip, outbound and inbound (``_rt``)."""
    return aliased_columns(
        **{
            f"shape_dist_traveled{suffix}": f"max(km) {filter_clause}"
            for suffix, filter_clause in _MONDAY_DIRECTION_FILTERS.items()
        }
    )


def all_measures() -> list[Column]:
    """Return all metric aggregates in route profile column order."""
    monday_max, saturday_max = max_headway()
    return [
        *route_mean_speed(),
        *modal_headway(),
        *modal_headway_count(),
        *weekday_band_headways(),
        monday_max,
        *saturday_band_headways(),
        saturday_max,
        *route_run_time(),
        *route_length(),
    ]


def route_metrics(slots: DataFrame, measures: Sequence[Column]) -> DataFrame:
    """Compute ``measures`` per route from ``departure_slots`` in a single aggregation."""
    return slots.groupBy(*ROUTE_KEY).agg(*measures)


def attach_route_metrics(routes: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join ``route_metrics`` to the routes. Routes without trips get null metrics."""
    return lookup(routes, metrics, ROUTE_KEY, "left")


def fill_missing_measures(report: DataFrame) -> DataFrame:
    """Fill null run times and lengths with 0. Speeds and headways remain null."""
    return report.fillna(0.0, subset=list(ZERO_FILLED_COLUMNS))


def daily_vehicle_km(report: DataFrame) -> DataFrame:
    """Add ``km_day``: Monday trip count times maximum trip length, summed over both directions."""
    km_day = "monday * shape_dist_traveled + monday_return * shape_dist_traveled_rt"
    return report.select("*", *aliased_columns(km_day=km_day))


def daily_vehicle_hours(report: DataFrame) -> DataFrame:
    """Add ``hr_day``: Monday trip count times mean run time, excluding layovers."""
    return report.select(
        "*",
        *aliased_columns(hr_day="(monday * probeg + monday_return * probeg_rt) / 60"),
    )
