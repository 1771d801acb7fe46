"""Breakdown by cause of the change in a network's daily vehicle-kilometres between snapshots."""

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.routes import dedupe_routes
from routebook.operators.skew import lookup
from routebook.operators.snapshots import (
    COMPARISON_KEY,
    earlier,
    join_comparisons,
    later,
)
from routebook.plans.reports import operating_profile
from routebook.schemas import PUBLISHER_DAY_KEY, ROUTE_KEY
from routebook.trends.identity import renumbered_routes

# Operating profile columns for Monday trip count and maximum distance, outbound then return.
_TRIP_DISTANCE_COLUMNS = (
    ("monday", "shape_dist_traveled"),
    ("monday_return", "shape_dist_traveled_rt"),
)


def route_effects(
    feeds: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    stop_times: DataFrame,
) -> DataFrame:
    """Return the ``km`` change for each ``cause``, per snapshot comparison, route and direction.

    A renumbered route is treated as one route under its new ID. Trip count changes are weighted by
    the old length and length changes by the new trip count, so the effects sum to the total change.
    """
    metric_columns = [name for pair in _TRIP_DISTANCE_COLUMNS for name in pair]
    profile = operating_profile(trips, calendar, dedupe_routes(routes), stop_times)
    route_id_mapping = renumbered_routes(feeds, trips, routes, stop_times).selectExpr(
        *PUBLISHER_DAY_KEY, "old_route_id AS route_id", "new_route_id"
    )
    before_after_exprs = {
        f"{name}_{suffix}": f"coalesce({agg_fn(name)}, 0)"
        for name in metric_columns
        for suffix, agg_fn in (("before", earlier), ("after", later))
    }
    effects_sql = ", ".join(
        _direction_effects_sql(direction, *pair)
        for direction, pair in enumerate(_TRIP_DISTANCE_COLUMNS)
    )
    return (
        join_comparisons(profile.select(*ROUTE_KEY, *metric_columns), feeds)
        .transform(lookup, route_id_mapping, [*PUBLISHER_DAY_KEY, "route_id"], "left")
        .groupBy(
            *COMPARISON_KEY,
            *aliased_columns(route_id="coalesce(new_route_id, route_id)"),
        )
        .agg(*aliased_columns(**before_after_exprs))
        .selectExpr(*COMPARISON_KEY, "route_id", f"inline(concat({effects_sql}))")
        .filter("km != 0")
    )


def service_change_breakdown(
    feeds: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    stop_times: DataFrame,
) -> DataFrame:
    """Aggregate ``route_effects`` into total ``km`` and route count per comparison and ``cause``."""
    return (
        route_effects(feeds, trips, calendar, routes, stop_times)
        .groupBy(*COMPARISON_KEY, "route_id", "cause")
        .agg(*aliased_columns(km="sum(km)"))
        .groupBy(*PUBLISHER_DAY_KEY, "cause", "previous_date")
        .agg(*aliased_columns(routes="count(*)", km="sum(km)"))
    )


def _direction_effects_sql(direction: int, trips_col: str, length_col: str) -> str:
    """Build the SQL expression for one direction's array of effects."""

    def build_effect_sql(cause_sql: str, km_sql: str) -> str:
        return (
            f"struct({direction} AS direction_id, {cause_sql} AS cause, {km_sql} AS km)"
        )

    trips_delta = f"({trips_col}_after - {trips_col}_before)"
    length_delta = f"({length_col}_after - {length_col}_before)"
    opened_effect = build_effect_sql(
        "'opened'", f"{trips_col}_after * {length_col}_after"
    )
    closed_effect = build_effect_sql(
        "'closed'", f"-{trips_col}_before * {length_col}_before"
    )
    trips_effect = build_effect_sql(
        f"if({trips_delta} > 0, 'more_trips', 'fewer_trips')",
        f"{trips_delta} * {length_col}_before",
    )
    length_effect = build_effect_sql(
        f"if({length_delta} > 0, 'longer', 'shorter')",
        f"{trips_col}_after * {length_delta}",
    )
    return f"""CASE WHEN {trips_col}_before = 0 THEN array({opened_effect})
                    WHEN {trips_col}_after = 0 THEN array({closed_effect})
                    ELSE array({trips_effect}, {length_effect}) END"""
