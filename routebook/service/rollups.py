"""Service volume rollups by operator and transport mode."""

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import lookup
from routebook.schemas import FEED_KEY, ROUTE_KEY
from routebook.workspace import materialize

_SUM_COLUMNS = ("monday_total", "saturday_total", "km_day", "hr_day")


def operator_mode_rollup(route_profile: DataFrame) -> DataFrame:
    """Aggregate a route profile report per feed by operator and mode, by each alone, and overall.

    Routes are deduplicated, keeping the last row. ``place_km`` is kilometres weighted by
    vehicle capacity, and ``km_share`` is the row's fraction of its feed's total kilometres.
    """
    columns_sql = ", ".join(
        ["operator", "transport_type", "vehicle_capacity", *_SUM_COLUMNS]
    )
    routes = (
        route_profile.filter("route_id IS NOT NULL")
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                latest=f"max_by(struct({columns_sql}), struct(row_no, routedata_row_no))"
            )
        )
        .select("feed_id", "latest.*")
    )
    keys = [*FEED_KEY, "operator", "transport_type"]
    grouping_sets = [
        keys,
        [*FEED_KEY, "operator"],
        [*FEED_KEY, "transport_type"],
        FEED_KEY,
    ]
    level_sql = "array('operator_mode', 'operator', 'mode', 'feed')[int(grouping_id())]"
    totals = materialize(
        routes.groupingSets(grouping_sets, *keys).agg(
            *aliased_columns(
                level=level_sql,
                routes="count(*)",
                **{name: f"sum({name})" for name in _SUM_COLUMNS},
                place_km="sum(km_day * coalesce(vehicle_capacity, 0))",
            )
        )
    )
    feed_totals = totals.filter("level = 'feed'").selectExpr(
        "feed_id", "km_day AS feed_km"
    )
    return lookup(totals, feed_totals, FEED_KEY).select(
        "feed_id",
        "level",
        "operator",
        "transport_type",
        "routes",
        *_SUM_COLUMNS,
        "place_km",
        *aliased_columns(km_share="try_divide(km_day, feed_km)"),
    )
