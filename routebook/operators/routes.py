"""Route deduplication, name filtering and enrichment with user-defined attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from routebook.functions.expressions import aliased_columns, quoted
from routebook.operators.columns import alias_by_position, nullify_non_finite
from routebook.operators.skew import lookup
from routebook.operators.visits import stop_visits
from routebook.schemas import FEED_KEY, PUBLISHER_ROUTE_KEY, ROUTE_KEY

# Minibus route numbers start with a Cyrillic capital Ka (U+041A).
MINIBUS_PREFIX = "К"

# Reports keep the raw mode value. Models normalise it so that "Bus" and "bus " match.
NORMALISED_MODE = "nullif(lower(trim(transport_type)), '')"


def dedupe_routes(routes: DataFrame) -> DataFrame:
    """Return one row per non-null route id, with its latest name and mode and first ``row_no``."""
    return (
        routes.filter("route_id IS NOT NULL")
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                route_short_name="max_by(route_short_name, row_no)",
                transport_type="max_by(transport_type, row_no)",
                row_no="min(row_no)",
            )
        )
    )


def attach_mode(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``transport_type`` of each row's route, or null if the route is unknown."""
    return lookup(
        df,
        dedupe_routes(routes).select(*ROUTE_KEY, "transport_type"),
        ROUTE_KEY,
        "left",
    )


def name_starts_with(prefix: str = MINIBUS_PREFIX) -> Column:
    """Check if ``route_short_name`` starts with ``prefix`` (case-sensitive); false for nulls."""
    return col("route_short_name").startswith(prefix).eqNullSafe(True)


def exclude_route_prefix(routes: DataFrame, prefix: str = MINIBUS_PREFIX) -> DataFrame:
    """Filter out routes by name prefix. Minibus timetables are mostly placeholders."""
    return routes.filter(~name_starts_with(prefix))


def distinct_trip_routes(trips: DataFrame) -> DataFrame:
    """Return the distinct non-null route keys in ``trips``."""
    return trips.select(*ROUTE_KEY).dropna().distinct()


def routes_with_trips(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Keep the routes that have a trip on any day."""
    return lookup(routes, distinct_trip_routes(trips), ROUTE_KEY, "left_semi")


def route_stops(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the distinct ``(feed_id, route_id, stop_id)`` served by the given trips."""
    visits = stop_visits(trips, stop_times, route_ids="route_id")
    return visits.selectExpr(
        *FEED_KEY, "explode(route_ids) AS route_id", "stop_id"
    ).distinct()


def check_attribute_names(
    routedata: DataFrame, report_columns: Sequence[str]
) -> list[str]:
    """Validate and return the attribute columns of ``routedata``: all but its keys and ``row_no``.

    Raises:
        ValueError: if an attribute name is duplicated or exactly matches a report column.
    """
    attributes = [
        name
        for name in routedata.columns
        if name not in (*PUBLISHER_ROUTE_KEY, "row_no")
    ]
    output_columns = [*report_columns, "routedata_row_no", *attributes]
    if conflicts := sorted(
        {name for name in attributes if output_columns.count(name) > 1}
    ):
        raise ValueError(
            f"route attributes clash with report columns: {', '.join(conflicts)}"
        )
    return attributes


def enrich_routes(
    report: DataFrame, routedata: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Left join the attribute columns of ``routedata``, and its ``row_no`` as ``routedata_row_no``.

    Attributes apply to all feeds of their ``publisher_id``, or to every feed if ``routedata``
    has no such column. Duplicate matches repeat the report row; unmatched routes get nulls.
    """
    attributes = check_attribute_names(routedata, report.columns)
    join_keys = [key for key in PUBLISHER_ROUTE_KEY if key in routedata.columns]
    aliased_df, aliases = alias_by_position(nullify_non_finite(routedata), "_attribute")
    attributes_df = aliased_df.withColumnsRenamed(
        {aliases[key]: key for key in join_keys}
    )
    keyed_report = report
    if "publisher_id" in join_keys and "publisher_id" not in report.columns:
        keyed_report = lookup(
            report, feeds.select("feed_id", "publisher_id"), FEED_KEY, "left"
        )
    return lookup(keyed_report, attributes_df, join_keys, "left").selectExpr(
        *map(quoted, report.columns),
        f"{aliases['row_no']} AS routedata_row_no",
        *(f"{aliases[name]} AS {quoted(name)}" for name in attributes),
    )
