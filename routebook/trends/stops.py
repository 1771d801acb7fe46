"""Stop-level changes between snapshots, independent of route renumbering."""

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.functions.geography import great_circle_metres
from routebook.operators.proximity import get_latest_stops
from routebook.operators.services import filter_trips_by_day
from routebook.operators.snapshots import earlier, join_comparisons, later
from routebook.operators.visits import stop_visits
from routebook.schemas import PUBLISHER_DAY_KEY, STOP_KEY

_STOP_COMPARISON_KEY = [*PUBLISHER_DAY_KEY, "stop_id", "previous_date"]


def stop_service_changes(
    feeds: DataFrame, trips: DataFrame, calendar: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return stops whose count of distinct Monday trips changed since the previous snapshot."""
    visits = stop_visits(filter_trips_by_day(trips, calendar), stop_times)
    trip_counts = visits.groupBy(*STOP_KEY).agg(*aliased_columns(trips="sum(alike)"))
    change_type_sql = """CASE WHEN trips_before = 0 THEN 'new'
                     WHEN trips_after = 0 THEN 'lost'
                     WHEN trips_after > trips_before THEN 'more'
                     ELSE 'fewer' END"""
    return (
        join_comparisons(trip_counts, feeds)
        .groupBy(*_STOP_COMPARISON_KEY)
        .agg(
            *aliased_columns(trips_before=earlier("trips"), trips_after=later("trips"))
        )
        .fillna(0)
        .filter("trips_before != trips_after")
        .select("*", *aliased_columns(change=change_type_sql))
    )


def stop_map_changes(
    feeds: DataFrame, stops: DataFrame, min_metres: float = 25
) -> DataFrame:
    """The stops ``added``, ``removed``, ``moved``, ``renamed`` or ``moved and renamed``.

    Every comparison of stops over time assumes that an id keeps its meaning. One that moved by
    ``min_metres`` or more since the last snapshot may not have. A stop can only be seen to move
    if it has a usable position both times.
    """
    stop_struct = "struct(stop_lat, stop_lon, stop_name, is_placed)"
    distance_sql = f"if(old.is_placed AND new.is_placed, {great_circle_metres('old', 'new')}, NULL)"
    change_type_sql = f"""CASE WHEN old IS NULL THEN 'added'
                      WHEN new IS NULL THEN 'removed'
                      ELSE concat_ws(' and ', if({distance_sql} >= {min_metres}, 'moved', NULL),
                                     if(old.stop_name <=> new.stop_name, NULL, 'renamed')) END"""
    columns = aliased_columns(
        name_before="old.stop_name",
        name_after="new.stop_name",
        moved_metres=distance_sql,
        change=change_type_sql,
    )
    return (
        join_comparisons(get_latest_stops(stops), feeds)
        .groupBy(*_STOP_COMPARISON_KEY)
        .agg(*aliased_columns(old=earlier(stop_struct), new=later(stop_struct)))
        .select(*_STOP_COMPARISON_KEY, *columns)
        .filter("change != ''")
    )
