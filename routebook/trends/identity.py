"""Entity resolution for routes: match different route IDs by the similarity of their stop sets."""

from fractions import Fraction

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.graphs import attach_components
from routebook.operators.routes import route_stops
from routebook.operators.sets import deduplicate_sets, find_similar_sets
from routebook.operators.skew import lookup
from routebook.operators.snapshots import (
    COMPARISON_KEY,
    join_comparisons,
    join_snapshots,
)
from routebook.schemas import (
    FEED_KEY,
    PUBLISHER_KEY,
    PUBLISHER_DAY_KEY,
    PUBLISHER_ROUTE_KEY,
    ROUTE_KEY,
)
from routebook.workspace import materialize


def renumbered_routes(
    feeds: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    stop_times: DataFrame,
    threshold: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Match removed route IDs to added route IDs between consecutive snapshots.

    A pair must have a stop set similarity of at least ``threshold`` and be a mutual best match.
    Ties are broken by the smallest ID.
    """
    unmatched_routes = materialize(
        join_comparisons(routes.select(*ROUTE_KEY).dropna(), feeds)
        .groupBy(*COMPARISON_KEY, "route_id")
        .agg(
            *aliased_columns(
                in_both="min(is_later) != max(is_later)",
                feed_id="max(feed_id)",
                is_later="max(is_later)",
            )
        )
        .filter("NOT in_both")
    )
    stops = route_stops(
        lookup(trips, unmatched_routes, ROUTE_KEY, "left_semi"), stop_times
    )
    stop_sets = deduplicate_sets(
        lookup(stops, unmatched_routes, ROUTE_KEY),
        PUBLISHER_DAY_KEY,
        ["is_later", "route_id"],
        "stop_id",
    )

    # Among routes with identical stop sets, only the smallest ID can be a best match.
    pairs = find_similar_sets(stop_sets, threshold, across="is_later")
    for side, prefix, side_filter in (
        ("a", "old", "NOT is_later"),
        ("b", "new", "is_later"),
    ):
        min_route_ids = (
            stop_sets.owners.filter(side_filter)
            .groupBy(*PUBLISHER_DAY_KEY, *aliased_columns(**{f"set_{side}": "set_id"}))
            .agg(*aliased_columns(**{f"{prefix}_route_id": "min(route_id)"}))
        )
        pairs = lookup(pairs, min_route_ids, [*PUBLISHER_DAY_KEY, f"set_{side}"])

    match_struct = "struct(-similarity, old_route_id, new_route_id, shared AS shared_stops, similarity)"
    return (
        pairs.select(
            "*", *aliased_columns(chooser="explode(array(old_route_id, new_route_id))")
        )
        .groupBy(*PUBLISHER_DAY_KEY, "chooser")
        .agg(*aliased_columns(best=f"min({match_struct})"))
        .groupBy(
            *PUBLISHER_DAY_KEY,
            "best.old_route_id",
            "best.new_route_id",
            "best.shared_stops",
            "best.similarity",
        )
        .count()
        .filter("count = 2")
        .drop("count")
    )


def route_lineage(
    feeds: DataFrame, trips: DataFrame, routes: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Assign each route a stable ``lineage_id``: the earliest ID in its chain of renumberings."""
    route_date_ranges = (
        join_snapshots(routes.select(*ROUTE_KEY).dropna(), feeds)
        .groupBy(*PUBLISHER_ROUTE_KEY)
        .agg(
            *aliased_columns(
                first_seen="min(snapshot_date)", last_seen="max(snapshot_date)"
            )
        )
    )
    edges = renumbered_routes(feeds, trips, routes, stop_times).selectExpr(
        "publisher_id", "old_route_id AS a", "new_route_id AS b"
    )
    route_components = attach_components(
        route_date_ranges, "route_id", edges, PUBLISHER_KEY
    )
    lineage_key = ["publisher_id", "component"]
    lineages = route_components.groupBy(*lineage_key).agg(
        *aliased_columns(
            lineage_id="min(struct(first_seen, route_id)).route_id",
            lineage_size="count(*)",
        )
    )
    return lookup(route_components, lineages, lineage_key).drop("component")


def similar_routes(
    feeds: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    threshold: Fraction = Fraction(3, 5),
) -> DataFrame:
    """Return all pairs of a publisher's routes with similar stop sets, across all of its feeds."""
    stops = lookup(route_stops(trips, stop_times), feeds, FEED_KEY).select(
        *PUBLISHER_ROUTE_KEY, "stop_id"
    )
    stop_sets = deduplicate_sets(
        stops.distinct(), PUBLISHER_KEY, ["route_id"], "stop_id"
    )
    pairs = find_similar_sets(stop_sets, threshold)
    for side in "ab":
        routes_by_set = stop_sets.owners.selectExpr(
            "publisher_id", f"set_id AS set_{side}", f"route_id AS route_{side}"
        )
        pairs = lookup(pairs, routes_by_set, ["publisher_id", f"set_{side}"])
    return pairs.filter("route_a < route_b").selectExpr(
        "publisher_id", "route_a", "route_b", "shared AS shared_stops", "similarity"
    )
