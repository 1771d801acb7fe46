"""Select and compare snapshots: the latest feed for each publisher and day.

A publisher has at most one snapshot per day, so windows over its snapshots stay small no matter
how often its feed was downloaded.
"""

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import lookup
from routebook.schemas import FEED_KEY, PUBLISHER_DAY_KEY

SNAPSHOT_COLUMNS = [*PUBLISHER_DAY_KEY, "fetched_at", "feed_id"]
COMPARISON_KEY = [*PUBLISHER_DAY_KEY, "previous_date"]
MAX_LISTED_FEEDS = 1000
MAX_BROADCAST_FEEDS = 2_000_000


def snapshots(feeds: DataFrame) -> DataFrame:
    """Return the latest fetched feed per publisher and day, breaking ties by highest feed id."""
    return (
        feeds.groupBy(*PUBLISHER_DAY_KEY)
        .agg(*aliased_columns(latest="max(struct(fetched_at, feed_id))"))
        .select(*PUBLISHER_DAY_KEY, "latest.*")
    )


def link_snapshots(feeds: DataFrame) -> DataFrame:
    """Return snapshots with ``previous_date``, ``previous_feed_id`` and ``next_date`` per publisher."""
    window_sql = "OVER (PARTITION BY publisher_id ORDER BY snapshot_date)"
    return snapshots(feeds).select(
        "*",
        *aliased_columns(
            previous_date=f"lag(snapshot_date) {window_sql}",
            previous_feed_id=f"lag(feed_id) {window_sql}",
            next_date=f"lead(snapshot_date) {window_sql}",
        ),
    )


def filter_to_feeds(
    feeds: DataFrame, *tables: DataFrame, key: str = "feed_id"
) -> list[DataFrame]:
    """Filter each table to ``feeds``, using predicate pushdown so that scans can skip files.

    Up to ``MAX_LISTED_FEEDS`` ids go into an ``IN`` list. Beyond that, a range filter is pushed
    down and followed by a semi-join, which is broadcast for up to ``MAX_BROADCAST_FEEDS`` ids.
    """
    ids_df = feeds.select(key).distinct()
    ids = [value for (value,) in ids_df.take(MAX_LISTED_FEEDS + 1)]
    if len(ids) <= MAX_LISTED_FEEDS:
        condition = f"{key} IN ({', '.join(map(str, ids))})" if ids else "false"
        return [table.filter(condition) for table in tables]
    min_id, max_id, num_ids = ids_df.selectExpr(
        f"min({key})", f"max({key})", "count(*)"
    ).first()
    if num_ids <= MAX_BROADCAST_FEEDS:
        ids_df = ids_df.hint("broadcast")
    range_filter = f"{key} BETWEEN {min_id} AND {max_id}"
    return [
        lookup(table.filter(range_filter), ids_df, [key], "left_semi")
        for table in tables
    ]


def join_snapshots(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Keep the rows that belong to a snapshot, adding ``publisher_id`` and ``snapshot_date``."""
    return lookup(df, snapshots(feeds).drop("fetched_at"), FEED_KEY)


def comparison_sides(linked_snapshots: DataFrame) -> DataFrame:
    """Unpivot each pair of consecutive snapshots from ``link_snapshots`` into two rows.

    Each row has the ``COMPARISON_KEY`` columns, ``feed_id`` and ``is_later``.
    """
    return linked_snapshots.filter("previous_date IS NOT NULL").selectExpr(
        *COMPARISON_KEY,
        "stack(2, previous_feed_id, false, feed_id, true) AS (feed_id, is_later)",
    )


def join_comparisons(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Join per-feed rows to their side of each comparison of consecutive snapshots.

    Grouping the result by ``COMPARISON_KEY`` and an id puts the earlier and later values in one
    group, so ``df`` is computed once and no self-join is needed.
    """
    return lookup(df, comparison_sides(link_snapshots(feeds)), FEED_KEY)


def earlier(expression: str) -> str:
    """Build a SQL aggregate for the value on the earlier side of a comparison, or null."""
    return f"max({expression}) FILTER (WHERE NOT is_later)"


def later(expression: str) -> str:
    """Build a SQL aggregate for the value on the later side of a comparison, or null."""
    return f"max({expression}) FILTER (WHERE is_later)"
