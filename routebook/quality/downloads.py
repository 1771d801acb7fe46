"""Detect changes and volume anomalies across a publisher's downloads."""

from functools import reduce

from pyspark.sql import DataFrame

from routebook.functions.expressions import fingerprint, aliased_columns
from routebook.operators.columns import nullify_non_finite
from routebook.operators.skew import has_hot_key
from routebook.operators.snapshots import snapshots
from routebook.operators.walks import GroupWindow
from routebook.schemas import FEED_KEY, PUBLISHER_KEY, PUBLISHER_DAY_KEY


def detect_changed_tables(feeds: DataFrame, **tables: DataFrame) -> DataFrame:
    """For each feed, flag the tables that differ from the publisher's previous fetch.

    Tables are compared as multisets of rows, ignoring ``row_no``. Each is aggregated map-side to
    one fingerprint per feed, so no table is shuffled. A publisher's first feed counts as changed.
    """
    fingerprints = [
        nullify_non_finite(table)
        .groupBy(*FEED_KEY)
        .agg(
            *aliased_columns(
                **{name: fingerprint(*table.drop("feed_id", "row_no").columns)}
            )
        )
        for name, table in tables.items()
    ]
    feed_fingerprints = reduce(
        lambda left, right: left.join(right, FEED_KEY, "left"), fingerprints, feeds
    ).select("*", *aliased_columns(content=f"struct(feed_id, {', '.join(tables)})"))
    fetch_window = GroupWindow(
        PUBLISHER_KEY, ["fetched_at", "feed_id"], before={"previous": "content"}
    )
    change_flags = {
        f"{name}_changed": f"previous IS NULL OR NOT {name} <=> previous.{name}"
        for name in tables
    }
    return (
        fetch_window.over(feed_fingerprints, hot=has_hot_key(feeds, PUBLISHER_KEY))
        .select(
            "feed_id",
            "publisher_id",
            *aliased_columns(previous_feed_id="previous.feed_id", **change_flags),
        )
        .select("*", *aliased_columns(changed=" OR ".join(change_flags)))
    )


def detect_volume_anomalies(
    feeds: DataFrame, trips: DataFrame, lookback: int = 5, tolerance: float = 0.25
) -> DataFrame:
    """Compare each snapshot's trip row count with the rolling median of preceding snapshots.

    ``verdict`` is ``low`` or ``high`` when the deviation exceeds ``tolerance``, which suggests an
    incomplete or duplicated download, and ``too_early`` until there are two earlier snapshots.
    """
    trip_counts = trips.groupBy(*FEED_KEY).agg(*aliased_columns(trip_rows="count(*)"))
    recent_counts_sql = f"""sort_array(collect_list(trip_rows) OVER (
        PARTITION BY publisher_id ORDER BY snapshot_date
        ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING))"""
    median_sql = "(get(recent, int((size(recent) - 1) / 2)) + get(recent, int(size(recent) / 2))) / 2"
    status_sql = f"""CASE WHEN size(recent) < 2 THEN 'too_early'
                       WHEN trip_rows < {1 - tolerance}D * baseline THEN 'low'
                       WHEN trip_rows > {1 + tolerance}D * baseline THEN 'high'
                       ELSE 'normal' END"""
    return (
        snapshots(feeds)
        .join(trip_counts, FEED_KEY, "left")
        .fillna(0, subset=["trip_rows"])
        .select("*", *aliased_columns(recent=recent_counts_sql))
        .select("*", *aliased_columns(baseline=median_sql))
        .select(
            *PUBLISHER_DAY_KEY,
            "feed_id",
            "trip_rows",
            "baseline",
            *aliased_columns(verdict=status_sql),
        )
    )
