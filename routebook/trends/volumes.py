"""Trip counts over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import lookup, top_n_per_group
from routebook.operators.snapshots import (
    COMPARISON_KEY,
    earlier,
    join_comparisons,
    join_snapshots,
    later,
    link_snapshots,
)
from routebook.operators.volume import route_volumes, weekday_volumes
from routebook.schemas import (
    FEED_KEY,
    PUBLISHER_DAY_KEY,
    PUBLISHER_ROUTE_KEY,
    TYPICAL_DAYS,
)


def volume_history(
    feeds: DataFrame, trips: DataFrame, calendar: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the name, mode and Monday ``volume`` of each route in each snapshot."""
    return join_snapshots(weekday_volumes(trips, calendar, routes), feeds)


def route_volume_changes(
    feeds: DataFrame, trips: DataFrame, calendar: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return routes that ``opened``, ``closed`` or ``changed`` since the previous snapshot."""
    before_after_exprs = {
        f"{day}_{suffix}": agg_fn(f"{day}_total")
        for day in TYPICAL_DAYS
        for suffix, agg_fn in (("before", earlier), ("after", later))
    }
    delta_exprs = {
        f"{day}_delta": f"coalesce({day}_after, 0) - coalesce({day}_before, 0)"
        for day in TYPICAL_DAYS
    }
    change_type_sql = """CASE WHEN monday_before IS NULL THEN 'opened'
                     WHEN monday_after IS NULL THEN 'closed'
                     ELSE 'changed' END"""
    return (
        join_comparisons(route_volumes(trips, calendar, routes), feeds)
        .groupBy(*COMPARISON_KEY, "route_id")
        .agg(*aliased_columns(**before_after_exprs))
        .filter(
            "NOT (monday_before <=> monday_after AND saturday_before <=> saturday_after)"
        )
        .select(
            *PUBLISHER_DAY_KEY,
            "route_id",
            "previous_date",
            *aliased_columns(change=change_type_sql),
            *before_after_exprs,
            *aliased_columns(**delta_exprs),
        )
    )


def mode_volume_trend(history: DataFrame) -> DataFrame:
    """Aggregate ``volume_history`` by mode, with a base-100 index and a three-point moving average."""
    window_sql = "PARTITION BY publisher_id, transport_type ORDER BY snapshot_date"
    return (
        history.groupBy(*PUBLISHER_DAY_KEY, "transport_type")
        .agg(*aliased_columns(routes="count(*)", volume="sum(volume)"))
        .select(
            "*",
            *aliased_columns(
                volume_index=f"try_divide(100 * volume, first(volume) OVER ({window_sql}))",
                moving_mean=f"avg(volume) OVER ({window_sql} ROWS 2 PRECEDING)",
            ),
        )
    )


def top_service_changes(
    feeds: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    top_n: int = 5,
) -> DataFrame:
    """Return each publisher's largest Monday cuts and gains between its first and last snapshots."""
    boundary_snapshots = (
        link_snapshots(feeds)
        .filter("isnull(previous_date) != isnull(next_date)")
        .selectExpr("feed_id", "publisher_id", "isnull(next_date) AS is_later")
    )
    changes = (
        lookup(weekday_volumes(trips, calendar, routes), boundary_snapshots, FEED_KEY)
        .groupBy(*PUBLISHER_ROUTE_KEY)
        .agg(
            *aliased_columns(
                volume_first=earlier("volume"), volume_last=later("volume")
            )
        )
        .fillna(0)
        .select("*", *aliased_columns(delta="volume_last - volume_first"))
        .filter("delta != 0")
        .select("*", *aliased_columns(kind="if(delta < 0, 'cut', 'gain')"))
    )
    order_by = [F.abs("delta").desc(), "route_id"]
    return top_n_per_group(changes, ["publisher_id", "kind"], order_by, top_n).select(
        "publisher_id",
        "kind",
        "rank",
        "route_id",
        "volume_first",
        "volume_last",
        "delta",
    )


def route_volume_slopes(history: DataFrame, min_snapshots: int = 3) -> DataFrame:
    """Fit a least-squares line to each route's ``volume_history``, with the slope in trips per day.

    Sums use exact decimals, so a flat trend has a slope of exactly 0 with no floating-point error.
    """
    points = history.select(
        "*",
        *aliased_columns(
            x="decimal(unix_date(snapshot_date))", y="cast(volume AS decimal(19))"
        ),
    )
    moments = {
        u + v: f"double(count(*) * sum({u} * {v}) - sum({u}) * sum({v}))"
        for u, v in ("xx", "xy", "yy")
    }
    return (
        points.groupBy(*PUBLISHER_ROUTE_KEY)
        .agg(
            *aliased_columns(
                snapshots="count(*)",
                first_date="min(snapshot_date)",
                last_date="max(snapshot_date)",
                mean_volume="avg(volume)",
                **moments,
            )
        )
        .filter(f"snapshots >= {min_snapshots}")
        .select(
            "*",
            *aliased_columns(
                slope="try_divide(xy, xx)", r_squared="try_divide(xy * xy, xx * yy)"
            ),
        )
        .drop(*moments)
    )
