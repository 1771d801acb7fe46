"""Forecast each route's weekday trip volume from earlier snapshots."""

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import lookup
from routebook.operators.snapshots import link_snapshots
from routebook.operators.volume import weekday_volumes
from routebook.schemas import FEED_KEY, PUBLISHER_ROUTE_KEY
from routebook.workspace import materialize


def route_volume_forecast(
    feeds: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    min_history: int = 3,
) -> DataFrame:
    """Return each route's ``forecast`` and published ``volume`` in its publisher's latest snapshot.

    The forecast is the route's historical mean plus a fraction of its previous deviation from that
    mean, since some changes are permanent and others are broken downloads. The fraction is fitted
    by least squares on one-step-ahead forecasts, holding out every publisher's latest snapshot.
    """
    window_spec = "PARTITION BY publisher_id, route_id ORDER BY snapshot_date"
    history_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    observations = materialize(
        lookup(
            weekday_volumes(trips, calendar, routes), link_snapshots(feeds), FEED_KEY
        ).select(
            *PUBLISHER_ROUTE_KEY,
            "snapshot_date",
            "volume",
            *aliased_columns(
                previous_volume=f"lag(volume) OVER ({window_spec})",
                level=f"avg(volume) {history_window}",
                history=f"count(*) {history_window}",
                is_last="next_date IS NULL",
            ),
        )
    )
    deviation = "(previous_volume - level)"
    (coefficient,) = (
        observations.filter("NOT is_last")
        .selectExpr(
            f"try_divide(sum({deviation} * (volume - level)), sum(pow({deviation}, 2)))"
        )
        .first()
    )
    persistence = min(max(coefficient or 0.0, 0.0), 1.0)
    return observations.filter(f"is_last AND history >= {min_history}").select(
        *PUBLISHER_ROUTE_KEY,
        "snapshot_date",
        "volume",
        "previous_volume",
        *aliased_columns(
            forecast=f"greatest(level + {persistence:.6f}D * {deviation}, 0)"
        ),
    )
