"""Deterministic trip sampling for on-board passenger counts."""

from pyspark.sql import DataFrame

from routebook.functions.clocks import time_band
from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import has_hot_key
from routebook.operators.trips import trip_measures_for_day
from routebook.operators.walks import GroupWindow
from routebook.schemas import ROUTE_KEY


def stratified_trip_sample(
    trips: DataFrame,
    calendar: DataFrame,
    stop_times: DataFrame,
    one_in_n: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample ``1 / one_in_n`` of the distinct Monday trips per route and time band, at least one.

    Trips are ranked by a hash of their ids and the ``seed``, so reruns and task retries select the
    same trips. ``weight`` is the number of trips that each sampled trip represents.
    """
    trips = trips.filter("route_id IS NOT NULL")
    stratum_key = [*ROUTE_KEY, "band"]
    population = (
        trip_measures_for_day(trips, calendar, stop_times)
        .filter("dep_time IS NOT NULL")
        .select(*ROUTE_KEY, *aliased_columns(band=time_band("dep_time")), "trip_id")
        .distinct()
        .select(
            "*", *aliased_columns(lot=f"xxhash64({seed:d}, feed_id, route_id, trip_id)")
        )
    )
    window = GroupWindow(
        stratum_key, ["lot", "trip_id"], position="draw_no", total={"population": "1"}
    )
    sample_size = f"ceil(population / {one_in_n})"
    return (
        window.over(population, hot=has_hot_key(trips, ROUTE_KEY))
        .filter(f"draw_no <= {sample_size}")
        .selectExpr(
            *stratum_key,
            "int(draw_no) AS draw_no",
            "trip_id",
            "population",
            f"population / {sample_size} AS weight",
        )
    )
