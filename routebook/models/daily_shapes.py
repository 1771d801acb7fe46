"""Daily service profiles: route clustering and per-feed time band segmentation."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from routebook.functions.clocks import TIME_BANDS, time_band
from routebook.functions.expressions import aliased_columns
from routebook.operators.generators import generate_rows
from routebook.operators.trips import trip_measures_for_day
from routebook.schemas import FEED_KEY, ROUTE_KEY
from routebook.workspace import materialize, run_concurrently

_FITTED_BANDS_SCHEMA = "feed_id bigint, band_no int, first_hour int, last_hour int, trips bigint, feed_error double"


def route_service_clusters(
    trips: DataFrame,
    calendar: DataFrame,
    stop_times: DataFrame,
    num_clusters: int = 6,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Return each route's share of Monday departures per time band and its k-means ``cluster``.

    Clustering spans all feeds, and routes with identical shares are collapsed into one weighted
    point. One model is fitted per seed, and the one with the lowest training cost is used.
    """
    share_exprs = {
        f"share_{band}": f"count_if(band = '{band}') / count(*)" for band in TIME_BANDS
    }
    route_shares = materialize(
        trip_measures_for_day(trips, calendar, stop_times)
        .filter("route_id IS NOT NULL AND dep_time IS NOT NULL")
        .select("*", *aliased_columns(band=time_band("dep_time")))
        .groupBy(*ROUTE_KEY)
        .agg(*aliased_columns(**share_exprs))
    )
    if route_shares.isEmpty():
        return route_shares.select("*", *aliased_columns(cluster="0"))
    assembler = VectorAssembler(inputCols=list(share_exprs), outputCol="features")
    points = materialize(
        assembler.transform(route_shares.groupBy(*share_exprs).count())
    )

    def fit_kmeans(seed: int):
        return KMeans(
            k=num_clusters, seed=seed, weightCol="count", predictionCol="cluster"
        ).fit(points)

    models = run_concurrently(trips.sparkSession, fit_kmeans, seeds)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(route_shares)).drop("features")


def fitted_time_bands(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame, bands: int = 4
) -> DataFrame:
    """Segment each feed's hourly Monday departure counts into contiguous time bands.

    The bands minimise ``feed_error``, the sum of squared deviations of hourly counts from their
    band's mean. Feeds that span fewer than ``bands`` hours produce no rows.
    """
    hourly_counts = (
        trip_measures_for_day(trips, calendar, stop_times)
        .filter("dep_time IS NOT NULL")
        .groupBy("feed_id", *aliased_columns(hour="int(dep_time DIV 60)"))
        .count()
        .groupBy(*FEED_KEY)
        # The collected list is bounded: clock times have at most 101 distinct hours.
        .agg(*aliased_columns(hours="sort_array(collect_list(struct(hour, count)))"))
        .select("feed_id", "hours.hour", "hours.count")
    )
    return generate_rows(
        hourly_counts, partial(_fit_feed_bands, bands=bands), _FITTED_BANDS_SCHEMA
    )


def _fit_feed_bands(feeds: Iterator[tuple], bands: int) -> Iterator[tuple]:
    for feed_id, hours, departures in feeds:
        first_hour = hours[0]
        counts = np.bincount(hours, departures)[first_hour:]
        if len(counts) < bands:
            continue
        segments = np.split(counts, _find_optimal_cuts(counts, bands))
        error = sum(segment.var() * len(segment) for segment in segments)
        for band_no, segment in enumerate(segments, 1):
            yield feed_id, band_no, first_hour, first_hour + len(segment) - 1, int(
                segment.sum()
            ), error
            first_hour += len(segment)


def _find_optimal_cuts(counts: np.ndarray, bands: int) -> list[int]:
    """Find the cut points that minimise total squared error, using dynamic programming."""
    centred = counts - counts.mean()
    sums, square_sums = (np.append(0, np.cumsum(centred**power)) for power in (1, 2))
    start, end = np.indices((len(sums), len(sums)))
    lengths = np.maximum(end - start, 1)
    squared_error = (
        square_sums[end] - square_sums[start] - (sums[end] - sums[start]) ** 2 / lengths
    )
    segment_cost = np.where(start < end, squared_error, np.inf)

    min_cost, backpointers = segment_cost[0], []
    for _ in range(bands - 1):
        candidate_costs = min_cost[:, None] + segment_cost
        backpointers.append(candidate_costs.argmin(axis=0))
        min_cost = candidate_costs.min(axis=0)
    cuts = [len(counts)]
    for segment_starts in reversed(backpointers):
        cuts.insert(0, segment_starts[cuts[0]])
    return cuts[:-1]
