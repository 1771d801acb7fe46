"""Check that the set similarity join stays within its disk budget per set element."""

import random
from fractions import Fraction

from routebook.operators.sets import deduplicate_sets, find_similar_sets
from tests.traffic import measure_disk_usage


def test_find_similar_sets_stays_within_disk_budget(spark, tmp_path):
    rng, rows = random.Random(3), []
    for town in range(200):
        base_stops = rng.sample(range(1000), 20)
        for route, stops in enumerate(
            [base_stops, base_stops, base_stops[1:], base_stops[2:]]
        ):
            rows += [(town, route, stop) for stop in stops]

    def build_query(session):
        route_stops_df = session.createDataFrame(rows, "town int, route int, stop int")
        return find_similar_sets(
            deduplicate_sets(route_stops_df, ["town"], ["route"], "stop"),
            Fraction(3, 5),
        )

    similar_pairs, disk_bytes = measure_disk_usage(spark, build_query, tmp_path)
    assert len(similar_pairs) == 200 * 3 * 3
    assert disk_bytes / len(rows) < 300
