"""Check that every query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from routebook.catalog import get_all_queries
from routebook.definitions import build_definition_sql, find_definition_files
from tests.compare import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_definition_files()]

# These use a different code path when a trip, route, feed or publisher is too large for one task.
SIZE_DEPENDENT_QUERIES = [
    "trip_headways",
    "clean_stop_times",
    "stop_time_interpolation",
    "trip_timing_faults",
    "twin_trips",
    "feed_change_detection",
    "stop_headways",
    "segment_speeds",
    "stop_patterns",
    "route_overlap",
    "network_components",
    "station_clusters",
    "fewest_rides_from_hub",
    "earliest_arrivals",
]
CASES = [
    *((name, "sample") for name in QUERIES_WITH_SQL),
    *((name, "awkward") for name in QUERIES_WITH_SQL),
    *((name, "cramped") for name in SIZE_DEPENDENT_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, cramped, data_dir, awkward):
    """Yield a future per selected case. Cases run concurrently as each leaves most cores idle."""
    settings = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "awkward": (spark, awkward),
        "cramped": (cramped, awkward),
    }

    def check_query(name: str, setting: str) -> None:
        session, tables_dir = settings[setting]
        assert_matches_sql(
            QUERIES[name](session, tables_dir), tables_dir, build_definition_sql(name)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["setting"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "setting"), CASES)
def test_query_matches_sql_definition(comparisons, name, setting):
    comparisons[name, setting].result()
