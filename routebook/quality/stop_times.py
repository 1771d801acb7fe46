"""Clean stop times, interpolate missing times, and detect invalid or duplicate trips."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from routebook.functions.expressions import fingerprint, aliased_columns, quoted
from routebook.operators.calls import CALL, HAS_KEYS, sequence_numbers, trip_calls
from routebook.operators.columns import nullify_non_finite
from routebook.operators.skew import lookup
from routebook.schemas import FEED_KEY, ROUTE_KEY, TRIP_KEY
from routebook.workspace import materialize, write_table

MAX_SPEED_KMH = 150


@dataclass(frozen=True)
class CleanedStopTimes:
    """The persisted output of ``clean_stop_times``."""

    kept: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def clean_stop_times(stop_times: DataFrame, folder: str) -> CleanedStopTimes:
    """Deduplicate stop times and quarantine invalid rows, writing three new tables to ``folder``.

    * ``calls/status=kept`` has the valid rows, with times in minutes and a ``position`` in the
      trip. ``calls/status=disputed`` lists the sequence numbers that have conflicting rows.
    * ``quarantine`` has each distinct rejected row, with its ``reason`` and ``row_count``.
    * ``counts`` has, per feed, ``input_rows = repeated_rows + rejected_rows + kept_rows``.
    """
    value_columns_sql = ", ".join(
        quoted(name) for name in stop_times.columns if name not in CALL
    )
    sequenced = sequence_numbers(
        stop_times, listed=f"collect_list(struct({value_columns_sql}))"
    )
    # If every trip fits in one task, collect the conflicting rows here to avoid a second shuffle.
    sequenced = sequenced.adding(
        rivals=f"if(is_disputed AND NOT {sequenced.hot}, listed, NULL)"
    )
    sequenced = sequenced.along(running={"position": "int(NOT is_disputed)"})
    calls = write_table(
        sequenced.rows.selectExpr(
            *CALL,
            "int(position) AS position",
            "stop_id",
            "arr_time",
            "dep_time",
            "km AS shape_dist_traveled",
            "row_count",
            "rivals",
            "if(is_disputed, 'disputed', 'kept') AS status",
        ),
        f"{folder}/calls",
        partition="status",
    )
    valid_calls = calls.filter("status = 'kept'")
    conflicting_calls = calls.filter("status = 'disputed'")

    normalized = nullify_non_finite(stop_times)
    if sequenced.hot:
        conflicting_rows = lookup(
            normalized.filter(HAS_KEYS), conflicting_calls, CALL, "left_semi"
        )
    else:
        conflicting_rows = conflicting_calls.selectExpr(*CALL, "inline(rivals)")
    rejected_rows = (
        normalized.filter(f"NOT ({HAS_KEYS})")
        .select("*", *aliased_columns(reason="'missing key'"))
        .unionByName(
            conflicting_rows.select("*", *aliased_columns(reason="'conflict'"))
        )
    )
    quarantine = write_table(
        rejected_rows.groupBy(*rejected_rows.columns).agg(
            *aliased_columns(row_count="count(*)")
        ),
        f"{folder}/quarantine",
    )

    counts = (
        valid_calls.selectExpr("feed_id", "row_count", "true AS is_kept")
        .union(quarantine.selectExpr("feed_id", "row_count", "false"))
        .groupBy(*FEED_KEY)
        .agg(
            *aliased_columns(
                input_rows="sum(row_count)",
                repeated_rows="sum(row_count - 1)",
                rejected_rows="count_if(NOT is_kept)",
                kept_rows="count_if(is_kept)",
            )
        )
    )
    valid_calls = valid_calls.drop("row_count", "rivals", "status")
    return CleanedStopTimes(
        valid_calls, quarantine, write_table(counts, f"{folder}/counts")
    )


def interpolate_times(stop_times: DataFrame) -> DataFrame:
    """Estimate a ``minute`` for every call that has no parseable time.

    Interpolates linearly between the previous and next timed calls, by distance where the
    distances are usable and otherwise by position. ``basis`` records the method used, and is
    ``none`` when there is no previous or no next timed call.
    """
    untimed_calls = (
        trip_calls(stop_times)
        .along(position="position")
        .adding(
            timing="""if(coalesce(arr_time, dep_time) IS NULL, NULL, struct(
                position, km,
                coalesce(dep_time, arr_time) AS leaves, coalesce(arr_time, dep_time) AS arrives))"""
        )
        .along(before={"a": "timing"}, after={"b": "timing"})
        .filter("timing IS NULL")
        .adding(basis="""CASE WHEN a IS NULL OR b IS NULL THEN 'none'
                          WHEN km BETWEEN a.km AND b.km AND a.km < b.km THEN 'distance'
                          ELSE 'position' END""")
    )
    fraction_sql = """if(basis = 'distance', (km - a.km) / (b.km - a.km),
                    (position - a.position) / (b.position - a.position))"""
    return untimed_calls.rows.select(
        *CALL,
        "stop_id",
        *aliased_columns(minute=f"a.leaves + (b.arrives - a.leaves) * {fraction_sql}"),
        "basis",
    )


def find_timing_faults(
    stop_times: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return one row per trip and ``fault`` that would distort its run time or speed."""
    run_time_sql = "max(arr_time) - min(dep_time)"
    fault_conditions = {
        "one_call": "count(*) = 1",
        "untimed_end": """min_by(dep_time, stop_sequence) IS NULL
                          OR max_by(arr_time, stop_sequence) IS NULL""",
        "time_backwards": "bool_or(least(arr_time, dep_time) < last_time OR dep_time < arr_time)",
        "distance_backwards": "bool_or(km < last_km)",
        "no_run_time": f"{run_time_sql} <= 0",
        "too_fast": f"{run_time_sql} > 0 AND 60 * max(km) > {max_speed_kmh} * ({run_time_sql})",
    }
    faults_sql = ", ".join(
        f"if({condition}, '{fault}', NULL)"
        for fault, condition in fault_conditions.items()
    )
    calls = (
        trip_calls(stop_times)
        .adding(leaves="coalesce(dep_time, arr_time)")
        .along(before={"last_time": "leaves", "last_km": "km"})
    )
    return (
        calls.rows.groupBy(*TRIP_KEY)
        .agg(
            *aliased_columns(
                faults=f"array({faults_sql})", calls="count(*)", run_time=run_time_sql
            )
        )
        .selectExpr(*TRIP_KEY, "explode(faults) AS fault", "calls", "run_time")
        .filter("fault IS NOT NULL")
    )


def twin_trips(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return trips that duplicate the route, service, stops and times of one with a smaller id.

    Timetables are compared by fingerprint to avoid a pairwise join within large duplicate groups.
    """
    timetable_fingerprint = fingerprint("position", "stop_id", "arr_time", "dep_time")
    timetables = (
        trip_calls(stop_times)
        .along(position="position")
        .rows.groupBy(*TRIP_KEY)
        .agg(*aliased_columns(timetable=timetable_fingerprint, calls="count(*)"))
        .filter("calls > 1")
    )
    distinct_trips = (
        trips.select(*ROUTE_KEY, "service_id", "trip_id").dropna().distinct()
    )
    fingerprinted_trips = materialize(
        lookup(distinct_trips, timetables.drop("calls"), TRIP_KEY)
    )
    dedupe_key = [*ROUTE_KEY, "service_id", "timetable"]
    groups = fingerprinted_trips.groupBy(*dedupe_key).agg(
        *aliased_columns(kept_trip_id="min(trip_id)", group_size="count(*)")
    )
    return (
        lookup(fingerprinted_trips, groups.filter("group_size > 1"), dedupe_key)
        .filter("trip_id != kept_trip_id")
        .drop("timetable")
    )
