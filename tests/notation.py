"""A compact DSL for hand-written test timetables.

A feed is a list of trips separated by semicolons or newlines. A trip is ``id route direction
service: stop_times``, where the direction defaults to 0 and the service to ``week``. Stop times
are comma-separated, each written as ``stop minute km``. The minute may be given as
``arrival-departure``, and ``?`` means null in any field.
"""

import re
from collections import defaultdict

from routebook.schemas import DAYS_OF_WEEK
from tests.builders import COLUMNS, format_gtfs_time, download

METRES_PER_DEGREE = 111_194.92664455873

_SERVICE_DAY_FLAGS = {"week": [1, 1, 1, 1, 1, 0, 0], "weekend": [0, 0, 0, 0, 0, 1, 1]}


def timetables(*feeds: str, **extra_rows: list[tuple]) -> dict[str, list[dict]]:
    """Parse feed definitions into rows keyed by table name.

    Feeds are numbered from 1 and represent one publisher's snapshots of March 4, 6 and so on.
    The services ``week`` and ``weekend`` run throughout 2024, and every referenced route is added
    as a bus route. ``extra_rows`` appends rows to any table, as tuples of its leading columns.
    """
    tables = defaultdict(list)
    for feed_id, text in enumerate(feeds, 1):
        feed_rows = defaultdict(list)
        feed_rows["calendar"] = [
            (name, *days, "20240101", "20241231")
            for name, days in _SERVICE_DAY_FLAGS.items()
        ]
        for line in filter(str.strip, re.split("[;\n]", text)):
            _add_trip(line, feed_rows)
        route_ids = dict.fromkeys(trip[0] for trip in feed_rows["trips"] if trip[0])
        feed_rows["routes"] = [
            (n, route, None, route, None, 3, "bus") for n, route in enumerate(route_ids)
        ]
        tables["feeds"].append(download(day=2 + 2 * feed_id, feed_id=feed_id))
        for name, rows in feed_rows.items():
            tables[name] += [dict(zip(COLUMNS[name], (feed_id, *row))) for row in rows]
    for name, rows in extra_rows.items():
        tables[name] += [dict(zip(COLUMNS[name], row)) for row in rows]
    return tables


def daily_calendar_row(
    service_id: str, start_date: str | None, end_date: str | None
) -> tuple:
    """Build a calendar row for a feed 1 service that runs every day of the week."""
    return 1, service_id, *[1] * len(DAYS_OF_WEEK), start_date, end_date


def offset_north(metres: float) -> tuple[float, float]:
    """Return the (latitude, longitude) that is ``metres`` north of a fixed origin."""
    return 50 + metres / METRES_PER_DEGREE, 10.0


def _add_trip(line: str, feed_rows: dict[str, list]) -> None:
    header, _, stop_times = line.partition(":")
    trip_id, route_id, direction, service_id = _values(header, "", "", "0", "week")
    feed_rows["trips"].append(
        (route_id, service_id, trip_id, direction and int(direction))
    )
    for stop_sequence, stop_time in enumerate(
        filter(str.strip, stop_times.split(",")), 1
    ):
        stop_id, minutes, km = _values(stop_time, "", "?", "?")
        times = [
            time and format_gtfs_time(int(time))
            for time in _values((minutes or "?").replace("-", " "))
        ]
        feed_rows["stop_times"].append(
            (trip_id, times[0], times[-1], stop_id, stop_sequence, km and float(km))
        )


def _values(text: str, *defaults: str) -> list[str | None]:
    tokens = text.split()
    return [
        None if value == "?" else value for value in [*tokens, *defaults[len(tokens) :]]
    ]
