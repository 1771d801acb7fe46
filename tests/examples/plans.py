"""Test cases for end-to-end jobs."""

from tests.examples import march
from tests.notation import timetables


def timetable_history_store():
    feeds = (
        "9 A: a 1, b 2; 10 A: a 1, b 2; ? A: a 1",
        "1 A: a 1, b 2; 2 A: a 1; 3 A: a",
    )
    return timetables(*feeds), [
        (1, "9", 1, 2, 3, 1, "10"),
        (1, "10", 1, 2, 3, 1, "10"),
        (2, "1", 1, 2, 3, 1, "10"),
        (1, None, 1, 1, 2, 1, None),
        (2, "2", 1, 1, 2, 1, None),
        (2, "3", 1, 1, 1, 2, "3"),
    ]


def stop_departure_events():
    tables = timetables(
        "late A 0 s: a 1439, b, c 1441, d 1450; even A 0 s: a 100, b 102, c",
        calendar_dates=[(1, "s", "20240310", 1), (1, "s", "20240311", 1)],
        frequencies=[(1, "even", "0:01", "0:03", 70)],
    )
    return tables, [
        (1, march(10), "A", "late", 1, 1, "a", march(10), 86_340),
        (1, march(10), "A", "late", 1, 3, "c", march(11), 60),
        (1, march(10), "A", "even", 1, 1, "a", march(10), 60),
        (1, march(10), "A", "even", 1, 2, "b", march(10), 180),
        (1, march(10), "A", "even", 2, 1, "a", march(10), 130),
        (1, march(10), "A", "even", 2, 2, "b", march(10), 250),
    ]


def clean_feed_export():
    feed = "t A: a, x, b; t A; short B: a, x; two C: a, c; two C 1; lost D 0 gone: a, c"
    stops = [(1, row_no, stop_id) for row_no, stop_id in enumerate("aabc")]
    tables = timetables(
        feed, "t A", stops=stops, frequencies=[(1, "t", ""), (1, "t"), (1, "two")]
    )
    expected_keys = [
        ("calendar", "week"),
        ("routes", "A"),
        ("trips", "t"),
        ("frequencies", "t"),
    ]
    expected_keys += [("stops", "a"), ("stops", "b")]
    return tables, [
        (1, "stop_times.txt", "t", 2),
        *((1, f"{name}.txt", key, 1) for name, key in expected_keys),
    ]


def service_map_tiles():
    """Cover two stops just south of the equator and one outside the map bounds.

    The first two fall into separate tiles from zoom level 2.
    """
    coords = {"a": (-1e-4, 1e-4), "b": (-1e-4, 90.0), "pole": (86.0, 1.0)}
    stops = [
        (1, i, name, None, *lat_lon) for i, (name, lat_lon) in enumerate(coords.items())
    ]
    tables = timetables("t A: a, b, a; t B; s ? 0 weekend: b; u C: pole", stops=stops)
    expected = [(1, zoom, zoom, zoom, 2, 2, 1, 1) for zoom in (0, 1)]
    for zoom in range(2, 17):
        mid = 2 ** (zoom - 1)
        expected += [
            (1, zoom, mid, mid, 1, 2, 1, 0),
            (1, zoom, mid + mid // 2, mid, 1, 2, 1, 1),
        ]
    return tables, expected
