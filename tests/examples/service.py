"""Test cases for service metrics within a single feed."""

from datetime import date

from tests.examples import march
from tests.notation import daily_calendar_row, offset_north, timetables


def _departures_spec(*minutes: int) -> str:
    return ";".join(f"t{i} A: a {minute}" for i, minute in enumerate(minutes))


def _make_stop_rows(**metres: float) -> list[tuple]:
    return [
        (1, i, name, name.upper(), *offset_north(offset))
        for i, (name, offset) in enumerate(metres.items())
    ]


def weekly_service_profile():
    tables = timetables(
        "t A; t A 1; t A 2; t A 0 weekend; t B 0 x", calendar=[(1, "x", None, 2)]
    )
    return tables, [
        (1, "A", 2, 2, 2, 2, 2, 1, 1, 12, True, True, 0.5),
        (1, "B", 0, 2, 0, 0, 0, 0, 0, 2, False, True, None),
    ]


def dated_service_volume():
    exceptions = [("0305", 2), ("0305", 1), ("0331", 1), ("0401", 1), ("0320", 0)]
    tables = timetables(
        "t A 0 s; t A ? s",
        calendar=[daily_calendar_row("s", "20240301", "20240306")] * 2,
        calendar_dates=[
            (1, "s", f"2024{day}", exception_type) for day, exception_type in exceptions
        ],
    )
    return tables, [(1, march(day), "A", 2, 1) for day in (4, 6, 31)]


def service_expiry():
    date_ranges = {
        "a": ("01", "11"),
        "b": ("01", "19"),
        "c": ("01", "18"),
        "d": ("05", "09"),
    }
    exceptions = [
        ("a", "0601", 1),
        ("a", "0601", 2),
        ("b", "0319", 2),
        ("b", "0318", 2),
    ]
    tables = timetables(
        "t A 0 a; t B 0 b; t C 0 c; t D 0 d; t E 0 unknown; t F 0 a; t F",
        calendar=[
            daily_calendar_row(service_id, f"202403{start}", f"202403{end}")
            for service_id, (start, end) in date_ranges.items()
        ],
        calendar_dates=[
            (1, service_id, f"2024{day}", exception_type)
            for service_id, day, exception_type in exceptions
        ],
    )
    return tables, [
        (1, "A", march(11), 7, 1, 1),
        (1, "B", march(17), 13, 1, 1),
        (1, "C", march(18), 14, 1, 0),
        (1, "D", march(9), 5, 1, 0),
        (1, "E", None, None, 1, 0),
        (1, "F", date(2024, 12, 31), 302, 2, 1),
    ]


def frequency_adjusted_volume():
    frequencies = [
        (1, "apart", "8:00", "9:00", 1500),
        (1, "apart", "9:00", "10:00", 1800),
        (1, "overlap", "8:00", "9:00", 1200),
        (1, "overlap", "8:20", "9:20", 1800),
        (1, "void", "9:00", "9:00", 60),
    ]
    tables = timetables("apart A; apart A; overlap B; void C", frequencies=frequencies)
    return tables, [(1, "A", 2, 2, 10), (1, "B", 1, 1, 4), (1, "C", 1, 0, 1)]


def service_day_headways():
    return timetables(
        _departures_spec(599, 600, 600, 1200) + "; s A 0 weekend: a 960; x A"
    ), [
        (1, "A", 0, "monday", "morning", 1, 0, None, None),
        (1, "A", 0, "monday", "day", 2, 2, 0.5, 1),
        (1, "A", 0, "monday", "night", 1, 1, 600, 600),
        (1, "A", 0, "saturday", "evening", 1, 0, None, None),
    ]


def stop_headways():
    return timetables("t A: a 590, b 595; u B: a 610, a 620; v B: a 610, b; v C"), [
        (1, "a", "morning", 1, None, None),
        (1, "a", "day", 2, 10, 20),
    ]


def headway_regularity():
    return timetables(_departures_spec(0, 1, 3, 11, 19, 40)), [
        (1, "A", 0, 5, 8, 8, 21, 1, 574 / 80)
    ]


def service_periods():
    return timetables(_departures_spec(100, 100, 160, 221)), [
        (1, "A", 0, 1, 100, 160, 3, None),
        (1, "A", 0, 2, 221, 221, 1, 61),
    ]


def departure_sheets():
    return timetables(_departures_spec(119, 65, 65, 1440)), [
        (1, "A", 0, "monday", 1, "05 59", 2),
        (1, "A", 0, "monday", 24, "00", 1),
    ]


def run_time_by_band():
    feed = "t A: a 0, b 10 5; u A: a 599, b 619 5; v A: a 600, b 630 5; w A: a 600, b 601 0"
    return timetables(feed), [
        (1, "A", 0, "morning", 2, 10, 15, 20, 20, 1),
        (1, "A", 0, "day", 1, 30, 30, 30, 10, 0.5),
    ]


def segment_speeds():
    feed = "t A: a 0 0, b 2-5 1, c 5 2, d, e 9 3; u A: a 0 0, b 4 1; v A: a 9 0, b 8 1"
    return timetables(feed), [(1, "a", "b", 2, 6, 2, 20), (1, "b", "c", 1, 0, 1, None)]


def hourly_service_profile():
    return timetables(
        "t A: a 50, b 120; u A: a 60, b 61; v ?: a 1440, b 1445; w A: a 9, b 9"
    ), [
        (1, "bus", 0, 1, 1, 10),
        (1, "bus", 1, 1, 2, 61),
        (1, None, 24, 1, 1, 5),
    ]


def peak_vehicles():
    return timetables("t A: a 10, b 20; u A: a 20, b 30; v B: a 18, b 21"), [
        (1, "A", 1, 10, 20),
        (1, "B", 1, 18, 3),
        (1, None, 2, 18, 3),
    ]


def terminal_layovers():
    feed = """
        t A: a 0, b 200; u A: a 0, b 80; v A: a 0, b 79
        w A 1: b 200, a 210; x A 2: a 210, b 220
    """
    return timetables(feed), [
        (1, "A", 0, 3, 2, 120, 0, 120),
        (1, "A", 1, 1, 0, 0, None, None),
    ]


def busiest_stops():
    feed = f"t A: {', '.join('abcdefghijk')}, k; u ?: k; v B 0 weekend: j"
    tied_rows = [
        (1, rank, stop_id, None, 1, 1) for rank, stop_id in enumerate("abcdefghi", 2)
    ]
    tables = timetables(feed, stops=[(1, 2, "k", "new"), (1, 1, "k", "old")])
    return tables, [(1, 1, "k", "new", 2, 1), *tied_rows]


def walkable_service():
    feed = "t A: a, b; u A: a, b; u B; v ?: c; w C 0 weekend: d"
    return timetables(feed, stops=_make_stop_rows(a=0, b=299.9, c=400, d=700.1)), [
        (1, "a", 2, 2, 2),
        (1, "b", 3, 3, 2),
        (1, "c", 2, 3, 2),
        (1, "d", 1, 0, 0),
    ]


def station_service():
    tables = timetables(
        "t A: a 10, b 12, c; u B: b 1500, x 1",
        stops=_make_stop_rows(a=0, b=149, c=300, d=900),
    )
    return tables, [
        (1, "a", "A", 2, 2, 2, 10, 1500),
        (1, "c", "C", 1, 1, 1, None, None),
    ]


def operator_mode_rollup():
    routedata = [(1, 1, "A", "old", None, 1), (1, 2, "A", "North", None, 50)]
    north_metrics = (1, 1, 0, 30, 1, 1500, 0.75)
    null_operator_metrics = (1, 1, 0, 10, 0.5, 0, 0.25)
    total_counts = (2, 2, 0)
    return timetables("t A: a 0, b 60 30; u B: a 0, b 30 10", routedata=routedata), [
        (1, "operator_mode", "North", "bus", *north_metrics),
        (1, "operator_mode", None, "bus", *null_operator_metrics),
        (1, "operator", "North", None, *north_metrics),
        (1, "operator", None, None, *null_operator_metrics),
        (1, "mode", None, "bus", *total_counts, 40, 1.5, 1500, 1),
        (1, "feed", None, None, *total_counts, 40, 1.5, 1500, 1),
    ]
