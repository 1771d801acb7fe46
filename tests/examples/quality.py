"""Test cases for data quality audits and cleaning queries."""

from tests.examples import march
from tests.notation import daily_calendar_row, offset_north, timetables


def feed_row_counts():
    tables = timetables("t A; t A; u К1; v ?", routes=[(1, 9, "idle"), (2, 1, "A")])
    row_counts = {
        "calendar": (2, 0),
        "trips": (4, 0),
        "routes": (3, 1),
        "result": (1, 0),
    }
    return tables, [
        (feed_id, name, count)
        for name, counts in row_counts.items()
        for feed_id, count in enumerate(counts, 1)
    ]


def duplicate_key_audit():
    return timetables("t A: a 1; t A: b 1; u A; u B"), [
        ("trips", 1, "t", None, 2, 1),
        ("trips", 1, "u", None, 2, 2),
        ("stop_times", 1, "t", 1, 2, 2),
    ]


def broken_reference_audit():
    tables = timetables(
        "t A: a, b, b, ?; u ? 0 gone", stops=[(1, 1, "a")], routes=[(1, 9, "a")]
    )
    return tables, [
        (1, "trip_route", 2, 1, 0, 0),
        (1, "trip_service", 2, 0, 1, 1),
        (1, "trip_times", 2, 0, 1, 1),
        (1, "time_trip", 4, 0, 0, 0),
        (1, "time_stop", 4, 1, 2, 1),
        (1, "route_trips", 2, 0, 1, 1),
    ]


def stop_time_interpolation():
    return timetables("t A: a 1-10 0, b ? 1, c 30-40 4, d ? 9, e, f 70 5, g"), [
        (1, "t", 2, "b", 15, "distance"),
        (1, "t", 4, "d", 50, "position"),
        (1, "t", 5, "e", 60, "position"),
        (1, "t", 7, "g", None, "none"),
    ]


def trip_timing_faults():
    feed = """
        limit A: a 0 0, b 2 5; fast A: a 0 0, b 2 5.1; single A: a 9
        back A: a 10 2, b, c 20-19 1, d ?-30
    """
    return timetables(feed), [
        (1, "fast", "too_fast", 2, 2),
        (1, "single", "one_call", 1, 0),
        (1, "single", "no_run_time", 1, 0),
        *((1, "back", fault, 4, 10) for fault in ("untimed_end", "time_backwards")),
        (1, "back", "distance_backwards", 4, 10),
    ]


def twin_trips():
    feed = "9 A: a 1 0, b; 10 A 1: a 1 7, b; late A: a 2, b; other B: a 1, b; x A: a 1; y A: a 1"
    return timetables(feed), [(1, "A", "week", "9", "10", 2)]


def report_reconciliation():
    feed = "t A; u B ?; v C 0 twice; w К1"
    tables = timetables(
        feed,
        calendar=[daily_calendar_row("twice", None, None)] * 2,
        routes=[(1, 9, "idle")],
    )
    return tables, [
        (1, "B", 1, 0, None, 1, 0),
        (1, "C", 1, 2, None, 0, 1),
        (1, "К1", None, 1, "minibus", 0, 0),
        (1, "idle", None, 0, "no_trips", 0, 0),
    ]


def out_of_date_service_share():
    date_ranges = {
        "today": ("04", "04"),
        "odd": ("01", "32"),
        "soon": ("05", "09"),
        "past": ("01", "03"),
    }
    calendar = [
        daily_calendar_row(service_id, f"202403{start}", f"202403{end}")
        for service_id, (start, end) in date_ranges.items()
    ]
    feed = "t A 0 today; t A 0 odd; t A 0 soon; t A 0 past; t A 0 past; t A 0 weekend"
    return timetables(feed, calendar=calendar), [(1, "A", 5, 1, 1, 1, 2, 0.6)]


def vehicle_km_overstatement():
    return timetables("t A: a ? 10; u A: a ? 5; v A; w A 1: a; x A 2: a ? 99"), [
        (1, "A", 0, 3, 2, 1, 30, 15, 2),
        (1, "A", 1, 1, 0, 0, 0, 0, None),
    ]


def feed_change_detection():
    feeds = (
        "t A: a 1; u A",
        "u A; t A: a 1",
        "u A; u A; t A: a 1",
        "u A; u A; t A: a 2",
    )
    return timetables(*feeds), [
        (1, 1, None, True, True, True, True, True),
        (2, 1, 1, False, False, False, False, False),
        (3, 1, 2, False, False, True, False, True),
        (4, 1, 3, False, False, False, True, True),
    ]


def feed_volume_anomalies():
    return timetables(*("t A;" * trip_count for trip_count in (3, 5, 3, 4, 0))), [
        (1, march(4), 1, 3, None, "too_early"),
        (1, march(6), 2, 5, 3, "too_early"),
        (1, march(8), 3, 3, 4, "normal"),
        (1, march(10), 4, 4, 3, "high"),
        (1, march(12), 5, 0, 3.5, "low"),
    ]


def distance_unit_audit():
    feed = """
        t km: a ? 0, b ? 1.5; u m: a ? 0, b ? 1200; v odd: a ? 0, b ? 40
        w none: a, b; x lost: a ? 0, nowhere ? 1
    """
    stops = [
        (1, 1, "a", None, *offset_north(0)),
        (1, 2, "b", None, *offset_north(1000)),
    ]
    return timetables(feed, stops=stops), [
        (1, "km", 1, 1, 1.5, "kilometres"),
        (1, "m", 1, 1, 1200, "metres"),
        (1, "odd", 1, 1, 40, "implausible"),
        (1, "none", 1, 0, None, "missing"),
        (1, "lost", 1, 1, None, "unknown"),
    ]


def midnight_wraps():
    feed = """
        t A: a 1430, b, c 10; u A: a 1400, b 1439-1, c 5
        limit A: a 730, b 10; v A: a 1430, b 1450
    """
    return timetables(feed), [
        (1, "t", 1, 10, 1420, 1430, 20),
        (1, "u", 1, 1, 1438, 1400, 45),
    ]
