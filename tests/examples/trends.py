"""Test cases for queries that compare feed snapshots over time."""

from tests.examples import march
from tests.notation import offset_north, timetables


def route_volume_changes():
    return timetables("t A; t B; t same", "t A 1; t A 0 weekend; t C 2; t same"), [
        (1, march(6), "A", march(4), "changed", 1, 1, 0, 1, 0, 1),
        (1, march(6), "B", march(4), "closed", 1, None, 0, None, -1, 0),
        (1, march(6), "C", march(4), "opened", None, 0, None, 0, 0, 0),
    ]


def mode_volume_trend():
    feeds = ("t A; t B", "t A", "t A;" * 6, "t A; t A")
    return timetables(*feeds, routes=[(2, 9, "untyped")]), [
        (1, march(4), "bus", 2, 2, 100, 2),
        (1, march(6), "bus", 1, 1, 50, 1.5),
        (1, march(8), "bus", 1, 6, 300, 3),
        (1, march(10), "bus", 1, 2, 100, 3),
        (1, march(6), None, 1, 0, None, 0),
    ]


def top_service_changes():
    feeds = (
        "t gone; t same",
        "t between",
        "t same; t 9; t 8; t 7; t 6; t 10; t z; t z",
    )
    gains = [
        (1, "gain", rank, route_id, 0, 1, 1)
        for rank, route_id in enumerate(["10", *"678"], 2)
    ]
    return timetables(*feeds), [
        (1, "cut", 1, "gone", 1, 0, -1),
        (1, "gain", 1, "z", 0, 2, 2),
        *gains,
    ]


def route_volume_slopes():
    return timetables(
        "t A; t flat; t B", "t A; t A; t A; t flat", "t A; t A; t flat; t B"
    ), [
        (1, "A", 3, march(4), march(8), 2, 0.25, 0.25),
        (1, "flat", 3, march(4), march(8), 1, 0, None),
    ]


def timetable_diff():
    feeds = (
        "t A: a 10; u A: a 100; v A: a 200",
        "w A: a 10; x A: a 105; y A: a 194; z A: a 194",
    )
    return timetables(*feeds), [(1, march(6), "A", 0, march(4), 1, 2, 2, 1)]


def route_speed_history():
    feeds = (
        "t A: a 0, b 10 4; u A 2: a 0, b 20 6",
        "t A: a 5, b 5 4",
        "t A: a 0, b 30 5",
    )
    return timetables(*feeds), [
        (1, march(4), "A", 2, 15, 20, None, None),
        (1, march(8), "A", 1, 30, 10, march(4), 0.5),
    ]


def monthly_vehicle_km():
    feeds = ("t A: a ? 10", "", "t A; u A 0 weekend: a ? 3", "t A: a ? 99")
    return timetables(*feeds), [(1, march(1), "A", 4, 4, 23)]


def stop_service_changes():
    return timetables(
        "t A: a, b, c, e; u A: c", "t A: b, c, d, e, e; u A: b; v A 0 weekend: a"
    ), [
        (1, march(6), "a", march(4), 1, 0, "lost"),
        (1, march(6), "b", march(4), 1, 2, "more"),
        (1, march(6), "c", march(4), 2, 1, "fewer"),
        (1, march(6), "d", march(4), 0, 1, "new"),
    ]


def stop_map_changes():
    before = dict.fromkeys(
        ["blurred", "nudged", "far", "both"], ("x", *offset_north(0))
    )
    before |= {"gone": ("x",), "vague": ("x", 0.0, 0.0)}
    after = {
        "blurred": ("x",),
        "nudged": ("x", *offset_north(24)),
        "far": ("x", *offset_north(26)),
    }
    after |= {
        "both": (None, *offset_north(90)),
        "vague": ("y", *offset_north(0)),
        "fresh": ("z",),
    }
    stops = [
        (feed_id, row_no, stop_id, *values)
        for feed_id, feed_stops in ((1, before), (2, after))
        for row_no, (stop_id, values) in enumerate(feed_stops.items())
    ]
    changes = {
        "far": ("x", "x", 26, "moved"),
        "both": ("x", None, 90, "moved and renamed"),
        "gone": ("x", None, None, "removed"),
        "vague": ("x", "y", None, "renamed"),
        "fresh": (None, "z", None, "added"),
    }
    expected = [
        (1, march(6), stop_id, march(4), *change) for stop_id, change in changes.items()
    ]
    return timetables("", "", stops=stops), expected


def renumbered_routes():
    before = "t half: a, b, c; u 9: p, q; v 10: p, q; w third: x, y; s stays: k"
    after = "t H: a, b, d; u N: p, q; w T: x, z; s stays: m; r K: k"
    return timetables(before, after), [
        (1, march(6), "half", "H", 2, 0.5),
        (1, march(6), "10", "N", 2, 1),
    ]


def route_lineage():
    return timetables("t C: a, b; u Z: z", "t B: a, b", "t A: a, b; u Z: z"), [
        (1, "C", march(4), march(4), "C", 3),
        (1, "B", march(6), march(6), "C", 3),
        (1, "A", march(8), march(8), "C", 3),
        (1, "Z", march(4), march(8), "Z", 1),
    ]


def similar_routes():
    feeds = ("t A: a, b; u B: a, b, c, e; v C: a, d", "t A: c, d")
    return timetables(*feeds), [(1, "A", "B", 3, 0.6)]


def service_change_breakdown():
    before = (
        "a A: p 0 10; o old: x 0 0, y 0 4; g gone: g 0 3; b B: b 0 6; c B; d B 1: b 0 5"
    )
    after = "a A: p 0 12; e A; f A 1: p 0 7; n new: x 0 0, y 0 4; b B: b 0 6; d B 1: b 0 4.5; z Z"
    km_by_cause = {"more_trips": 10, "longer": 4, "opened": 7, "closed": -3}
    km_by_cause |= {"fewer_trips": -6, "shorter": -0.5}
    expected = [
        (1, march(6), cause, march(4), 1, km) for cause, km in km_by_cause.items()
    ]
    return timetables(before, after), expected
