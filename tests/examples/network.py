"""Test cases for network and transfer queries."""

from tests.notation import offset_north, timetables


def stop_patterns():
    return timetables(
        "9 A: a, b; 10 A: a, b; y A: b, a; x A: a, ?, a; z A ?: a; empty A"
    ), [
        (1, "A", 0, 1, "a>b", 2, 2, "10", 0.5),
        (1, "A", 0, 2, "a>a", 2, 1, "x", 0.25),
        (1, "A", 0, 3, "b>a", 2, 1, "y", 0.25),
        (1, "A", None, 1, "a", 1, 1, "z", 1),
    ]


def route_overlap():
    feed = "t 9: a, b, c, d; u 10: a, a, b, x; v back: b, a"
    return timetables(feed), [(1, "10", "9", 2, 3, 1, 0.5)]


def network_components():
    first_component = [(1, stop_id, "a", 3, 2, True) for stop_id in "abc"]
    second_component = [(1, stop_id, "x", 3, 1, False) for stop_id in "xyz"]
    return (
        timetables("t A: c, b; u B 0 weekend: b, a; v C: x, y, z; w ?: a, x"),
        first_component + second_component,
    )


def station_clusters():
    offsets_m = {"c": 0, "a": 149.9, "b": 299.8, "d": 449.9}
    stops = [
        (1, i, name, name.upper(), *offset_north(offset))
        for i, (name, offset) in enumerate(offsets_m.items())
    ]
    tables = timetables("", stops=[*stops, (1, 9, "unplaced", None, 0.0, 0.0)])
    return tables, [
        *((1, stop_id, "a", "A", 3) for stop_id in "abc"),
        (1, "d", "d", "D", 1),
    ]


def fewest_rides_from_hub():
    ride_counts = {"a": 1, "b": 0, "c": 1, "d": 2, "e": 3, "x": None}
    tables = timetables("t A: a, b; u B: c, b; v C: c, d; w D: e, d; x E: x")
    return tables, [(1, stop_id, "b", count) for stop_id, count in ride_counts.items()]


def earliest_arrivals():
    feed = """
        missed A: o 479, a 481; caught A: o 480, a 490; slow A: o 480, b 600; last A: o 900, x 899
        tight B: a 490, untimed, b 495; early B: b 494, c 500
    """
    return timetables(feed), [
        (1, "o", "o", 480, 0),
        (1, "a", "o", 490, 10),
        (1, "b", "o", 495, 15),
    ]


def transfer_waits():
    feed = """
        a A: hub 99-?; b A: hub 98-?; c A: hub 40-?; d A: hub 39-?; e A: hub ?-50
        f B: hub 200-100; g B: lone 5; h C: lone ?-9
    """
    return timetables(feed), [(1, "hub", 2, 5, 2, 31, 60)]
