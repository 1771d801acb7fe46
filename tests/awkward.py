"""Generate small edge-case tables with many ties, duplicates, nulls and malformed values.

All data is synthetic, and much of it is deliberately corrupted.
"""

import math
import random
from collections import defaultdict
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from routebook.schemas import DAYS_OF_WEEK
from tests.builders import format_gtfs_time, write_tables

# The last two IDs of each list sort differently by code point and by UTF-16 code unit.
ROUTE_IDS = [
    "7",
    "007",
    "7 ",
    "",
    "a",
    "A",
    "b",
    "10",
    "9",
    "я",
    "\uffee",
    "\U0001f68c",
]
STOP_IDS = ["1", "01", "", "x>y", "x", "y", *"bcdefghijklmnopq", "\uffee", "\U0001f68f"]
SERVICE_IDS = ["wk", "we", "all", "", "WK"]
ROUTE_NAMES = [
    "1",
    "007",
    "К5",
    "K5",
    "к5",
    " К5",
    "",
    None,
    'a,"b";\r\nc',
    "é\n",
    "\\",
]
MODES = ["bus", "bus", "tram", "Bus", "bus ", "", None]
EDGE_CASE_TIMES = [
    None,
    "",
    "7:5:00",
    "\t7:05",
    "123:00",
    "١٢:٣٠",
    "99:99",
    "  7:05x",
    "-1:30",
    "0:00",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.5, 0.0, -0.0, 9000.0]
DATES = [
    "20240101",
    "20240229",
    "20240305",
    "20240320",
    "20240410",
    "99991231",
    "00010101",
]
EDGE_CASE_DATES = [
    None,
    "",
    "20230229",
    "2024-03-05",
    "20240305 ",
    "20240305\n",
    "2024035",
    "00000101",
]
# A city, the North Pole, the antimeridian, and a point near the (0, 0) placeholder.
BASE_COORDINATES = [(59.9, 30.3), (89.999, 10.0), (-16.5, 179.999), (0.0005, 0.0)]


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.tables = defaultdict(list)

    def spoil(self, value, replacements=(None,), chance: float = 0.04):
        return self.choice(replacements) if self.random() < chance else value

    def publisher(self, publisher_id: int, feed_ids: list[int]) -> None:
        route_paths = {route_id: self.path() for route_id in self.sample(ROUTE_IDS, 7)}
        snapshot_date, feed_tables = date(2024, 2, 20), {}
        for feed_index, feed_id in enumerate(feed_ids):
            snapshot_date += timedelta(days=self.choice([0, 1, 6, 9, 13]))
            fetched_at = datetime.combine(
                snapshot_date, time(self.choice([0, 0, 23])), UTC
            )
            delay = timedelta(seconds=self.choice([-0.5, 59.9, 86400, 86400.001, 2e6]))
            self.tables["feeds"].append(
                {
                    "feed_id": feed_id,
                    "publisher_id": publisher_id,
                    "snapshot_date": snapshot_date,
                    "fetched_at": fetched_at,
                    "landed_at": fetched_at + delay,
                }
            )
            # The third feed duplicates the second, and the seventh is empty.
            if feed_index != 2:
                self.renumber(route_paths)
                feed_tables = {} if feed_index == 6 else self.content(route_paths)
            self.store(feed_id, feed_tables)
        for row_no in self.sample(range(50), 12):
            self.tables["routedata"].append(
                {
                    "publisher_id": publisher_id,
                    "row_no": row_no,
                    "route_id": self.spoil(self.choice(ROUTE_IDS)),
                    "operator": self.choice(["North", "NORTH", "", None]),
                    "fare": self.choice([1.015, 1.125, 2.675, math.nan, None]),
                    "vehicle_capacity": self.choice([80, None]),
                    "remarks": self.choice(ROUTE_NAMES),
                }
            )

    def store(self, feed_id: int, feed_tables: dict) -> None:
        for table_name, rows in feed_tables.items():
            self.tables[table_name] += [{"feed_id": feed_id, **row} for row in rows]

    def path(self) -> list[str]:
        start_index = self.randrange(len(STOP_IDS) - 3)
        return self.choices(
            STOP_IDS[start_index : start_index + 6], k=self.randint(1, 7)
        )

    def renumber(self, route_paths: dict) -> None:
        """Reassign some routes to unused IDs, sometimes splitting a route or changing its stops."""
        unused_ids = [route_id for route_id in ROUTE_IDS if route_id not in route_paths]
        old_paths = [
            route_paths.pop(route_id)
            for route_id in self.sample(sorted(route_paths), 3)
        ]
        for route_id in self.sample(unused_ids, 3):
            route_paths[route_id] = self.choice(old_paths)[self.choice([0, 0, 1]) :][
                :6
            ] + self.choice([[], [], self.path()[:2]])

    def content(self, route_paths: dict) -> dict:
        feed_tables = defaultdict(list)
        for service_id in SERVICE_IDS + self.choices([*SERVICE_IDS, None], k=2):
            day_flags = {
                day: self.spoil(self.choice([0, 1, 1]), (None, 2, -1), 0.1)
                for day in DAYS_OF_WEEK
            }
            start, end = (
                self.spoil(day, EDGE_CASE_DATES, 0.2)
                for day in self.choices(DATES, k=2)
            )
            feed_tables["calendar"].append(
                {
                    "service_id": service_id,
                    **day_flags,
                    "start_date": start,
                    "end_date": end,
                }
            )
        for _ in range(14):
            feed_tables["calendar_dates"].append(
                {
                    "service_id": self.choice([*SERVICE_IDS, "extra", None]),
                    "date": self.spoil(self.choice(DATES[1:5]), EDGE_CASE_DATES, 0.2),
                    "exception_type": self.choice([1, 1, 2, 2, 0, None]),
                }
            )
        route_ids = [
            *route_paths,
            self.choice(sorted(route_paths)),
            self.choice(["idle", None]),
        ]
        for row_no, route_id in zip(
            self.sample(range(-5, 40), len(route_ids)), route_ids
        ):
            route_rng = random.Random(route_id or "")
            feed_tables["routes"].append(
                {
                    "row_no": row_no,
                    "route_id": route_id,
                    "route_short_name": self.spoil(
                        route_rng.choice(ROUTE_NAMES), ROUTE_NAMES, 0.3
                    ),
                    "route_long_name": self.choice(ROUTE_NAMES),
                    "route_type": self.choice([3, -1, None]),
                    "transport_type": route_rng.choice(MODES),
                }
            )
        for route_id, path in [*route_paths.items(), ("unlisted", self.path())]:
            for _ in range(self.choice([1, 1, 4, 12, 30])):
                self.trip(feed_tables, route_id, path)
        self.trip(feed_tables, min(route_paths), self.choices(STOP_IDS[:5], k=70))
        self.stops(feed_tables)
        for name in (
            "calendar",
            "calendar_dates",
            "trips",
            "stop_times",
            "frequencies",
        ):
            feed_tables[name] += self.sample(
                feed_tables[name], math.ceil(len(feed_tables[name]) / 15)
            )
        return feed_tables

    def trip(self, feed_tables: dict, route_id: str, path: list[str]) -> None:
        trip_id = self.spoil(str(len(feed_tables["trips"])), (None, "", "0"), 0.03)
        direction = self.choice([0, 0, 1])
        feed_tables["trips"].append(
            {
                "route_id": self.spoil(route_id),
                "service_id": self.spoil(
                    self.choice(SERVICE_IDS[:3]), ("", "WK", "extra", None), 0.1
                ),
                "trip_id": trip_id,
                "direction_id": self.spoil(direction, (None, 2), 0.1),
            }
        )
        if self.random() < 0.1:
            for _ in range(2):
                start_minute = self.choice([360, 375, 420])
                feed_tables["frequencies"].append(
                    {
                        "trip_id": trip_id,
                        "start_time": self.spoil(
                            format_gtfs_time(start_minute), EDGE_CASE_TIMES, 0.1
                        ),
                        "end_time": format_gtfs_time(
                            start_minute + self.choice([-5, 0, 30, 90])
                        ),
                        "headway_secs": self.choice(
                            [300, 450, 601, 2**31 - 1, 0, -60, None]
                        ),
                    }
                )
        minute = self.choice([478, 540, 599, 959, 1199, 1435]) + self.choice(
            [0, 0, 1, 5, 11, 61]
        )
        sequence = self.choice([-70, 0, 1, 60, 2**31 - 500])
        km = self.choice([0.0, 0.0, 2.5])
        is_clean = self.random() < 0.5
        error_rate = 0 if is_clean else 0.15
        for stop_id in path[:: -1 if direction else 1]:
            dwell = 0 if is_clean else self.choice([0, 0, 1, 2, -1])
            is_untimed = self.random() < error_rate
            times = [
                (
                    None
                    if is_untimed
                    else self.spoil(format_gtfs_time(t), EDGE_CASE_TIMES, error_rate)
                )
                for t in (minute, minute + dwell)
            ]
            feed_tables["stop_times"].append(
                {
                    "trip_id": trip_id,
                    "arrival_time": times[0],
                    "departure_time": times[1],
                    "stop_id": self.spoil(stop_id, chance=error_rate / 3),
                    "stop_sequence": self.spoil(
                        sequence, (None, sequence - 1), error_rate / 2
                    ),
                    "shape_dist_traveled": self.spoil(
                        km, EDGE_CASE_NUMBERS, error_rate
                    ),
                }
            )
            minute += 2 if is_clean else dwell + self.choice([0, 1, 3, 7, -2])
            sequence += self.choice([1, 1, 5])
            km += self.choice([0.0, 0.625, 1.1])

    def stops(self, feed_tables: dict) -> None:
        lat, lon = self.choice(BASE_COORDINATES)
        jitter = self.choice([0.0004, 0.002, 0.005])
        stop_ids = [*STOP_IDS[1:], *self.choices([*STOP_IDS, None], k=4)]
        position = (lat, lon)
        for row_no, stop_id in zip(self.sample(range(99), len(stop_ids)), stop_ids):
            if self.random() < 0.85:
                raw_lon = lon + self.uniform(-jitter, jitter) / math.cos(
                    math.radians(lat)
                )
                position = (
                    lat + self.uniform(-jitter, jitter),
                    (raw_lon + 180) % 360 - 180,
                )
            edge_cases = [
                (0.0, 0.0),
                (None, lon),
                (math.nan, lon),
                (lat, 181.0),
                (0.0, 0.001),
            ]
            stop_lat, stop_lon = self.spoil(position, edge_cases, 0.12)
            feed_tables["stops"].append(
                {
                    "row_no": row_no,
                    "stop_id": stop_id,
                    "stop_name": self.choice(ROUTE_NAMES),
                    "stop_lat": stop_lat,
                    "stop_lon": stop_lon,
                }
            )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write feed histories for four publishers, plus an orphan feed missing from ``feeds``."""
    generator = _EdgeCaseGenerator(seed)
    feed_ids = generator.sample(range(-5, 60), 24)
    for publisher_id, feed_count in ((-3, 9), (1, 8), (2**40, 5), (4, 1)):
        generator.publisher(publisher_id, [feed_ids.pop() for _ in range(feed_count)])
    generator.store(feed_ids.pop(), generator.content({"7": generator.path()}))
    for rows in generator.tables.values():
        generator.shuffle(rows)
    return write_tables(output_dir, generator.tables)
