"""A synthetic GTFS feed small enough to compute the expected reports by hand."""

import csv
import io

from routebook.schemas import FEED_FILE_SCHEMAS
from tests.builders import to_csv_text

CALENDAR_CSV = """\
service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date
WK,1,1,1,1,1,0,0,20240101,20241231
WE,0,0,0,0,0,1,1,20240101,20241231
ALL,1,1,1,1,1,1,1,20240101,20241231
SUN,0,0,0,0,0,0,1,20240101,20241231
OLD,1,1,1,1,1,0,0,20200101,20201231
"""

# The short name of route 3 starts with a Cyrillic letter, and that of route 4 with a Latin one.
ROUTES_CSV = '''\
route_id,agency_id,route_short_name,route_long_name,route_type,transport_type
1,a,10,"Depot, gate ""A""",3,bus
2,a,3,Ring,0,tram
3,a,К5,Minibus,3,bus
4,a,K7,Bad data,3,bus
5,a,12,No trips,11,trolley
6,a,14,Sundays only,3,bus
'''

# Columns: route_id, service_id, trip_id, direction_id, start time, end time, distance in km.
JOURNEYS_CSV = """\
1,WK,t01,0,09:39:59,10:09:00,10
1,WK,t02,0,09:49:00,10:19:00,10
1,WK,t03,0,09:59:00,10:29:00,10
1,WK,t04,0,10:00:00,10:40:00,10
1,WK,t05,0,15:59:00,16:29:00,10
1,WK,t06,0,16:00:00,16:30:00,12
1,WK,t07,0,19:59:00,20:29:00,10
1,WK,t08,0,20:00:00,20:30:00,10
1,WK,t09,0,24:30:00,25:00:00,10
1,WK,t10,1,08:00:00,08:45:00,9
1,OLD,t11,1,09:00:00,09:35:00,9
1,WE,t12,0,08:00:00,08:25:00,10
1,WE,t13,0,09:00:00,09:25:00,10
1,WE,t14,0,12:00:00,12:25:00,10
1,WE,t15,0,17:00:00,17:25:00,10
1,WE,t16,0,21:00:00,21:25:00,10
1,WE,t17,1,10:00:00,10:30:00,9
2,ALL,t20,0,07:00:00,07:20:00,5
2,WK,t21,0,07:10:00,07:30:00,5
2,ALL,t22,0,07:30:00,07:50:00,5
2,SUN,t23,0,07:35:00,07:55:00,5
2,WE,t24,0,07:50:00,08:10:00,5
3,WK,t30,0,06:00:00,06:48:00,13
4,WK,t40,,06:00:00,06:30:00,10
4,WK,t41,0,,,
4,WK,t42,1,07:00:10,07:00:50,0.5
4,GHOST,t43,0,08:00:00,08:30:00,10
4,GHOST,t44,0,08:10:00,08:40:00,10
6,SUN,t60,0,08:00:00,08:30:00,10
9,WK,t90,0,08:00:00,08:30:00,10
"""

ROUTE_ATTRIBUTES_CSV = """\
route_id,operator,fare
1,North Depot,1.125
2,Tram Depot,2.5
8,Unmatched,3.0
"""

_ = None

# Expected route profile by column, with one value for each of routes 1 to 6.
EXPECTED_PROFILE = {
    "route_short_name": ("10", "3", "К5", "K7", "12", "14"),
    "transport_type": ("bus", "tram", "bus", "bus", "trolley", "bus"),
    "monday": (9, 3, 1, 1, 0, 0),
    "saturday": (5, 3, 0, 0, 0, 0),
    "monday_return": (2, 0, 0, 1, 0, 0),
    "saturday_return": (1, 0, 0, 0, 0, 0),
    "monday_total": (11, 3, 1, 2, 0, 0),
    "saturday_total": (6, 3, 0, 0, 0, 0),
    "avg_speed": (18.76, 15, 16.2, 20, _, _),
    "avg_speed_sat": (23, 15, _, _, _, _),
    "interval": (1, 10, _, _, _, _),
    "interval_count": (3, 1, _, _, _, _),
    "interval_morning": (10, 15, _, _, _, _),
    "interval_day": (180, _, _, _, _, _),
    "interval_evening": (120, _, _, _, _, _),
    "interval_night": (135.5, _, _, _, _, _),
    "interval_max": (359, 20, _, _, _, _),
    "interval_satmorning": (60, 17.5, _, _, _, _),
    "interval_satday": (180, _, _, _, _, _),
    "interval_satevening": (300, _, _, _, _, _),
    "interval_satnight": (240, _, _, _, _, _),
    "interval_satmax": (300, 20, _, _, _, _),
    "probeg": (31.11, 20, 48, 0, 0, 0),
    "probeg_rt": (40, 0, 0, 0, 0, 0),
    "shape_dist_traveled": (12, 5, 13, 0, 0, 0),
    "shape_dist_traveled_rt": (9, 0, 0, 0.5, 0, 0),
    "km_day": (126, 15, 13, 0.5, 0, 0),
    "hr_day": (6, 1, 0.8, 0, 0, 0),
    "routedata_row_no": (1, 2, _, _, _, _),
    "operator": ("North Depot", "Tram Depot", _, _, _, _),
    "fare": (1.12, 2.5, _, _, _, _),
}


def members() -> dict[str, str]:
    """Return the CSV text of the feed's four files, keyed by file name."""
    journeys = [line.split(",") for line in JOURNEYS_CSV.splitlines()]
    stop_times = [("trip_id", "arrival_time", "departure_time", "shape_dist_traveled")]
    for _, _, trip_id, _, start_time, end_time, km in journeys:
        if start_time:
            stop_times += [
                (trip_id, start_time, start_time, 0),
                (trip_id, end_time, end_time, km),
            ]
    trips = [
        ("route_id", "service_id", "trip_id", "direction_id"),
        *(row[:4] for row in journeys),
    ]
    return {
        "calendar.txt": CALENDAR_CSV,
        "routes.txt": ROUTES_CSV,
        "trips.txt": to_csv_text(trips),
        "stop_times.txt": to_csv_text(stop_times),
    }


def rows(table: str, feed_id: int = 1) -> list[dict]:
    """Parse one feed file into typed rows of the corresponding stored table."""
    converters = {"string": str, "int": int, "double": float}
    return [
        {
            name: converters[FEED_FILE_SCHEMAS[table][name]](text)
            for name, text in record.items()
            if text
        }
        | {"feed_id": feed_id, "row_no": row_no}
        for row_no, record in enumerate(
            csv.DictReader(io.StringIO(members()[f"{table}.txt"])), 1
        )
    ]
