"""Schemas and join keys for the timetable tables.

String ids are unique only within a feed, so every key into a feed's data starts with ``feed_id``.
"""

from collections.abc import Mapping

FEED_KEY = ["feed_id"]
SERVICE_KEY = ["feed_id", "service_id"]
ROUTE_KEY = ["feed_id", "route_id"]
ROUTE_DIRECTION_KEY = ["feed_id", "route_id", "direction_id"]
TRIP_KEY = ["feed_id", "trip_id"]
STOP_KEY = ["feed_id", "stop_id"]
PUBLISHER_KEY = ["publisher_id"]
PUBLISHER_DAY_KEY = ["publisher_id", "snapshot_date"]
PUBLISHER_ROUTE_KEY = ["publisher_id", "route_id"]

DAYS_OF_WEEK = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Monday represents weekday service and Saturday represents weekend service.
TYPICAL_DAYS = ("monday", "saturday")

# Schemas of the raw feed files, as supplied by publishers.
FEED_FILE_SCHEMAS = {
    "calendar": {
        "service_id": "string",
        **dict.fromkeys(DAYS_OF_WEEK, "int"),
        "start_date": "string",
        "end_date": "string",
    },
    "calendar_dates": {
        "service_id": "string",
        "date": "string",
        "exception_type": "int",
    },
    "routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "int",
        "transport_type": "string",
    },
    "trips": {
        "route_id": "string",
        "service_id": "string",
        "trip_id": "string",
        "direction_id": "int",
        "shape_id": "string",
    },
    "stop_times": {
        "trip_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
        "stop_id": "string",
        "stop_sequence": "int",
        "shape_dist_traveled": "double",
    },
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "frequencies": {
        "trip_id": "string",
        "start_time": "string",
        "end_time": "string",
        "headway_secs": "int",
    },
}

_FEED_ID_FIELDS = {"feed_id": "bigint"}
_FEED_ROW_FIELDS = {"feed_id": "bigint", "row_no": "bigint"}
_DOWNLOAD_FIELDS = {
    "publisher_id": "bigint",
    "snapshot_date": "date",
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
}

# Schemas of the stored tables. ``routedata`` is omitted because its columns are user-defined.
TABLE_SCHEMAS = {
    "feeds": _FEED_ID_FIELDS | _DOWNLOAD_FIELDS,
    "calendar": _FEED_ID_FIELDS | FEED_FILE_SCHEMAS["calendar"],
    "calendar_dates": _FEED_ID_FIELDS | FEED_FILE_SCHEMAS["calendar_dates"],
    "routes": _FEED_ROW_FIELDS | FEED_FILE_SCHEMAS["routes"],
    "trips": _FEED_ID_FIELDS | FEED_FILE_SCHEMAS["trips"],
    "stop_times": _FEED_ID_FIELDS | FEED_FILE_SCHEMAS["stop_times"],
    "stops": _FEED_ROW_FIELDS | FEED_FILE_SCHEMAS["stops"],
    "frequencies": _FEED_ID_FIELDS | FEED_FILE_SCHEMAS["frequencies"],
    "feed_archives": {"archive_id": "bigint"}
    | _DOWNLOAD_FIELDS
    | {"content": "binary"},
    "attribute_files": {
        "file_id": "bigint",
        "publisher_id": "bigint",
        "uploaded_at": "timestamp",
        "body": "string",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
