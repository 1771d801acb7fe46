"""Builders for small test inputs: tables from dictionaries, CSV text and ZIP archives."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from routebook.schemas import TABLE_SCHEMAS

COLUMNS = TABLE_SCHEMAS | {
    "routedata": {
        "publisher_id": "bigint",
        "row_no": "bigint",
        "route_id": "string",
        "operator": "string",
        "fare": "double",
        "vehicle_capacity": "int",
        "remarks": "string",
    }
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's full schema. Omitted columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in COLUMNS[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all tables to ``output_dir`` as Parquet. Tables not in ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def download(publisher_id: int = 1, day: int = 4, hour: int = 6, **overrides) -> dict:
    """Return the download metadata shared by feeds and archives for a day in March 2024."""
    fetched_at = datetime(2024, 3, day, hour, tzinfo=UTC)
    return {
        "publisher_id": publisher_id,
        "snapshot_date": date(2024, 3, day),
        "fetched_at": fetched_at,
        "landed_at": fetched_at + timedelta(minutes=5),
        **overrides,
    }


def format_gtfs_time(minute: int) -> str:
    """Format a minute of the service day as ``HH:MM:SS``."""
    return f"{minute // 60:02}:{minute % 60:02}:00"


def to_csv_text(records: Iterable[Iterable], **csv_options) -> str:
    """Serialize records to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, **csv_options).writerows(records)
    return buffer.getvalue()


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


class Timetable:
    """Fluent builder for GTFS tables containing well-formed Monday trips."""

    def __init__(self):
        self.tables = {
            name: [] for name in ("feeds", "calendar", "routes", "trips", "stop_times")
        }
        self._feed_id = None

    def feed(self, feed_id: int, **download_kwargs) -> "Timetable":
        """Start a new feed. Subsequent routes and trips are added to it."""
        self._feed_id = feed_id
        self._add("feeds", **download(**download_kwargs))
        self._add("calendar", service_id="week", monday=1, saturday=0)
        return self

    def route(
        self, route_id: str, name: str = "1", mode: str | None = "bus", trips: int = 0
    ):
        """Add a route and the given number of trips without stop times."""
        row_no = len(self.tables["routes"])
        self._add(
            "routes",
            row_no=row_no,
            route_id=route_id,
            route_short_name=name,
            transport_type=mode,
        )
        for _ in range(trips):
            self.trip(route_id, [])
        return self

    def trip(
        self,
        route_id: str,
        stops: Iterable,
        start: int = 480,
        pace: float = 5,
        km: float = 1,
    ):
        """Add a trip whose consecutive stops are ``pace`` minutes and ``km`` kilometres apart."""
        trip_id = f"t{len(self.tables['trips'])}"
        self._add(
            "trips",
            route_id=route_id,
            service_id="week",
            trip_id=trip_id,
            direction_id=0,
        )
        for stop_sequence, stop_id in enumerate(stops):
            time = format_gtfs_time(start + round(stop_sequence * pace))
            self._add(
                "stop_times",
                trip_id=trip_id,
                arrival_time=time,
                departure_time=time,
                stop_id=str(stop_id),
                stop_sequence=stop_sequence,
                shape_dist_traveled=stop_sequence * km,
            )
        return self

    def _add(self, table_name: str, **row) -> None:
        self.tables[table_name].append({"feed_id": self._feed_id, **row})
