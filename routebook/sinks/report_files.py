"""Write reports as CSV files with exact names, such as ``1042/result20240318.csv``.

Spark's CSV writer cannot name its files and writes none for an empty report. Instead, Spark
serializes and sorts the lines, and executors copy each file's bytes to storage in bulk. Each file
is committed by a rename, so partial files are never visible. Writes are idempotent: a retried
task writes the same bytes, and a rerun overwrites the file.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.columns import alias_by_position
from routebook.operators.shards import Shards
from routebook.operators.skew import lookup
from routebook.schemas import FEED_KEY
from routebook.sinks.csv_lines import (
    csv_line_sql,
    iter_file_chunks,
    partition_and_sort_by_file,
)
from routebook.task_files import TaskFileSystem
from routebook.workspace import qualify_uri, mark, materialize

# Russian column headers for the weekday report: route, mode, outbound, inbound, total.
LOCALIZED_HEADER = {
    "route_short_name": "Маршрут",
    "transport_type": "Вид транспорта",
    "outbound": "туда",
    "inbound": "обратно",
    "total": "всего",
}

_SORT_COLUMNS = ("row_no", "routedata_row_no")


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for a report file. Unencodable characters are replaced with ``?``."""

    header: Sequence[str]
    separator: str = ","
    line_end: str = "\n"
    encoding: str = "utf-8"
    suffix: str = ".csv"

    def header_line(self) -> str:
        """Return the header formatted as a CSV line."""
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, delimiter=self.separator, lineterminator=self.line_end
        )
        writer.writerow(self.header)
        return buffer.getvalue()

    def encode(self, text: str) -> bytes:
        """Encode ``text`` in the output encoding."""
        return text.encode(self.encoding, errors="replace")


def dated_file_names(
    feeds: DataFrame, stem: str, folder_column: str = "feed_id"
) -> DataFrame:
    """Build each feed's ``file`` name, ``<folder_column>/<stem><YYYYMMDD>``, from its snapshot date."""
    file_name_sql = (
        f"concat({folder_column}, '/{stem}', date_format(snapshot_date, 'yyyyMMdd'))"
    )
    return feeds.select("feed_id", *aliased_columns(file=file_name_sql))


def write_localized_csv(report: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Write the weekday report for Russian-locale spreadsheets: semicolons, CRLF, Windows-1251."""
    csv_format = CsvFormat(list(LOCALIZED_HEADER.values()), ";", "\r\n", "cp1251")
    return write_csv_files(report, files, folder, list(LOCALIZED_HEADER), csv_format)


def write_unkeyed_csv(report: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Write a report as UTF-8, without any id column."""
    columns = _value_columns(report)
    return write_csv_files(report, files, folder, columns, CsvFormat(columns))


def write_keyed_csv(report: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Write a report as UTF-8, with ``route_id`` first and missing values left empty."""
    columns = ["route_id", *_value_columns(report)]
    return write_csv_files(report, files, folder, columns, CsvFormat(columns))


def _value_columns(report: DataFrame) -> list[str]:
    return [
        name
        for name in report.columns
        if name not in ("feed_id", "route_id", *_SORT_COLUMNS)
    ]


def write_csv_files(
    report: DataFrame,
    files: DataFrame,
    folder: str,
    columns: Sequence[str],
    spelling: CsvFormat,
) -> DataFrame:
    """Write all rows of each feed in ``files`` to ``<folder>/<file>.csv``, in source order.

    A feed without rows gets a header-only file. ``report`` is read more than once, so it should
    be materialized. Returns ``feed_id``, ``path`` and ``rows_written`` for each file written.
    """
    aliased_report, aliases = alias_by_position(report)
    sort_columns_sql = ", ".join(
        aliases[name] for name in _SORT_COLUMNS if name in aliases
    )
    column_types = {aliases[name]: dict(report.dtypes)[name] for name in columns}
    line_sql = csv_line_sql(column_types, spelling.separator, spelling.line_end)
    lines = aliased_report.select(
        *aliased_columns(
            feed_id=aliases["feed_id"],
            place=f"struct({sort_columns_sql})",
            text=line_sql,
            records="1L",
        )
    )
    return write_lines(lines, files, folder, spelling)


def write_lines(
    lines: DataFrame, files: DataFrame, folder: str, spelling: CsvFormat
) -> DataFrame:
    """Like ``write_csv_files``, but for rows that are already serialized.

    Each row has the CSV ``text``, its number of ``records``, and the sort key ``place``.
    """
    spark = lines.sparkSession
    placeholder_rows = files.select("*", *aliased_columns(text="''", records="0L"))
    file_lines = lookup(lines, files, FEED_KEY).unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    sorted_lines = partition_and_sort_by_file(file_lines, Shards.of(lines, FEED_KEY))

    writer = partial(_write_files, uri=qualify_uri(spark, folder), spelling=spelling)
    row_counts = materialize(
        sorted_lines.mapInArrow(writer, "file string, rows bigint")
    )
    mark(spark, folder, "_SUCCESS")
    return files.join(row_counts, "file").select(
        "feed_id",
        *aliased_columns(path=f"file || '{spelling.suffix}'", rows_written="rows"),
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, spelling: CsvFormat
) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystem(uri)
    header = spelling.encode(spelling.header_line())
    row_counts = {}
    for file_name, chunks in groupby(
        iter_file_chunks(batches), key=lambda chunk: chunk[0]
    ):
        with fs.create(file_name + spelling.suffix) as stream:
            stream.write(header)
            for _, data, record_count in chunks:
                stream.write(spelling.encode(data.decode(errors="replace")))
                row_counts[file_name] = row_counts.get(file_name, 0) + record_count
    if row_counts:
        yield pa.record_batch(
            {"file": list(row_counts), "rows": list(row_counts.values())}
        )
