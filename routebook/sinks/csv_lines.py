"""Serialize rows to CSV in the JVM, then partition and sort the lines by output file."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from routebook.functions.numbers import finite
from routebook.operators.shards import Shards

# Enough decimal places for the smallest double.
_DECIMAL_FORMAT_SQL = "'0.0' || repeat('#', 340)"


def csv_line_sql(
    column_types: Mapping[str, str], separator: str = ",", line_end: str = "\n"
) -> str:
    """Build a SQL expression that serializes the columns in ``column_types`` as one CSV record.

    Strings are quoted only when necessary. Numbers never use scientific notation, and NaN,
    infinity and null become empty fields. A record is never written as an empty line.
    """
    separator, line_end = _string_literal_sql(separator), _string_literal_sql(line_end)
    fields = [
        f"coalesce({_csv_field_sql(name, data_type, separator)}, '')"
        for name, data_type in column_types.items()
    ]
    if len(fields) == 1:
        fields = [f"""coalesce(nullif({fields[0]}, ''), '""')"""]
    return f"concat_ws({separator}, {', '.join(fields)}) || {line_end}"


def partition_and_sort_by_file(
    lines: DataFrame, feed_shards: Shards, partition_key: Column | str = "file"
) -> DataFrame:
    """Repartition lines by ``partition_key`` and sort each file's ``text`` by ``place``.

    ``records`` is the number of CSV records in a row. Feeds that ``feed_shards`` marks as too
    large to sort in one task are first range-partitioned and sorted in parallel, so the task
    that writes the file only has to order the sorted runs.
    """
    columns = "file", "text", "records"
    runs = lines.filter(~feed_shards.is_large).selectExpr(
        *columns, "place", "0L AS run"
    )
    if feed_shards.slices:
        num_partitions = min(feed_shards.tasks, 2 * sum(feed_shards.slices.values()))
        ranges = lines.filter(feed_shards.is_large).repartitionByRange(
            num_partitions, "file", "place"
        )
        ranges = ranges.sortWithinPartitions("file", "place").select(*columns)
        chunks = ranges.mapInArrow(_concat_file_chunks, ranges.schema)
        chunks = chunks.selectExpr("*", "monotonically_increasing_id() AS run")
        runs = runs.unionByName(chunks, allowMissingColumns=True)
    sorted_runs = runs.repartition(
        feed_shards.tasks, partition_key
    ).sortWithinPartitions("file", "run", "place")
    return sorted_runs.select(*columns)


def iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes, int]]:
    """Yield the file name, UTF-8 bytes and record count for each file in each batch.

    Expects batches from ``partition_and_sort_by_file``.
    """
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file"])
        row_offsets = np.append(0, file_runs.run_ends)
        byte_offsets, record_offsets = (
            np.append(0, np.cumsum(values))[row_offsets]
            for values in (pc.binary_length(batch["text"]), batch["records"])
        )
        data = pa.concat_arrays([batch["text"]]).buffers()[2].to_pybytes()
        for i, file_name in enumerate(file_runs.values.to_pylist()):
            yield file_name, data[
                byte_offsets[i] : byte_offsets[i + 1]
            ], record_offsets[i + 1] - record_offsets[i]


def _concat_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(zip(*iter_file_chunks([batch]))), schema=batch.schema
        )


def _csv_field_sql(name: str, data_type: str, separator: str) -> str:
    string_sql = f"string({name})"
    if data_type in ("double", "float"):
        no_exponent_sql = f"{name} = 0 OR abs({name}) >= 1e-3 AND abs({name}) < 1e7"
        return f"if({no_exponent_sql}, {string_sql}, format_number(double(string({finite(name)})), {_DECIMAL_FORMAT_SQL}))"
    if data_type in ("int", "bigint"):
        return string_sql
    quoted_sql = f"""'"' || replace({string_sql}, '"', '""') || '"'"""
    return rf"""if({string_sql} RLIKE '["\r\n' || {separator} || ']', {quoted_sql}, {string_sql})"""


def _string_literal_sql(text: str) -> str:
    return f"string(X'{text.encode().hex()}')"
