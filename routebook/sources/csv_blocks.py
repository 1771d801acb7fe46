"""Parse CSV that Spark's reader cannot access because it is inside an archive or a column value.

One task makes a single pass over the text, only to split it into record-aligned blocks and count
the records. Any task can then parse a block.
"""

import codecs
import csv
import io
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv

BLOCK_BYTES = 2 << 20
BLOCK_SCHEMA = "struct<packed binary, size bigint, row_no bigint, records bigint, width int, ragged bigint>"

# A quote only opens a quoted field at the start of the field. It may be unclosed at end of input.
_QUOTED_FIELD = re.compile(rb'"(?<![^,\r\n]")[^"]*+(?:""[^"]*+)*+"?')
_FIRST_RECORD = re.compile(rb'[\r\n]*+(?:%s|[^\r\n"]++|")*+' % _QUOTED_FIELD.pattern)
_CLOSED_FIELD = re.compile(rb'"(?<![^,\n]")[^"]*+(?:""[^"]*+)*+"(?=,|\r?\n|\Z)')
_FIELD_AND_TAIL = re.compile(rb"(%s)([^,\r\n]*+)" % _QUOTED_FIELD.pattern)
_BARE_CR = re.compile(rb"\r[^\r\n]")
_WHITESPACE_BYTES = bytes(range(ord(" ") + 1))


class CsvBlock(NamedTuple):
    """A compressed block of ``records`` complete CSV records, starting at ``row_no``.

    ``packed`` holds the zstd-compressed bytes and ``size`` their uncompressed length. ``ragged``
    counts the records whose field count differs from ``width``, the field count of the header.
    """

    packed: bytes
    size: int
    row_no: int
    records: int
    width: int
    ragged: int

    def row_numbers(self) -> pa.Array:
        """Return the row number of each record within its file."""
        return pa.array(np.arange(self.row_no, self.row_no + self.records))

    def fields(self, positions: Sequence[int | None]) -> list[pa.Array]:
        """Return one array per field position, with empty strings for missing fields.

        Arrow's reader rejects ragged records, so blocks with any fall back to Python's ``csv``.
        """
        data = pa.decompress(self.packed, self.size, "zstd", asbytes=True)
        selected_positions = sorted(set(positions) - {None})
        if self.ragged:
            records = list(_read_records(data))
            columns = {
                pos: pa.array([r[pos] if pos < len(r) else "" for r in records])
                for pos in selected_positions
            }
        else:
            columns = _read_columns(
                data,
                self.width,
                [pos for pos in selected_positions if pos < self.width],
            )
        return [columns.get(pos, pa.repeat("", self.records)) for pos in positions]


def stream_blocks(
    stream: BinaryIO, keep_stray_quotes: bool = False
) -> Iterator[tuple[list[str], CsvBlock | None]]:
    """Yield ``(header, None)``, then ``(header, block)`` for each block of data records.

    Empty lines and a byte-order mark are skipped. If there are no records, the header is empty.
    With ``keep_stray_quotes``, text after a closing quote is handled as in Spark: trailing
    whitespace is dropped, and any other text makes the quotes part of the value.

    Raises:
        UnicodeDecodeError: if the text is not UTF-8.
    """
    header, row_no = [], 1
    for data, masked in _iter_record_chunks(stream):
        data.decode()
        widths = _record_widths(masked)
        if not header and len(widths):
            header_end = _FIRST_RECORD.match(data).end()
            header = next(_read_records(data[:header_end]))
            data = data[header_end:]
            widths = widths[1:]
            yield header, None
        if keep_stray_quotes and _has_stray_quote(data):
            data = _FIELD_AND_TAIL.sub(_requote_field, data)
        if len(widths):
            compressed = pa.compress(data, "zstd", asbytes=True)
            ragged_count = np.sum(widths != len(header))
            yield header, CsvBlock(
                compressed, len(data), row_no, len(widths), len(header), ragged_count
            )
            row_no += len(widths)
    if not header:
        yield header, None


def read_header(stream: BinaryIO, max_bytes: int) -> list[str] | None:
    """Read the first record with minimal read-ahead. Return None if it exceeds ``max_bytes``.

    Raises:
        UnicodeDecodeError: if the record is not UTF-8.
    """
    data = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while (header_end := _FIRST_RECORD.match(data).end()) == len(data) <= max_bytes:
        if not (chunk := stream.read(max(len(data), io.DEFAULT_BUFFER_SIZE))):
            break
        data += chunk
    return (
        next(_read_records(data[:header_end]), []) if header_end <= max_bytes else None
    )


def has_bare_cr(stream: BinaryIO) -> bool:
    """Return whether any record follows a bare CR (a CR without an LF).

    Raises:
        UnicodeDecodeError: if the text read up to that point is not UTF-8.
    """
    for data, masked in _iter_record_chunks(stream):
        data.decode()
        if _BARE_CR.search(masked):
            return True
    return False


def is_well_formed(stream: BinaryIO) -> bool:
    """Return whether the stream is UTF-8 with no bare CR separator or unclosed final quote.

    Such text parses identically with ``keep_stray_quotes`` and with Spark's reader.
    """
    for data, masked in _iter_record_chunks(stream):
        try:
            data.decode()
        except UnicodeDecodeError:
            return False
        if _BARE_CR.search(masked):
            return False
        if not masked.endswith(b"\n") and _ends_in_unclosed_quote(data):
            return False
    return True


def _ends_in_unclosed_quote(data: bytes) -> bool:
    """Return whether the text ends in a field that opens with a quote but is not fully quoted."""
    trailing_fields = (
        field[0] for field in _FIELD_AND_TAIL.finditer(data) if field.end() == len(data)
    )
    return any(map(_has_stray_quote, trailing_fields))


def _has_stray_quote(data: bytes) -> bool:
    return b'"' in _CLOSED_FIELD.sub(b"", data)


def _requote_field(field: re.Match) -> bytes:
    quoted, tail = field.groups()
    return (
        b'""%s"%s"' % (quoted, tail.replace(b'"', b'""'))
        if tail.strip(_WHITESPACE_BYTES)
        else quoted
    )


def _iter_record_chunks(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record-aligned chunk along with a copy whose quoted fields are masked as ``q``."""
    data = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while (
        chunk := stream.read(max(BLOCK_BYTES, len(data))) + stream.readline()
    ) or data:
        data += chunk
        masked = _QUOTED_FIELD.sub(b"q", data)
        if masked.endswith(b"\n") or not chunk:
            yield data, masked
            data = b""


def _record_widths(masked: bytes) -> np.ndarray:
    byte_values = np.frombuffer(masked + b"\n", np.uint8)
    line_ends = np.flatnonzero((byte_values == ord("\n")) | (byte_values == ord("\r")))
    comma_counts = np.diff(
        np.searchsorted(np.flatnonzero(byte_values == ord(",")), line_ends), prepend=0
    )
    return comma_counts[np.diff(line_ends, prepend=-1) > 1] + 1


def _read_records(data: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    return filter(None, csv.reader(io.StringIO(data.decode(), newline="")))


def _read_columns(data: bytes, width: int, positions: list[int]) -> dict[int, pa.Array]:
    names = list(map(str, positions))
    # Prepend an empty line so Arrow cannot mistake the start of a field for a byte-order mark.
    table = arrow_csv.read_csv(
        pa.BufferReader(b"\n" + data),
        arrow_csv.ReadOptions(
            column_names=list(map(str, range(width))),
            block_size=len(data) + 1,
            use_threads=False,
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()), include_columns=names
        ),
    )
    return {pos: table[str(pos)].combine_chunks() for pos in positions}
