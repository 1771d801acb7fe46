"""Slow, independent reference implementation for checking the CSV and ZIP archive readers."""

import io
import re
import zipfile
import zlib

_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')
_NUMERIC_PARSERS = {
    "int": (r"-?[0-9]{1,9}", int),
    "double": (r"-?[0-9]+(\.[0-9]+)?", float),
}


def parse_csv(text: str) -> list[list[str]]:
    """Parse well-formed CSV text into a list of records."""
    records, record = [], []
    for match in _CSV_FIELD_PATTERN.finditer(text.removeprefix("\ufeff")):
        quoted, unquoted, delimiter = match.groups()
        record.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != ",":
            if record != [""] or quoted is not None:
                records.append(record)
            record = []
    return records


def cast_field(text: str, data_type: str):
    """Cast a field to ``data_type``, returning None if it is empty or malformed."""
    pattern, convert = _NUMERIC_PARSERS.get(data_type, ("(?s).+", str))
    return convert(text) if re.fullmatch(pattern, text) else None
