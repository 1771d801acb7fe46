"""Order-insensitive result comparison, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows in a deterministic order, using float columns as the last sort keys."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(row) for row in result]
    is_float = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        values = (
            round(row[i], 6) if is_float[i] and row[i] else row[i] for i in column_order
        )
        return [(value is not None, value) for value in values]

    return sorted(rows, key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return found == wanted


def assert_same_rows(found, wanted) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    found = collect_sorted_rows(found)
    wanted = collect_sorted_rows(wanted)
    for actual, expected in zip(found, wanted):
        if actual != expected and not (
            len(actual) == len(expected) and all(map(_values_match, actual, expected))
        ):
            raise AssertionError(
                f"found {actual} of {len(found)}, wanted {expected} of {len(wanted)}"
            )
    assert len(found) == len(wanted), f"found {len(found)} rows, wanted {len(wanted)}"


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, sql: str
) -> None:
    """Assert that a result has the same column names, types and rows as the reference query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"found {schemas[0]}, wanted {schemas[1]}"
    assert_same_rows(actual, expected)
