"""Helpers for selecting, renaming and rounding report columns and sorting report rows."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_date, lit

from routebook.functions.expressions import quoted
from routebook.functions.numbers import finite, round_scaled
from routebook.operators.skew import lookup
from routebook.schemas import FEED_KEY

# Published column names for trip metrics. ``probeg`` is the run time in minutes.
PUBLISHED_NAMES = {
    "km": "shape_dist_traveled",
    "run_time": "probeg",
    "speed": "avg_speed",
}


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``feed_id`` and the given columns."""
    return df.selectExpr("feed_id", *map(quoted, columns))


def rename_metrics(
    df: DataFrame, mapping: Mapping[str, str] = PUBLISHED_NAMES
) -> DataFrame:
    """Rename derived columns to their published names."""
    return df.withColumnsRenamed(dict(mapping))


def alias_by_position(
    df: DataFrame, prefix: str = "_column"
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with positional column aliases, and a mapping from original name to alias.

    Column names are user-supplied. Positional aliases avoid problems in Spark's name resolution
    with dots, backticks and names that differ only in case.
    """
    aliases = [f"{prefix}_{index}" for index in range(len(df.columns))]
    return df.toDF(*aliases), dict(zip(df.columns, aliases))


def _map_float_columns(df: DataFrame, transform: Callable[[str], str]) -> DataFrame:
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    if not float_cols:
        return df
    aliased_df, aliases = alias_by_position(df)
    return aliased_df.selectExpr(
        *(
            f"{transform(alias) if name in float_cols else alias} AS {quoted(name)}"
            for name, alias in aliases.items()
        )
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    return _map_float_columns(df, finite)


def round_report(report: DataFrame, digits: int = 2) -> DataFrame:
    """Round every floating-point column to ``digits`` decimal places, with ties to even."""
    return _map_float_columns(report, lambda name: round_scaled(finite(name), digits))


def stamp_snapshot(
    report: DataFrame, date_source: DataFrame | date | None = None
) -> DataFrame:
    """Add ``snapshot_date`` from a ``feeds`` table or a fixed date, defaulting to the current date.

    With a ``feeds`` table, each row gets its feed's date, or null if the feed is not in the table.
    """
    if isinstance(date_source, DataFrame):
        return lookup(
            report, date_source.select("feed_id", "snapshot_date"), FEED_KEY, "left"
        )
    return report.withColumn(
        "snapshot_date", lit(date_source) if date_source else current_date()
    )


def order_by_source(report: DataFrame) -> DataFrame:
    """Sort report rows by feed, then by the publisher's original route order."""
    return report.orderBy("feed_id", "row_no")
