"""Table-level audits: row counts, duplicate keys and referential integrity."""

from functools import reduce

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.columns import alias_by_position, nullify_non_finite
from routebook.operators.routes import (
    dedupe_routes,
    exclude_route_prefix,
    routes_with_trips,
)
from routebook.operators.shards import Shards
from routebook.schemas import FEED_KEY

# Table name -> (column that scopes id uniqueness, id column, optional sequence column).
PRIMARY_KEYS = {
    "calendar": ("feed_id", "service_id"),
    "routes": ("feed_id", "route_id"),
    "trips": ("feed_id", "trip_id"),
    "stops": ("feed_id", "stop_id"),
    "stop_times": ("feed_id", "trip_id", "stop_sequence"),
    "routedata": ("publisher_id", "route_id"),
}

# Foreign key name -> (referencing table, referenced table, join column).
FOREIGN_KEYS = {
    "trip_route": ("trips", "routes", "route_id"),
    "trip_service": ("trips", "calendar", "service_id"),
    "trip_times": ("trips", "stop_times", "trip_id"),
    "time_trip": ("stop_times", "trips", "trip_id"),
    "time_stop": ("stop_times", "stops", "stop_id"),
    "route_trips": ("routes", "trips", "route_id"),
}


def count_feed_rows(
    feeds: DataFrame, trips: DataFrame, calendar: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count rows per feed in the three input tables and in the weekday report (``result``)."""
    tables = {
        "calendar": calendar,
        "trips": trips,
        "routes": routes,
        "result": routes_with_trips(exclude_route_prefix(dedupe_routes(routes)), trips),
    }
    tagged_tables = [
        table.selectExpr("feed_id", f"'{name}' AS source")
        for name, table in {**tables, "feeds": feeds}.items()
    ]
    return (
        reduce(DataFrame.union, tagged_tables)
        .groupBy(*FEED_KEY)
        .agg(
            *aliased_columns(
                **{name: f"count_if(source = '{name}')" for name in tables}
            )
        )
        .unpivot(FEED_KEY, list(tables), "table_name", "row_count")
    )


def find_duplicate_keys(**tables: DataFrame) -> DataFrame:
    """Find duplicate keys in the given tables, as defined by ``PRIMARY_KEYS``.

    ``variants`` counts the distinct rows per key, ignoring ``row_no``; 1 means exact duplicates.
    """
    return reduce(
        DataFrame.union,
        (_find_table_duplicates(name, table) for name, table in tables.items()),
    )


def _find_table_duplicates(name: str, table: DataFrame) -> DataFrame:
    df, aliases = alias_by_position(nullify_non_finite(table))
    scope_column, id_column, *sequence_columns = (
        aliases[column] for column in PRIMARY_KEYS[name]
    )
    df = df.dropna(subset=[id_column, *sequence_columns])
    return (
        Shards.of(df, [scope_column, id_column])
        .deal(df)
        .groupBy(
            "shard", *(alias for column, alias in aliases.items() if column != "row_no")
        )
        .count()
        .groupBy("shard", scope_column, id_column, *sequence_columns)
        .agg(*aliased_columns(row_count="sum(count)", variants="count(*)"))
        .filter("row_count > 1")
        .select(
            *aliased_columns(
                table_name=f"'{name}'",
                scope_id=scope_column,
                key_id=id_column,
                stop_sequence=sequence_columns[0] if sequence_columns else "int(NULL)",
            ),
            "row_count",
            "variants",
        )
    )


def find_broken_references(**tables: DataFrame) -> DataFrame:
    """Count null and orphaned references per feed for each entry in ``FOREIGN_KEYS``.

    Both sides are pre-aggregated to one row per id, which avoids hot keys. A table uses the same
    aggregation as source and as target, which lets Spark scan and shuffle its ids only once.
    """

    def count_by_id(table_name: str, column: str) -> DataFrame:
        return (
            tables[table_name]
            .groupBy("feed_id", *aliased_columns(value=column))
            .count()
        )

    stack_rows_by_column: dict[tuple[str, str], list[str]] = {}
    for fk_name, (source, target, column) in FOREIGN_KEYS.items():
        stack_rows_by_column.setdefault((source, column), []).append(
            f"'{fk_name}', count, false"
        )
        stack_rows_by_column.setdefault((target, column), []).append(
            f"'{fk_name}', 0L, true"
        )
    id_counts = [
        count_by_id(*table_column).selectExpr(
            "feed_id",
            "value",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (link, n, is_target)",
        )
        for table_column, stack_rows in stack_rows_by_column.items()
    ]
    return (
        reduce(DataFrame.union, id_counts)
        .groupBy("feed_id", "link", "value")
        .agg(
            *aliased_columns(
                n="sum(n)", is_orphan="value IS NOT NULL AND NOT bool_or(is_target)"
            )
        )
        .filter("n > 0")
        .groupBy("feed_id", "link")
        .agg(
            *aliased_columns(
                source_rows="sum(n)",
                null_rows="sum(if(value IS NULL, n, 0))",
                orphan_rows="sum(if(is_orphan, n, 0))",
                orphan_values="count_if(is_orphan)",
            )
        )
    )
