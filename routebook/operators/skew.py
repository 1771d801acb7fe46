"""Hot key detection and joins that stay parallel under data skew."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from routebook.functions.expressions import aliased_columns, quoted
from routebook.workspace import ScratchFolder

GROUP_LIMIT_SETTING = "spark.routebook.maxGroupRows"
DEFAULT_GROUP_LIMIT = 500_000
TILE_ROWS = 256

_hot_key_cache: WeakKeyDictionary[SparkSession, dict[tuple[int, int], bool]] = (
    WeakKeyDictionary()
)


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def estimate_task_count(materialized_df: DataFrame) -> int:
    """Return a task count suited to the size of a materialized DataFrame, at least one per core.

    Use this for compute-heavy steps, whose partitions adaptive execution would over-coalesce
    based on their size in bytes.
    """
    return max(
        materialized_df.rdd.getNumPartitions(),
        materialized_df.sparkSession.sparkContext.defaultParallelism,
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Return the keys with more than ``limit`` rows, which defaults to the group limit."""
    limit = get_group_limit(rows.sparkSession) if limit is None else limit
    return rows.groupBy(*keys).count().filter(f"count > {limit}").select(*keys)


def has_hot_key(rows: DataFrame, keys: Sequence[str], limit: int | None = None) -> bool:
    """Return whether any hot key exists. Runs a small job that reads only the key columns."""
    return not find_hot_keys(rows, keys, limit).isEmpty()


def has_hot_key_cached(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Cached ``has_hot_key`` for stored tables, recomputed when their input files change.

    Use this only to choose between plans that give the same result.
    """
    hot_keys = find_hot_keys(rows, keys)
    session_cache = _hot_key_cache.setdefault(rows.sparkSession, {})
    cache_key = hot_keys.semanticHash(), hash(frozenset(hot_keys.inputFiles()))
    if cache_key not in session_cache:
        session_cache[cache_key] = not hot_keys.isEmpty()
    return session_cache[cache_key]


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups that fit in one task and oversized groups (``None`` if absent)."""
    if not has_hot_key(rows, keys):
        return rows, None
    hot_keys = scratch.save(find_hot_keys(rows, keys))
    return lookup(rows, hot_keys, keys, "left_anti"), scratch.save(
        lookup(rows, hot_keys, keys, "left_semi")
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with ``rows`` as the streamed side, allowing its hot keys to be split across tasks.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle and
    no later step relies on the join's partitioning. A side that was just grouped by the key
    breaks the first condition, and a later ``groupBy`` the second. Joining on a hash of the key
    as well, and dropping it afterwards, restores both.

    Spark may still broadcast ``table`` if it is small. It must not broadcast ``rows``, whose
    Parquet-based size estimate is many times below its in-memory size. An inner join is
    therefore expressed as a left join filtered to the matched rows.
    """
    # Cast to string so that equal int and bigint keys hash to the same value.
    key_hash = f"xxhash64(string({on[-1]}))"
    joined = rows.selectExpr("*", f"{key_hash} AS _hash").join(
        table.selectExpr("*", f"{key_hash} AS _hash", f"{key_hash} AS _matched"),
        ["_hash", *on],
        "left" if how == "inner" else how,
    )
    if how == "inner":
        joined = joined.filter("_matched <=> _hash")
    value_cols = (
        [name for name in table.columns if name not in on]
        if how in ("inner", "left")
        else []
    )
    return joined.selectExpr(*map(quoted, [*rows.columns, *value_cols]))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    size_col: str,
    id_cols: tuple[str, str],
) -> DataFrame:
    """Run a many-to-many join, salting large keys into tiles with bounded output.

    Both sides must have ``size_col``, an upper bound on the key's row count. ``id_cols`` names
    the column that identifies rows on each side. Every matching pair falls in exactly one tile.
    """
    num_tiles_sql = f"int(ceil({size_col} / {TILE_ROWS}))"

    def assign_tiles(
        rows: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        tile_exprs = {
            salt_col: f"int(pmod(xxhash64({id_col}), {num_tiles_sql}))",
            replica_col: f"explode(sequence(0, {num_tiles_sql} - 1))",
        }
        return rows.select("*", *aliased_columns(**tile_exprs))

    return (
        assign_tiles(left, id_cols[0], "_down", "_across")
        .join(
            assign_tiles(right, id_cols[1], "_across", "_down"),
            [*on, size_col, "_down", "_across"],
        )
        .drop("_down", "_across")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark trims each input partition to ``n`` rows per group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(f"rank <= {n}")
