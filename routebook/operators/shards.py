"""Co-locate each feed's rows in partitions of bounded size with a single shuffle.

Trips in a feed share stops, distances and routes. Co-located rows compress several times better
than rows partitioned by trip, and later aggregations by route or stop benefit from partial
aggregation before the next shuffle. A feed that is too large for one task is split by trip.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from routebook.functions.expressions import aliased_columns, quoted
from routebook.operators.skew import (
    DEFAULT_GROUP_LIMIT,
    get_group_limit,
    lookup,
    has_hot_key_cached,
)
from routebook.schemas import TRIP_KEY

# Minimum number of rows that justifies an additional task.
_SMALL_ROW_COUNT = 10_000


@dataclass(frozen=True)
class Shards:
    """A plan for partitioning rows across ``tasks`` that co-locates rows with equal ``keys``.

    The first key is an integer that identifies a scope, such as a feed. ``slices`` maps each
    large scope to its number of shards. Every other scope is a single shard.
    """

    measured: DataFrame
    keys: Sequence[str]
    tasks: int
    slices: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str] = tuple(TRIP_KEY)) -> "Shards":
        """Build a sharding plan for ``df``. Runs a small job to count rows by the first key."""
        spark = df.sparkSession
        limit = get_group_limit(df.sparkSession)
        large_scopes_sql = (
            f"collect_list(struct({keys[0]}, count)) FILTER (WHERE count > {limit})"
        )
        total_rows, large_scopes = (
            df.groupBy(keys[0])
            .count()
            .selectExpr("nvl(sum(count), 1)", large_scopes_sql)
            .first()
        )
        min_tasks = min(
            spark.sparkContext.defaultParallelism, ceil(total_rows / _SMALL_ROW_COUNT)
        )
        num_tasks = max(min_tasks, ceil(total_rows / max(limit, DEFAULT_GROUP_LIMIT)))
        return cls(
            df,
            keys,
            num_tasks,
            {scope: ceil(size / limit) for scope, size in sorted(large_scopes)},
        )

    @property
    def is_large(self) -> Column:
        """Whether a row belongs to a scope that is too large for one task."""
        return col(self.keys[0]).isin(list(self.slices)).eqNullSafe(True)

    @cached_property
    def hot(self) -> bool:
        """Whether any single key has too many rows for one task."""
        large_df = self.measured.filter(self.is_large)
        return bool(self.slices) and has_hot_key_cached(large_df, self.keys)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by a new ``shard`` column. Steps keyed on it need no further shuffle.

        If there is a hot key, skip the repartition so those steps can partially aggregate first.
        """
        scope_col = self.keys[0]
        num_slices_sql = "1"
        columns = [quoted(name) for name in df.columns]
        if self.hot:
            return df.selectExpr("0 AS shard", *columns)
        if self.slices:
            slice_counts = pa.table(
                {scope_col: list(self.slices), "_slices": list(self.slices.values())}
            )
            df = df.join(
                broadcast(df.sparkSession.createDataFrame(slice_counts)),
                scope_col,
                "left",
            )
            num_slices_sql = "nvl(_slices, 1)"
        shard_sql = (
            f"hash({scope_col}, pmod(xxhash64({self._key}), {num_slices_sql})) AS shard"
        )
        return df.selectExpr(shard_sql, *columns).repartition(self.tasks, "shard")

    def gather(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Shard ``df`` and add ``matches``, the distinct ``lookup_df`` rows with the same key.

        Key comparison is null-safe.
        """
        match_sql = f"struct({', '.join(self._values(lookup_df)) or 'true AS listed'}) AS _match"
        lookup_structs = lookup_df.selectExpr(*self.keys, match_sql)
        if self.hot:
            matches_by_key = lookup_structs.groupBy(*self.keys).agg(
                *aliased_columns(matches="collect_set(_match)")
            )
            large_df = self._look_up_large(df, matches_by_key, "left")
            large_df = large_df.withColumn(
                "matches", expr("coalesce(matches, array())")
            )
            return self._small.gather(*self._in_small(df, lookup_df)).unionByName(
                large_df
            )
        matches_sql = (
            f"collect_set(_match) OVER (PARTITION BY shard, {self._key}) AS matches"
        )
        combined_df = self.deal(
            df.unionByName(lookup_structs, allowMissingColumns=True)
        )
        return (
            combined_df.selectExpr("*", matches_sql)
            .filter("_match IS NULL")
            .drop("_match")
        )

    def join(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Inner join ``df`` with the distinct rows of ``lookup_df``, using ``gather``."""
        if self.hot:
            large_df = self._look_up_large(df, lookup_df.distinct(), "inner").drop(
                "shard"
            )
            return self._small.join(*self._in_small(df, lookup_df)).unionByName(
                large_df
            )
        exploded_df = self.gather(df, lookup_df).selectExpr(
            "*", "explode(matches) AS _match"
        )
        value_cols = (f"_match.{name}" for name in self._values(lookup_df))
        return exploded_df.selectExpr(*map(quoted, df.columns), *value_cols)

    @property
    def _key(self) -> str:
        return ", ".join(self.keys)

    @property
    def _small(self) -> "Shards":
        return replace(self, slices={})

    def _in_small(self, *dfs: DataFrame) -> list[DataFrame]:
        return [df.filter(~self.is_large) for df in dfs]

    def _values(self, df: DataFrame) -> list[str]:
        return [quoted(name) for name in df.columns if name not in self.keys]

    def _look_up_large(
        self, df: DataFrame, lookup_df: DataFrame, how: str
    ) -> DataFrame:
        join_key_sql = f"struct({self._key}) AS _key"
        df = df.filter(self.is_large).selectExpr("0 AS shard", "*", join_key_sql)
        lookup_df = lookup_df.filter(self.is_large).selectExpr(
            join_key_sql, *self._values(lookup_df)
        )
        return lookup(df, lookup_df, ["_key"], how).drop("_key")


def trip_shards(stop_times: DataFrame) -> Shards:
    """Build a sharding plan for the stop times with a non-null ``trip_id``."""
    return Shards.of(stop_times.filter("trip_id IS NOT NULL"))
