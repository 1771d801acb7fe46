"""Skew-safe window functions: row numbers, lag/lead and running sums over groups of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import has_hot_key, lookup, estimate_task_count
from routebook.workspace import materialize


@dataclass(frozen=True)
class GroupWindow:
    """Window columns computed over rows partitioned by ``keys`` and sorted by ``order``.

    ``position`` names a 1-based row number column. The mappings go from an output column name to
    a SQL expression: ``before`` and ``after`` give its nearest non-null value in an earlier or
    later row, ``running`` its cumulative sum and ``total`` its sum over the group::

        GroupWindow(TRIP_KEY, ["stop_sequence"], before={"previous_km": "km"}).over(stop_times)
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    position: str | None = None
    before: Mapping[str, str] = field(default_factory=dict)
    after: Mapping[str, str] = field(default_factory=dict)
    running: Mapping[str, str] = field(default_factory=dict)
    total: Mapping[str, str] = field(default_factory=dict)

    def over(self, df: DataFrame, hot: bool | None = None) -> DataFrame:
        """Add the columns using a single window if every group fits in a task, else block by block.

        Pass ``hot`` if it is already known whether any group is too large. Otherwise ``df`` is
        materialized and checked for hot keys.
        """
        if hot is None:
            df = materialize(df)
            hot = has_hot_key(df, self.keys)
        return self._in_blocks(df) if hot else self._in_window(df)

    def _in_window(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {}
        for name, source in self.before.items():
            window_cols[name] = expr(f"lag({source}) IGNORE NULLS").over(window)
        for name, source in self.after.items():
            window_cols[name] = expr(f"lead({source}) IGNORE NULLS").over(window)
        for name, source in self.running.items():
            window_cols[name] = expr(f"sum({source})").over(running_window)
        for name, source in self.total.items():
            window_cols[name] = expr(f"sum({source})").over(full_window)
        if self.position:
            window_cols[self.position] = row_number().over(window).cast("bigint")
        return df.withColumns(window_cols)

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        """Range-partition into even blocks, window each one, and carry values across boundaries."""
        # Materialize both ids before use, so a retried task cannot assign them differently.
        indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        order = [*self.order, "_row"]
        partitioned_df = indexed_df.repartitionByRange(
            estimate_task_count(indexed_df), *self.keys, *order
        )
        blocks_df = materialize(
            partitioned_df.withColumn("_block", spark_partition_id())
        )

        block_window = replace(
            self, keys=[*self.keys, "_block"], order=order, position="_place"
        )
        # Wrap the keys in a struct to make the join below null-safe.
        partial_df = block_window._in_window(blocks_df).withColumn(
            "_group", struct(*self.keys)
        )

        final_exprs = {}
        for name in (*self.before, *self.after):
            final_exprs[name] = f"coalesce({name}, _{name})"
        for name in self.running:
            final_exprs[name] = f"coalesce({name} + _{name}, {name}, _{name})"
        for name in self.total:
            final_exprs[name] = f"coalesce(_{name}, {name})"
        if self.position:
            final_exprs[self.position] = "_place + coalesce(_rows, 0)"
        joined_df = lookup(
            partial_df, self._carried(partial_df), ["_group", "_block"], "left"
        )
        return joined_df.select(*df.columns, *aliased_columns(**final_exprs))

    def _carried(self, partial_df: DataFrame) -> DataFrame:
        """Compute per-block carry-over values, as ``_<name>``, for groups that span several blocks."""
        window_sql = "PARTITION BY _group ORDER BY _block"
        preceding_window_sql = (
            f"{window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        block_aggs = {"rows": "count(*)"}
        carry_exprs = {
            "_rows": f"sum(rows) OVER ({preceding_window_sql})",
            "_blocks": "count(*) OVER (PARTITION BY _group)",
        }
        for name, source in self.before.items():
            block_aggs[name] = (
                f"max_by({source}, _place) FILTER (WHERE {source} IS NOT NULL)"
            )
            carry_exprs[f"_{name}"] = f"lag({name}) IGNORE NULLS OVER ({window_sql})"
        for name, source in self.after.items():
            block_aggs[name] = (
                f"min_by({source}, _place) FILTER (WHERE {source} IS NOT NULL)"
            )
            carry_exprs[f"_{name}"] = f"lead({name}) IGNORE NULLS OVER ({window_sql})"
        for name, source in self.running.items():
            block_aggs[name] = f"sum({source})"
            carry_exprs[f"_{name}"] = f"sum({name}) OVER ({preceding_window_sql})"
        for name, source in self.total.items():
            block_aggs[name] = f"sum({source})"
            carry_exprs[f"_{name}"] = f"sum({name}) OVER (PARTITION BY _group)"
        return (
            partial_df.groupBy("_group", "_block")
            .agg(*aliased_columns(**block_aggs))
            .select("_group", "_block", *aliased_columns(**carry_exprs))
            .filter("_blocks > 1")
        )
