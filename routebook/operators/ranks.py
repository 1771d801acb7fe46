"""Distributed row numbering for groups that may be too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import lookup
from routebook.workspace import ScratchFolder


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    scratch_dir: ScratchFolder,
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group by ``order_by``, and the group ``size``.

    Rows are range-partitioned and sorted with a tie-breaker, so even equal rows can span partitions.
    The window runs only over each group's per-partition row counts. ``keys`` must not be null.
    """
    # Materialize the tie-breaker first so that the sort is deterministic across task retries.
    with_tiebreaker = scratch_dir.save(
        df.withColumn("_tie", monotonically_increasing_id())
    )
    position_cols = aliased_columns(
        _range="spark_partition_id()", _place="monotonically_increasing_id()"
    )
    sorted_df = scratch_dir.save(
        with_tiebreaker.orderBy(*keys, *order_by, "_tie").select(
            *df.columns, *position_cols
        )
    )

    group_window = Window.partitionBy(*keys)
    preceding_rows = F.sum("rows").over(group_window.orderBy("_range")) - col("rows")
    offsets = (
        sorted_df.groupBy(*keys, "_range")
        .agg(*aliased_columns(rows="count(*)", first="min(_place)"))
        .withColumns(
            {
                "_offset": preceding_rows - col("first"),
                "size": F.sum("rows").over(group_window),
            }
        )
        .drop("rows", "first")
    )
    return lookup(sorted_df, scratch_dir.save(offsets), [*keys, "_range"]).select(
        *df.columns, *aliased_columns(rank="_place + _offset"), "size"
    )
