"""Pair each document with the next one by id, without a global window over the corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    struct,
    when,
)

from routebook.operators.columns import alias_by_position

_RANGES_PER_PARTITION = 8


def with_next_document(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add or replace ``next``, a struct of ``columns`` from the next row in ``doc_id`` order.

    The last row wraps around to the first, so a single row is paired with itself. Null ids sort
    last, and ties are ordered by ``columns``. Empty input returns an empty DataFrame.
    """
    docs = docs.drop("next")
    aliased_df, aliases = alias_by_position(docs)
    sort_key = coalesce(col(aliases["doc_id"]).cast("long"), lit(2**63 - 1))
    range_window = Window.partitionBy("stretch").orderBy(
        "borrowed", "place", *map(aliases.get, columns)
    )
    next_struct = struct(
        *(lead(aliases[name]).over(range_window).alias(name) for name in columns)
    )
    paired_df = _split_into_id_ranges(
        aliased_df.withColumn("place", sort_key)
    ).withColumn("next", next_struct)
    result_df = paired_df.filter("NOT borrowed").select(*aliased_df.columns, "next")
    return result_df.toDF(*docs.columns, "next")


def _split_into_id_ranges(df: DataFrame) -> DataFrame:
    """Partition rows by id range, copying each range's first rows to the previous range (cyclic)."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = _RANGES_PER_PARTITION * num_partitions
    percentiles = ", ".join(f"{i / num_ranges}D" for i in range(num_ranges))
    (quantiles,) = df.selectExpr(
        f"percentile_approx(place, array({percentiles}), {10 * num_ranges})"
    ).first()
    range_starts = sorted(set(quantiles or [0]))
    bounds = expr(f"array({', '.join(f'{start}L' for start in range_starts)})")

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= col("place"), index + step).otherwise(
            index
        )

    steps = lit([1 << bit for bit in reversed(range(len(range_starts).bit_length()))])
    is_range_start = get(bounds, "home") == col("place")
    return (
        df.withColumn("home", aggregate(steps, lit(0), binary_search_step))
        .withColumn(
            "borrowed", explode(array_distinct(array(lit(False), is_range_start)))
        )
        .withColumn("stretch", expr(f"pmod(home - int(borrowed), {len(range_starts)})"))
    )
