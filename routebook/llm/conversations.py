"""Split conversations into parts of bounded length, and regroup the parts in order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit

from routebook.operators.ranks import rank_in_groups
from routebook.operators.skew import find_hot_keys, lookup
from routebook.workspace import ScratchFolder, new_temp_path, write_table

# Join key: ``conv_id`` as a string, which unlike ``conv_id`` itself is never null.
CONVERSATION_KEY = "conversation"


def split_by_length(
    turns_df: DataFrame,
    part_turns: int,
    order_by: Sequence[Column | str],
    scratch_dir: ScratchFolder,
) -> tuple[DataFrame, DataFrame | None]:
    """Separate the turns of short conversations (up to ``part_turns`` rows) from longer ones.

    Both DataFrames have ``CONVERSATION_KEY``, ``conv_id``, ``turn``, ``role`` and ``text``, with
    null roles and texts replaced by empty strings. The second adds each turn's ``rank`` by
    ``order_by``, its conversation's ``size``, and the ``part`` containing that rank. It is
    ``None`` if there are no long conversations.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    conv_id = col("conv_id").cast("long")
    normalized_df = turns_df.select(
        concat_ws("", conv_id).alias(CONVERSATION_KEY),
        conv_id.alias("conv_id"),
        col("turn").cast("long").alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    # Materialize the hot keys so Spark knows their size when deciding whether to broadcast them.
    temp_path = new_temp_path(turns_df.sparkSession, "long-conversations")
    hot_keys_df = write_table(
        find_hot_keys(normalized_df, [CONVERSATION_KEY], part_turns), temp_path
    )
    if hot_keys_df.isEmpty():
        return normalized_df, None
    short_df, long_df = (
        lookup(normalized_df, hot_keys_df, [CONVERSATION_KEY], how)
        for how in ("left_anti", "left_semi")
    )
    ranked_df = rank_in_groups(long_df, [CONVERSATION_KEY], order_by, scratch_dir)
    return short_df, ranked_df.withColumn("part", expr(f"rank DIV {part_turns}"))


def union_with_split_flag(
    unsplit_df: DataFrame, parts_df: DataFrame | None
) -> DataFrame:
    """Union unsplit conversations with the parts of split ones, adding an ``is_split`` flag.

    The flag is a literal on each side, so filtering on it prunes the other side of the union.
    """
    flagged_df = unsplit_df.withColumn("is_split", lit(False))
    return (
        flagged_df
        if parts_df is None
        else flagged_df.union(parts_df.withColumn("is_split", lit(True)))
    )


def colocate_conversation_parts(parts_df: DataFrame) -> DataFrame:
    """Make each conversation's parts contiguous and ordered within a single partition.

    Takes the output of ``union_with_split_flag``. This is needed for digests, which are computed
    sequentially. Only split conversations are shuffled.
    """
    split_df = (
        parts_df.filter("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return parts_df.filter("NOT is_split").union(split_df).drop("part", "is_split")
