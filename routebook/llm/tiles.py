"""Tiling of pairwise comparisons into bounded-size tasks, and connected component labelling."""

from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.graphs import attach_components
from routebook.operators.skew import lookup

TILE_KEY = ["cell", "tile"]


def assign_tiles(df: DataFrame, side_weight: int) -> DataFrame:
    """Replicate rows so that each ``left``/``right`` pair in a ``cell`` shares exactly one ``tile``.

    A row may be on both sides. Each row also needs a ``weight`` and a ``salt`` that distinguishes
    it from other rows. Each cell is split into a grid of tiles with a total weight of about
    ``side_weight`` per side. A row is returned once for each of its tiles, with ``left`` and
    ``right`` set to its role in that tile.
    """
    grid_sizes_df = df.groupBy("cell").agg(
        *aliased_columns(
            down=f"ceil(sum(if(left, weight, 0)) / {side_weight})",
            across=f"ceil(sum(if(right, weight, 0)) / {side_weight})",
        )
    )
    grid_row = "pmod(xxhash64(salt), down)"
    grid_col = "pmod(xxhash64(salt), across)"
    left_tiles = f"if(left, sequence({grid_row} * across, ({grid_row} + 1) * across - 1), array())"
    right_tiles = f"if(right, sequence({grid_col}, down * across - 1, across), array())"
    passthrough_cols = [
        name for name in df.columns if name not in ("left", "right", "weight", "salt")
    ]
    side_cols = aliased_columns(
        left=f"left AND tile DIV across = {grid_row}",
        right=f"right AND tile % across = {grid_col}",
    )
    return (
        lookup(df, grid_sizes_df.filter("down > 0 AND across > 0"), ["cell"])
        .select(
            "*",
            *aliased_columns(tile=f"explode(array_union({left_tiles}, {right_tiles}))"),
        )
        .select(*passthrough_cols, "tile", *side_cols)
    )


def attach_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the connected component of each ``node``."""
    labelled_df = attach_components(nodes_df, "node", edges_df, scope=[])
    component_ids_df = labelled_df.groupBy("component").agg(
        *aliased_columns(component_id="min(first_id)")
    )
    return lookup(labelled_df, component_ids_df, ["component"]).drop("component")
