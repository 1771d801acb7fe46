"""Group near-duplicate embeddings using an exact range join on the unit sphere.

A cosine threshold corresponds to a distance ``r`` between unit vectors. Pivots partition the
sphere into Voronoi cells, and each vector is assigned to the cell of its nearest pivot. If two
matching vectors are in different cells, the triangle inequality puts one of them within ``r / 2``
of the boundary between those cells. Each vector is therefore replicated to every cell whose
boundary is that close, after which the cells can be joined independently.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from routebook.functions.expressions import aliased_columns
from routebook.llm.frames import (
    Batches,
    map_batches,
    map_groups,
    pack_rows,
    slices,
    unpack_rows,
)
from routebook.llm.tiles import TILE_KEY, attach_component_ids, assign_tiles
from routebook.llm.words import owners
from routebook.operators.graphs import min_reachable_nodes
from routebook.operators.skew import lookup
from routebook.workspace import materialize, scratch

_VALID_VECTOR_CONDITION = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> abs(x) < double('inf'))
"""
_DIGEST_EXPR = "xxhash64(1, label, vector) || ' ' || xxhash64(2, label, vector)"
_ROUNDING_TOLERANCE = 1e-9
_ASSIGNMENT_BATCH_SIZE = 512
_PAIRS_AT_ONCE = 1 << 20
_TYPICAL_DIMENSION = 64


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    cell_rows: int = 1024,
    max_pivots: int = 4096,
    tile_rows: int = 8192,
) -> DataFrame:
    """Group rows that share a ``label`` and whose ``embedding`` similarity reaches ``min_cosine``.

    Adds or replaces ``n_links`` (the number of other rows matched directly), ``component_id`` (the
    smallest ``vec_id`` in the connected component) and ``kept`` (whether that is the row's own
    id). All input rows are returned, and duplicate rows match each other. A row matches nothing
    if its id or label is null, or its vector is null, empty, zero, or has a null or non-finite
    element. Vectors of different dimensions never match. Empty input returns an empty DataFrame.

    The join is exact regardless of the tuning parameters. Each label gets one pivot per
    ``cell_rows`` distinct vectors, from a sample of at most ``max_pivots``. A cell that is still
    large, such as a dense cluster of near-duplicates, is joined in tiles of ``tile_rows`` rows per
    side (fewer for high-dimensional vectors). A tile emits one row per vector, not one per pair.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    packed_df = pack_rows(
        vectors,
        vec_id=col("vec_id").cast("long"),
        label=col("label"),
        vector=col("embedding"),
    ).withColumn("digest", expr(f"if({_VALID_VECTOR_CONDITION}, {_DIGEST_EXPR}, NULL)"))
    with scratch(vectors.sparkSession) as scratch_dir:
        points_df = scratch_dir.settle(
            packed_df.filter("digest IS NOT NULL")
            .groupBy("digest", "vector", "label")
            .agg(*aliased_columns(first_id="min(vec_id)", copies="count(*)"))
            .select(
                "*",
                *aliased_columns(
                    length="size(vector)", node="monotonically_increasing_id()"
                ),
            )
        )
        assigned_df = scratch_dir.settle(
            _place(points_df, math.sqrt(2 - 2 * min_cosine), cell_rows, max_pivots)
        )
        cells_df = assigned_df.selectExpr("*", "explode(visits) AS pivot").select(
            "node",
            *aliased_columns(
                cell="struct(space, pivot)", left="true", right="pivot = home"
            ),
            *aliased_columns(
                weight=f"greatest(size(vector), {_TYPICAL_DIMENSION})", salt="node"
            ),
        )
        tile_assignments_df = assign_tiles(cells_df, tile_rows * _TYPICAL_DIMENSION)
        tiles = lookup(assigned_df, tile_assignments_df, ["node"]).groupBy(*TILE_KEY)
        schema = "a long, b long, links long"
        edges_df = scratch_dir.settle(
            map_groups(tiles, lambda tile: _join_tile(tile, min_cosine), schema)
        )
        degrees_df = edges_df.groupBy(col("a").alias("node")).agg(
            *aliased_columns(links="sum(links)")
        )
        components_df = attach_component_ids(
            points_df.drop("vector"), edges_df.filter("a != b")
        )
        membership_df = materialize(
            components_df.join(degrees_df, "node", "left").select(
                "digest",
                "component_id",
                *aliased_columns(n_links="coalesce(links, 0) + copies - 1"),
            )
        )
    result_df = lookup(packed_df, membership_df, ["digest"], "left").select(
        "row",
        *aliased_columns(
            n_links="coalesce(n_links, 0)",
            component_id="coalesce(component_id, vec_id)",
        ),
        *aliased_columns(kept="coalesce(vec_id = component_id, true)"),
    )
    return unpack_rows(result_df, "n_links", "component_id", "kept")


def _place(
    points_df: DataFrame, radius: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Assign each point its nearest cell (``home``) and all nearby cells (``visits``) in its ``space``."""
    spaces_df = points_df.groupBy("length", "label").agg(
        *aliased_columns(
            space="min(node)",
            cells=f"least(ceil(count(*) / {cell_rows}), {max_pivots})",
        )
    )
    (sample_size,) = spaces_df.selectExpr("coalesce(max(cells), 0)").first()
    sample = points_df.select("vector").orderBy(xxhash64("vector")).take(sample_size)
    pivots = _select_pivots([np.array(row.vector, float) for row in sample], 2 * radius)

    def assign_cells(batches: Batches) -> Iterator[tuple]:
        for batch in slices(batches, "vector"):
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for dim in np.unique(dims):
                same_dim_batch = batch.filter(dims == dim)
                resized_pivots = np.pad(pivots, [(0, 0), (0, dim)])[:, :dim]
                for offset in range(0, len(same_dim_batch), _ASSIGNMENT_BATCH_SIZE):
                    block = same_dim_batch.slice(offset, _ASSIGNMENT_BATCH_SIZE)
                    yield *block.columns[:-1], *_find_nearby_cells(
                        block, resized_pivots, radius
                    )

    joined_df = lookup(points_df, spaces_df, ["length", "label"])
    vector_ddl = points_df.select("vector").schema.toDDL()
    schema = (
        f"node long, copies long, {vector_ddl}, space long, home int, visits array<int>"
    )
    return map_batches(
        joined_df.select("node", "copies", "vector", "space", "cells"),
        assign_cells,
        schema,
    )


def _select_pivots(sample: list[np.ndarray], min_distance: float) -> np.ndarray:
    """Normalize and zero-pad the sample, dropping vectors too close to an earlier pivot.

    Several pivots in one cluster of near-duplicates would replicate the whole cluster to each of
    their cells.
    """
    pivots = np.zeros((len(sample), max(map(len, sample), default=0)))
    count = 0
    for vector in sample:
        unit_vector = np.pad(
            _normalize(vector[None])[0], (0, pivots.shape[1] - len(vector))
        )
        if (2 - 2 * pivots[:count] @ unit_vector > min_distance**2).all():
            pivots[count] = unit_vector
            count += 1
    return pivots[:count]


def _find_nearby_cells(
    block: pa.RecordBatch, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, list[np.ndarray]]:
    cell_counts = block["cells"].to_numpy()
    pivots = pivots[: cell_counts.max()]
    sq_norms = (pivots**2).sum(axis=1)
    scores = _normalize(_to_matrix(block["vector"])) @ pivots.T - sq_norms / 2
    scores[np.arange(len(pivots)) >= cell_counts[:, None]] = -np.inf
    home_cell = scores.argmax(axis=1)
    pivot_dists = np.sqrt(
        sq_norms[home_cell, None]
        + sq_norms
        - 2 * pivots[home_cell] @ pivots.T
        + _ROUNDING_TOLERANCE
    )
    # The distance to a cell boundary is this margin divided by the distance between the two pivots.
    margins = scores.max(axis=1, keepdims=True) - scores
    is_nearby = (
        margins
        <= pivot_dists * (radius / 2 + _ROUNDING_TOLERANCE) + _ROUNDING_TOLERANCE
    )
    return home_cell, [np.flatnonzero(row).astype(np.int32) for row in is_nearby]


def _join_tile(tile: pa.Table, min_cosine: float) -> tuple[np.ndarray, ...]:
    """Return each matched node, its component's representative in the tile, and its match count."""
    node_ids, copies, home_cell = (
        np.array(tile[name]) for name in ("node", "copies", "home")
    )
    left, right = (np.flatnonzero(np.array(tile[name])) for name in ("left", "right"))
    vectors = _rescale(_to_matrix(tile["vector"].combine_chunks()))
    norms = np.linalg.norm(vectors, axis=1)
    cell_lists = tile["visits"].combine_chunks()
    cell_ids = cell_lists.flatten().to_numpy()
    in_cell = np.zeros((len(node_ids), cell_ids.max() + 1), bool)
    in_cell[owners(pc.list_value_length(cell_lists).to_numpy()), cell_ids] = True

    right_vectors = vectors[right].T
    degrees = np.zeros(len(node_ids))
    roots = np.arange(len(node_ids))
    for block in np.array_split(left, len(left) * len(right) // _PAIRS_AT_ONCE + 1):
        cosines = vectors[block] @ right_vectors / np.outer(norms[block], norms[right])
        row_idx, col_idx = np.nonzero(cosines >= min_cosine)
        a, b = block[row_idx], right[col_idx]
        # Vectors replicated to each other's cells match twice; count the pair in the lower cell only.
        counted_elsewhere = in_cell[b, home_cell[a]] & (home_cell[a] < home_cell[b])
        keep_mask = np.where(
            home_cell[a] == home_cell[b], node_ids[a] < node_ids[b], ~counted_elsewhere
        )
        a, b = a[keep_mask], b[keep_mask]
        degrees += np.bincount(a, copies[b], len(node_ids)) + np.bincount(
            b, copies[a], len(node_ids)
        )
        roots = min_reachable_nodes(roots[a], roots[b], len(node_ids))[roots]
    has_match = degrees > 0
    return (
        node_ids[has_match],
        node_ids[roots[has_match]],
        degrees[has_match].astype(np.int64),
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow or underflow in squares."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
