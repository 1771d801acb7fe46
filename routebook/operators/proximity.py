"""Fixed-radius neighbour search over stops.

Stops are bucketed into cubic grid cells small enough that all stops in a cell are within range of
each other. Cells, whose number per region is bounded, are then compared by bounding box. A box
that is only partly within range of a position is recursively subdivided, as in an octree, until
each piece is fully in or out of range. With ``n`` uniformly distributed neighbours, a position is
compared with about ``sqrt(n)`` pieces, and co-located stops cost no more than a single stop.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.functions.geography import to_cartesian, chord_metres
from routebook.operators.skew import (
    get_group_limit,
    find_hot_keys,
    lookup,
    estimate_task_count,
)
from routebook.schemas import FEED_KEY, STOP_KEY
from routebook.workspace import ScratchFolder, materialize, scratch

AXES = "xyz"

_CELL_KEY = ["feed_id", "cell"]
_PLACE_KEY = ["feed_id", "place"]

# Pieces with at most this many positions, or under a millimetre wide, split into single positions.
_MAX_LEAF_POSITIONS = 8
_MAX_DEPTH = 20

# Number of distance matrix entries that use about as much task memory as one row.
_DISTANCES_PER_ROW = 8


def get_latest_stops(stops: DataFrame) -> DataFrame:
    """Return each stop's latest row. ``is_placed`` flags valid coordinates other than (0, 0)."""
    has_valid_coords = "abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat != 0 OR stop_lon != 0)"
    return (
        stops.filter("stop_id IS NOT NULL")
        .groupBy(*STOP_KEY)
        .agg(
            *aliased_columns(
                latest="max_by(struct(stop_name, stop_lat, stop_lon), row_no)"
            )
        )
        .select(*STOP_KEY, "latest.*")
        .select("*", *aliased_columns(is_placed=f"coalesce({has_valid_coords}, false)"))
    )


def get_geolocated_stops(stops: DataFrame) -> DataFrame:
    """Return the rows of ``get_latest_stops`` that have valid coordinates."""
    return get_latest_stops(stops).filter("is_placed").drop("is_placed")


def stop_points(stops: DataFrame) -> DataFrame:
    """Return ``get_geolocated_stops`` with Cartesian coordinates in the ``AXES`` columns."""
    return get_geolocated_stops(stops).select(
        "*", *aliased_columns(**to_cartesian("stop_lat", "stop_lon"))
    )


def find_oversized_feeds(stops: DataFrame) -> DataFrame:
    """Return the feeds with too many stops for ``proximity_matrix``; these need a ``StopGrid``."""
    return find_hot_keys(
        stops,
        FEED_KEY,
        math.isqrt(_DISTANCES_PER_ROW * get_group_limit(stops.sparkSession)),
    )


def proximity_matrix(points: pa.Table, metres: float) -> np.ndarray:
    """Return a boolean matrix of which ``stop_points`` of a small feed are at most ``metres`` apart."""
    coords = (points[axis].to_numpy() for axis in AXES)
    return (
        sum((values[:, None] - values) ** 2 for values in coords)
        <= chord_metres(metres) ** 2
    )


def _sum_of_squares_sql(template: str) -> str:
    """Build SQL that sums the square of ``template`` over all axes, with ``{0}`` as the axis."""
    return " + ".join(f"pow({template.format(axis)}, 2)" for axis in AXES)


@dataclass(frozen=True)
class StopGrid:
    """Spatial index of geolocated ``stops``, keyed by ``cell`` and ``position``.

    ``whole_cells`` pairs each ``cell`` with every ``near_cell``, itself included, whose stops are
    all within range of all its own. For any other ``near_cell``, ``rims`` lists each piece
    (``place``) that is fully within range of a position. ``pieces`` maps these to their positions.
    """

    stops: DataFrame
    whole_cells: DataFrame
    rims: DataFrame
    pieces: DataFrame

    @classmethod
    def of(cls, stops: DataFrame, metres: float) -> "StopGrid":
        """Build the grid for neighbours at most ``metres`` apart by great-circle distance."""
        radius = chord_metres(metres)
        cell_size = 0.999 * radius / math.sqrt(3)
        points = materialize(
            stop_points(stops).select(
                *STOP_KEY,
                "stop_name",
                *AXES,
                *aliased_columns(
                    cell=_cube_id_sql(cell_size, 0),
                    position="concat(stop_lat, '/', stop_lon)",
                ),
            )
        )
        cell_pairs = materialize(_candidate_cell_pairs(points, radius, cell_size))
        with scratch(stops.sparkSession) as scratch_dir:
            positions = scratch_dir.save(_distinct_positions(points))
            levels = _subdivide(
                positions,
                cell_pairs.filter("NOT wholly"),
                radius,
                cell_size,
                scratch_dir,
            )
            rims, pieces = (
                materialize(reduce(DataFrame.union, dfs)) for dfs in zip(*levels)
            )
        return cls(
            points,
            cell_pairs.filter("wholly").select(*_CELL_KEY, "near_cell"),
            rims,
            pieces,
        )

    def linked_cells(self) -> DataFrame:
        """Return unordered cell pairs ``a``, ``b`` with at least one pair of stops within range."""
        cell_pairs = self.whole_cells.union(
            self.rims.select(*self.whole_cells.columns).distinct()
        )
        return cell_pairs.filter("cell < near_cell").toDF("feed_id", "a", "b")

    def surroundings(self) -> DataFrame:
        """Return each ``place`` within range of each ``position``. A position's places are disjoint."""
        near_cells = lookup(
            _distinct_positions(self.stops), self.whole_cells, _CELL_KEY
        )
        return near_cells.selectExpr("feed_id", "position", "near_cell AS place").union(
            self.rims.select("feed_id", "position", "place")
        )

    def places(self) -> DataFrame:
        """Map each stop to every ``place`` that contains it: its cell and any enclosing pieces."""
        stop_pieces = lookup(self.stops, self.pieces, ["feed_id", "position"])
        return self.stops.selectExpr(*STOP_KEY, "cell AS place").union(
            stop_pieces.select(*STOP_KEY, "place")
        )


def _cube_id_sql(cell_size: float, depth: int) -> str:
    """Build SQL for the id of a point's cube in a grid of ``cell_size`` halved ``depth`` times."""
    grid_indices = ", ".join(
        f"floor({axis} / {cell_size / 2**depth}D)" for axis in AXES
    )
    return f"concat_ws(' ', {depth}, {grid_indices})"


def _distinct_positions(points: DataFrame) -> DataFrame:
    return points.select(*_CELL_KEY, "position", *AXES).distinct()


def _bounding_box(prefix: str = "") -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` bounds of a group of points on each axis."""
    bounds = {"low": "min", "high": "max"}.items()
    return aliased_columns(
        **{
            f"{prefix}{bound}_{axis}": f"{agg}({axis})"
            for bound, agg in bounds
            for axis in AXES
        }
    )


def _subdivide(
    positions: DataFrame,
    cell_pairs: DataFrame,
    radius: float,
    cell_size: float,
    scratch_dir: ScratchFolder,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``rims`` and ``pieces`` for each depth, splitting only pieces that are partly in range."""
    in_range = f"{_sum_of_squares_sql('greatest(0, near_low_{0} - {0}, {0} - near_high_{0})')} <= {radius**2}D"
    fully_in_range = f"{_sum_of_squares_sql('greatest(near_high_{0} - {0}, {0} - near_low_{0})')} <= {radius**2}D"
    probe_cols = [*positions.columns, "near_cell"]
    repartitioned = positions.repartition(estimate_task_count(positions), "position")
    pending = (
        lookup(repartitioned, cell_pairs, _CELL_KEY)
        .filter(in_range)
        .selectExpr(*probe_cols, "near_cell place")
    )
    pending = scratch_dir.save(pending)
    members = positions.withColumnRenamed("cell", "place")

    for depth in count(1):
        to_split = (
            members.groupBy(*_PLACE_KEY)
            .count()
            .join(pending.select(*_PLACE_KEY).distinct(), _PLACE_KEY)
        )
        should_subdivide = f"count > {_MAX_LEAF_POSITIONS} AND {depth} < {_MAX_DEPTH}"
        piece_id = aliased_columns(
            piece=f"if({should_subdivide}, {_cube_id_sql(cell_size, depth)}, position)"
        )
        subdivided = scratch_dir.save(
            lookup(members, to_split, _PLACE_KEY).select(*members.columns, *piece_id)
        )
        boxes = subdivided.groupBy(*_PLACE_KEY, "piece").agg(*_bounding_box("near_"))
        matches = lookup(pending, scratch_dir.save(boxes), _PLACE_KEY).filter(in_range)
        matches = scratch_dir.save(
            matches.select(
                *probe_cols, *aliased_columns(place="piece", wholly=fully_in_range)
            )
        )
        members = subdivided.drop("place").withColumnRenamed("piece", "place")
        yield matches.filter("wholly").drop("wholly", *AXES), members.drop(*AXES)
        if (pending := matches.filter("NOT wholly").drop("wholly")).isEmpty():
            return


def _candidate_cell_pairs(
    points: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    boxes = points.groupBy(*_CELL_KEY).agg(*_bounding_box())
    # Each box is indexed by the block of its low corner and probes at most two blocks per axis.
    block_size = f"{4 * radius}D"
    indexed_boxes = boxes.selectExpr(
        "feed_id",
        *(f"floor(low_{axis} / {block_size}) AS block_{axis}" for axis in AXES),
        *(f"{name} AS near_{name}" for name in boxes.columns[1:]),
    )
    lower = f"(low_{{0}} - {radius + cell_size}D) / {block_size}"
    upper = f"(high_{{0}} + {radius}D) / {block_size}"
    explode_template = (
        f"explode(sequence(floor({lower}), floor({upper}))) AS block_{{0}}"
    )
    probe_boxes = boxes.selectExpr(
        "*", *(explode_template.format(axis) for axis in AXES)
    )

    min_dist_sq = _sum_of_squares_sql(
        "greatest(0, near_low_{0} - high_{0}, low_{0} - near_high_{0})"
    )
    max_dist_sq = _sum_of_squares_sql(
        "greatest(near_high_{0} - low_{0}, high_{0} - near_low_{0})"
    )
    return (
        probe_boxes.join(
            indexed_boxes, ["feed_id", *(f"block_{axis}" for axis in AXES)]
        )
        .filter(f"{min_dist_sq} <= {radius**2}D")
        .select(
            "feed_id",
            "cell",
            *(name for name in indexed_boxes.columns if name.startswith("near_")),
            *aliased_columns(wholly=f"{max_dist_sq} <= {radius**2}D"),
        )
    )
