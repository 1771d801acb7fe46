"""Nearest-centroid search using adaptive distance bounds (Drake and Hamerly, 2012).

Each point stores its nearest centroid with an upper bound on the distance, the next
``num_tracked`` centroids with ascending lower bounds, and one outer bound for all other centroids.
When centroids move, the bounds are loosened by the distance moved. Distances are recomputed only
for centroids that the bounds no longer prune. All values are integers and bounds are rounded
outwards, so the result exactly matches an exhaustive search, including ties.
"""

from typing import NamedTuple

import numpy as np

# Squared distances must stay below this, so squaring an off-by-one root cannot overflow.
MAX_SQUARED_DISTANCE = 1 << 62
_INFINITE_DISTANCE = (1 << 31) + 1


class Bounds(NamedTuple):
    """Per-point nearest centroid indices (``entries``) and distance bounds (``limits``).

    ``entries`` is ordered nearest first, and ``limits`` has one extra column. The first limit is
    the upper bound for the nearest centroid. Each later one is a lower bound for its own centroid
    and all subsequent ones, so the last applies to the untracked centroids.
    """

    entries: np.ndarray
    limits: np.ndarray

    def narrowed(self, num_tracked: int) -> "Bounds":
        """Keep ``num_tracked`` centroids after the nearest. The next bound is the outer bound."""
        return Bounds(
            self.entries[:, : num_tracked + 1], self.limits[:, : num_tracked + 2]
        )


def squared_norms(differences: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean norms along the last axis."""
    return np.einsum("...i,...i", differences, differences)


def centroid_shifts(old_centroids: np.ndarray, new_centroids: np.ndarray) -> np.ndarray:
    """Return the distance each centroid moved, rounded up."""
    return _ceil_sqrt(squared_norms(new_centroids - old_centroids))


def compute_bounds(
    points: np.ndarray, codebook: np.ndarray, num_tracked: int
) -> Bounds:
    """Compute bounds by exhaustive search. Requires more than ``num_tracked`` centroids."""
    candidates = np.broadcast_to(np.arange(len(codebook)), (len(points), len(codebook)))
    entries, limits = _rank_candidates(points, codebook, candidates)
    return Bounds(
        entries, np.insert(limits, len(codebook), _INFINITE_DISTANCE, axis=1)
    ).narrowed(num_tracked)


def reassign(
    points: np.ndarray, codebook: np.ndarray, moved: np.ndarray, bounds: Bounds
) -> tuple[Bounds, np.ndarray]:
    """Reassign points to their nearest centroid after the centroids shift by ``moved``.

    Returns the updated bounds and the number of failed lower bounds per point. If none failed,
    the point kept its centroid without a search. If all failed, the full codebook was searched.
    """
    entries = bounds.entries.copy()
    limits = _loosen_bounds(bounds, moved)
    num_tracked = entries.shape[1] - 1

    recheck_rows = np.flatnonzero(limits[:, 1] <= limits[:, 0])
    residuals = points[recheck_rows] - codebook[entries[recheck_rows, 0]]
    limits[recheck_rows, 0] = _ceil_sqrt(squared_norms(residuals))
    failure_counts = np.count_nonzero(limits[:, 1:] <= limits[:, :1], axis=1)

    for num_failed in range(1, num_tracked + 1):
        rows = np.flatnonzero(failure_counts == num_failed)
        cols = slice(num_failed + 1)
        entries[rows, cols], new_limits = _rank_candidates(
            points[rows], codebook, entries[rows, cols]
        )
        new_limits[:, 1:] = np.minimum(
            new_limits[:, 1:], limits[rows, num_failed + 1, None]
        )
        limits[rows, cols] = new_limits
    rows = np.flatnonzero(failure_counts > num_tracked)
    entries[rows], limits[rows] = compute_bounds(points[rows], codebook, num_tracked)
    return Bounds(entries, limits), failure_counts


def choose_num_bounds(
    failure_histogram: np.ndarray, fewest: int, coverage: float = 0.95
) -> int:
    """Choose how many centroids to track next, given a histogram of failed bounds per point.

    The result covers at least a ``coverage`` fraction of the points that avoided a full search.
    """
    cum_counts = np.cumsum(failure_histogram[:-1])
    if not cum_counts[-1]:
        return len(cum_counts) - 1
    return max(
        int(np.searchsorted(cum_counts, coverage * cum_counts[-1])),
        min(fewest, len(cum_counts) - 1),
    )


def _loosen_bounds(bounds: Bounds, moved: np.ndarray) -> np.ndarray:
    shifts = np.insert(
        moved[bounds.entries], bounds.entries.shape[1], moved.max(), axis=1
    )
    lower = np.maximum(bounds.limits[:, 1:] - shifts[:, 1:], 0)
    ascending = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
    return np.column_stack([bounds.limits[:, 0] + shifts[:, 0], ascending])


def _rank_candidates(
    points: np.ndarray, codebook: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``candidates`` sorted by distance and then index, with their bounds."""
    sq_distances = np.column_stack(
        [squared_norms(points - codebook[indices]) for indices in candidates.T]
    )
    order = np.lexsort((candidates, sq_distances))
    sq_distances = np.take_along_axis(sq_distances, order, axis=1)
    limits = np.column_stack(
        [_ceil_sqrt(sq_distances[:, 0]), _floor_sqrt(sq_distances[:, 1:])]
    )
    return np.take_along_axis(candidates, order, axis=1), limits


def _floor_sqrt(squared: np.ndarray) -> np.ndarray:
    root = np.sqrt(squared).astype(np.int64)
    return root - (root**2 > squared) + ((root + 1) ** 2 <= squared)


def _ceil_sqrt(squared: np.ndarray) -> np.ndarray:
    root = _floor_sqrt(squared)
    return root + (root**2 < squared)
