"""SetSketch (Ertl, VLDB 2021): compact registers that are mergeable like HyperLogLog's, with a
collision probability between two sets close to MinHash's."""

from collections.abc import Sequence

import numpy as np

from routebook.llm.words import GOLDEN_GAMMA, owners, mix64

# With these values, 16-bit registers support up to 10**20 elements and rarely collide by chance.
BASE = 1.001
RATE = 20.0
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max


def sketch_sets(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Return one row of ``num_registers`` registers for each set of 64-bit hashes.

    Each element generates points with exponentially distributed gaps and assigns each to a random
    register. A register stores the truncated logarithm of its smallest point. An element stops
    once its points exceed every register's minimum, which in a large set happens at its first point.
    """
    elements = np.concatenate(sets)
    set_idx = owners(np.array([len(values) for values in sets]))
    minima = np.full((len(sets), num_registers), np.inf)
    last_points = np.zeros(len(elements))
    num_draws = 1
    while len(elements):
        bits = mix64(
            elements
            + GOLDEN_GAMMA
            * np.arange(num_draws, 2 * num_draws, dtype=np.uint64)[:, None]
        )
        high = (bits >> 32).view(np.int64)
        low = (bits & 0xFFFFFFFF).view(np.int64)
        gaps = -np.log((high + 0.5) * 2.0**-32)
        points = last_points + (gaps.cumsum(axis=0) if num_draws > 1 else gaps)
        np.minimum.at(
            minima.ravel(),
            (set_idx * num_registers + (low * num_registers >> 32)).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_points = points[-1, active]
        num_draws *= 2
    registers = np.floor(1 - np.log(minima / (num_registers * RATE)) / np.log(BASE))
    return registers.clip(0, _MAX_REGISTER_VALUE).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return each sketch's LSH band keys, hashing each band's index and register values."""
    bands = registers.reshape(len(registers), -1, band_size)
    keys = np.arange(bands.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    for offset in range(band_size):
        keys = mix64(keys + bands[:, :, offset])
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    candidates: np.ndarray,
    query_size: int,
    candidate_sizes: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity between ``query`` and each candidate sketch.

    Let ``u`` and ``v`` be the two set sizes as fractions of their sum. A register is higher in the
    query with probability ``u - vJ`` and lower with probability ``v - uJ``, to within ``BASE - 1``.
    This is the closed-form ``J`` that maximizes the likelihood of the higher, lower and equal counts.
    """
    num_higher = (query > candidates).sum(axis=1)
    num_lower = (query < candidates).sum(axis=1)
    u = query_size / (query_size + candidate_sizes)
    v = 1 - u
    u_term = u**2 * (len(query) - num_higher)
    v_term = v**2 * (len(query) - num_lower)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * num_higher * num_lower * (u * v) ** 2
    )
    return (u_term + v_term - sqrt_discriminant) / (2 * len(query) * u * v)
