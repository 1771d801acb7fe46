"""A Bloom filter cascade for exact membership tests on a known universe (Larisch et al., S&P 2017).

The first level stores the member keys. The second stores the first level's false positives from
the universe, the third stores the member keys that pass the second, and so on until a level has
no false positives. A key is a member if it passes an odd number of consecutive levels.

The first level is sized to produce about half as many false positives as there are members, so a
cascade uses about ``1.44 * log2(universe / members) + 5`` bits per member key.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from routebook.functions.expressions import aliased_columns
from routebook.llm.frames import Batches, map_batches
from routebook.llm.words import mix64
from routebook.workspace import ScratchFolder

_FALSE_POSITIVE_RATE = 1 / 16
_WORD_BITS = 64


@dataclass(frozen=True)
class Hashing:
    """Hash parameters for the filter at ``depth``: ``probes`` bits per key in ``words`` 64-bit words."""

    words: int
    probes: int
    depth: int

    @classmethod
    def for_keys(
        cls, num_keys: int, false_positive_rate: float, depth: int
    ) -> "Hashing":
        """Size the smallest filter that holds ``num_keys`` keys at the given false positive rate."""
        probes = math.ceil(-math.log2(false_positive_rate))
        return cls(
            math.ceil(num_keys * probes / math.log(2) / _WORD_BITS), probes, depth
        )

    def bits(self, keys: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return arrays of word indices and bit masks, each with one row per key.

        The original key is rehashed with a new salt at each depth, so no two keys collide at
        every level.
        """
        salt = self.depth.to_bytes(8)
        digests = b"".join(
            [hashlib.blake2s(key, salt=salt).digest()[:16] for key in keys]
        )
        start, stride = np.frombuffer(digests, "<u8").reshape(-1, 2, 1).swapaxes(0, 1)
        hashes = mix64(start + stride * np.arange(self.probes, dtype=np.uint64))
        word_indices, bit_offsets = np.divmod(
            hashes % (self.words * _WORD_BITS), _WORD_BITS
        )
        return word_indices.view(np.int64), (1 << bit_offsets).view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade."""

    hashing: Hashing
    words: np.ndarray

    def passes(self, keys: Sequence[bytes]) -> np.ndarray:
        """Test each key for membership. False positives are possible, false negatives are not."""
        word_indices, masks = self.hashing.bits(keys)
        return np.all(self.words[word_indices] & masks, axis=1)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters. ``levels`` is empty if there are no member keys."""

    levels: tuple[BloomFilter, ...]

    @property
    def size(self) -> int:
        """Total size of the filters in bytes."""
        return sum(level.words.nbytes for level in self.levels)

    def lists(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. Keys outside the universe may give false positives."""
        distinct_keys, indices = _dictionary_encode(keys)
        is_member = np.zeros(len(distinct_keys), bool)
        candidates = np.arange(len(distinct_keys))
        for level in self.levels:
            candidates = candidates[level.passes(distinct_keys[candidates])]
            is_member[candidates] ^= True
        return is_member[indices]


def build_cascade(
    members: DataFrame, universe: DataFrame, scratch_folder: ScratchFolder
) -> BloomCascade:
    """Build a cascade that separates the distinct ``members`` from the rest of the ``universe``.

    Both inputs have a single non-null ``key`` column. The universe may contain duplicates and
    member keys. It is scanned twice, and only the keys that pass the first level are shuffled.
    """
    num_keys, levels = members.count(), []
    (universe_size,) = universe.select(approx_count_distinct("key")).first()
    false_positive_rate = min(num_keys / (2 * universe_size + 1), _FALSE_POSITIVE_RATE)
    build_keys, probe_keys = members, universe
    while num_keys:
        levels.append(
            _build_bloom_filter(
                build_keys, Hashing.for_keys(num_keys, false_positive_rate, len(levels))
            )
        )
        matches = _apply_bloom_filter(probe_keys, levels[-1])
        build_keys, probe_keys = (
            scratch_folder.save(
                _exclude_keys(matches, build_keys) if len(levels) == 1 else matches
            ),
            build_keys,
        )
        num_keys = build_keys.count()
        false_positive_rate = _FALSE_POSITIVE_RATE
    return BloomCascade(tuple(levels))


def _dictionary_encode(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = keys.cast(pa.binary()).dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def _build_bloom_filter(keys: DataFrame, hashing: Hashing) -> BloomFilter:
    def hash_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield [
                values.ravel()
                for values in hashing.bits(_dictionary_encode(batch["key"])[0])
            ]

    masks = map_batches(keys, hash_batches, "word long, mask long")
    merged_masks = (
        masks.groupBy("word").agg(*aliased_columns(mask="bit_or(mask)")).toArrow()
    )
    words = np.zeros(hashing.words, np.int64)
    words[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
    return BloomFilter(hashing, words)


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    def filter_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            distinct_keys, _ = _dictionary_encode(batch["key"])
            yield [distinct_keys[bloom_filter.passes(distinct_keys)]]

    return map_batches(keys, filter_batches, "key binary")


def _exclude_keys(keys: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct ``keys`` that are not in ``members``."""
    flagged_members = members.selectExpr("binary(key) AS key", "true AS listed")
    combined = flagged_members.union(keys.selectExpr("key", "false"))
    return (
        combined.groupBy("key")
        .agg(*aliased_columns(listed="any(listed)"))
        .filter("NOT listed")
        .select("key")
    )
