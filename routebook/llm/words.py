"""Vectorised tokenisation and 64-bit word hashing for Arrow string arrays."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte-to-class lookup tables. A token is a run of bytes with the same non-zero class.
WHITESPACE_BYTE_CLASSES = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
PUNCTUATION_BYTE_CLASSES = bytes(
    WHITESPACE_BYTE_CLASSES[byte] + (chr(byte) in string.punctuation)
    for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def owners(counts: np.ndarray) -> np.ndarray:
    """Return each index ``i`` repeated ``counts[i]`` times."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated values and their byte offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Tokenised texts, stored as byte ranges of ``data``. Text ``i`` starts at word ``first[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        lower: bool = False,
        kinds: bytes = WHITESPACE_BYTE_CLASSES,
    ) -> "Words":
        """Tokenise ``texts``. ``lower`` lowercases ASCII letters only."""
        data, offsets = concat_bytes(texts)
        byte_classes = np.frombuffer(data.translate(kinds), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        in_word = byte_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        word_offsets = np.searchsorted(starts, offsets)
        return cls(
            data.lower() if lower else data,
            starts,
            ends,
            word_offsets[:-1],
            np.diff(word_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, reading it in 8-byte chunks."""
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        head = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[(lengths[word_idx] - offsets).clip(max=8)]
        )
        tail = mix64(tail - offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(tail, np.cumsum(tail_counts) - tail_counts)
        )
        return hashes


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` values, indexed by its start position."""
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        window_size += step
    return hashes
