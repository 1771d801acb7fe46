"""Chunks of pre-tokenized documents, and inverted indexes of their n-gram positions."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from routebook.llm.words import GOLDEN_GAMMA, Words, owners, mix64

_START, _END = np.uint64(1), np.uint64(2)


class HashIndex(NamedTuple):
    """An inverted index from hashes to their positions.

    ``places`` holds the positions sorted by hash, and ``starts`` holds the offset into ``places``
    of each ``distinct`` hash.
    """

    distinct: np.ndarray
    places: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "HashIndex":
        """Build the index, packing positions into the low hash bits to avoid a much slower argsort."""
        position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        sort_keys.sort()
        positions = (sort_keys & position_mask).view(np.int64)
        sorted_hashes = hashes[positions]
        if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
            exact_order = np.argsort(sorted_hashes, kind="stable")
            positions = positions[exact_order]
            sorted_hashes = sorted_hashes[exact_order]
        starts = np.flatnonzero(_flag_value_changes(sorted_hashes))
        return cls(sorted_hashes[starts], positions, starts)

    @property
    def sizes(self) -> np.ndarray:
        """The number of occurrences of each distinct hash."""
        return np.diff(self.starts, append=len(self.places))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-position ``values`` by distinct hash."""
        prefix_sums = np.cumsum(values[self.places], dtype=np.int64)
        return np.diff(
            np.append(prefix_sums[self.starts[1:] - 1], prefix_sums[-1:]), prepend=0
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter the value of each distinct hash to all of its positions."""
        scattered = np.empty(len(self.places), values.dtype)
        scattered[self.places] = np.repeat(values, self.sizes)
        return scattered

    def repeats_within(self, groups: np.ndarray) -> np.ndarray:
        """Count how often each position's hash occurs in its group. ``groups`` must be non-decreasing."""
        is_group_start = _flag_value_changes(groups[self.places])
        is_group_start[self.starts] = True
        grouped_index = self._replace(starts=np.flatnonzero(is_group_start))
        return grouped_index.spread(grouped_index.sizes)


@dataclass(frozen=True)
class Chunk:
    """A batch of documents as a flat array of token hashes, with an end token after each document."""

    doc_ids: pa.Array
    held_out: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> "Chunk":
        """Tokenize a batch with ``doc_id``, ``held_out`` and ``text`` columns."""
        words = Words.of(docs["text"], lower=True)
        tokens = np.insert(words.hashes(), words.first + words.counts, _END)
        return cls(docs["doc_id"], np.array(docs["held_out"]), words.counts + 1, tokens)

    def packed(self) -> bytes:
        """Serialize and compress the chunk, storing tokens as frequency ranks split into byte planes."""
        index = HashIndex.of(self.tokens)
        frequency_order = np.argsort(-index.sizes)
        ranks = np.empty(len(frequency_order), "<u4")
        ranks[frequency_order] = np.arange(len(ranks))
        byte_planes = index.spread(ranks).view(np.uint8).reshape(-1, 4).T.ravel()

        arrays = (
            self.doc_ids,
            self.held_out,
            self.lengths,
            index.distinct[frequency_order],
            byte_planes,
        )
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        batch = pa.record_batch(
            columns, ["doc_ids", "held_out", "lengths", "vocabulary", "planes"]
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def unpacked(cls, payload: pa.BinaryScalar) -> "Chunk":
        """Deserialize a chunk produced by ``packed``."""
        batch = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        doc_ids, *other_arrays = (column.flatten() for column in batch.columns)
        held_out, lengths, vocabulary, byte_planes = map(np.asarray, other_arrays)
        ranks = np.stack(np.split(byte_planes, 4), axis=1).view("<u4").ravel()
        return cls(doc_ids, held_out, lengths, vocabulary[ranks])

    @cached_property
    def starts(self) -> np.ndarray:
        """The index of each document's first token."""
        return np.cumsum(self.lengths) - self.lengths

    @cached_property
    def documents(self) -> np.ndarray:
        """The document index of each token."""
        return owners(self.lengths).astype(np.int32)

    @property
    def trained(self) -> np.ndarray:
        """A mask of the training tokens, i.e. those that are not held out."""
        return np.repeat(~self.held_out, self.lengths)

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def grams(self, order: int) -> list[np.ndarray]:
        """Return the hash of the n-gram ending at each token, for each n from 1 to ``order``."""
        ngram_hashes = [self.tokens]
        while len(ngram_hashes) < order:
            ngram_hashes.append(
                mix64(
                    self.previous(ngram_hashes[-1], _START) * GOLDEN_GAMMA + self.tokens
                )
            )
        return ngram_hashes


def _flag_value_changes(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed
