"""Full word-shingle sets and the exact set operations that sketches cannot provide."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.llm.frames import Batches, map_batches, map_groups, slices
from routebook.llm.words import Words, ngram_hashes, owners, concat_ranges

_SHINGLES_PER_SHARD = 1 << 20
_NO_OWNER = -1


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles."""
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, shingle_size)
    sets = []
    for start, num_words in zip(words.first.tolist(), words.counts.tolist()):
        if num_words <= shingle_size:
            sets.append(ngram_hashes(hashes[start : start + num_words], num_words))
        else:
            shingles = np.sort(ngrams[start : start + num_words - shingle_size + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
    return sets


def count_exclusive_shingles(sets_df: DataFrame) -> DataFrame:
    """Count each ``node``'s ``shingles`` found in no other ``component``, omitting zero counts.

    Shingles are shuffled in packed binary rows. A shingle already known to be shared within a
    batch is emitted only once for that batch.
    """
    (total_shingles,) = sets_df.selectExpr("coalesce(sum(size(shingles)), 0)").first()
    num_shards = (
        total_shingles // _SHINGLES_PER_SHARD
        + sets_df.sparkSession.sparkContext.defaultParallelism
    )

    def shard_shingles(batches: Batches) -> Iterator[tuple]:
        for batch in slices(batches, "shingles", _SHINGLES_PER_SHARD):
            sizes = batch["shingles"].value_lengths().to_numpy()
            id_columns = (
                np.repeat(batch[name].to_numpy(), sizes)
                for name in ("component", "node")
            )
            entries = _mark_shared(
                np.column_stack([batch["shingles"].flatten(), *id_columns])
            )
            shard_ids = (entries[:, 0] >> 32) * num_shards >> 32
            split_points = np.flatnonzero(np.diff(shard_ids)) + 1
            yield shard_ids[[0, *split_points]], [
                rows.tobytes() for rows in np.split(entries, split_points)
            ]

    def count_exclusive(shard: pa.Table) -> tuple:
        entries = np.frombuffer(
            b"".join(shard["entries"].to_pylist()), np.int64
        ).reshape(-1, 3)
        node_ids = _mark_shared(entries)[:, 2]
        return np.unique_counts(node_ids[node_ids != _NO_OWNER])

    sharded_df = map_batches(sets_df, shard_shingles, "shard long, entries binary")
    counts_df = map_groups(
        sharded_df.groupBy("shard"), count_exclusive, "node long, own long"
    )
    return counts_df.groupBy("node").agg(*aliased_columns(own="sum(own)"))


class SetTable:
    """An index for set intersection, using bitmaps for frequent shingles and id lists for rare ones."""

    def __init__(self, sets: pa.ListArray):
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        row_idx = owners(self.sizes)
        shingle_ids = np.unique_inverse(sets.flatten().to_numpy())[1]
        doc_freq = np.bincount(shingle_ids)
        is_frequent = doc_freq > max(len(sets) // 64, 1)
        bit_idx = (np.cumsum(is_frequent) - 1)[shingle_ids[is_frequent[shingle_ids]]]
        self._bits = np.zeros((len(sets), is_frequent.sum() // 64 + 1), np.uint64)
        flat_idx = (
            row_idx[is_frequent[shingle_ids]] * self._bits.shape[1] + bit_idx // 64
        )
        np.add.at(
            self._bits.ravel(), flat_idx, np.uint64(1) << (bit_idx % 64).view(np.uint64)
        )

        is_rare = (~is_frequent & (doc_freq > 1))[shingle_ids]
        self._rare = shingle_ids[is_rare]
        self._counts = np.bincount(row_idx[is_rare], minlength=len(sets))
        self._starts = np.cumsum(self._counts) - self._counts
        self._shingles = len(doc_freq)

    def alike(
        self, query_idx: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity to the query reaches ``min_percent``."""
        in_query = np.zeros(self._shingles, bool)
        counts = self._counts[candidates]
        in_query[self._rare[self._starts[query_idx] :][: self._counts[query_idx]]] = (
            True
        )
        hits = in_query[self._rare[concat_ranges(self._starts[candidates], counts)]]
        overlap = np.bincount(owners(counts)[hits], minlength=len(candidates))
        overlap += np.bitwise_count(self._bits[candidates] & self._bits[query_idx]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[
            100 * overlap
            >= min_percent * (self.sizes[query_idx] + self.sizes[candidates] - overlap)
        ]


def _mark_shared(entries: np.ndarray) -> np.ndarray:
    """Sort (shingle, component, node) rows, collapsing each cross-component shingle to one ``_NO_OWNER`` row."""
    entries = entries[entries[:, 0].argsort()]
    shingles, components, _ = entries.T
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    min_id, max_id = (
        ufunc.reduceat(components, np.flatnonzero(is_first))
        for ufunc in (np.minimum, np.maximum)
    )
    is_shared = ((min_id != max_id) | (min_id == _NO_OWNER))[np.cumsum(is_first) - 1]
    entries[is_shared, 1:] = _NO_OWNER
    return entries[is_first | ~is_shared]
