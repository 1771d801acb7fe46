"""Find candidate duplicate passages across documents, so that only those need exact matching.

Each word window has an *anchor*: the minimum hash of the shorter n-grams it contains (winnowing;
Schleimer et al., 2003). Identical windows have identical anchors, so a window whose anchor occurs
in no other document is unique. The remaining windows are extracted as passages and labelled with
their anchor's ``origin``, which is the same for all copies of a window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.llm.frames import Batches, map_batches, slices
from routebook.llm.sieve import bloom_might_contain
from routebook.llm.words import Words, ngram_hashes, owners, concat_ranges
from routebook.operators.skew import lookup
from routebook.workspace import ScratchFolder

# Identifies a passage by document id, hash of the document's text, and word offset.
SEGMENT_KEY = ["doc_id", "digest", "offset"]
_SEGMENT_KEY_SCHEMA = "doc_id long, digest long, offset int"

_MAX_WINDOWS = 4096


def find_shared_runs(
    passages: DataFrame,
    window_size: int,
    anchor_words: int,
    hot_key_threshold: int,
    scratch_dir: ScratchFolder,
) -> DataFrame:
    """Return, per ``SEGMENT_KEY``, the ``runs`` of windows that may occur in another document.

    Each run has an ``origin`` and two flags: ``first`` if its document has the lowest id among
    those with the anchor, and ``crowded`` if the anchor occurs more than ``hot_key_threshold`` times.
    """
    anchors_df = scratch_dir.save(
        map_batches(
            passages.select(*SEGMENT_KEY, "text"),
            lambda batches: _find_anchor_runs(batches, window_size, anchor_words),
            f"{_SEGMENT_KEY_SCHEMA}, anchor long, low int, high int",
        )
    )
    shared_df = scratch_dir.settle(
        anchors_df.groupBy("anchor")
        .agg(
            *aliased_columns(
                owner="min(doc_id)",
                last="max(doc_id)",
                uses="count(*)",
                depth="max(low)",
            )
        )
        .filter("owner < last")
        .selectExpr(
            "anchor",
            "owner",
            f"xxhash64(owner, depth DIV {_MAX_WINDOWS}) AS origin",
            f"uses > {hot_key_threshold} AS crowded",
        )
    )
    run_expr = "struct(low, high, origin, doc_id = owner AS first, crowded)"
    labelled_df = lookup(
        anchors_df.filter(bloom_might_contain(shared_df, "anchor")),
        shared_df,
        ["anchor"],
    )
    runs_df = labelled_df.groupBy(*SEGMENT_KEY).agg(
        *aliased_columns(runs=f"sort_array(collect_set({run_expr}))")
    )
    return scratch_dir.settle(runs_df)


def extract_passages(runs_df: DataFrame, window_size: int) -> DataFrame:
    """Extract each segment's ``runs`` from its ``text`` as passages, with a ``words`` count."""
    return map_batches(
        runs_df.select(*SEGMENT_KEY, "text", "runs"),
        lambda batches: _extract_run_texts(batches, window_size),
        f"{_SEGMENT_KEY_SCHEMA}, text binary, words int, origin long, first boolean, crowded boolean",
    )


def _find_anchor_runs(
    batches: Batches, window_size: int, anchor_words: int
) -> Iterator[tuple]:
    """Yield runs of consecutive windows with the same anchor, from index ``low`` to ``high``."""
    for batch in slices(batches, "text"):
        words = Words.of(batch["text"])
        window_counts = np.maximum(words.counts - window_size + 1, 0)
        row_idx = owners(window_counts)
        position = concat_ranges(0, window_counts)
        ngrams = ngram_hashes(words.hashes(), anchor_words).view(np.int64)
        anchors = _sliding_minimum(ngrams, window_size - anchor_words + 1)[
            words.first[row_idx] + position
        ]
        is_start = (anchors != np.roll(anchors, 1)) | (position % _MAX_WINDOWS == 0)
        segment_keys = batch.select(SEGMENT_KEY).take(row_idx[is_start])
        yield *segment_keys.columns, anchors[is_start], position[is_start], position[
            np.roll(is_start, -1)
        ]


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _extract_run_texts(batches: Batches, window_size: int) -> Iterator[tuple]:
    """Yield the text of each run, merging adjacent runs with equal labels into one passage."""
    for batch in slices(batches, "text"):
        row_idx = owners(pc.list_value_length(batch["runs"]).to_numpy())
        low, high, *labels = map(np.array, batch["runs"].flatten().flatten())
        is_start = (low != np.roll(high, 1) + 1) | (low % _MAX_WINDOWS == 0)
        for values in (row_idx, *labels):
            is_start |= values != np.roll(values, 1)
        row_idx = row_idx[is_start]
        low = low[is_start]
        end = high[np.roll(is_start, -1)] + window_size

        words = Words.of(batch["text"])
        bounds = zip(
            words.starts[words.first[row_idx] + low],
            words.ends[words.first[row_idx] + end - 1],
        )
        doc_id, digest, offset = batch.select(SEGMENT_KEY).take(row_idx).columns
        texts = [words.data[start:stop] for start, stop in bounds]
        yield doc_id, digest, offset.to_numpy() + low, texts, end - low, *(
            v[is_start] for v in labels
        )
