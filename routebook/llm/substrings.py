"""Exact substring deduplication across documents, using suffix automata.

The reference text is split into shards, and a word-level suffix automaton is built for each shard.
Text is streamed through the automata to compute matching statistics, and every maximal match that
is long enough is removed. When a corpus is its own reference, streaming all text through every
shard would be quadratic, so ``passages`` first reduces both sides to candidate duplicates and
assigns each passage to the only shard it can match in. Hashes are used only for routing; the
automata compare the actual words.

Documents with no shared text go straight from the scan to the output. The rest are shuffled once,
into buckets that are used both to extract their passages and later to remove their matches.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, sort_array

from routebook.functions.expressions import aliased_columns
from routebook.llm.frames import Batches, add_columns, map_batches, map_groups, slices
from routebook.llm.passages import SEGMENT_KEY, extract_passages, find_shared_runs
from routebook.llm.sieve import bloom_might_contain
from routebook.llm.suffix_automaton import SuffixAutomaton
from routebook.llm.tiles import TILE_KEY, assign_tiles
from routebook.llm.words import Words
from routebook.operators.columns import alias_by_position
from routebook.operators.skew import lookup
from routebook.workspace import ScratchFolder, materialize, scratch

# A match over the word range [``offset``, ``end``) or, if ``text`` is set, a span not yet matched.
_MATCH_SCHEMA = "doc_id long, digest long, offset int, end int, text binary"

_DOCUMENT_KEY = ["doc_id", "digest"]
_COUNT_COLUMNS = ["n_words", "n_removed"]
_REMOVAL_SCHEMA = "rest string, n_words long, n_removed long"


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on the work per task. None of them affects the result.

    Each shard holds about ``shard_words`` words. The automata are broadcast if the measured
    reference size is at most ``broadcast_words``; otherwise each is built in the task that its
    passages are shuffled to. If an anchor occurs more than ``crowd`` times, only its first document
    is used as the reference, and text that does not match it is rerouted window by window.
    """

    shard_words: int = 100_000
    broadcast_words: int = 250_000
    crowd: int = 64


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also occurs under a smaller ``doc_id``.

    Runs are matched against the original input, ignoring whitespace differences between words.
    Every row is returned with the duplicates removed from ``text`` and no other changes, plus
    ``n_words`` and ``n_removed``, which replace any existing columns of those names. A null text
    stays null and counts as zero words. Repeats within a document, or between rows with the same
    id, are kept. Rows with a null id are neither modified nor used as a reference. Texts may be of
    any length, and empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = docs.drop(*_COUNT_COLUMNS)
    aliased_df, aliases = alias_by_position(docs)
    input_cols = [
        "text" if name == aliases["text"] else name for name in aliased_df.columns
    ]
    key_cols = aliased_columns(
        doc_id=f"bigint({aliases['doc_id']})", digest="xxhash64(text)", offset="0"
    )
    keyed_df = aliased_df.toDF(*input_cols).select("*", *key_cols)
    has_id = col("doc_id").isNotNull()

    def apply_removals(df: DataFrame) -> DataFrame:
        trimmed_df = add_columns(
            df.select(*input_cols, "spans"),
            ["text", "spans"],
            _remove_spans,
            _REMOVAL_SCHEMA,
        )
        return trimmed_df.withColumn("text", coalesce("rest", "text")).select(
            *input_cols, *_COUNT_COLUMNS
        )

    with scratch(docs.sparkSession) as folder:
        anchor_words = min_words // 3 + 1
        runs_df = find_shared_runs(
            keyed_df.filter(has_id), min_words, anchor_words, sharding.crowd, folder
        )
        is_candidate = has_id & bloom_might_contain(runs_df, "doc_id")
        bucketed_df = folder.bucket(keyed_df.filter(is_candidate), _DOCUMENT_KEY)
        with_runs_df = bucketed_df.join(
            runs_df.drop("offset").hint("shuffle_hash"), _DOCUMENT_KEY
        )
        passages_df = folder.settle(extract_passages(with_runs_df, min_words))
        matches_df = _find_all_matches(passages_df, min_words, sharding, folder)
        spans = sort_array(collect_set(array("offset", "end"))).alias("spans")
        spans_df = folder.settle(matches_df.groupBy(*_DOCUMENT_KEY).agg(spans)).hint(
            "shuffle_hash"
        )
        deduplicated_df = materialize(
            apply_removals(bucketed_df.join(spans_df, _DOCUMENT_KEY, "left"))
        )
    passthrough_df = keyed_df.filter(~is_candidate).withColumn(
        "spans", lit(None).cast("array<array<int>>")
    )
    return (
        apply_removals(passthrough_df)
        .union(deduplicated_df)
        .toDF(*docs.columns, *_COUNT_COLUMNS)
    )


def _find_all_matches(
    passages_df: DataFrame,
    min_words: int,
    sharding: ShardingConfig,
    folder: ScratchFolder,
) -> DataFrame:
    rare_df = _match(passages_df.filter("NOT crowded"), min_words, sharding)
    frequent_df = folder.settle(
        _match(passages_df.filter("crowded"), min_words, sharding)
    )
    unmatched_df = frequent_df.filter("text IS NOT NULL")
    with_runs_df = lookup(
        unmatched_df,
        find_shared_runs(unmatched_df, min_words, min_words, 0, folder),
        SEGMENT_KEY,
    )
    rerouted_df = _match(
        folder.settle(extract_passages(with_runs_df, min_words)), min_words, sharding
    )
    return rare_df.union(frequent_df).union(rerouted_df).filter("text IS NULL")


def _match(
    passages_df: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Match each passage against its shard's automaton and return ``_MATCH_SCHEMA`` rows."""
    is_reference = "(first OR NOT crowded)"
    (reference_words,) = (
        passages_df.filter(is_reference).selectExpr("coalesce(sum(words), 0)").first()
    )
    routed_df = passages_df.selectExpr(
        *SEGMENT_KEY,
        "text",
        "crowded",
        f"pmod(origin, {reference_words // sharding.shard_words + 1}) AS cell",
        f"{is_reference} AS left",
        "NOT first AS right",
        "words AS weight",
        "xxhash64(doc_id, offset) AS salt",
    )
    if reference_words > sharding.broadcast_words:

        def match_tile(tile: pa.Table) -> list:
            return _match_passages(
                tile.filter(tile["right"]), _build_automata(tile), min_words
            )

        tiles_df = assign_tiles(routed_df, side_weight=3 * sharding.shard_words)
        return map_groups(tiles_df.groupBy(*TILE_KEY), match_tile, _MATCH_SCHEMA)

    automata = _build_automata(routed_df.filter("left").toArrow())
    automata_bc = passages_df.sparkSession.sparkContext.broadcast(
        {k: tuple(v) for k, v in automata.items()}
    )

    def match_partition(batches: Batches) -> Iterator[list]:
        for batch in slices(batches, "text"):
            yield _match_passages(
                batch,
                {k: SuffixAutomaton(*v) for k, v in automata_bc.value.items()},
                min_words,
            )

    return map_batches(routed_df.filter("right"), match_partition, _MATCH_SCHEMA)


def _build_automata(passages: pa.Table) -> dict[int, SuffixAutomaton]:
    reference = passages.filter(passages["left"]).sort_by("doc_id")
    shards = {}
    for cell, doc_id, text in _rows(reference, "cell", "doc_id", "text"):
        shards.setdefault(cell, []).append((doc_id, text.split()))
    return {cell: SuffixAutomaton.of(shard) for cell, shard in shards.items()}


def _match_passages(
    passages: pa.Table | pa.RecordBatch,
    automata: Mapping[int, SuffixAutomaton],
    min_words: int,
) -> list:
    """Match passages and return the ``_MATCH_SCHEMA`` columns.

    Unmatched spans are emitted only for ``crowded`` passages, as no others can match elsewhere.
    """
    results = []
    columns = (*SEGMENT_KEY, "cell", "text", "crowded")
    for doc_id, digest, offset, cell, text, crowded in _rows(passages, *columns):
        if cell not in automata:
            continue
        words = text.split()
        match_lengths = np.array(
            automata[cell].matching_statistics(words, before=doc_id)
        )
        is_match = match_lengths[min_words - 1 :] >= min_words
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(is_match)) + 1), len(is_match)]
        ):
            end = stop + min_words - 1
            if is_match[start] or crowded:
                unmatched_text = (
                    None if is_match[start] else b" ".join(words[start:end])
                )
                results.append(
                    (doc_id, digest, offset + start, offset + end, unmatched_text)
                )
    return [[row[i] for row in results] for i in range(5)]


def _rows(table: pa.Table | pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def _remove_spans(
    texts: pa.Array, spans: pa.Array
) -> tuple[list, np.ndarray, np.ndarray]:
    """Remove the sorted word spans from each text.

    Returns the remaining text (null for rows without spans) and the total and removed word counts.
    """
    words = Words.of(texts)
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    text_ends = np.cumsum(byte_lengths)
    remaining_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(np.array(spans.is_valid())):
        first_word = words.first[row]
        word_starts = np.append(
            words.starts[first_word : first_word + words.counts[row]], text_ends[row]
        )
        segments = []
        cursor = text_ends[row] - byte_lengths[row]
        prev_end = 0
        for start, end in spans[row].as_py():
            if end > prev_end:
                segments.append(words.data[cursor : word_starts[start]])
                removed_counts[row] += end - max(start, prev_end)
                cursor, prev_end = word_starts[end], end
        remaining_texts[row] = b"".join(
            [*segments, words.data[cursor : text_ends[row]]]
        ).decode(errors="replace")
    return remaining_texts, words.counts, removed_counts
