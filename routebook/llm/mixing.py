"""Temperature-based mixing of data sources, in plain Spark SQL.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1
keeps the natural proportions, and 0 weights all sources equally.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    md5,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
    xxhash64,
)

from routebook.llm.frames import pack_rows, unpack_rows
from routebook.llm.words import WORD_PATTERN
from routebook.operators.skew import lookup
from routebook.workspace import materialize

# Each job evaluates the midpoints of six bisection steps at once; four jobs leave an error of 2**-24.
_PROBES_PER_JOB = 2**6
_BISECTION_JOBS = 4

MAX_BROADCAST_SOURCES = 200_000


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for a mix.

    ``entropy`` is the entropy of the weights, as a fraction of that of uniform weights. The natural
    proportions are flattened until they reach it, or until a source would be repeated for more than
    ``max_epochs`` epochs. ``budget`` is the size of the mix, as a multiple of the input token count.
    """

    entropy: float = 0.98
    max_epochs: float = 2.0
    budget: float = 0.9

    def __post_init__(self):
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError("need 0 <= entropy <= 1 and 0 < budget <= max_epochs")


def compute_source_weights(source_totals: DataFrame, target: MixTarget) -> DataFrame:
    """Compute the ``weight`` and token ``budget`` of each ``source`` with ``tokens`` above 0."""
    source_totals = materialize(
        source_totals.select("source", "tokens").filter("tokens > 0").hint("rebalance")
    )
    raw_weight = F.pow("tokens", _bisect_exponent(source_totals, target))
    weight_sum, total_tokens = source_totals.agg(
        F.sum(raw_weight), F.sum("tokens")
    ).first()
    weight = raw_weight / lit(weight_sum)
    budget = F.round(weight * lit(total_tokens) * target.budget).cast("long")
    return source_totals.withColumns({"weight": weight, "budget": budget})


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample the rows of ``docs`` to meet the token budget of each ``source``.

    Each source's documents are hashed into blocks. Every epoch reads the blocks in a new
    permutation, until the budget is met to within half a document. Block count and block size
    both grow with the square root of the input size, so this scales to very large sources.

    Adds or overwrites ``n_tokens`` (the value of ``tokens``, by default the word count), the
    source's ``weight``, the copy's zero-based ``epoch``, and its ``position`` from 0 to 1. Sorting
    by position interleaves the sources in proportion to their weights. A null source is treated as
    a separate source, and null ids are allowed. Duplicate rows count as separate documents. Rows
    with no tokens, such as null texts, are never sampled, and empty input produces empty output.
    Texts of any length are never truncated, and sources of equal size get equal budgets. The
    result does not depend on how the input is partitioned.
    """
    sampled_df = _explode_epochs(_in_blocks(docs, tokens, seed), target, seed)
    return unpack_rows(sampled_df, "n_tokens", "weight", "epoch", "position")


def mix_sources_without_shuffle(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``mix_sources`` without its added columns and without shuffling texts.

    The mix is computed from token counts only. Each row then needs just its source's cutoff, the
    sort key of the last sampled row. Cutoffs are broadcast for up to ``MAX_BROADCAST_SOURCES``
    sources, and use a regular join otherwise. Here, rows with the same id and text are always
    sampled the same number of times.
    """
    blocked_df = _in_blocks(docs, tokens, seed)
    sort_key = struct("epoch", _block_sort_key(seed).alias("turn"), "block", "draw")
    source_key = unhex(md5("source")).alias("source_key")
    sampled_df = _explode_epochs(materialize(blocked_df.drop("row")), target, seed)
    cutoffs = materialize(
        sampled_df.groupBy(source_key).agg(F.max(sort_key).alias("last"))
    )
    if cutoffs.count() <= MAX_BROADCAST_SOURCES:
        cutoffs = cutoffs.hint("broadcast")
    has_tokens = (
        col("row.text").rlike(WORD_PATTERN) if tokens is None else col("n_tokens") > 0
    )
    return unpack_rows(
        lookup(
            blocked_df.filter(has_tokens).select("*", source_key),
            cutoffs,
            ["source_key"],
        )
        .withColumn("epoch", explode(sequence(lit(0), "last.epoch")))
        .filter(sort_key <= col("last"))
    )


def _in_blocks(docs: DataFrame, tokens: Column | None, seed: int) -> DataFrame:
    tokens = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    return pack_rows(
        docs,
        source=to_json(struct("source")),
        block=pmod(row_hash, lit(math.isqrt(docs.count()) + 1)),
        draw=row_hash,
        n_tokens=greatest(tokens.cast("long"), lit(0)),
    )


def _explode_epochs(df: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Emit each row once per ``epoch`` in which it is sampled."""
    blocks = materialize(
        df.groupBy("source", "block").agg(F.sum("n_tokens").alias("size"))
    )
    weights = compute_source_weights(
        blocks.groupBy("source").agg(F.sum("size").alias("tokens")), target
    )
    offset_in_block = _exclusive_running_sum(
        "n_tokens", Window.partitionBy("source", "block").orderBy("draw")
    )
    return (
        df.withColumn("middle", offset_in_block + col("n_tokens") / 2)
        .join(
            _schedule_blocks(blocks, weights, seed).hint("shuffle_hash"),
            ["source", "block"],
        )
        .withColumn("position", try_divide(col("start") + col("middle"), "budget"))
        .filter("n_tokens > 0 AND position < 1")
    )


def _block_sort_key(seed: int) -> Column:
    """Return the pseudo-random key that orders a source's blocks within an epoch."""
    return xxhash64(lit(seed), "source", "epoch", "block")


def _bisect_exponent(source_totals: DataFrame, target: MixTarget) -> float:
    """Find the smallest exponent within the target's entropy and epoch limits, or 1 if none is.

    Bisection applies because entropy and epoch count both decrease as the exponent increases.
    """
    exponent = col("exponent")
    tokens = col("tokens")
    raw_weight = F.pow(tokens, exponent)
    entropy = log(F.sum(raw_weight)) - exponent * F.sum(
        raw_weight * log(tokens)
    ) / F.sum(raw_weight)
    epochs = (
        target.budget * F.sum(tokens) * F.max(raw_weight / tokens) / F.sum(raw_weight)
    )
    target_entropy = target.entropy * log(count("*")) + 1e-12
    too_flat = ((entropy > target_entropy) | (epochs > target.max_epochs)).alias(
        "too_flat"
    )

    high, step = 1.0, 1.0
    for _ in range(_BISECTION_JOBS):
        step /= _PROBES_PER_JOB
        probes = transform(
            sequence(lit(0), lit(_PROBES_PER_JOB - 1)), lambda n: high - n * step
        )
        probe_results = (
            source_totals.withColumn("exponent", explode(probes))
            .groupBy(exponent)
            .agg(too_flat)
        )
        high = min(
            (row.exponent for row in probe_results.collect() if not row.too_flat),
            default=high,
        )
    return high


def _schedule_blocks(blocks: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Return one row per scheduled block and epoch, with its ``start`` token offset in the source."""
    epochs = sequence(lit(0), floor(col("budget") / col("tokens")).cast("int"))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        _block_sort_key(seed), "block"
    )
    return (
        lookup(blocks, weights, ["source"])
        .withColumn("epoch", explode(epochs))
        .withColumn(
            "start",
            col("epoch") * col("tokens") + _exclusive_running_sum("size", epoch_window),
        )
        .filter("start < budget")
        .select("source", "block", "epoch", "start", "weight", "budget")
    )


def _exclusive_running_sum(column: str, window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - col(column)
