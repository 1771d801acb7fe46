"""Score documents with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of all orders. The mixture weights depend on the context's *bucket*, defined by the longest context
suffix seen in training and its frequency, binned by powers of two. The weights are fitted by
expectation-maximisation (EM) on leave-one-out counts, holding out each training document in turn.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from routebook.llm.frames import map_groups
from routebook.llm.gram_counts import (
    CountedCorpus,
    NgramCounts,
    RoutingConfig,
    CorpusTotals,
    count_ngrams,
)
from routebook.llm.token_chunks import Chunk
from routebook.workspace import ScratchFolder, materialize, scratch

SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double
"""
MAX_ORDER = 4

_BASE_SMOOTHING = 0.1
_FREQUENCY_CLASSES = 64
# Log probabilities are summed as fixed-point integers at this scale, so sums are order-independent.
_STEPS_PER_HALVING = 1024
_EM_TOLERANCE = 1e-6


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row, returning ``SCORES_SCHEMA``.

    A text is tokenized into words, with ASCII letters lowercased, plus an end-of-text token.
    ``score`` is the text's log10 probability, and ``base_score`` is its log10 probability under an
    add-0.1 unigram model. Out-of-vocabulary words share one token. ``n_known`` is the number of
    tokens that occur in the training data, whose total token count is ``train_tokens``.

    A null text is treated as empty, so it has only the end-of-text token. A null ``held_out`` is
    treated as false, and null ids are allowed. Duplicate rows are each counted and scored. With
    no training data, both scores are 0. Other columns are ignored. Texts may be of any length,
    and empty input produces empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    is_held_out = held_out.eqNullSafe(True).alias("held_out")
    input_df = docs.select(col("doc_id").cast("long"), is_held_out, "text")
    with scratch(docs.sparkSession) as folder:
        corpus = count_ngrams(input_df, order, routing, folder)
        totals = corpus.totals
        weights = fit_mixture_weights(corpus, folder)
        return materialize(
            corpus.map_chunks(
                lambda chunk, counts: _score_chunk(chunk, counts, totals, weights),
                SCORES_SCHEMA,
            )
        )


def fit_mixture_weights(corpus: CountedCorpus, folder: ScratchFolder) -> np.ndarray:
    """Fit one row of mixture weights per bucket, from the uniform component to the highest order.

    A bucket with no held-out tokens gives equal weight to the orders whose context was seen.
    """
    totals = corpus.totals
    sum_columns = ["tokens", *(f"steps_{order}" for order in range(corpus.order + 1))]
    pools_df = corpus.map_chunks(
        lambda chunk, counts: _pool_leave_one_out_estimates(chunk, counts, totals),
        ", ".join(f"{name} long" for name in ("bucket", "pool", *sum_columns)),
    )
    pool_totals_df = pools_df.groupBy("bucket", "pool").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    fitted_df = map_groups(
        pool_totals_df.groupBy("bucket"),
        _fit_bucket,
        "bucket long, weights array<double>",
    )

    seen_mask = np.tri(corpus.order + 1).repeat(_FREQUENCY_CLASSES, axis=0)
    weights = seen_mask / seen_mask.sum(axis=1, keepdims=True)
    for bucket, fitted_weights in folder.settle(fitted_df).collect():
        weights[bucket, : len(fitted_weights)] = fitted_weights
    return weights


def maximize_likelihood(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit a mixture weight per row of ``estimates`` by EM, weighting columns by ``token_counts``.

    Add-one smoothing of each component's expected count keeps every weight above 0.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    while True:
        expected_counts = (
            weights * (estimates @ (token_counts / (weights @ estimates))) + 1
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            return weights


def _estimate_probabilities(
    chunk: Chunk,
    counts: list[np.ndarray],
    num_docs: int,
    train_tokens: np.ndarray,
    vocab_size: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under each order, starting at 0 (uniform)."""
    context_counts = [
        train_tokens,
        *(chunk.previous(count, num_docs) for count in counts[:-1]),
    ]
    buckets = np.zeros_like(train_tokens)
    estimates = [np.full(len(train_tokens), 1 / (vocab_size + 1))]
    for order, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        estimates.append(count / np.maximum(context_count, 1))
        frequency_class = np.frexp(context_count)[1] if order > 1 else 0
        buckets = np.where(
            context_count > 0, order * _FREQUENCY_CLASSES + frequency_class, buckets
        )
    return buckets, estimates


def _pool_leave_one_out_estimates(
    chunk: Chunk, counts: NgramCounts, totals: CorpusTotals
) -> list[np.ndarray]:
    """Aggregate the training tokens' estimates, each computed without the token's own document.

    Tokens are pooled if their log2 estimates fall in the same bin of width 0.5 at every order.
    The size of a bucket's table therefore depends on the order, and grows only logarithmically
    with the corpus.
    """
    leave_one_out_counts = [
        index.spread(count) - index.repeats_within(chunk.documents)
        for index, count in counts
    ]
    train_tokens = totals.tokens - np.repeat(chunk.lengths, chunk.lengths)
    buckets, estimates = _estimate_probabilities(
        chunk,
        leave_one_out_counts,
        totals.documents - 1,
        train_tokens,
        totals.vocabulary,
    )
    train_mask = chunk.trained
    quantized = [
        _quantize_probabilities(estimate[train_mask]) for estimate in estimates
    ]
    pool_keys = buckets[train_mask] << 48
    for order, values in enumerate(quantized):
        pool_keys |= -(-2 * values // _STEPS_PER_HALVING) << 8 * order
    encoded = pa.array(pool_keys).dictionary_encode()
    unique_keys = encoded.dictionary.to_numpy()
    pool_indices = encoded.indices.to_numpy().astype(np.intp)
    return [
        unique_keys >> 48,
        unique_keys,
        *(np.bincount(pool_indices, v).astype(np.int64) for v in (None, *quantized)),
    ]


def _quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Encode each probability as fixed-point ``-log2(p)`` plus 1, reserving 0 for zero probability."""
    neg_log_probs = -np.log2(np.where(probabilities > 0, probabilities, 1))
    return np.rint(_STEPS_PER_HALVING * neg_log_probs).astype(np.int64) + (
        probabilities > 0
    )


def _fit_bucket(pools: pa.Table) -> tuple[list, list]:
    buckets, _, token_counts, *step_sums = map(np.array, pools.sort_by("pool"))
    mean_steps = (
        np.array(step_sums[: buckets[0] // _FREQUENCY_CLASSES + 1]) / token_counts
    )
    estimates = np.exp2((1 - mean_steps) / _STEPS_PER_HALVING) * (mean_steps > 0)
    return buckets[:1], [maximize_likelihood(estimates, token_counts)]


def _score_chunk(
    chunk: Chunk, counts: NgramCounts, totals: CorpusTotals, weights: np.ndarray
) -> tuple:
    counts = [index.spread(count) for index, count in counts]
    total_tokens = np.full(len(chunk.tokens), totals.tokens)
    buckets, estimates = _estimate_probabilities(
        chunk, counts, totals.documents, total_tokens, totals.vocabulary
    )
    mixture_probs = sum(
        order_weights[buckets] * estimate
        for order_weights, estimate in zip(weights.T, estimates)
    )
    base_probs = (counts[0] + _BASE_SMOOTHING) / (
        total_tokens + _BASE_SMOOTHING * (totals.vocabulary + 1)
    )
    n_known, base_score, score = (
        np.add.reduceat(values, chunk.starts)
        for values in (
            np.sign(counts[0]),
            np.log10(base_probs),
            np.log10(mixture_probs),
        )
    )
    train_tokens = total_tokens[chunk.starts]
    return (
        chunk.doc_ids,
        chunk.held_out,
        chunk.lengths,
        n_known,
        train_tokens,
        base_score,
        score,
    )
