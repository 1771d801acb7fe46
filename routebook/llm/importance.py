"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams.
A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise
to the log weights and taking the top k gives a weighted sample of k documents without replacement.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from routebook.llm.frames import add_columns, map_batches, slices
from routebook.llm.veto import VetoModel
from routebook.llm.words import PUNCTUATION_BYTE_CLASSES, Words, ngram_hashes, owners
from routebook.workspace import materialize

NUM_BUCKETS = 10_000
_QUANTILE_ERROR = 1e-4


def select_target_texts(
    docs: DataFrame, target_ids: DataFrame, max_rows: int = 200_000
) -> DataFrame:
    """Return the texts whose ``doc_id`` is in ``target_ids``, for use as the target corpus.

    At most ``max_rows`` ids are sampled, so they can be broadcast to avoid shuffling the texts.
    """
    sampled_ids = (
        target_ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )


def select_flagged_texts(
    docs: DataFrame, flags: DataFrame, max_rows: int = 200_000
) -> DataFrame:
    """Return the texts whose ``doc_id`` is in ``flags``, marked ``unwanted`` if any flag is true.

    Null flags are ignored. At most ``max_rows`` ids are sampled, as in ``select_target_texts``.
    """
    flags = flags.groupBy("doc_id").agg(F.max("unwanted").alias("unwanted")).dropna()
    sampled_flags = flags.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(broadcast(sampled_flags), "doc_id")


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    num_buckets: int = NUM_BUCKETS,
    seed: int = 0,
    veto: VetoModel = VetoModel(),
) -> DataFrame:
    """Sample ``fraction`` of the eligible documents, favouring those similar to ``target``.

    Both models are fitted on the full text of every row in their input. Returns one row per row
    of ``docs``, with ``doc_id``, ``n_grams``, ``log_weight``, ``vetoed``, the noisy ``sample_key``
    and ``kept``. Other columns are ignored. A text that is null, has no words or is rejected by
    ``veto`` is ineligible: its key is null and it is not kept. Null ids are allowed. Rows with
    the same id and text get the same key, so they are kept or dropped together. If the target has
    no text, all weights are 1 and sampling is uniform. Empty input produces empty output.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must be from 0 to 1")
    log_ratios = _log_ratios(
        _count_buckets(target, num_buckets), _count_buckets(docs, num_buckets)
    )

    def compute_weights(texts: pa.Array) -> tuple[np.ndarray, ...]:
        text_indices, bucket_ids = _hash_ngrams(texts, num_buckets)
        log_weights = np.bincount(text_indices, log_ratios[bucket_ids], len(texts))
        return (
            np.bincount(text_indices, None, len(texts)),
            log_weights,
            veto.rejects(texts),
        )

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    noisy_df = docs.select("doc_id", "text", (-log(-log(uniform))).alias("gumbel"))
    weighted_df = materialize(
        add_columns(
            noisy_df,
            ["text"],
            compute_weights,
            "n_grams long, log_weight double, vetoed boolean",
        )
        .withColumn(
            "sample_key", expr("if(n_grams = 0 OR vetoed, NULL, log_weight + gumbel)")
        )
        .drop("text", "gumbel")
    )
    keys = weighted_df.select("sample_key").dropna()
    num_eligible = keys.count()
    threshold = _kth_largest(keys, round(fraction * num_eligible), num_eligible)
    return weighted_df.withColumn(
        "kept", coalesce(col("sample_key") >= threshold, lit(False))
    )


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each unigram and bigram. A punctuation run is one token."""
    words = Words.of(texts, kinds=PUNCTUATION_BYTE_CLASSES)
    hashes = words.hashes()
    text_indices = owners(words.counts)
    same_text = text_indices[1:] == text_indices[:-1]
    ngrams = np.concatenate([hashes, ngram_hashes(hashes, 2)[same_text]])
    return np.concatenate([text_indices, text_indices[1:][same_text]]), (
        (ngrams >> 32) * num_buckets >> 32
    ).view(np.int64)


def _count_buckets(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches):
        counts = np.zeros(num_buckets, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(
                _hash_ngrams(batch["text"], num_buckets)[1], minlength=num_buckets
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select("text"), count_partition, "bucket long, grams long"
    )
    counts = np.zeros(num_buckets)
    for bucket, ngram_count in partial_counts.groupBy("bucket").sum("grams").collect():
        counts[bucket] = ngram_count
    return counts


def _log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target model is smoothed towards the raw model, so a small target gives ratios near 1.
    """
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + len(raw_counts))
    target_probs = (target_counts + len(raw_counts) * raw_probs) / (
        target_counts.sum() + len(raw_counts)
    )
    return np.log(target_probs / raw_probs)


def _kth_largest(keys: DataFrame, k: int, num_rows: int) -> float:
    """Find the exact k-th largest key without sorting, by narrowing approximate quantile bounds."""
    key = col("sample_key")
    while k:
        quantile = 1 - k / num_rows
        margin = 2 * _QUANTILE_ERROR + 2 / num_rows
        quantile_bounds = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
        low, high = keys.approxQuantile("sample_key", quantile_bounds, _QUANTILE_ERROR)
        num_ge_high, num_gt_low = keys.agg(
            count_if(key >= high), count_if(key > low)
        ).first()
        if not num_ge_high < k <= num_gt_low:
            return high if k <= num_ge_high else low
        keys = keys.filter((key > low) & (key < high))
        k = k - num_ge_high
        num_rows = num_gt_low - num_ge_high
    return math.inf
