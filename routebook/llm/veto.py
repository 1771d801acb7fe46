"""Detection of unwanted text, such as abuse, by the likelihood ratio of two hashed unigram models.

Such text differs from ordinary text in only a few words, whose signal is lost in the noise when
the ratio is taken over all n-grams. The two models therefore share their probabilities except for
the *markers*: words that occur in significantly more unwanted documents than expected by chance.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from routebook.functions.expressions import aliased_columns
from routebook.llm.frames import map_batches, slices
from routebook.llm.words import PUNCTUATION_BYTE_CLASSES, Words, owners
from routebook.workspace import materialize

_HASH_BITS = 20
_NUM_BUCKETS = 1 << _HASH_BITS


@dataclass(frozen=True)
class VetoModel:
    """A log-likelihood ratio classifier for unwanted text.

    ``markers`` holds the hash buckets of the marker words and ``ratios`` their log ratios.
    ``per_word`` is the log ratio added for every distinct word, and ``prior`` is the prior
    log-odds. The default model has no markers and rejects nothing.
    """

    markers: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ratios: np.ndarray = field(default_factory=lambda: np.empty(0))
    per_word: float = 0.0
    prior: float = 0.0

    def rejects(self, texts: pa.Array) -> np.ndarray:
        """Return whether each full text contains a marker and is more likely unwanted than not."""
        if not len(self.markers):
            return np.zeros(len(texts), bool)
        text_indices, buckets = _hash_distinct_words(texts)
        is_marker = np.isin(buckets, self.markers, kind="table")
        log_ratios = self.ratios[np.searchsorted(self.markers, buckets[is_marker])]
        marker_scores = np.bincount(text_indices[is_marker], log_ratios, len(texts))
        log_odds = (
            self.prior
            + marker_scores
            + self.per_word * np.bincount(text_indices, None, len(texts))
        )
        return (marker_scores > 0) & (log_odds > 0)


def fit_veto(
    labelled_df: DataFrame, min_lift: float = 10.0, min_evidence: float = 6.0
) -> VetoModel:
    """Fit a model on the full ``text`` and the ``unwanted`` label of each row in ``labelled_df``.

    Words are ASCII-lowercased and counted once per text. A marker must be at least ``min_lift``
    times as likely in unwanted text, and per-class rates must improve the log-likelihood of its
    counts over a pooled rate by at least ``min_evidence`` nats. Rows with a null label are
    ignored, as are other columns. A null text has no words, and duplicate rows are each counted.
    If either class has no words, the model rejects nothing. Of the 2**20 buckets, only the markers
    are collected to the driver.
    """
    counts_df = materialize(_count_document_frequencies(labelled_df))
    bad_total, good_total = counts_df.agg(F.sum("bad"), F.sum("good")).first()
    if not (bad_total and good_total):
        return VetoModel()
    bad = col("bad")
    good = col("good")
    bad_share = bad_total / (bad_total + good_total)
    evidence = _log_likelihood_term(
        bad, (bad + good) * bad_share
    ) + _log_likelihood_term(good, (bad + good) * (1 - bad_share))
    log_ratio = log((bad / bad_share + 1) / (good / (1 - bad_share) + 1))
    markers_df = counts_df.filter(
        (evidence >= min_evidence) & (log_ratio >= math.log(min_lift))
    ).select(
        "bucket",
        log_ratio.alias("ratio"),
        (bad / bad_total - good / good_total).alias("excess"),
    )
    markers, log_ratios, excess = map(np.array, markers_df.toArrow().sort_by("bucket"))
    class_counts = dict(labelled_df.groupBy("unwanted").count().collect())
    return VetoModel(
        markers,
        log_ratios,
        per_word=-excess.sum(),
        prior=math.log(class_counts[True] / class_counts[False]),
    )


def _hash_distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every word, deduplicated within each text."""
    words = Words.of(texts, lower=True, kinds=PUNCTUATION_BYTE_CLASSES)
    keys = np.sort(
        owners(words.counts) << _HASH_BITS
        | (words.hashes() >> 64 - _HASH_BITS).view(np.int64)
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> _HASH_BITS, keys & _NUM_BUCKETS - 1


def _count_document_frequencies(labelled_df: DataFrame) -> DataFrame:
    """Count the unwanted (``bad``) and other (``good``) texts containing each non-empty ``bucket``."""

    def count_partition(batches):
        counts = np.zeros((2, _NUM_BUCKETS), np.int64)
        for batch in slices(batches, "text"):
            text_indices, buckets = _hash_distinct_words(batch["text"])
            labels = np.array(batch["unwanted"]).astype(np.int64)
            np.add.at(counts.ravel(), labels[text_indices] * _NUM_BUCKETS + buckets, 1)
        used_buckets = np.flatnonzero(counts.any(axis=0))
        yield used_buckets, counts[1, used_buckets], counts[0, used_buckets]

    training_df = labelled_df.select("text", "unwanted").filter("unwanted IS NOT NULL")
    partial_counts_df = map_batches(
        training_df, count_partition, "bucket long, bad long, good long"
    )
    return partial_counts_df.groupBy("bucket").agg(
        *aliased_columns(bad="sum(bad)", good="sum(good)")
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return observed * log(greatest(observed, lit(1)) / expected)
