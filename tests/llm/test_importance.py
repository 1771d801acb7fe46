"""Test importance resampling against exact n-gram models and the expected sampling distribution."""

import math
import random
import statistics
from collections import Counter
from itertools import chain

import pyarrow as pa
import pytest

from routebook.llm.importance import (
    NUM_BUCKETS,
    select_target_texts,
    importance_resample,
)
from routebook.llm.queries import quality_sample
from routebook.llm.words import Words, ngram_hashes
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def test_log_weights_match_log_likelihood_ratio(spark):
    def extract_ngrams(text):
        tokens = text.replace("!", " !").split()
        return tokens + list(zip(tokens, tokens[1:]))

    rng, num_buckets = random.Random(1), 50_000
    texts = [
        " ".join(rng.choices(["a", "b", "c!"], [n, 5, 1], k=3000)) for n in range(1, 9)
    ]
    raw_counts, target_counts = (
        Counter(sum(map(extract_ngrams, corpus), [])) for corpus in (texts, texts[:2])
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    docs = documents(spark, enumerate(texts))
    result_df = importance_resample(docs, docs.filter("doc_id < 2"), 0.5, num_buckets)
    expected = [
        (n, len(extract_ngrams(text)), sum(map(log_ratio, extract_ngrams(text))))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", "n_grams", "log_weight"), expected)


def test_samples_unseen_text_from_target_distribution(spark):
    rng = random.Random(2)
    docs = documents(
        spark,
        [(n, generate_text(rng, "de" if n % 4 else "en", 80)) for n in range(400)],
    )
    target_df = documents(
        spark, [(n, generate_text(rng, "en", 200)) for n in range(100)]
    )
    sampled_df = (
        importance_resample(docs, target_df, 0.25).filter("kept").select("doc_id")
    )
    assert_same_rows(sampled_df, zip(range(0, 400, 4)))


@pytest.mark.parametrize("share", [0, 0.0001, 0.37, 1])
def test_keeps_exact_top_k_keys_with_gumbel_noise(spark, share):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'same' AS text")
    rows = sorted(
        importance_resample(docs, docs.limit(0), share)
        .select("sample_key", "kept")
        .collect()
    )
    sample_size = round(share * len(rows))
    assert [row.kept for row in rows] == [False] * (len(rows) - sample_size) + [
        True
    ] * sample_size
    for quantile in (0.1, 0.5, 0.9):
        key = rows[int(quantile * len(rows))].sample_key
        assert math.exp(-math.exp(-key)) == pytest.approx(quantile, abs=0.01)


def test_edge_case_rows(spark):
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a b"), (None, "a b")])
    )
    result_df = importance_resample(docs, select_target_texts(docs, docs), 1)
    assert_same_rows(
        result_df.selectExpr("doc_id", "sample_key IS NOT NULL", "kept"),
        [(n, n > 2, n > 2) for n in range(6)] + [(None, True, True)] * 2,
    )


def test_keeps_all_rows_tied_at_cutoff(spark):
    docs = documents(spark, [(1, "a")] * 9)
    assert importance_resample(docs, docs, 0.3).filter("kept").count() == 9


def test_empty_table(spark):
    assert (
        importance_resample(documents(spark, []), documents(spark, []), 0.5).collect()
        == []
    )


def fit_reference_toxicity_filter(labelled_texts):
    """Fit on ``(text, toxic)`` pairs and return a predicate that flags toxic text."""
    toxic_counts, clean_counts = (
        Counter(
            word
            for text, toxic in labelled_texts
            if toxic == label
            for word in set(text.split())
        )
        for label in (1, 0)
    )
    toxic_share = toxic_counts.total() / (toxic_counts + clean_counts).total()
    log_ratios = {}
    for word, doc_freq in (toxic_counts + clean_counts).items():
        class_stats = (toxic_counts[word], toxic_share), (
            clean_counts[word],
            1 - toxic_share,
        )
        log_likelihood_ratio = sum(
            n * math.log(n / (doc_freq * share)) for n, share in class_stats if n
        )
        lift = (toxic_counts[word] / toxic_share + 1) / (
            clean_counts[word] / (1 - toxic_share) + 1
        )
        if log_likelihood_ratio >= 6 and lift >= 10:
            log_ratios[word] = math.log(lift)
    per_word_bias = sum(
        clean_counts[word] / clean_counts.total()
        - toxic_counts[word] / toxic_counts.total()
        for word in log_ratios
    )
    label_counts = Counter(toxic for _, toxic in labelled_texts)

    def is_toxic(text):
        unique_words = set(text.split())
        score = sum(log_ratios.get(word, 0) for word in unique_words)
        return score > max(
            0,
            -math.log(label_counts[1] / label_counts[0])
            - per_word_bias * len(unique_words),
        )

    return is_toxic


def test_query_matches_reference_models_and_generalizes_to_unlabelled_documents(
    spark, tmp_path
):
    # Synthetic vocabulary: eight high-quality words, four junk words and one toxic word.
    rng = random.Random(3)
    good_words = "la le li lo lu ma me mi".split()
    junk_words = "zk zx zq zv".split()
    ground_truth = [(n, int(n % 7 > 0), int(n % 5 == 0)) for n in range(600)]
    texts = [
        " ".join(
            rng.choices(good_words if quality else good_words + junk_words * 3, k=60)
            + ["grobnik"] * toxic
        )
        for _, quality, toxic in ground_truth
    ]
    labels = ground_truth[:400]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    actual = sorted(quality_sample(spark, str(tmp_path)).collect())

    def hash_to_buckets(text):
        hashes = Words.of(pa.array([text])).hashes()
        return [
            (int(ngram_hash) >> 32) * NUM_BUCKETS >> 32
            for ngram_hash in (*hashes, *ngram_hashes(hashes, 2))
        ]

    raw_counts = Counter(chain(*map(hash_to_buckets, texts)))
    target_counts = Counter(
        chain(*(hash_to_buckets(texts[n]) for n, *label in labels if label == [1, 0]))
    )
    raw_probs = {
        bucket: (count + 1) / (raw_counts.total() + NUM_BUCKETS)
        for bucket, count in raw_counts.items()
    }
    ratios = {
        b: (target_counts[b] / p + NUM_BUCKETS) / (target_counts.total() + NUM_BUCKETS)
        for b, p in raw_probs.items()
    }
    is_toxic = fit_reference_toxicity_filter(
        [(texts[n], toxic) for n, _, toxic in labels]
    )
    expected = [
        (sum(math.log(ratios[b]) for b in hash_to_buckets(text)), is_toxic(text))
        for text in texts
    ]
    assert [row.log_weight for row in actual] == pytest.approx(
        [weight for weight, _ in expected]
    )
    assert [row.vetoed for row in actual] == [vetoed for _, vetoed in expected]

    eligible = sorted(
        (row for row in actual if not row.vetoed), key=lambda row: -row.sample_key
    )
    sample_fraction = statistics.mean(
        quality for _, quality, toxic in labels if not toxic
    )
    assert sorted(eligible[: round(sample_fraction * len(eligible))]) == [
        row for row in actual if row.kept
    ]
    assert (
        sum(actual[n].kept != (label == [1, 0]) for n, *label in ground_truth[400:])
        <= 2
    )


def test_sample_of_stored_documents_agrees_with_labels(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    labels_df = spark.read.parquet(str(dataset_dir / "labels.parquet"))
    joined_df = quality_sample(spark, str(dataset_dir)).join(labels_df, "doc_id")
    kind_expr = "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END AS kind"
    keep_rates = dict(
        joined_df.selectExpr(kind_expr, "int(kept) k")
        .groupBy("kind")
        .avg("k")
        .collect()
    )
    assert (
        keep_rates["clean"] > 0.95
        and keep_rates["junk"] < 0.15
        and keep_rates["toxic"] < 0.5
    )
