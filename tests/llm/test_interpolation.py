"""Test deleted interpolation against an in-memory reference model."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from routebook.llm.gram_counts import RoutingConfig
from routebook.llm.interpolation import maximize_likelihood, score_documents
from routebook.llm.queries import language_model_scores
from routebook.llm.token_chunks import HashIndex
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns


class ReferenceNgramModel:
    """N-gram model with exact n-gram and context counts, and weights fitted to unrounded estimates."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = sum(map(self.count, texts), Counter())
        self.vocabulary = sum(
            context == () and token is not None for context, token in self.counts
        )
        estimates_by_bucket = defaultdict(list)
        for text in texts:
            for bucket, estimates in self.estimates(
                text, self.counts - self.count(text)
            ):
                estimates_by_bucket[bucket].append(estimates)
        self.weights = {
            bucket: maximize_likelihood(np.array(rows).T, np.ones(len(rows)))
            for bucket, rows in estimates_by_bucket.items()
        }

    def tokens(self, text):
        padded = (
            ["start"] * self.order + (text or "").encode().lower().split() + ["end"]
        )
        for i in range(self.order, len(padded)):
            yield [tuple(padded[i - n : i]) for n in range(self.order)], padded[i]

    def count(self, text):
        pairs = [
            (context, token)
            for contexts, token in self.tokens(text)
            for context in contexts
        ]
        return Counter(pairs + [(context, None) for context, _ in pairs])

    def estimates(self, text, counts):
        for contexts, token in self.tokens(text):
            seen_contexts = [context for context in contexts if counts[context, None]]
            frequency_bin = (
                counts[seen_contexts[-1], None].bit_length()
                if len(seen_contexts) > 1
                else 0
            )
            probs = [
                counts[context, token] / counts[context, None]
                for context in seen_contexts
            ]
            yield (len(seen_contexts), frequency_bin), [
                1 / (self.vocabulary + 1),
                *probs,
            ]

    def score(self, text):
        estimates = self.estimates(text, self.counts)
        return sum(
            math.log10(np.average(row, weights=self.weights.get(b)))
            for b, row in estimates
        )

    def unigram_columns(self, text):
        token_counts = [self.counts[(), token] for _, token in self.tokens(text)]
        total = self.counts[(), None]
        base_score = sum(
            math.log10((n + 0.1) / (total + 0.1 * (self.vocabulary + 1)))
            for n in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), total, base_score


def generate_markov_text(rng, num_words):
    """Generate a list of synthetic words in which each word usually determines the next."""
    word_ids = [rng.randrange(40)]
    while len(word_ids) < num_words:
        word_ids.append(
            (7 * word_ids[-1] + 1) % 40 if rng.random() < 0.7 else rng.randrange(200)
        )
    return [f"{rng.choice('wW')}{word_id}" for word_id in word_ids]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        " ".join(generate_markov_text(rng, rng.randint(1, 120))) for _ in range(150)
    ]
    return [*enumerate(texts + EDGE_CASE_TEXTS), (7, texts[7]), (None, "no id")]


@pytest.mark.parametrize(
    ("order", "routing"),
    [
        (1, RoutingConfig()),
        (3, RoutingConfig(3000)),
        (2, RoutingConfig(2000, max_fan_out=3)),
        (4, RoutingConfig(20_000)),
    ],
)
def test_scores_match_reference_model(spark, rows, order, routing):
    held_out = {doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 5 == 0}
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id not in held_out], order
    )
    docs = add_conflicting_columns(documents(spark, rows))
    actual = score_documents(docs, col("doc_id") % 5 == 0, order, routing).collect()
    expected = [(n, n in held_out, *model.unigram_columns(text)) for n, text in rows]
    assert_same_rows([row[:-1] for row in actual], expected)
    for row in actual:
        assert row.score == pytest.approx(
            model.score(dict(rows)[row.doc_id]), rel=0.003
        )


def test_query_holds_out_ten_percent_by_id_hash(spark, rows, tmp_path):
    rows = rows[:-2]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows]
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if not held_out[doc_id]], order=3
    )
    actual = sorted(language_model_scores(spark, str(tmp_path)).collect())
    expected = [(n, held_out[n], *model.unigram_columns(text)) for n, text in rows]
    assert_same_rows([row[:-2] for row in actual], expected)
    assert all(
        math.isclose(-r.n_tokens * math.log10(r.perplexity), r.score) for r in actual
    )
    assert [row.score for row in actual] == pytest.approx(
        [model.score(t) for _, t in rows], 0.003
    )


@pytest.mark.parametrize("spacing", [1, 2**58])
def test_hash_index_distinguishes_low_and_high_bits(spacing):
    rng = np.random.default_rng(1)
    hashes = rng.integers(40, size=500).astype(np.uint64) * spacing
    groups = np.arange(500) // 70
    index = HashIndex.of(hashes)
    same_hash = hashes[:, None] == hashes
    assert index.distinct.tolist() == sorted(set(hashes.tolist()))
    assert index.spread(index.sums(groups)).tolist() == (same_hash @ groups).tolist()
    same_hash_and_group = same_hash & (groups[:, None] == groups)
    assert (
        index.repeats_within(groups).tolist()
        == same_hash_and_group.sum(axis=1).tolist()
    )


def test_word_order_affects_held_out_score(spark, rows):
    rng = random.Random(2)
    ordered_words = generate_markov_text(rng, 300)
    held_out_rows = [
        (-1, " ".join(ordered_words)),
        (-2, " ".join(rng.sample(ordered_words, 300))),
    ]
    scores_df = score_documents(
        documents(spark, rows + held_out_rows), col("doc_id") < 0
    ).filter("held_out")
    shuffled, ordered = sorted(scores_df.collect())
    assert shuffled.score < ordered.base_score < ordered.score - 100


def test_em_recovers_mixture_weights():
    components = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0, 0], [0, 0.1, 0.9, 0]]
    )
    token_counts = 1e7 * np.array([0.2, 0.5, 0.3]) @ components
    assert maximize_likelihood(components, token_counts) == pytest.approx(
        [0.2, 0.5, 0.3], abs=1e-4
    )


def test_empty_training_set(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    assert_same_rows(
        score_documents(docs, lit(True)),
        [(1, True, 3, 0, 0, 0, 0), (2, True, 1, 0, 0, 0, 0)],
    )
    assert score_documents(docs.limit(0), lit(False)).collect() == []
