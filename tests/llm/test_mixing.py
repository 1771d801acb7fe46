"""Test temperature mixing: source weights meet the target, and sampled rows match the weights."""

import json
import math
import random
import re
from collections import Counter, defaultdict
from itertools import count

import pytest
import xxhash
from pyspark.sql.functions import expr, length

from routebook.llm.mixing import (
    MixTarget,
    mix_sources_without_shuffle,
    mix_sources,
    compute_source_weights,
)
from routebook.llm.queries import source_mix
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns

TOKENS_BY_SOURCE = {
    "web": 9_000_000,
    "books": 900_000,
    "code": 90_000,
    None: 10_000,
    "none": 0,
}


def weights(spark, target):
    totals_df = spark.createDataFrame(
        list(TOKENS_BY_SOURCE.items()), "source string, tokens long"
    )
    return {
        row.source: row for row in compute_source_weights(totals_df, target).collect()
    }


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(["web", "books", None], [80, 15, 5], k=1500)
    rows = [(n, "w " * rng.randint(1, 20), source) for n, source in enumerate(sources)]
    return documents(spark, rows, "source string")


def test_weights_are_temperature_scaled_to_target_entropy(spark):
    actual = weights(spark, MixTarget(entropy=0.8, max_epochs=1000))
    entropy = -sum(row.weight * math.log(row.weight) for row in actual.values())
    assert entropy / math.log(4) == pytest.approx(0.8, abs=1e-6)
    assert sum(row.weight for row in actual.values()) == pytest.approx(1)
    assert actual["web"].weight * actual["code"].weight == pytest.approx(
        actual["books"].weight ** 2
    )


def test_max_epochs_takes_precedence_over_entropy(spark):
    actual = weights(spark, MixTarget(entropy=1, max_epochs=4))
    assert actual[None].budget == pytest.approx(4 * TOKENS_BY_SOURCE[None], abs=1)


@pytest.mark.parametrize(("entropy", "weight"), [(0, 0.9), (1, 0.25)])
def test_weights_at_entropy_bounds(spark, entropy, weight):
    actual = weights(spark, MixTarget(entropy, max_epochs=1000))
    assert actual["web"].weight == pytest.approx(weight, abs=1e-5)


def test_each_source_fills_budget_with_full_epochs_and_remainder(docs):
    target = MixTarget(entropy=1, max_epochs=20, budget=1.2)
    mixed_rows = mix_sources(docs, target).collect()
    doc_counts = Counter(row.source for row in docs.collect())
    total_tokens = sum(len(row.text.split()) for row in docs.collect())
    for source in doc_counts:
        source_rows = sorted(
            (row for row in mixed_rows if row.source == source),
            key=lambda row: row.position,
        )
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            0.4 * total_tokens, abs=11
        )
        epochs = [
            [row.doc_id for row in source_rows if row.epoch == n]
            for n in range(source_rows[-1].epoch + 1)
        ]
        assert [row.doc_id for row in source_rows] == sum(epochs, [])
        assert all(len(set(ids)) == len(ids) for ids in epochs)
        assert all(len(ids) == doc_counts[source] for ids in epochs[:-1])
        assert len(set(map(tuple, epochs))) == len(epochs)
    assert_same_rows(mix_sources(docs.repartition(5), target), mixed_rows)


def spark_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's ``xxhash64`` over the seed 0 followed by ``values``."""
    state = 42
    for value in (bytes(4), *values):
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def reference_weights(tokens_by_source, target):
    """Compute source weights by binary search over the exponent."""

    def compute_weights(exponent):
        norm = sum(size**exponent for size in tokens_by_source.values())
        return {
            source: size**exponent / norm for source, size in tokens_by_source.items()
        }

    low = 0.0
    high = 1.0
    budget = target.budget * sum(tokens_by_source.values())
    for _ in range(24):
        candidate = compute_weights(middle := (low + high) / 2)
        entropy = -sum(
            weight * math.log(weight, len(tokens_by_source))
            for weight in candidate.values()
        )
        epochs = max(
            budget * weight / tokens_by_source[source]
            for source, weight in candidate.items()
        )
        too_uniform = entropy > target.entropy or epochs > target.max_epochs
        low, high = (middle, high) if too_uniform else (low, middle)
    return compute_weights(high)


def reference_mix(rows, target):
    """Yield each source's documents up to its token budget, reshuffling blocks every epoch."""
    by_source = defaultdict(list)
    num_blocks = math.isqrt(len(rows)) + 1
    for doc_id, text, source in rows:
        doc_hash = spark_xxhash64(doc_id.to_bytes(8, "little"), text.encode())
        by_source[source].append(
            (doc_hash % num_blocks, doc_hash, doc_id, len(text.split()))
        )
    tokens_by_source = {
        source: sum(row[-1] for row in source_rows)
        for source, source_rows in by_source.items()
    }

    def iter_documents(source):
        source_json = json.dumps(
            {"source": source} if source else {}, separators=",:"
        ).encode()
        for epoch in count():
            key = source_json, epoch.to_bytes(4, "little")
            keyed_rows = [
                (spark_xxhash64(*key, b.to_bytes(8, "little")), *r)
                for b, *r in by_source[source]
            ]
            yield from (
                (epoch, doc_id, n_tokens) for *_, doc_id, n_tokens in sorted(keyed_rows)
            )

    for source, weight in reference_weights(tokens_by_source, target).items():
        budget = round(weight * sum(tokens_by_source.values()) * target.budget)
        tokens_read = 0
        for epoch, doc_id, n_tokens in iter_documents(source):
            if (position := (tokens_read + n_tokens / 2) / budget) >= 1:
                break
            yield doc_id, source, n_tokens, weight, epoch, position
            tokens_read += n_tokens


def test_query_matches_reference_mix(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        source_mix(spark, str(tmp_path)), reference_mix(docs.collect(), MixTarget())
    )


@pytest.mark.parametrize(
    ("most_sources", "tokens"), [(3, None), (2, "length(text) - 9")]
)
def test_mix_without_shuffle_matches_mix_sources(
    docs, monkeypatch, capsys, most_sources, tokens
):
    monkeypatch.setattr("routebook.llm.mixing.MAX_BROADCAST_SOURCES", most_sources)
    input_df = add_conflicting_columns(
        docs.union(docs.limit(9).selectExpr("-doc_id", "' '", "source"))
    )
    mix_args = MixTarget(max_epochs=3.5), tokens and expr(tokens)
    result_df = mix_sources_without_shuffle(input_df, *mix_args)
    assert result_df.columns == input_df.columns
    assert_same_rows(
        result_df.select(docs.columns),
        mix_sources(input_df, *mix_args).select(docs.columns),
    )
    result_df.explain()
    assert most_sources < 3 or not re.search(
        "hashpartitioning|Python", capsys.readouterr().out
    )


def test_plan_has_no_python_udfs(docs, capsys):
    mix_sources(docs, tokens=length("text")).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_edge_case_rows(spark):
    rows = [
        (None if n == 3 else n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    mixed_df = mix_sources(
        add_conflicting_columns(documents(spark, rows, "source string")),
        MixTarget(budget=1),
    )
    assert_same_rows(
        mixed_df.select("doc_id", "n_tokens", "epoch", "weight", "block", "`a.b`"),
        [
            (doc_id, n, 0, 1.0, "mine", "mine")
            for doc_id, n in [(None, 1), (4, 3), (5, 1)] * 2
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "web")]])
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows, "source string")).collect() == []


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(max_epochs=2, budget=3)
