"""Tests for SetSketch and near-duplicate grouping, checked against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from routebook.llm import set_sketch
from routebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    reference_connected_components,
    add_conflicting_columns,
    words,
)

ELEMENT_HASHES = np.random.default_rng(1).integers(2**64, size=6000, dtype=np.uint64)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def reference_near_duplicates(rows, percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n, _ in rows
    ]


@pytest.mark.parametrize("cut", [0, 1, 40, 3000])
def test_merged_sketches_equal_sketch_of_union(cut):
    left, right, union = set_sketch.sketch_sets(
        [ELEMENT_HASHES[:cut], ELEMENT_HASHES[cut // 2 :], ELEMENT_HASHES], 128
    )
    assert (set_sketch.merge(left, right) == union).all()
    assert (set_sketch.sketch_sets([ELEMENT_HASHES[:cut][::-1]], 128) == left).all()


@pytest.mark.parametrize(
    ("own", "other", "shared"), [(3, 3, 2), (90, 100, 85), (500, 5000, 400)]
)
def test_jaccard_estimate_is_accurate_and_maximizes_likelihood(own, other, shared):
    sets = [ELEMENT_HASHES[:own], ELEMENT_HASHES[own - shared :][:other]]
    left, right = set_sketch.sketch_sets(sets, 4096)
    (estimate,) = set_sketch.estimate_jaccard(left, right[None], own, np.array([other]))
    jaccard = shared / (own + other - shared)
    assert [estimate, np.mean(left == right)] == pytest.approx(
        [jaccard, jaccard], abs=0.025
    )

    u = own / (own + other)
    v = other / (own + other)
    base = set_sketch.BASE
    grid = np.linspace(0, u / v, 5001)[1:-1]
    p_greater, p_less = (
        -np.emath.logn(base, 1 - x * (1 - 1 / base))
        for x in (u - v * grid, v - u * grid)
    )
    counts = [np.sum(left > right), np.sum(left < right), np.sum(left == right)]
    grid_mle = grid[
        np.argmax(counts @ np.log([p_greater, p_less, 1 - p_greater - p_less]))
    ]
    assert estimate == pytest.approx(grid_mle, abs=0.002)


@pytest.mark.parametrize(
    ("session", "percent", "tile"), [("spark", 85, 10**6), ("cramped", 80, 5000)]
)
def test_groups_match_all_pairs_reference(request, session, percent, tile):
    rng = random.Random(percent)
    base = words(rng, 120)
    passage = words(rng, 60)
    short_doc = words(rng, 24)
    long_doc = words(rng, 30_000)
    chain = [words(rng, 100)]
    for _ in range(30):
        chain.append(edited(rng, chain[-1], 1))
    variants = [edited(rng, base, rng.randrange(6)) for _ in range(120)]
    texts = chain + variants + [edited(rng, text, 1) for text in variants[:60]]
    texts += [passage + words(rng, rng.randint(1, 40)) for _ in range(50)]
    texts += [
        short_doc,
        short_doc[:21],
        short_doc[:20],
        short_doc[:4],
        short_doc[:4],
        short_doc[:3],
        long_doc,
        edited(rng, long_doc, 99),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    rows += [*enumerate(EDGE_CASE_TEXTS * 2 + ["ONE\n", "É", "é"], 600), rows[0]]
    docs = documents(request.getfixturevalue(session), rows)
    assert_same_rows(
        group_near_duplicates(docs, SimilarityConfig(percent), tile),
        reference_near_duplicates(rows, percent),
    )


def test_similarity_threshold_is_inclusive(spark):
    first = words(random.Random(1), 24)
    second = words(random.Random(2), 104)
    texts = map(" ".join, [first, first[:21], second, second[:88]])
    groups = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(85)
    )
    assert_same_rows(
        groups.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_keeps_one_row_per_group_with_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "other"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text", "kept"),
        [(*r, "mine") for r in rows[:1] + rows[3:]],
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
