"""Tests for the embedding range join, checked against an all-pairs comparison."""

import numpy as np
import pytest

from routebook.llm.range_join import group_similar_vectors
from tests.compare import assert_same_rows
from tests.llm.corpus import reference_connected_components, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


@pytest.mark.parametrize(
    ("length", "min_cosine", "cell_rows", "tile_rows"),
    [(3, 0.995, 5, 1024), (6, 0.98, 4, 30), (64, 0.98, 10, 100), (4, 0.5, 20, 200)],
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, length, min_cosine, cell_rows, tile_rows
):
    monkeypatch.setattr("routebook.llm.range_join._PAIRS_AT_ONCE", 5000)
    rng = np.random.default_rng(length)
    centres = rng.normal(size=(300, length))[
        np.r_[rng.integers(300, size=800), [0] * 400]
    ]
    vectors = (centres + rng.normal(0, 0.14, centres.shape)) * rng.uniform(
        0.1, 9, (1200, 1)
    )
    vectors[:40] = vectors[rng.integers(1190, 1200, 40)]
    ids = rng.permutation(1200) - 600
    labels = rng.integers(2, size=1200)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels == labels[:, None]
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist())
    expected = [
        (n, degree, component_ids[n], n == component_ids[n]) for n, degree in degrees
    ]

    df = spark.createDataFrame(
        zip(ids.tolist(), vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = group_similar_vectors(df, min_cosine, cell_rows, tile_rows=tile_rows)
    assert_same_rows(actual.select(*RESULT_COLUMNS), expected)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    rows += [(22, [1.0, 0.0, 0.0], 1), (23, [1.0], 1), (24, [1.0, 0.0], 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 0.0], 1)] * 2 + [
        (31, [1e300, 1e298], 1),
        (32, [1e-300, -0.0], 1),
    ]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id in (30, 30, 31, 32)]
    actual = group_similar_vectors(
        add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), cell_rows=1
    )
    assert_same_rows(
        actual.select(*RESULT_COLUMNS, "vector"), [(*row, "mine") for row in expected]
    )


def test_empty_table(spark):
    assert group_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
