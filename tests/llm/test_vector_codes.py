"""Tests for product quantization, checked against brute-force k-means using Python integers."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from routebook.llm import distance_bounds, queries
from routebook.llm.vector_codes import (
    Compressed,
    QuantizerConfig,
    compress_vectors,
    with_label_errors,
)
from tests.builders import read_stored_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "vec_id long, label int, embedding array<double>"


def nearest(part, codebook):
    return min(
        (sum((a - b) ** 2 for a, b in zip(part, centroid)), i)
        for i, centroid in enumerate(codebook)
    )


def reference_quantization(rows, config):
    """Return (id, code, error, label error) rows and the flattened codebook values."""
    valid_rows = [
        row
        for row in rows
        if row[2] and all(x is not None and math.isfinite(x) for x in row[2])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[2]))
    points = [
        [math.floor(config.scale * x) for x in vector] for _, _, vector in valid_rows
    ]
    subspace_dim = len(points[0]) // config.parts
    subspace_results = []
    codebook_values = []
    for start in range(0, subspace_dim * config.parts, subspace_dim):
        subvectors = [point[start : start + subspace_dim] for point in points]
        codebook = subvectors[: config.entries]
        for _ in range(config.rounds):
            assignments = [nearest(subvector, codebook)[1] for subvector in subvectors]
            for cluster_id in set(assignments):
                members = [
                    subvector
                    for subvector, i in zip(subvectors, assignments)
                    if i == cluster_id
                ]
                codebook[cluster_id] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        subspace_results.append(
            [nearest(subvector, codebook) for subvector in subvectors]
        )
        codebook_values += sum(codebook, [])
    encoded = [
        (bytes(i for _, i in row), sum(sq_dist for sq_dist, _ in row))
        for row in zip(*subspace_results)
    ]
    label_errors = Counter()
    for (_, label, _), (_, error) in zip(valid_rows, encoded):
        label_errors[label] += error
    return [
        (row[0], *result, label_errors[row[1]])
        for row, result in zip(valid_rows, encoded)
    ], codebook_values


def assert_matches_reference(vectors, rows, config):
    compressed = compress_vectors(vectors, config)
    expected, codebook_values = reference_quantization(rows, config)
    actual = with_label_errors(compressed.codes).select(
        "vec_id", "code", "error", "label_error"
    )
    assert_same_rows(actual, expected)
    assert compressed.codebooks.ravel().tolist() == codebook_values
    return compressed


@pytest.mark.parametrize("spread", [2, 1000, 10**8])
@pytest.mark.parametrize(
    ("size", "tracked"), [(1, 0), (2, 1), (16, 4), (16, 15), (40, 6)]
)
def test_bounds_and_assignments_stay_correct_as_centroids_move(spread, size, tracked):
    rng = np.random.default_rng(size)
    points, codebook = (
        rng.integers(-spread, spread, (count, 3)) for count in (300, size)
    )
    bounds = distance_bounds.compute_bounds(points, codebook, tracked)
    for step in range(12):
        new_codebook = codebook + rng.integers(-1, 2, codebook.shape) * (
            spread >> step % 8
        )
        shifts = distance_bounds.centroid_shifts(codebook, new_codebook)
        codebook = new_codebook
        narrowed = bounds.narrowed(max(tracked - step // 4, 0))
        bounds, _ = distance_bounds.reassign(points, codebook, shifts, narrowed)

        sq_dists = ((points[:, None] - codebook) ** 2).sum(axis=2)
        assert bounds.entries[:, 0].tolist() == sq_dists.argmin(axis=1).tolist()
        assert np.all(bounds.limits[:, 0] ** 2 >= sq_dists.min(axis=1))
        assert np.all(np.diff(bounds.limits[:, 1:]) >= 0)
        for centroid_ids, lower_bounds in zip(bounds.entries.T, bounds.limits[:, 1:].T):
            sq_dists[np.arange(len(points)), centroid_ids] = np.iinfo(np.int64).max
            assert np.all(lower_bounds**2 <= sq_dists.min(axis=1))


def test_query_matches_reference_on_sample_data(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    rows = [
        (r["vec_id"], r["label"], r["embedding"])
        for r in read_stored_rows(dataset_dir, "embeddings")
    ]
    expected, codebook_values = reference_quantization(rows, QuantizerConfig())
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    assert_same_rows(
        queries.vector_codes(spark, str(dataset_dir)),
        [(vec_id, code.hex(), *errors, digest) for vec_id, code, *errors in expected],
    )


def test_ties_duplicates_and_edge_case_rows(spark):
    rng = random.Random(1)
    values = [-1.0, -0.1, 0.0, 1.0]
    rows = [(n, rng.choice([1, 2, None]), rng.choices(values, k=4)) for n in range(99)]
    rows += [(-1, 1, [0.5] * 4)] * 50 + [(None, None, [-9.0] * 4), (-1, 1, [-0.5] * 4)]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [0.0, 0.0, 0.0, -math.inf],
    ]
    rows += [(-5, 1, vector) for vector in invalid_vectors]
    wrong_dim_rows = [(-9, 1, [1.0] * 3), (-8, 1, [1e30] * 6)]
    vectors = add_conflicting_columns(
        spark.createDataFrame(rows + wrong_dim_rows, SCHEMA)
    )
    vectors = vectors.selectExpr(
        "*", *(f"'mine' AS {name}" for name in ("point", "tally", "Code"))
    )
    codes = assert_matches_reference(
        vectors, rows, QuantizerConfig(2, 60, rounds=3, scale=2)
    ).codes
    assert codes.columns == [
        *vectors.drop("embedding", "Code").columns,
        "code",
        "error",
    ]
    assert_same_rows(
        codes.select("row", "vector", "point", "tally").distinct(), [["mine"] * 4]
    )


@pytest.mark.parametrize(("count", "rounds"), [(1, 2), (3, 2), (20, 0), (50, 3)])
def test_few_vectors_large_values_or_zero_iterations(spark, count, rounds):
    rows = [(n, 0, [n / 7, -float(n**3)]) for n in range(count)]
    assert_matches_reference(
        spark.createDataFrame(rows, SCHEMA), rows, QuantizerConfig(1, rounds=rounds)
    )


def test_clustered_vectors_need_fewer_bounds_and_have_low_reconstruction_error(spark):
    rng = np.random.default_rng(2)
    centres = rng.uniform(-1, 1, (32, 8))
    rows = [
        (n, 0, (centres[n % 32] + rng.normal(0, 0.01, 8)).tolist()) for n in range(640)
    ]
    vectors = spark.createDataFrame(rows, SCHEMA)
    compressed = assert_matches_reference(
        vectors, rows, QuantizerConfig(2, entries=32, rounds=3)
    )
    assert [len(failure_counts) - 2 for failure_counts in compressed.failures] == [
        8,
        8,
        4,
    ]
    assert compressed.failures[-1][0] > 0.95 * 2 * len(rows)

    codes = compressed.codes.selectExpr("vec_id", "if(vec_id > 0, code, NULL) AS code")
    null_code_row, *restored = sorted(compressed.restore(codes).collect())
    assert null_code_row.embedding is None
    assert np.allclose(
        [row.embedding for row in restored], [row[2] for row in rows[1:]], atol=0.06
    )


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="components must be within"):
        compress_vectors(spark.createDataFrame([(1, 1, [1e9] * 8)], SCHEMA))


@pytest.mark.parametrize("rows", [[], [(1, 1, None)]])
def test_empty_or_all_null_input(spark, rows):
    compressed = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert (
        compressed.encode(spark.createDataFrame([(1, 1, [1.0] * 8)], SCHEMA)).collect()
        == []
    )
    assert (
        with_label_errors(compressed.codes).collect() == []
        and not compressed.codebooks.size
    )


def test_saved_codebooks_encode_new_vectors(spark, tmp_path):
    rng = random.Random(5)
    rows = [(n, None, rng.choices([-1.0, -0.3, 0.0, 2.0], k=4)) for n in range(120)]
    fitted = compress_vectors(
        spark.createDataFrame(rows[:40], SCHEMA), QuantizerConfig(2, 5, 1, 8)
    )
    fitted.save(str(tmp_path))
    loaded = Compressed.load(spark, str(tmp_path))
    assert (loaded.digest, loaded.scale, loaded.failures) == (
        fitted.digest,
        8,
        fitted.failures,
    )

    rows += [rows[0], (None, 1, [900.0] * 4)]
    expected = []
    for vec_id, label, vector in rows:
        point = [math.floor(8 * x) for x in vector]
        errors, code = zip(
            *map(nearest, [point[:2], point[2:]], fitted.codebooks.tolist())
        )
        expected.append((vec_id, label, bytes(code), sum(errors)))
    rows += [
        (-1, 1, vector) for vector in (None, [], [1.0] * 6, [math.nan] * 4, [None] * 4)
    ]
    assert_same_rows(loaded.encode(spark.createDataFrame(rows, SCHEMA)), expected)
    assert_same_rows(loaded.codes, expected[:40])
    with pytest.raises(ValueError, match="components must be within"):
        loaded.encode(spark.createDataFrame([(1, 1, [1e12] * 4)], SCHEMA))
