"""Fixed-point product quantization, which compresses embeddings to one byte per subvector.

Each subspace has a codebook, trained with k-means on all vectors. An iteration is a single pass
that does not shuffle the vectors: it reads each vector with its ``distance_bounds``, stores the
updated bounds, and emits a partial aggregate per batch. Only these partial aggregates are summed
across tasks, so skewed cluster sizes do not matter. Integer arithmetic makes the result
independent of how the vectors are partitioned.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, size, struct, to_json

from routebook.functions.expressions import aliased_columns
from routebook.llm import distance_bounds
from routebook.llm.distance_bounds import Bounds, squared_norms
from routebook.llm.frames import add_columns, pack_rows, unpack_rows
from routebook.llm.words import concat_bytes
from routebook.operators.skew import lookup
from routebook.workspace import materialize, scratch

_MODEL_SCHEMA = (
    "shape array<int>, numbers array<long>, scale long, failures array<array<long>>"
)
_MAX_ABS_COMPONENT_EXPR = "max(greatest(array_max(state), -array_min(state)))"


@dataclass(frozen=True)
class QuantizerConfig:
    """Product quantization settings.

    Components are multiplied by ``scale`` and floored, and each vector is split into ``parts``
    subvectors. Each codebook has ``entries`` centroids and is trained for ``rounds`` iterations.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if not (
            self.parts > 0
            and 0 < self.entries <= 256
            and self.rounds >= 0
            and self.scale > 0
        ):
            raise ValueError(
                "need parts > 0, 0 < entries <= 256, rounds >= 0 and scale > 0"
            )


@dataclass(frozen=True)
class Compressed:
    """The vectors' ``codes``, and the ``codebooks`` indexed by subspace, centroid and dimension.

    ``failures`` holds a histogram per iteration of subvectors by number of failed lower bounds.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int
    failures: list[list[int]]

    @property
    def digest(self) -> str:
        """The SHA-256 of the comma-joined codebook values, used to match codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.flat)).encode()
        ).hexdigest()

    def restore(self, codes: DataFrame) -> DataFrame:
        """Add the ``embedding`` reconstructed from each ``code``, or null for a null code."""
        codebooks = (self.codebooks + 0.5) / self.scale
        subspaces = np.arange(len(self.codebooks))

        def decode(code_array: pa.Array) -> list[pa.Array]:
            data, offsets = concat_bytes(code_array)
            values = codebooks[
                subspaces, np.frombuffer(data, np.uint8).reshape(-1, len(subspaces))
            ]
            list_offsets = pa.array(offsets * codebooks.shape[2], pa.int32())
            return [
                pa.ListArray.from_arrays(
                    list_offsets, values.ravel(), mask=code_array.is_null()
                )
            ]

        return add_columns(codes, ["code"], decode, "embedding array<float>")

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Replace each ``embedding`` with its ``code`` and ``error`` using the trained codebooks.

        Intended for new vectors: the codebooks are not updated, so stored codes stay valid. Rows
        are handled as in ``compress_vectors``, but their dimension must match the codebooks.
        """
        num_subspaces, _, sub_dim = self.codebooks.shape
        has_expected_dim = size("state") == (
            num_subspaces * sub_dim if self.codebooks.size else 0
        )
        state_df = (
            _filter_finite_vectors(vectors).filter(has_expected_dim).drop("vec_id")
        )
        (max_abs,) = state_df.selectExpr(
            f"coalesce({_MAX_ABS_COMPONENT_EXPR}, 0)"
        ).first()
        _check_range(max_abs, num_subspaces * sub_dim, self.scale)
        step = _Assignment(
            self.codebooks,
            self.scale,
            math.isqrt(distance_bounds.MAX_SQUARED_DISTANCE),
            0,
        )
        return _encode_rows(state_df, step)

    def save(self, path: str) -> None:
        """Write the ``codes`` table and then ``codebooks`` under ``path``. Neither may already exist."""
        self.codes.write.parquet(f"{path}/codes")
        model = (
            self.codebooks.shape,
            self.codebooks.ravel().tolist(),
            self.scale,
            self.failures,
        )
        self.codes.sparkSession.createDataFrame([model], _MODEL_SCHEMA).write.parquet(
            f"{path}/codebooks"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Compressed":
        """Load the codes and codebooks written by ``save``."""
        shape, values, scale, failures = spark.read.parquet(f"{path}/codebooks").first()
        codebooks = np.array(values, np.int64).reshape(shape)
        return cls(spark.read.parquet(f"{path}/codes"), codebooks, scale, failures)


def compress_vectors(
    vectors: DataFrame, quantizer: QuantizerConfig = QuantizerConfig()
) -> Compressed:
    """Train codebooks and replace each ``embedding`` with its ``code`` and squared ``error``.

    Errors are in scaled units. The codebooks are initialized from the vectors with the smallest
    ``vec_id``s, and are smaller than requested if there are too few vectors. Null ids sort last,
    and equal ids are ordered by vector. Each iteration assigns every subvector to its nearest
    centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the
    floored mean of its subvectors. Duplicate rows are each counted and returned.

    A row is dropped if its vector is null, has a null or non-finite component, or does not have
    the most common dimension among those divisible by the number of subspaces. If no rows remain
    or the input is empty, the codes and codebooks are empty. Other columns are preserved unless a
    new column has the same name.

    Raises:
        ValueError: if components are so large that squared distances would overflow 64 bits.
    """
    state_df, step = _prepare_first_pass(vectors, quantizer)
    failures = []
    with scratch(vectors.sparkSession) as folder:
        for _ in range(quantizer.rounds if step.codebooks.size else 0):
            assigned_df = add_columns(
                state_df, ["state"], step.new_state, "new binary, tally array<long>"
            )
            checkpoint_df = folder.advance(
                assigned_df.selectExpr("row", "new AS state", "tally")
            )
            step, failure_histogram = step.following(_total(checkpoint_df))
            state_df = checkpoint_df.drop("tally")
            failures.append(failure_histogram)
        codes = materialize(_encode_rows(state_df, step))
    return Compressed(codes, step.codebooks, quantizer.scale, failures)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` per ``label``. Null labels form a single group."""
    packed_df = pack_rows(codes, label=to_json(struct("label")), error=col("error"))
    totals_df = packed_df.groupBy("label").agg(
        *aliased_columns(label_error="sum(error)")
    )
    return unpack_rows(lookup(packed_df, totals_df, ["label"]), "label_error")


@dataclass(frozen=True)
class _Assignment:
    """One k-means assignment pass over all row states, in which no distance exceeds ``longest``.

    The initial state is the raw vector. Later states are packed records of the scaled subvectors
    and their bounds. Those bounds track ``stored`` centroids and were computed before the
    centroids shifted by ``moved``.
    """

    codebooks: np.ndarray
    scale: int
    longest: int
    tracked: int
    stored: int | None = None
    moved: np.ndarray | None = None

    def new_state(self, states: pa.Array) -> tuple[list[bytes], list]:
        """Return a batch's updated records, with the partial aggregate for ``following`` on its first row."""
        subvectors, bounds, num_failed = self._assign(states)
        _, num_centroids, sub_dim = self.codebooks.shape
        records = np.empty((len(states), len(subvectors)), self._record(self.tracked))
        sums = np.zeros((len(subvectors), num_centroids, sub_dim + 1), np.int64)
        for record, cluster_sums, points, (centroid_ids, limits) in zip(
            records.T, sums, subvectors, bounds
        ):
            record["point"], record["entries"] = points, centroid_ids
            record["limits"] = np.minimum(limits, self.longest)
            np.add.at(
                cluster_sums, centroid_ids[:, 0], np.insert(points, sub_dim, 1, axis=1)
            )
        partial_agg = np.append(
            sums, np.bincount(num_failed, minlength=self.tracked + 2)
        )
        return _rows_to_bytes(records), [partial_agg] + [None] * (len(states) - 1)

    def following(self, totals: np.ndarray) -> tuple["_Assignment", list[int]]:
        """Return the next pass with updated centroids, and this pass's histogram of failed bounds."""
        num_subspaces, num_centroids, sub_dim = self.codebooks.shape
        sums, failure_histogram = np.split(
            totals, [num_subspaces * num_centroids * (sub_dim + 1)]
        )
        sums, counts = np.split(
            sums.reshape(num_subspaces, num_centroids, sub_dim + 1), [sub_dim], axis=2
        )
        means = np.where(
            counts > 0, sums // np.maximum(counts, 1), self.codebooks
        ).astype(np.int64)
        num_bounds = distance_bounds.choose_num_bounds(
            failure_histogram, fewest=max(num_centroids // 8, 1)
        )
        shifts = distance_bounds.centroid_shifts(self.codebooks, means)
        next_step = replace(
            self, codebooks=means, tracked=num_bounds, stored=self.tracked, moved=shifts
        )
        return next_step, failure_histogram.tolist()

    def codes(self, states: pa.Array) -> tuple[list[bytes], np.ndarray]:
        """Return the code and exact squared error of each row in a batch."""
        subvectors, bounds, _ = self._assign(states)
        nearest_ids = np.stack([centroid_ids[:, 0] for centroid_ids, _ in bounds])
        centroids = np.take_along_axis(self.codebooks, nearest_ids[:, :, None], axis=1)
        return _rows_to_bytes(nearest_ids.T.astype(np.uint8)), squared_norms(
            subvectors - centroids
        ).sum(axis=0)

    def _record(self, num_bounds: int) -> np.dtype:
        """Return the record dtype of a subvector, using the narrowest integer that fits any distance."""
        int_dtype = np.min_scalar_type(-self.longest - 1).newbyteorder("<")
        bound_fields = [
            ("entries", np.uint8, (num_bounds + 1,)),
            ("limits", int_dtype, (num_bounds + 2,)),
        ]
        return np.dtype([("point", int_dtype, self.codebooks.shape[2:]), *bound_fields])

    def _assign(
        self, states: pa.Array
    ) -> tuple[np.ndarray, Sequence[Bounds], np.ndarray]:
        """Return the subvectors and updated bounds per subspace, and a flat array of failed bound counts."""
        shape = len(states), len(self.codebooks)
        if self.stored is None:
            vectors = states.flatten().to_numpy().reshape(*shape, -1)
            subvectors = _to_fixed_point(vectors, self.scale).swapaxes(0, 1)
            subspace_inputs = zip(subvectors, self.codebooks)
            bounds = [
                distance_bounds.compute_bounds(*pair, self.tracked)
                for pair in subspace_inputs
            ]
            return subvectors, bounds, np.full(math.prod(shape), self.tracked + 1)
        records = (
            np.frombuffer(concat_bytes(states)[0], self._record(self.stored))
            .reshape(shape)
            .T
        )
        subvectors, *bound_arrays = (
            records[name].astype(np.int64, "C") for name in records.dtype.names
        )
        prev_bounds = (
            Bounds(*pair).narrowed(self.tracked) for pair in zip(*bound_arrays)
        )
        results = map(
            distance_bounds.reassign,
            subvectors,
            self.codebooks,
            self.moved,
            prev_bounds,
        )
        bounds, num_failed = zip(*results)
        return subvectors, bounds, np.concatenate(num_failed)


def _encode_rows(state_df: DataFrame, step: _Assignment) -> DataFrame:
    encoded_df = add_columns(state_df, ["state"], step.codes, "code binary, error long")
    return unpack_rows(encoded_df, "code", "error")


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return each packed ``row`` whose vector is entirely finite, with that vector as ``state``."""
    # Spark orders NaN above infinity, and array_contains returns null if it finds no match in an
    # array with nulls, so this also drops vectors with NaN or null components.
    is_finite = (
        "array_max(state) < double('inf') AND NOT array_contains(state, double('-inf'))"
    )
    return (
        pack_rows(
            vectors, vec_id=col("vec_id"), state=col("embedding").cast("array<double>")
        )
        .withColumn("row", col("row").dropFields("embedding"))
        .filter(is_finite)
    )


def _check_range(max_abs: float, dim: int, scale: int) -> None:
    limit = (math.isqrt(distance_bounds.MAX_SQUARED_DISTANCE // dim) // 2 - 2) / scale
    if max_abs > limit:
        raise ValueError(f"at scale {scale}, components must be within ±{limit:.0f}")


def _prepare_first_pass(
    vectors: DataFrame, quantizer: QuantizerConfig
) -> tuple[DataFrame, _Assignment]:
    """Return each valid ``row`` with its vector as ``state``, and the initial assignment pass."""
    valid_df = _filter_finite_vectors(vectors).filter(
        f"size(state) % {quantizer.parts} = 0"
    )
    dim, _, max_abs = (
        valid_df.groupBy(size("state").alias("length"))
        .agg(*aliased_columns(rows="count(*)", largest=_MAX_ABS_COMPONENT_EXPR))
        .orderBy(desc("rows"), "length")
        .first()
    ) or (quantizer.parts, 0, 0)
    _check_range(max_abs, dim, quantizer.scale)

    state_df = valid_df.filter(f"size(state) = {dim}")
    sub_dim = dim // quantizer.parts
    sorted_df = state_df.orderBy(asc_nulls_last("vec_id"), "state").select("state")
    seeds = np.array(sorted_df.take(quantizer.entries)).reshape(
        -1, quantizer.parts, sub_dim
    )
    codebooks = _to_fixed_point(seeds, quantizer.scale).swapaxes(0, 1)
    max_distance = math.ceil(2 * (max_abs * quantizer.scale + 1) * math.sqrt(sub_dim))
    num_bounds = min(max(len(seeds) // 4, 1), len(seeds) - 1)
    return state_df.drop("vec_id"), _Assignment(
        codebooks, quantizer.scale, max_distance, num_bounds
    )


def _to_fixed_point(values: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(values * scale).astype(np.int64)


def _total(partials_df: DataFrame) -> np.ndarray:
    """Sum the ``tally`` arrays element-wise, as Python integers since totals may overflow 64 bits."""
    exploded_df = partials_df.selectExpr("posexplode(tally) AS (cell, value)")
    sums = (
        exploded_df.groupBy("cell")
        .agg(F.sum(col("value").cast("decimal(28)")))
        .collect()
    )
    return np.array([int(total) for _, total in sorted(sums)], object)


def _rows_to_bytes(matrix: np.ndarray) -> list[bytes]:
    return np.frombuffer(matrix.tobytes(), f"V{matrix[0].nbytes}").tolist()
