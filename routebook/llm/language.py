"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substr,
    xxhash64,
)

from routebook.llm.byte_network import (
    MAX_KERNEL_WIDTH,
    WINDOW_SIZE,
    ByteNetwork,
    extract_windows,
    train,
)
from routebook.llm.frames import add_columns
from routebook.llm.words import concat_bytes, owners, concat_ranges

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_MODEL_SCHEMA = "languages array<string>, weights array<struct<shape: array<int>, values: array<float>>>"
_STRIDE = WINDOW_SIZE - MAX_KERNEL_WIDTH + 1
_LETTER_BYTES = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier network, which is ``None`` if there are no labels."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Predict each text's language and score, weighting its windows by their letter count."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        data, offsets = concat_bytes(texts)
        window_counts = -(-np.diff(offsets) // _STRIDE)
        text_indices = owners(window_counts)
        starts = offsets[text_indices] + _STRIDE * concat_ranges(0, window_counts)
        windows = extract_windows(data.lower(), starts, offsets[text_indices + 1])
        weighted_probs = self.network.probabilities(windows).T * _LETTER_BYTES[
            windows
        ].sum(axis=1)
        votes = np.array(
            [
                np.bincount(text_indices, lang_probs, len(texts))
                for lang_probs in weighted_probs
            ]
        )

        has_letters = np.array(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        predictions = np.array(self.languages, object)[votes.argmax(axis=0)]
        scores = np.divide(
            votes.max(0), votes.sum(0), out=np.zeros(len(texts)), where=has_letters
        )
        return np.where(has_letters, predictions, UNDETERMINED), scores

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table. ``path`` must not already exist."""
        weights = self.network.weights if self.network else ()
        row = list(self.languages), [
            (list(tensor.shape), tensor.ravel().tolist()) for tensor in weights
        ]
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the model saved at ``path``."""
        languages, stored_weights = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        weights = [
            np.array(values, np.float32).reshape(shape)
            for shape, values in stored_weights
        ]
        return cls(tuple(languages), ByteNetwork(*weights) if weights else None)


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = 8000,
    excerpt_chars: int = 1000,
    num_filters: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of a bounded sample of ``labelled_df``.

    The sample holds at most ``max_rows`` excerpts of ``excerpt_chars`` characters, taken at random
    offsets and roughly balanced across languages. Duplicates count once. Rows with a null language
    or no letters are ignored; if no rows remain, the model has no languages. The network has
    ``num_filters`` filters per kernel width and is trained on ``steps`` batches.
    """
    train_df = labelled_df.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    sample = _balanced_sample(train_df, max_rows, excerpt_chars, seed)
    if not sample:
        return LanguageModel()
    languages = sorted({row.lang for row in sample})
    labels = np.array([languages.index(row.lang) for row in sample])
    texts = [bytes(row.excerpt).lower() for row in sample]
    return LanguageModel(
        tuple(languages), train(texts, labels, num_filters, steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the full ``text`` only.

    Texts of any length are split into overlapping windows. The score is the language's mean
    probability over the windows, so mixed-language texts score low. Ties go to the language that
    sorts first. A text that is null or has no letters gets ``und`` and 0, as does every text if
    the model has no languages. All rows are preserved, including duplicates, and empty input
    produces empty output. Existing columns with the same names are overwritten.
    """
    return add_columns(docs, ["text"], model.predict, "lang_pred string, score double")


def _balanced_sample(
    df: DataFrame, max_rows: int, excerpt_chars: int, seed: int
) -> list:
    df = df.filter(col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64(lit(seed), "text")
    )
    lang_counts = (
        df.groupBy("lang").agg(approx_count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return []
    sampling_rates = map_from_arrays(
        lit([lang for lang, _ in lang_counts]),
        lit([max_rows / len(lang_counts) / num_texts for _, num_texts in lang_counts]),
    )
    num_offsets = greatest(length("text") - excerpt_chars, lit(0)) + 1
    excerpt = substr(
        "text", pmod("draw", num_offsets).cast("int") + 1, lit(excerpt_chars)
    )
    return (
        df.withColumn(
            "rank", (col("draw") / 2.0**64 + 0.5) / sampling_rates[col("lang")]
        )
        .filter("rank <= 1")
        .select("rank", "lang", excerpt.cast("binary").alias("excerpt"))
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .take(max_rows)
    )
