"""Shuffle-free BPE encoding and decoding for DataFrames."""

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routebook.llm.bpe_transducer import StreamingDecoder, StreamingEncoder, Vocabulary
from routebook.llm.frames import add_columns

_CHUNK_SIZE = 1 << 14


def load_vocabulary(
    filename: str = "byte_bpe_50k.json", folder: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The vocabulary is serialized with the job, so executors do not need the file.
    """
    return Vocabulary.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    The ids are an array or, if ``packed``, bytes of little-endian unsigned 32-bit integers.
    Special tokens in the text are recognized, but none are added. Null text is treated as empty
    and produces no ids. Runtime is linear in the length of both texts and words. Each input row
    produces one output row, including duplicates, so empty input gives empty output. Existing
    columns with the same names are overwritten.
    """
    encoder = StreamingEncoder(vocabulary)

    def encode_batch(texts: pa.Array) -> tuple[list, list]:
        packed_ids = [
            b"".join(_feed_in_chunks(encoder.feed, text or ""))
            for text in texts.to_pylist()
        ]
        id_arrays = [np.frombuffer(data, "<i4") for data in packed_ids]
        return packed_ids if packed else id_arrays, list(map(len, id_arrays))

    data_type = "binary" if packed else "array<int>"
    return add_columns(
        docs, ["text"], encode_batch, f"token_ids {data_type}, n_tokens long"
    )


def decode_tokens(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting it if it exists.

    Accepts both the array and packed formats of ``encode_texts``. Special tokens are decoded to
    their string form. Null input yields an empty string, null and unknown ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = StreamingDecoder(vocabulary)

    def decode_batch(rows: pa.Array) -> tuple[list]:
        return (
            [
                "".join(_feed_in_chunks(decoder.feed, _unpack_token_ids(row)))
                for row in rows
            ],
        )

    return add_columns(encoded_docs, ["token_ids"], decode_batch, "decoded string")


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode like ``encode_texts`` and add ``round_trip``: whether the ids decode to the same text.

    Encoding and decoding in a single step uses one Python worker per task instead of two.
    """
    encoder = StreamingEncoder(vocabulary)
    decoder = StreamingDecoder(vocabulary)

    def round_trip_text(text: str) -> tuple[np.ndarray, int, bool]:
        ids = np.frombuffer(b"".join(_feed_in_chunks(encoder.feed, text)), "<i4")
        return ids, len(ids), "".join(_feed_in_chunks(decoder.feed, ids)) == text

    def round_trip_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(round_trip_text, texts.fill_null("").to_pylist())))

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return add_columns(docs, ["text"], round_trip_batch, schema)


def _feed_in_chunks(feed_fn: Callable, data: Sequence) -> Iterator:
    for offset in range(0, len(data), _CHUNK_SIZE):
        yield feed_fn(
            data[offset : offset + _CHUNK_SIZE], final=offset + _CHUNK_SIZE >= len(data)
        )


def _unpack_token_ids(row: pa.Scalar) -> np.ndarray:
    if row.is_valid and isinstance(row, pa.ListScalar):
        return row.values.drop_null().to_numpy()
    return np.frombuffer(row.as_py() or b"", "<u4")
