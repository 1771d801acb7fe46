"""Test the streaming BPE encoder and decoder against the tokenizers library on synthetic text."""

import hashlib
import os
import random
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from routebook.llm.bpe import (
    decode_tokens,
    encode_and_verify,
    encode_texts,
    load_vocabulary,
)
from routebook.llm.bpe_pieces import pretokenizer_pattern
from routebook.llm.bpe_transducer import StreamingDecoder, StreamingEncoder, Vocabulary
from routebook.llm.queries import token_digests
from tests.builders import read_stored_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns

TEXT_FRAGMENTS = [
    *" \n\t'lsre1!é中\U0001f68ć \x1c\0",
    "   ",
    "there",
    "<|endoftext|>",
    "<|end",
]
BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return StreamingEncoder(vocabulary)


@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    step=st.integers(1, 9),
)
@settings(deadline=None, database=None, max_examples=1000)
def test_token_ids_are_independent_of_chunk_size(library, encoder, text, step):
    text += " and the end of it"
    encoded_chunks = [
        encoder.feed(text[i : i + step]) for i in range(0, len(text), step)
    ]
    ids = np.frombuffer(
        b"".join([*encoded_chunks, encoder.feed("", final=True)]), "<u4"
    )
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "alphabet", ["a", "-=", "ÃÂ", "etaoinsh", "0123456789", " \n", "中é"]
)
def test_encoder_state_stays_bounded_for_long_pretoken(
    library, vocabulary, encoder, alphabet
):
    rng = random.Random(1)
    text = alphabet * 300 + "".join(
        rng.choice(alphabet) * rng.choice([1, 1, 70]) for _ in range(300)
    )
    encoded_chunks = []
    for offset in range(0, len(text), 333):
        encoded_chunks.append(encoder.feed(text[offset : offset + 333]))
        assert encoder.state_size < 3 * vocabulary.lookahead
    ids = b"".join([*encoded_chunks, encoder.feed("", final=True)])
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text).ids
    assert encoder.feed(text, final=True) == ids


def test_pretokenizer_character_classes_match_library(library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    expected_spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    assert [
        match.span() for match in pretokenizer_pattern().finditer(text)
    ] == expected_spans


def test_lookahead_suffices_for_random_merge_lists():
    rng = random.Random(2)
    for _ in range(300):
        tokens, merges = list(BYTE_TOKENS), []
        for _ in range(rng.randint(0, 9)):
            left, right = rng.choices([97, 98, 99, *range(256, len(tokens))], k=2)
            if tokens[left] + tokens[right] not in tokens:
                merges.append((left, right, len(tokens)))
                tokens.append(tokens[left] + tokens[right])
        vocab = Vocabulary.of(tokens, merges, {})
        data = bytes(rng.choices(b"abc", k=60))
        full_ids = vocab.merge(data)
        for end in range(len(data)):
            ids = vocab.merge(data[:end])
            n_stable = np.sum(
                np.cumsum([len(tokens[n]) for n in ids]) <= end - vocab.lookahead
            )
            assert ids[:n_stable] == full_ids[:n_stable]


def test_lookahead_accounts_for_chained_merges():
    pairs = [b"de", b"cd", b"bc", b"ab"]
    vocab = Vocabulary.of(
        BYTE_TOKENS + pairs, [(*pair, 256 + n) for n, pair in enumerate(pairs)], {}
    )
    assert vocab.merge(b"abcd")[0] != vocab.merge(b"abcde")[0]
    assert vocab.lookahead == 4


@given(
    ids=st.lists(st.integers(100, 255) | st.integers(0, 50_300)), step=st.integers(1, 4)
)
@settings(deadline=None, database=None, max_examples=300)
def test_decoding_arbitrary_ids_matches_library(library, vocabulary, ids, step):
    decoder = StreamingDecoder(vocabulary)
    id_array = np.array(ids, np.int32)
    decoded_chunks = [
        decoder.feed(id_array[i : i + step]) for i in range(0, len(ids), step)
    ]
    text = "".join([*decoded_chunks, decoder.feed(id_array[:0], final=True)])
    assert text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, library, vocabulary, packed):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "It's é<|endoftext|>  \n" * 4000)] * 2,
    ]
    encoded_df = encode_texts(
        add_conflicting_columns(documents(spark, rows)), vocabulary, packed
    )
    actual = decode_tokens(encoded_df, vocabulary).collect()
    assert_same_rows([row[:2] for row in actual], rows)
    for row in actual:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == library.encode(row.text or "").ids
        assert (row.n_tokens, row.decoded) == (len(ids), row.text or "")


def test_decoding_skips_null_and_out_of_range_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [([64, None, -1, 99_999, 65],), (None,)], "token_ids array<int>"
    )
    assert_same_rows(decode_tokens(df, vocabulary).select("decoded"), [("ab",), ("",)])


def test_empty_table(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")
    with pytest.raises(ValueError, match="earlier"):
        Vocabulary.of(
            [*BYTE_TOKENS, b"abc", b"ab"], [(257, 99, 256), (97, 98, 257)], {}
        )


def test_encode_and_verify_matches_library_and_round_trips(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, *TEXT_FRAGMENTS]
    result_df = encode_and_verify(
        add_conflicting_columns(documents(spark, enumerate(texts))), vocabulary
    )
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert_same_rows(
        result_df.select("doc_id", "token_ids", "n_tokens", "round_trip"),
        [(doc_id, ids, len(ids), True) for doc_id, ids in enumerate(expected_ids)],
    )


def test_token_digests_match_library_on_stored_documents(spark, data_dir, library):
    dataset_dir, expected = data_dir / "sf0.001", []
    for row in read_stored_rows(dataset_dir, "documents"):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids, False).encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert_same_rows(token_digests(spark, str(dataset_dir)), expected)
