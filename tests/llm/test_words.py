"""Tests for vectorized tokenization and hashing, checked against pure Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from routebook.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    WORD_PATTERN,
    Words,
    ngram_hashes,
)

TEXTS = st.lists(st.none() | st.text("aaaaAé\0\x1c  \n\x0b", max_size=60), min_size=2)


def decode_words(words: Words) -> list[str]:
    return [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string())[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts[1:]]
    assert words.counts.tolist() == list(map(len, expected))
    assert decode_words(words) == sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(hashes, decode_words(words))))
        == len(set(hashes))
        == len(set(decode_words(words)))
    )


def test_lowercases_only_ascii_and_splits_on_punctuation():
    words = Words.of(pa.array(["ÉA, b!!c"]), lower=True, kinds=PUNCTUATION_BYTE_CLASSES)
    assert decode_words(words) == ["Éa", ",", "b", "!!", "c"]


@given(st.lists(st.integers(1, 2), max_size=80), st.integers(1, 12))
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_ngrams_are_equal(values, size):
    ngrams = [tuple(values[i : i + size]) for i in range(len(values) - size + 1)]
    hashes = ngram_hashes(np.array(values, np.uint64), size).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )
