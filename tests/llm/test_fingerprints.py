"""Test threshold-scaled fingerprints against exact shingle sets."""

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import concat, length, lit, size, substring

from routebook.llm import fingerprints
from routebook.llm.fingerprints import (
    sketch_to_hex,
    containment,
    fingerprint,
    sketch_text,
)
from routebook.llm.neighbours import with_next_document
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns, words

LONG_DOCUMENT = words(random.Random(1), 40_000)


def test_retains_exactly_the_hashes_below_threshold(spark):
    docs = documents(spark, [(1, " ".join(LONG_DOCUMENT[:3004] * 2))])
    all_hashes, retained = docs.select(
        fingerprint("text", scale=1), fingerprint("text")
    ).first()
    assert len(all_hashes) == 3004
    assert retained == [value for value in all_hashes if value + 2**63 < 2**64 // 8]


def test_containment_between_short_and_long_documents(spark):
    page = LONG_DOCUMENT[9000:10_500] + words(random.Random(2), 500)
    pair_df = spark.createDataFrame(
        [(" ".join(page), "\n".join(LONG_DOCUMENT))], "page string, book string"
    )
    page_fp = fingerprint("page")
    book_fp = fingerprint("book")
    actual = pair_df.select(
        containment(page_fp, book_fp), containment(book_fp, page_fp)
    ).first()
    assert list(actual) == pytest.approx([0.75, 1500 / 40_000], rel=0.15)


def test_merged_fingerprints_match_full_text_fingerprint(spark):
    texts = [
        " ".join(part)
        for part in (LONG_DOCUMENT[:504], LONG_DOCUMENT[500:900], LONG_DOCUMENT[:900])
    ]
    merged = fingerprints.merge(fingerprint("a"), fingerprint("b"))
    row = (
        spark.createDataFrame([texts], ["a", "b", "c"])
        .select(merged, fingerprint("c"))
        .first()
    )
    assert row[0] == row[1] != []


def test_containment_in_merged_corpus_sketch(spark, capsys):
    corpus_df = documents(
        spark,
        [(n, " ".join(LONG_DOCUMENT[n : n + 1004])) for n in range(0, 5000, 1000)],
    )
    rows = [
        (1, " ".join(LONG_DOCUMENT[500:2500])),
        (2, " ".join(LONG_DOCUMENT[9000:9500])),
        (3, None),
    ] * 2
    result_df = fingerprints.estimate_containment(
        add_conflicting_columns(documents(spark, rows)),
        fingerprints.merge_sketches_by_group(corpus_df),
    )
    assert_same_rows(result_df, [(1, 1.0), (2, 0.0), (3, None)])
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_edge_case_texts(spark):
    text_fp = fingerprint("text", scale=1)
    other_fp = fingerprint(lit("one"), scale=1)
    hex_length = length(sketch_to_hex(sketch_text("text", scale=1)))
    result_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id",
        hex_length,
        containment(text_fp, text_fp),
        containment(text_fp, other_fp),
    )
    assert_same_rows(
        result_df, [(n, 16 * (n > 2), 1.0, float(n == 3)) for n in range(6)]
    )


def plain_fingerprint(text):
    """Return shingles whose chained hash is in the lowest eighth, falling back to ``{text}``."""

    def is_retained(shingle):
        seed = 42
        for word in shingle:
            seed = xxhash.xxh64_intdigest(word, seed)
        return seed >> 61 == 0b100

    tokens = text.encode().split()
    shingles = {
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    }
    return set(filter(is_retained, shingles)) or {text}


def test_similarity_scores_match_reference_shingle_sets(spark, capsys):
    rng = random.Random(3)
    starts = [rng.randrange(300) for _ in range(80)]
    texts = [
        " ".join(LONG_DOCUMENT[i : i + rng.choice([1, 7, 300])]) for i in starts
    ] + EDGE_CASE_TEXTS
    result_df = fingerprints.evaluate_edit_robustness(
        add_conflicting_columns(documents(spark, enumerate(texts))),
        lambda text, next_text: concat(
            substring(text, 1, 900), substring(next_text, 1, 1)
        ),
    )
    texts, expected = [text or "" for text in texts], []
    for doc_id, (text, next_text) in enumerate(zip(texts, texts[1:] + texts[:1])):
        text_fp, *other_fps = map(
            plain_fingerprint, [text, text[:900] + next_text[:1], next_text]
        )
        expected.append(
            (
                doc_id,
                16 * len(text_fp),
                *(len(text_fp & fp) / len(text_fp) for fp in other_fps),
            )
        )
    actual_df = result_df.selectExpr(
        "doc_id", "len(fingerprint)", "near_edited", "near_next"
    )
    assert_same_rows(actual_df, expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_texts_too_short_to_sketch_fall_back_to_exact_match(spark):
    docs = documents(
        spark, enumerate(["too short", "too short", "also brief", " ", "", None])
    )
    assert docs.where(size(sketch_text("text")) > 0).isEmpty()
    result_df = fingerprints.evaluate_edit_robustness(docs, lambda text, _: text)
    assert_same_rows(
        result_df.select("doc_id", "near_next"), enumerate([1, 0, 0, 0, 1, 0])
    )
    assert result_df.select("fingerprint", "near_edited").distinct().count() == 4


@pytest.mark.parametrize(
    "ids", [[], [5], [-(2**63), 1, 1, *range(2, 500), 2**62, None, None]]
)
def test_pairs_each_document_with_next_and_wraps_around(spark, ids):
    texts = [f"{i:03}" for i in range(len(ids))]
    docs = add_conflicting_columns(
        documents(spark, list(zip(ids, texts))[::-1])
    ).selectExpr("*", "1 AS Next")
    actual = (
        with_next_document(docs, ["text"]).select("text", "next.text", "home").collect()
    )
    assert_same_rows(actual, zip(texts, texts[1:] + texts[:1], ["mine"] * len(ids)))


def test_fingerprint_size_for_million_word_text(spark):
    df = spark.sql("SELECT array_join(sequence(1, 1000000), ' ') AS text")
    assert df.select(size(fingerprint("text"))).first()[0] == pytest.approx(
        125_000, rel=0.02
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        fingerprints.estimate_containment(
            docs, fingerprints.merge_sketches_by_group(docs)
        ).collect()
        == []
    )
