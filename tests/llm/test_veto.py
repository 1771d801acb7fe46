"""Tests for the unwanted-text classifier, using held-out accuracy. The toxic words are synthetic."""

import random

import pyarrow as pa
import pytest

from routebook.llm.importance import select_flagged_texts, importance_resample
from routebook.llm.veto import fit_veto
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

TOXIC_WORDS = ["grobnik", "Zlurp!", "fnord,", "QUAXL"]
LABEL_SCHEMA = "unwanted boolean"


def generate_labelled_rows(seed: int, count: int) -> list[tuple]:
    """Generate (doc_id, text, unwanted) rows in which every tenth text has two toxic words."""
    rng = random.Random(seed)
    injected_words = [rng.sample(TOXIC_WORDS, 0 if n % 10 else 2) for n in range(count)]
    return [
        (n, " ".join([generate_text(rng, "en", 100), *toxic]), bool(toxic))
        for n, toxic in enumerate(injected_words)
    ]


@pytest.fixture(scope="module")
def veto(spark):
    edge_case_rows = [
        (None, text, flag) for text in EDGE_CASE_TEXTS for flag in (True, False, None)
    ]
    return fit_veto(
        add_conflicting_columns(
            documents(
                spark, generate_labelled_rows(1, 400) + edge_case_rows, LABEL_SCHEMA
            )
        )
    )


def test_resampling_excludes_unseen_toxic_texts_and_keeps_the_rest(spark, veto):
    rows = generate_labelled_rows(2, 200)
    docs = documents(spark, rows, LABEL_SCHEMA)
    actual = importance_resample(docs, docs, 1, veto=veto).select(
        "doc_id", "vetoed", "kept"
    )
    assert_same_rows(actual, [(n, unwanted, not unwanted) for n, _, unwanted in rows])


def test_edge_case_texts(veto):
    assert not veto.rejects(pa.array(EDGE_CASE_TEXTS)).any()
    assert not veto.rejects(pa.array([None], pa.string())).any()
    assert veto.rejects(pa.array(["the " * 200_000 + "GROBNIK fnord"])).all()


@pytest.mark.parametrize(
    "flags", [[], [True], [False], [None], [True, False], [True, True, False]]
)
def test_rejects_nothing_with_insufficient_training_data(spark, flags):
    veto = fit_veto(
        documents(spark, [(1, "grobnik", flag) for flag in flags], LABEL_SCHEMA)
    )
    assert not veto.rejects(pa.array(["grobnik", None])).any()


def test_document_is_flagged_if_any_label_is_true(spark):
    flags = [
        (1, True),
        (1, False),
        (2, False),
        (2, None),
        (3, None),
        (None, True),
        (9, True),
    ]
    docs = documents(spark, [(n, "a") for n in (1, 2, 3, 4, None)])
    actual = select_flagged_texts(
        docs, spark.createDataFrame(flags, f"doc_id long, {LABEL_SCHEMA}")
    )
    assert_same_rows(actual, [(1, "a", True), (2, "a", False)])


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    docs, labels = (
        spark.read.parquet(str(data_dir / "sf0.1" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    labelled = select_flagged_texts(
        docs, labels.selectExpr("doc_id", "toxic = 1 AS unwanted")
    )
    held_out = labelled.filter("doc_id % 4 = 0").toArrow().combine_chunks()
    is_rejected = fit_veto(labelled.filter("doc_id % 4 > 0")).rejects(
        held_out["text"].chunk(0)
    )
    is_toxic = held_out["unwanted"].to_numpy()
    assert is_rejected[is_toxic].mean() > 0.85 and is_rejected[~is_toxic].mean() < 0.01
