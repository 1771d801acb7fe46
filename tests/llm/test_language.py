"""Test language identification: gradients, held-out accuracy and edge cases."""

import random

import numpy as np
import pytest

from routebook.llm.byte_network import MAX_KERNEL_WIDTH, WINDOW_SIZE, ByteNetwork
from routebook.llm.language import LanguageModel, fit_language_model, identify_languages
from routebook.llm.queries import document_languages
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    langs = ["en"] * 300 + ["de"] * 40 + ["ru"] * 5
    rows = [(n, generate_text(rng, lang, 60), lang) for n, lang in enumerate(langs)]
    return documents(
        spark, [*rows, (0, None, "xx"), (0, "12", "xx"), (0, "a", None)], "lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_rows=90, steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.random(3, 2, rng).weights)
    )
    windows = rng.integers(256, size=(5, WINDOW_SIZE), dtype=np.uint8)
    labels = rng.integers(3, size=5)

    def loss():
        return -np.log(network.probabilities(windows)[range(5), labels]).mean()

    for param, gradient in zip(network.weights, network.gradients(windows, labels)):
        for index in np.argsort(-np.abs(gradient), axis=None)[:3]:
            loss_before = loss()
            param.flat[index] += 1e-7
            assert (loss() - loss_before) / 1e-7 == pytest.approx(
                gradient.flat[index], abs=1e-4
            )


def test_learns_underrepresented_languages(spark, model):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, lang, 8), lang) for n in range(50) for lang in SYLLABLES
    ]
    predictions_df = identify_languages(documents(spark, rows, "lang string"), model)
    assert model.languages == ("de", "en", "ru")
    assert predictions_df.filter(
        "lang = lang_pred AND score > 0.5 AND score <= 1"
    ).count() == len(rows)


def test_prediction_aggregates_over_full_text(spark, model):
    rng = random.Random(3)
    text = generate_text(rng, "en", 10_000) + generate_text(rng, "de", 30_000)
    row = identify_languages(documents(spark, [(1, text)]), model).first()
    assert row.lang_pred == "de" and 0.7 < row.score < 0.85


def reference_probabilities(network, window):
    """Compute class probabilities with a naive loop over every filter and position."""
    patches = [
        network.embedding[list(window[i : i + MAX_KERNEL_WIDTH])]
        for i in range(WINDOW_SIZE - MAX_KERNEL_WIDTH + 1)
    ]
    max_pooled = [
        max(patch.ravel() @ weights for patch in patches)
        for weights in network.kernel.T
    ]
    exp_logits = np.exp(
        np.maximum(max_pooled + network.filter_bias, 0) @ network.output
        + network.class_bias
    )
    return exp_logits / exp_logits.sum()


def test_prediction_matches_weighted_average_of_reference_windows(spark, model):
    rng, expected = random.Random(4), []
    texts = ["A", generate_text(rng, "de", 30).upper()]
    texts += [
        " 1 ".join(generate_text(rng, lang, size) for lang in SYLLABLES)
        for size in range(1, 9)
    ]
    for doc_id, text in enumerate(texts):
        data, class_scores = text.encode().lower(), 0
        for start in range(0, len(data), WINDOW_SIZE - MAX_KERNEL_WIDTH + 1):
            window = data[start : start + WINDOW_SIZE].ljust(WINDOW_SIZE)
            n_letters = sum(byte > 127 or chr(byte).isalpha() for byte in window)
            class_scores += n_letters * reference_probabilities(model.network, window)
        confidence = pytest.approx(class_scores.max() / class_scores.sum(), abs=1e-4)
        expected.append((doc_id, model.languages[class_scores.argmax()], confidence))
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model).drop(
        "text"
    )
    assert sorted(map(tuple, predictions_df.collect())) == expected


def test_model_save_load_round_trip(spark, model, tmp_path):
    for name, model_to_save in (("fitted", model), ("blank", LanguageModel())):
        model_to_save.save(spark, str(tmp_path / name))
    loaded = LanguageModel.load(spark, str(tmp_path / "fitted"))
    assert loaded.languages == model.languages
    assert all(map(np.array_equal, loaded.network.weights, model.network.weights))
    assert LanguageModel.load(spark, str(tmp_path / "blank")) == LanguageModel()


def test_model_does_not_depend_on_ids_or_partitions(labelled, model):
    refitted = fit_language_model(
        labelled.drop("doc_id").repartition(3), max_rows=90, steps=100
    )
    assert (refitted.network.kernel == model.network.kernel).all()


def test_edge_case_rows(spark, model):
    texts = [None, "", "12 !? \U0001f68c", "ЩИ проста", "ЩИ проста"]
    predictions_df = identify_languages(
        add_conflicting_columns(documents(spark, [(None, t) for t in texts])), model
    )
    assert_same_rows(
        predictions_df.selectExpr("lang_pred", "score > 0", "rank"),
        [("und", False, "mine")] * 3 + [("ru", True, "mine")] * 2,
    )


def test_empty_tables(spark, labelled, model):
    assert identify_languages(labelled.limit(0), model).collect() == []
    predictions_df = identify_languages(
        labelled, fit_language_model(add_conflicting_columns(labelled.limit(0)))
    )
    assert_same_rows(
        predictions_df.select("lang_pred", "score").distinct(), [("und", 0.0)]
    )


def test_held_out_accuracy_on_stored_documents(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    ground_truth_df = spark.read.parquet(str(dataset_dir / "documents.parquet"))
    predictions_df = (
        document_languages(spark, str(dataset_dir))
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
