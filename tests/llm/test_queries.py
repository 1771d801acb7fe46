"""Tests for the corpus pipeline and for the predefined text queries against their SQL."""

import random

import pytest

import corpus_pipeline
from routebook.definitions import build_definition_sql
from routebook.llm import queries
from routebook.llm.language import fit_language_model
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

METADATA_SCHEMA = "lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.similar_vector_groups,
        queries.url_verdicts,
    ],
)
def test_query_matches_sql_definition(spark, data_dir, query):
    dataset_dir = str(data_dir / "sf0.001")
    assert_matches_sql(
        query(spark, dataset_dir), dataset_dir, build_definition_sql(query.__name__)
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    langs = ["en", "de"] * 30
    sources = ["big"] * 50 + [None] * 10
    texts = [generate_text(rng, lang, 100) for lang in langs]
    rows = list(zip(range(60), texts, langs, sources))
    unique_text = generate_text(rng, "en", 90)
    injected_texts = [
        None,
        "1 2 3",
        texts[0] + " the",
        f"{texts[2]} {unique_text}",
        f"{texts[4]} {texts[6]}",
    ]
    rows += [(n, text, None, None) for n, text in enumerate(injected_texts, 60)] + rows[
        :1
    ]
    input_docs = docs = add_conflicting_columns(
        documents(spark, [(*row, len(row[1] or "")) for row in rows], METADATA_SCHEMA)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes and set(docs.first()[5:]) == {"mine"}
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = sorted(docs.collect(), key=lambda row: row.doc_id)

    ids = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in results.items()
    }
    assert ids["language_id"] == [0, *range(60), 62, 63, 64]
    assert ids["near_dedup"] == [*range(60), 63, 64]
    assert [row.text for row in results["substring_dedup"]] == [*texts, unique_text]
    assert results["substring_dedup"][-1][:5] == (
        63,
        unique_text,
        "en",
        None,
        len(unique_text),
    )
    assert len(set(ids["source_mixing"])) < len(ids["source_mixing"]) < 61
    assert ids["bpe_encoding"] == ids["source_mixing"]
    assert all(row.round_trip and row.n_tokens > 90 for row in results["bpe_encoding"])
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), docs)


def test_unlabelled_corpus_is_kept_or_classified_by_supplied_model(spark, tmp_path):
    rng, langs = random.Random(2), ["en", "ru"] * 10
    rows = [
        (n, generate_text(rng, lang, 60), None, "web", 0)
        for n, lang in enumerate(langs)
    ]
    docs = documents(
        spark,
        [*rows, (20, "1 2 3", None, "web", 0), (21, None, None, None, 0)],
        METADATA_SCHEMA,
    )
    with pytest.warns(UserWarning, match="no language is known"):
        assert_same_rows(corpus_pipeline.keep_known_languages(spark, docs, ""), rows)

    training_rows = [(0, generate_text(rng, lang, 60), lang) for lang in langs]
    model = fit_language_model(documents(spark, training_rows, "lang string"), steps=50)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        corpus_pipeline.run(spark, str(tmp_path), model)
        .select("doc_id", "lang")
        .collect()
    )
    assert len(actual) == 18 and set(actual) < set(enumerate(langs))


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("language_id", 6),
        ("near_dedup", 6),
        ("substring_dedup", 12),
        ("source_mixing", 6),
        ("bpe_encoding", 12),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, name, rows_left):
    rows = [
        (n or None, text, "en" if n == 3 else None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = add_conflicting_columns(documents(spark, rows * 2, METADATA_SCHEMA))
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()) == rows_left
    )


@pytest.mark.filterwarnings("ignore:no language is known")
def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, [], METADATA_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
