"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Each stage reads the output of the previous one. That output is materialized before the next
stage starts, so losing an executor only recomputes part of one stage. Extra columns are passed
through, and empty input produces empty output.
"""

import warnings
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from routebook.llm.bpe import encode_and_verify, load_vocabulary
from routebook.llm.language import LanguageModel, fit_language_model, identify_languages
from routebook.llm.mixing import mix_sources_without_shuffle
from routebook.llm.near_duplicates import drop_near_duplicates
from routebook.llm.substrings import remove_repeated_passages
from routebook.workspace import new_temp_path, scratch, write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _preserve_schema(stage: Stage) -> Stage:
    """Wrap a stage to return only its input columns, aliasing extra ones to avoid name clashes."""

    @wraps(stage)
    def wrapper(
        spark: SparkSession, docs: DataFrame, sf_dir: str, **options
    ) -> DataFrame:
        aliases = [
            c if c in DOCUMENT_COLUMNS else f"extra_{i}"
            for i, c in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir, **options)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_schema
def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents with no majority language and fill in missing language labels.

    If no ``model`` is given, one is fitted on the labelled documents. If there are none, language
    identification is skipped with a warning and the documents stay unlabelled. Null texts and
    texts without letters are always dropped. Texts are never truncated, ties go to the language
    that sorts first, and duplicate rows are kept or dropped together.
    """
    model = model or fit_language_model(docs)
    if not model.languages:
        warnings.warn(
            "no language is known, so none is checked; label documents or pass a model"
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        identify_languages(docs, model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", coalesce("lang", "lang_pred"))
    )


@_preserve_schema
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles).

    Texts are never truncated. Documents with no words or no id are kept, as are distinct texts
    that share a cluster's smallest id. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


@_preserve_schema
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and drop documents left empty.

    Texts are never truncated. Documents with nothing removed, including null and empty ones, are
    unchanged. Rows with the same id, identical or not, are not deduplicated against each other.
    """
    return (
        remove_repeated_passages(docs)
        .filter("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", expr("if(n_removed = 0, n_chars, length(text))"))
    )


@_preserve_schema
def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Upsampled copies keep the original id.

    Documents with a null source are treated as one source, and documents with no words are
    dropped. Texts are never truncated. Sources of equal size get equal budgets. Duplicate rows
    count as separate documents but get the same sampling outcome.
    """
    return mix_sources_without_shuffle(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` verification flag.

    Null text is treated as empty, and texts are never truncated. Each input row produces one
    output row, including duplicates. Existing columns with these names are overwritten.
    """
    return encode_and_verify(docs, load_vocabulary()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, language_model: LanguageModel | None = None
) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``. Unlabelled data needs a ``language_model``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stage_options = {"language_id": {"model": language_model}}
    *upstream_stages, (_, final_stage) = STAGES
    with scratch(spark) as scratch_folder:
        for name, stage in upstream_stages:
            docs = scratch_folder.settle(
                stage(spark, docs, sf_dir, **stage_options.get(name, {}))
            )
        return write_table(
            final_stage(spark, docs, sf_dir), new_temp_path(spark, "corpus")
        )
