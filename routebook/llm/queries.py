"""Text operators with production settings, as queries taking a SparkSession and a table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    regexp_replace,
    sha2,
    trim,
)

from routebook.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from routebook.llm.importance import (
    select_flagged_texts,
    select_target_texts,
    importance_resample,
)
from routebook.llm.interpolation import score_documents
from routebook.llm.language import fit_language_model, identify_languages
from routebook.llm.mixing import mix_sources
from routebook.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from routebook.llm.range_join import group_similar_vectors
from routebook.llm.substrings import remove_repeated_passages
from routebook.llm.url_filters import ALLOW, BLOCK, WORD, classify_urls
from routebook.llm.vector_codes import compress_vectors, with_label_errors
from routebook.llm.veto import fit_veto

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Host name keywords that indicate advertising, gambling, pornography or spam.
BLOCKED_HOST_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample documents to flatten the source distribution, returning one row per occurrence."""
    mixed_df = mix_sources(
        _read_table(spark, sf_dir, "documents", "doc_id", "source", "text")
    )
    return mixed_df.drop("text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word spans found in an earlier document, returning word counts and a text digest."""
    deduplicated_df = remove_repeated_passages(
        _read_table(spark, sf_dir, "documents", "doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by similarity to high-quality, non-toxic text and importance-sample them.

    Documents resembling those labelled toxic are excluded from the sample. The rest are sampled
    at a rate equal to the fraction of non-toxic labels that are marked high quality.
    """
    docs = _read_table(spark, sf_dir, "documents", "doc_id", "text")
    labels = _read_table(spark, sf_dir, "labels", "doc_id", "quality", "toxic")
    non_toxic_labels = labels.filter("NOT toxic <=> 1")
    (sample_fraction,) = non_toxic_labels.selectExpr(
        "coalesce(avg(int(quality = 1)), 1)"
    ).first()
    toxicity_filter = fit_veto(
        select_flagged_texts(docs, labels.selectExpr("doc_id", "toxic = 1 AS unwanted"))
    )
    target_texts = select_target_texts(
        docs, labels.filter("quality = 1 AND toxic <=> 0")
    )
    return importance_resample(
        docs, target_texts, sample_fraction, veto=toxicity_filter
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose 5-word shingles have a Jaccard similarity of at least 85%."""
    docs = _read_table(spark, sf_dir, "documents", "doc_id", "text")
    return group_near_duplicates(docs, SimilarityConfig(percent=85))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = load_vocabulary()
    docs = _read_table(spark, sf_dir, "documents", "doc_id", "text")
    encoded_df = encode_texts(docs, vocabulary, packed=True).drop("text")
    return decode_tokens(encoded_df, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_table(
        spark, sf_dir, "documents", "doc_id", "text", "lang", _is_held_out(1, folds=3)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a trigram model (10% held out)."""
    docs = _read_table(spark, sf_dir, "documents", "doc_id", "text")
    scores_df = score_documents(docs, _is_held_out(0, folds=10))
    return scores_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def similar_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    vectors = _read_table(spark, sf_dir, "embeddings", "vec_id", "label", "embedding")
    return group_similar_vectors(vectors).drop("label", "embedding")


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize each valid embedding to eight bytes in hex, with per-vector and per-label errors."""
    vectors = _read_table(spark, sf_dir, "embeddings", "vec_id", "label", "embedding")
    compressed = compress_vectors(vectors)
    return with_label_errors(compressed.codes).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(compressed.digest).alias("codebooks_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule, and whether it is allowed.

    A page that matches no rule is blocked if its host contains one of the ``BLOCKED_HOST_WORDS``.
    """
    pages = _read_table(spark, sf_dir, "pages", "page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    entries = [(WORD, word) for word in BLOCKED_HOST_WORDS]
    blocklist = spark.createDataFrame(entries, "kind string, value string")
    return classify_urls(pages, rules, blocklist=blocklist).drop("url")


def _read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str | Column
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)


def _is_held_out(fold: int, folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
