"""Threshold-scaled document fingerprints (FracMinHash; Irber et al., 2022), in plain Spark SQL.

A fingerprint is the set of a text's word shingle hashes that fall in the lowest ``1 / scale`` of
the hash range. Its size grows with the text, and a given shingle is retained in all texts or in
none. Fingerprints can therefore be merged by union and used to estimate containment between
texts of very different sizes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from routebook.llm.neighbours import with_next_document
from routebook.llm.words import WORD_PATTERN
from routebook.operators.skew import lookup

SHINGLE_WORDS = 5
SCALE = 8


def fingerprint(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the ``sketch_text`` result, falling back to a hash of the full text if it is empty.

    The fallback hash lies above the threshold, so a text too short for a sketch matches only
    exact duplicates. Null text is treated as empty.
    """
    fallback = array(shiftrightunsigned(xxhash64(coalesce(text, lit(""))), 1))
    sketch = sketch_text(text, scale, shingle_words)
    return _let(
        sketch, lambda hashes: when(size(hashes) > 0, hashes).otherwise(fallback)
    )


def sketch_text(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct shingle hashes retained for a text of any length.

    A text with fewer than ``shingle_words`` words is treated as one shingle. The sketch is empty
    if the text is null or has no words, and may be empty for short texts.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("scale and shingle_words must be at least 1")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            # Index each word, because ``slice`` would copy the whole array for every shingle.
            return xxhash64(
                *(get(words, start + offset) for offset in range(shingle_words))
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle)).otherwise(array())

    max_hash = -(2**63) + 2**64 // scale - 1
    hashes = _let(regexp_extract_all(text, lit(WORD_PATTERN), 0), hash_shingles)
    return sort_array(array_distinct(F.filter(hashes, lambda value: value <= max_hash)))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two fingerprints."""
    return sort_array(array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction (0 to 1) of the shingles of ``query`` that occur in ``reference``."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def evaluate_edit_robustness(
    docs_df: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Measure how well ``fingerprint`` distinguishes an edited text from a different document.

    ``edit_fn`` builds the edited text from the original and the text with the next ``doc_id``.
    ``near_edited`` and ``near_next`` are the original's containment in the edited and next texts.
    Null text is treated as empty. Returns one row per input row, including duplicates. Other
    columns are ignored, and empty input returns no rows.
    """
    texts_df = docs_df.select("doc_id", coalesce("text", lit("")).alias("text"))
    paired_df = (
        with_next_document(
            texts_df.withColumn("own", fingerprint("text")), ["text", "own"]
        )
        .withColumn("edited_text", edit_fn(col("text"), col("next.text")))
        .withColumn("edited", fingerprint("edited_text"))
    )
    return paired_df.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        sketch_to_hex("own").alias("fingerprint"),
        sketch_to_hex("edited").alias("edited_fingerprint"),
        containment("own", "edited").alias("near_edited"),
        containment("own", "next.own").alias("near_next"),
    )


def merge_sketches_by_group(
    docs_df: DataFrame, keys: Sequence[str] = (), scale: int = SCALE
) -> DataFrame:
    """Merge the sketches of each group's texts, returning one row per group and ``shingle_hash``.

    Using rows instead of arrays supports groups of any size. Null keys form their own group.
    """
    hashes = explode(sketch_text("text", scale)).alias("shingle_hash")
    return docs_df.select(*keys, hashes).distinct()


def estimate_containment(
    docs_df: DataFrame, sketch_df: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Estimate each document's ``containment`` in one sketch from ``merge_sketches_by_group``.

    The result is null for a document with an empty sketch, since no estimate is possible. Rows
    with the same ``doc_id``, including null, count as one document. Other columns are ignored,
    and empty input returns no rows.
    """
    hashes = explode_outer(sketch_text("text", scale)).alias("shingle_hash")
    reference_df = sketch_df.select("shingle_hash", lit(True).alias("found"))
    return (
        lookup(
            docs_df.select("doc_id", hashes).distinct(),
            reference_df,
            ["shingle_hash"],
            "left",
        )
        .groupBy("doc_id")
        .agg(try_divide(count("found"), count("shingle_hash")).alias("containment"))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return transform(array(value), body)[0]
