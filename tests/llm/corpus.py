"""Helpers for building small document tables. All text is synthetic test data."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "nul\0 é x \U0001f68c\x1c",
    "x" * 70_000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row digest offset spans rest n_words Score weight epoch position block draw node cell rank "
    "left kept n_tokens vector part home _hash tile content held_out"
).split()

SYLLABLES = {
    "en": "th er and ing wh ly the of ea nd".split(),
    "de": "sch ung keit ein ü ß tz pf ber lich".split(),
    "ru": "про ст ов ни ка ть щи ый же да".split(),
}


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample ``count`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(rng: random.Random, lang: str, num_words: int) -> str:
    """Generate text of ``num_words`` random words built from the syllables of ``lang``."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` random words replaced by new ones."""
    edited_words = list(original)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"new{rng.getrandbits(40)}"
    return edited_words


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL."""
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMNS``, plus one with a dot in its name."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def reference_connected_components(node_ids: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
