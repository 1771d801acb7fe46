"""Tests for substring deduplication, checked against a brute-force index of all word windows."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routebook.llm.sieve import bloom_might_contain
from routebook.llm.substrings import ShardingConfig, remove_repeated_passages
from routebook.llm.suffix_automaton import SuffixAutomaton
from routebook.llm.words import WORD_PATTERN
from routebook.workspace import ScratchFolder
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    add_conflicting_columns,
    words,
)


def split(text):
    return re.findall(WORD_PATTERN, text or "")


def reference_substring_dedup(rows, window_size):
    def sliding_windows(text):
        tokens = split(text)
        return [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(text):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        is_repeated = (
            []
            if doc_id is None
            else [first_doc_ids[window] < doc_id for window in sliding_windows(text)]
        )
        removed_positions = {
            i + offset
            for i, repeated in enumerate(is_repeated)
            if repeated
            for offset in range(window_size)
        }
        remaining_words = [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]
        yield doc_id, " ".join(remaining_words), len(split(text)), len(
            removed_positions
        )


def cleaned(docs, *args):
    rows = remove_repeated_passages(docs, *args).collect()
    return [
        (row.doc_id, " ".join(split(row.text)), row.n_words, row.n_removed)
        for row in rows
    ]


@given(
    st.lists(st.text("abc", max_size=12), max_size=5), st.text("abc"), st.integers(0, 5)
)
@settings(deadline=None, database=None, max_examples=500)
def test_matching_statistics(reference_texts, query, doc_id_limit):
    def longest_match_length(end):
        match_lengths = (
            n
            for n in range(1, end + 1)
            for t in reference_texts[:doc_id_limit]
            if query[end - n : end] in t
        )
        return max(match_lengths, default=0)

    actual = SuffixAutomaton.of(enumerate(reference_texts)).matching_statistics(
        query, doc_id_limit
    )
    assert actual == [longest_match_length(end) for end in range(1, len(query) + 1)]


@pytest.mark.parametrize(
    ("size", "sharding"),
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(shard_words=300, broadcast_words=0, crowd=3)),
        (7, ShardingConfig(shard_words=2000, broadcast_words=0, crowd=10**6)),
        (1, ShardingConfig(shard_words=500)),
    ],
)
def test_every_sharding_strategy_matches_brute_force(spark, size, sharding):
    rng = random.Random(size)
    base = words(rng, 200)
    passage = words(rng, 60)
    long_doc = words(rng, 9000)
    texts = [edited(rng, base, rng.randrange(4)) for _ in range(90)]
    texts += [
        words(rng, 9) + passage[: rng.randint(45, 60)] + words(rng, 9)
        for _ in range(90)
    ]
    texts += [words(rng, 70, vocabulary=2) for _ in range(10)]
    texts += [["la"] * n for n in (49, 50, 5000)]
    texts += [
        long_doc,
        edited(rng, long_doc, 20)[100:],
        texts[5][20:] + texts[100],
        words(rng, 55) * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 600),
        rows[0],
        (rows[1][0], rows[95][1]),
        (None, rows[2][1]),
    ]
    assert_same_rows(
        cleaned(documents(spark, rows), size, sharding),
        reference_substring_dedup(rows, size),
    )


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " é\ta  b\nc  y\n\nz "),
        (3, "a b c"),
        (4, None),
        (5, "A b c"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    result = remove_repeated_passages(docs, 3)
    assert result.columns == [*docs.drop("n_words").columns, "n_words", "n_removed"]
    expected = [("a b c", 0), (" é\ty\n\nz ", 3), ("", 3), (None, 0), ("A b c", 0)]
    actual = result.select("text", "n_removed", "spans", "digest")
    assert_same_rows(actual, [(*row, "mine", "mine") for row in expected])


def test_shuffles_only_candidate_texts_and_only_once(spark, monkeypatch):
    rng = random.Random(1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    passage = words(rng, 60)
    rows = [
        (n, " ".join(words(rng, 200) + passage * (n % 10 == 0))) for n in range(500)
    ]
    docs = documents(session, rows)
    captured_dfs = []
    bucketed_dfs = []

    def spy_on(cls, method, captured, arg_index):
        original = getattr(cls, method)
        monkeypatch.setattr(
            cls,
            method,
            lambda *args: captured.append(args[arg_index]) or original(*args),
        )

    spy_on(ScratchFolder, "save", captured_dfs, 1)
    spy_on(ScratchFolder, "bucket", bucketed_dfs, 1)
    spy_on(type(docs), "checkpoint", captured_dfs, 0)
    captured_dfs.append(remove_repeated_passages(docs))
    explain = session._jvm.PythonSQLUtils.explainString
    plan_text = "".join(
        explain(df._jdf.queryExecution(), "formatted") for df in captured_dfs
    )
    exchanges = re.findall(r"Exchange\nInput .*", plan_text)
    # Shuffled passages also have an offset column. Full texts move only in the bucketed write.
    assert exchanges and not [
        line for line in exchanges if "text#" in line and "offset#" not in line
    ]
    assert len(bucketed_dfs) == 1 and 50 <= bucketed_dfs[0].count() < 60


@pytest.mark.parametrize(("max_words", "most_passed"), [(10**6, 0.01), (100, 0.6)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_words, most_passed
):
    df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS key", "id % 50 = 0 AS listed"
    )
    might_contain = (
        bloom_might_contain(df.filter("listed"), "key", max_words)
        .cast("int")
        .alias("passes")
    )
    pass_rates = dict(
        df.select("listed", might_contain).groupBy("listed").avg().collect()
    )
    assert pass_rates[True] == 1 and pass_rates[False] < most_passed


def test_empty_table(spark):
    assert cleaned(documents(spark, [])) == []
