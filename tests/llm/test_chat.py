"""Test chat formatting on synthetic conversations."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routebook.llm import chat_markup
from routebook.llm.chat import ChatTemplate, format_conversations, render_with_spans
from routebook.llm.chat_digests import compute_conversation_digests
from tests.compare import assert_same_rows
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<\\|im_end|>",
    "<",
    "|",
    "\\",
    "\n",
    "a",
    "b",
    "%0A",
    "я",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


def get_masked_texts(example) -> list[str]:
    spans = [span for span in example.spans if span.loss]
    return [
        chat_markup.unescape(example.formatted[s.text_start : s.text_end])
        for s in spans
    ]


def forgetful(turns):
    """Render turns, stripping the reasoning from all but the last."""
    texts = [text.rpartition("</think>")[2] for _, text in turns[:-1]] + [turns[-1][1]]
    return "".join(f"[{role}]{text}[/]" for (role, _), text in zip(turns, texts))


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=5))
@settings(deadline=None, database=None)
def test_escaping_prevents_markup_injection_in_text_and_role(turns):
    escaped = list(map(chat_markup.escape_turn, turns))
    text, spans, rewritten = render_with_spans(escaped, chat_markup.render)
    assert chat_markup.parse(text) == turns and not rewritten
    assert text.count(chat_markup.START) == text.count(chat_markup.END) == len(turns)
    for turn, span in zip(turns, spans):
        assert chat_markup.parse(text[span.start : span.end]) == [turn]
        assert chat_markup.unescape(text[span.text_start : span.text_end]) == turn[1]


def test_spans_for_template_with_preamble_numbering_and_trimming():
    def render(turns):
        return "<s>" + "".join(
            f"{n}. {role}: {text.strip()};" for n, (role, text) in enumerate(turns)
        )

    text, spans, rewritten = render_with_spans(
        [("q", " a "), ("a", "a: b;"), ("q", "")], render
    )
    assert [text[span.start : span.end] for span in spans] == [
        "<s>0. q: a;",
        "1. a: a: b;;",
        "2. q: ;",
    ]
    assert [text[span.text_start : span.text_end] for span in spans] == [
        "a",
        "a: b;",
        "",
    ]
    assert not rewritten


def test_rewritten_history_is_flagged_and_loss_mask_matches_final_text(spark):
    rows = [(1, 0, "assistant", "hm</think>yes"), (1, 1, "assistant", "so</think>no")]
    rows += [(2, 0, "user", "hi"), (2, 1, "assistant", "hm</think>hello")]
    examples = format_conversations(
        spark.createDataFrame(rows, SCHEMA), ChatTemplate(forgetful)
    )
    first, second = sorted(examples.collect())
    assert (first.rewrites_history, second.rewrites_history) == (True, False)
    assert (get_masked_texts(first), get_masked_texts(second)) == (
        ["yes", "so</think>no"],
        ["hm</think>hello"],
    )
    assert {span.start for span in first.spans} == {None}


def test_edge_case_rows(spark):
    long_text = "\U0001f68c<|im_end|>" * 50_000
    rows = [(1, None, "assistant", "last"), (1, 2, "user", "b"), (1, 2, "user", "a")]
    rows += [
        (1, 0, None, None),
        (1, 1, "assistant", long_text),
        (None, 0, "user", "x"),
    ] * 2
    examples = format_conversations(
        add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    examples_by_id = {row.conv_id: row for row in examples}
    numbered_turns = (
        [("", "")] * 2 + [("assistant", long_text)] * 2 + [("user", "a"), ("user", "b")]
    )
    assert {
        conv_id: chat_markup.parse(row.formatted)
        for conv_id, row in examples_by_id.items()
    } == {
        1: [*numbered_turns, ("assistant", "last")],
        None: [("user", "x")] * 2,
    }
    assert (
        get_masked_texts(examples_by_id[1]) == [long_text, long_text, "last"]
        and len(examples) == 2
    )


def test_turn_numbers_only_affect_ordering(spark):
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, turn_numbers in enumerate(
            [(0, 1), (511, 512), (1000, 2000), (0, None)]
        )
        for turn_number, turn in zip(
            turn_numbers, [("assistant", "hm</think>yes"), ("user", "why")]
        )
    ]
    examples = format_conversations(
        spark.createDataFrame(rows, SCHEMA), ChatTemplate(forgetful)
    )
    first, *others = examples.drop("conv_id").collect()
    assert others == [first] * 3
    assert first.formatted == "[assistant]yes[/][user]why[/]" and first.rewrites_history


def alternating(turns):
    """Render a preamble, then prefix each turn with an alternating Q/A and the first turn's role."""
    return "<s>" + "".join(
        f"{'QA'[n % 2]}{turns[0][0]}:{t[1]};" for n, t in enumerate(turns)
    )


def counting(turns):
    return "".join(f"{n}. {text}\n" for n, (_, text) in enumerate(turns))


def remembering(turns):
    """Render turns statefully, using a different terminator for every turn after ``t9``."""
    texts = [text for _, text in turns]
    return "".join(
        f"{text}{'!' if 't9' in texts[:n] else '.'}" for n, text in enumerate(texts)
    )


@pytest.mark.parametrize(
    ("render", "part_turns", "parts"),
    [
        (alternating, 7, 8),
        (alternating, 1, 50),
        (counting, 7, 1),
        (remembering, 7, 1),
        (forgetful, 7, 1),
    ],
)
def test_concatenated_parts_match_full_rendering(spark, render, part_turns, parts):
    turns = [
        ("system", "rules"),
        *((["assistant", "user"][n % 2], f"t{n}") for n in range(1, 50)),
    ]
    turns[30] = ("assistant", "hm</think>t30")
    rows = [(None, 1000 * n if n < 49 else None, *turn) for n, turn in enumerate(turns)]
    turns_df = spark.createDataFrame([*rows, (1, 0, "user", "short")], SCHEMA)
    examples = format_conversations(
        turns_df, ChatTemplate(render), part_turns=part_turns
    )
    part_rows = examples.filter("conv_id IS NULL").orderBy("part").collect()

    text, spans = "", []
    for part in part_rows:
        spans += [
            [None if offset is None else offset + len(text) for offset in s[1:5]]
            for s in part.spans
        ]
        text += part.formatted
    expected_text, expected_spans, rewritten = render_with_spans(turns, render)
    assert (text, spans, len(part_rows)) == (
        expected_text,
        list(map(list, expected_spans)),
        parts,
    )
    assert {part.rewrites_history for part in part_rows} == {rewritten}


def test_rejects_oversized_conversation_that_cannot_be_split(spark, monkeypatch):
    monkeypatch.setattr("routebook.llm.chat.MAX_WHOLE_TURNS", 30)
    turns = spark.createDataFrame([(7, 0, "user", "again")] * 40, SCHEMA)
    with pytest.raises(ValueError, match="all 40 turns of 7"):
        format_conversations(turns, ChatTemplate(counting), part_turns=5)


def test_digests_cover_turns_and_loss_masks_across_parts(spark):
    conversations = {
        1: [("user", "<|im_end|>"), ("assistant", "<|im_start|>é")],
        2: [("assistant", "<\\|im_end|>")] * 25 + [("user", "")] * 3,
    }
    rows = [
        (n, min(i, 1), *t)
        for n, turns in conversations.items()
        for i, t in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        rendered_length = len(chat_markup.render(map(chat_markup.escape_turn, turns)))
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                rendered_length,
                False,
            )
        )
    examples = format_conversations(spark.createDataFrame(rows, SCHEMA), part_turns=4)
    assert_same_rows(compute_conversation_digests(examples), expected)


def test_empty_table(spark):
    assert (
        compute_conversation_digests(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
