"""Format conversations and compute their loss masks, treating the chat template as a black box.

Spans are inferred by diffing rendered output. A turn's span is the output added by appending
that turn, and its text span is the output that changes when its text is replaced.

Long conversations are split into parts and rendered in parallel. Each part is prefixed with
context (the conversation's first turns and the turns just before the part), which is then
stripped from the output. Adjacent parts must render the turns at their boundary identically. A
mismatch or rewritten history means the template depends on more than that context, so the
conversation is rendered unsplit instead.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, concat_ws, expr

from routebook.functions.expressions import aliased_columns
from routebook.llm import chat_markup
from routebook.llm.chat_markup import Turn
from routebook.llm.conversations import (
    CONVERSATION_KEY,
    split_by_length,
    union_with_split_flag,
)
from routebook.operators.generators import generate_rows
from routebook.operators.skew import lookup
from routebook.workspace import materialize, scratch

MAX_TURNS_PER_PART = 512
CONTEXT_TURNS = 8
MAX_WHOLE_TURNS = 10_000

FORMATTED_SCHEMA = """
    conv_id long, part long, formatted string, rewrites_history boolean,
    spans array<struct<
        role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean
    >>
"""
_INTERNAL_COLUMNS = (CONVERSATION_KEY, "seams")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template. ``escape`` is applied to each (role, text) pair before ``render``."""

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[Turn], Turn] = tuple


CHATML_TEMPLATE = ChatTemplate(chat_markup.render, chat_markup.escape_turn)


class TurnSpan(NamedTuple):
    """A turn's code point offsets with and without its markup, zero-based and end-exclusive."""

    start: int | None
    end: int | None
    text_start: int
    text_end: int


def render_with_spans(
    turns: Sequence[Turn], render: Callable[[Sequence[Turn]], str]
) -> tuple[str, list[TurnSpan], bool]:
    """Return the rendered conversation, the span of each turn, and whether history was rewritten.

    If appending a turn changes earlier output, the spans found so far are invalid. Text spans are
    then located in the full rendering, and every turn's ``start`` and ``end`` are ``None``.
    """
    previous, spans = "", []
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        current = render(prefix)
        if not current.startswith(previous):
            full_text = render(turns)
            text_spans = (
                _find_text_span(turns, i, render, full_text, 0)
                for i in range(len(turns))
            )
            return (
                full_text,
                [TurnSpan(None, None, *text_span) for text_span in text_spans],
                True,
            )
        text_span = _find_text_span(prefix, index, render, current, len(previous))
        spans.append(TurnSpan(len(previous), len(current), *text_span))
        previous = current
    return previous, spans, False


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns the ``FORMATTED_SCHEMA`` columns plus ``is_split``. The loss mask covers the text of
    the ``spans`` where ``loss`` is true. Turn numbers are used only for ordering. A conversation
    with more than ``part_turns`` turns is split across rows, whose texts concatenate in ``part``
    order to the full rendering. Span offsets are relative to each row's own text.

    Null roles and texts are treated as empty, and text is never truncated. Rows with a null id
    form one conversation. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Other columns are ignored, and empty input returns
    no rows.

    Raises:
        ValueError: if a conversation with more than ``MAX_WHOLE_TURNS`` turns cannot be split
            because the template needs its full history.
    """
    render = partial(_generate_examples, template=template, loss_roles=loss_roles)
    order_by = [asc_nulls_last("turn"), "role", "text"]
    parts_df = None
    with scratch(turns_df.sparkSession) as scratch_dir:
        unsplit_df, long_df = split_by_length(
            turns_df, part_turns, order_by, scratch_dir
        )
        if long_df is not None:
            rendered_df = scratch_dir.save(
                _render_parts(_add_context_turns(long_df, part_turns), ["rank"], render)
            )
            unsplittable_df = scratch_dir.save(
                _find_unsplittable_conversations(rendered_df)
            )
            parts_df = materialize(
                lookup(rendered_df, unsplittable_df, [CONVERSATION_KEY], "left_anti")
            )
            fallback_df = materialize(
                lookup(long_df, unsplittable_df, [CONVERSATION_KEY], "left_semi")
            )
            if (
                oversized := fallback_df.filter(f"size > {MAX_WHOLE_TURNS}")
                .drop("text")
                .first()
            ):
                raise ValueError(
                    f"the template needs all {oversized.size} turns of {oversized.conv_id}"
                )
            unsplit_df, parts_df = unsplit_df.union(
                fallback_df.select(*unsplit_df.columns)
            ), parts_df.drop(*_INTERNAL_COLUMNS)
    single_part_df = unsplit_df.select(
        "*", *aliased_columns(part="0L", is_context="false")
    )
    return union_with_split_flag(
        _render_parts(single_part_df, order_by, render).drop(*_INTERNAL_COLUMNS),
        parts_df,
    )


def _add_context_turns(ranked_df: DataFrame, part_turns: int) -> DataFrame:
    """Replicate turns into the later parts that need them, flagging the copies as ``is_context``.

    The context always skips an even number of turns, so that roles still alternate.
    """
    is_leading_turn = f"rank < {CONTEXT_TURNS}"
    last_part = f"(size - 1) DIV {part_turns}"
    max_part = f"if({is_leading_turn}, {last_part}, least({last_part}, (rank + {CONTEXT_TURNS + 1}) DIV {part_turns}))"
    part_start = f"(part * {part_turns})"
    return (
        ranked_df.withColumn("part", expr(f"explode(sequence(part, {max_part}))"))
        .filter(
            f"{is_leading_turn} OR rank >= {part_start} - {part_start} % 2 - {CONTEXT_TURNS}"
        )
        .withColumn("is_context", expr(f"rank < {part_start}"))
    )


def _render_parts(
    df: DataFrame, order_by: Sequence[Column | str], render: Callable
) -> DataFrame:
    sorted_df = df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *order_by
    )
    input_df = sorted_df.select("conv_id", "part", "is_context", "role", "text")
    examples_df = generate_rows(
        input_df, render, f"{FORMATTED_SCHEMA}, seams array<binary>", batch_rows=256
    )
    return examples_df.withColumn(CONVERSATION_KEY, concat_ws("", "conv_id"))


def _generate_examples(
    stream: Iterator[tuple], template: ChatTemplate, loss_roles: Collection[str]
) -> Iterator[tuple]:
    """Yield each rendered part without its context, with digests of its two boundaries."""
    for key, group in groupby(stream, lambda row: row[:2]):
        rows = list(group)
        num_context, turns = sum(row[2] for row in rows), [row[3:] for row in rows]
        text, spans, rewritten = render_with_spans(
            list(map(template.escape, turns)), template.render
        )
        boundary_digests = (
            []
            if rewritten
            else [
                _boundary_digest(text, spans[:num_context]),
                _boundary_digest(text, spans),
            ]
        )
        if num_context and not rewritten:
            context_end = spans[num_context].start
            text, spans = text[context_end:], [
                TurnSpan(*(pos - context_end for pos in span)) for span in spans
            ]
        labeled_spans = [
            (role, *span, role in loss_roles) for (role, _), span in zip(turns, spans)
        ]
        yield *key, text, rewritten, labeled_spans[num_context:], boundary_digests


def _boundary_digest(text: str, spans: Sequence[TurnSpan]) -> bytes:
    last_turns = "".join(
        text[span.start : span.end] for span in spans[-CONTEXT_TURNS // 2 :]
    )
    return hashlib.sha256(last_turns.encode()).digest()


def _find_unsplittable_conversations(parts_df: DataFrame) -> DataFrame:
    """Return the keys of conversations with rewritten history or mismatched boundary digests."""
    digests_df = parts_df.selectExpr(
        CONVERSATION_KEY, "part", "posexplode(seams) AS (side, digest)"
    )
    mismatched_df = (
        digests_df.groupBy(CONVERSATION_KEY, expr("part + side"))
        .agg(*aliased_columns(differs="min(digest) != max(digest)"))
        .filter("differs")
    )
    rewritten_df = parts_df.filter("rewrites_history")
    return (
        mismatched_df.select(CONVERSATION_KEY)
        .union(rewritten_df.select(CONVERSATION_KEY))
        .distinct()
    )


def _find_text_span(
    turns: Sequence[Turn], index: int, render: Callable, rendered: str, offset: int
) -> tuple[int, int]:
    """Find the span of a turn's text in ``rendered``, searching from ``offset``.

    Two placeholders are used because the real text may start or end with either one.
    """
    actual = rendered[offset:]
    probes = [
        render([*turns[:index], (turns[index][0], placeholder), *turns[index + 1 :]])[
            offset:
        ]
        for placeholder in "ab"
    ]
    prefix_length = _common_prefix_length([actual, *probes])
    suffix_length = _common_prefix_length(
        [text[prefix_length:][::-1] for text in (actual, *probes)]
    )
    return offset + prefix_length, len(rendered) - suffix_length


def _common_prefix_length(texts: list[str]) -> int:
    low, high = min(texts), max(texts)
    return bisect_left(
        range(len(low)), True, key=lambda i: low[: i + 1] != high[: i + 1]
    )
