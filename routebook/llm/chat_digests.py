"""Checksum formatted conversations to verify that no turn or loss mask was lost or shifted."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame

from routebook.llm import chat_markup
from routebook.llm.conversations import colocate_conversation_parts
from routebook.operators.generators import generate_rows

DIGESTS_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean
"""


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Return one ``DIGESTS_SCHEMA`` row per conversation formatted with ``chat_markup``.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    ``loss_sha256`` covers the unescaped text under the loss mask. Empty input returns no rows.
    """
    return generate_rows(
        colocate_conversation_parts(examples), _generate_digests, DIGESTS_SCHEMA
    )


def _generate_digests(examples: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(examples, lambda example: example[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        rewritten = False
        for _, formatted, rewrites_history, spans in parts:
            turns = chat_markup.parse(formatted)
            loss_text = "".join(
                chat_markup.unescape(formatted[span["text_start"] : span["text_end"]])
                for span in spans
                if span["loss"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
            rewritten |= rewrites_history
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, rewritten
