"""A ChatML template that escapes roles and text to prevent injection of turn markers."""

import re
from collections.abc import Iterable
from urllib.parse import quote, unquote

Turn = tuple[str, str]

START, END = "<|im_start|>", "<|im_end|>"

_MARKER_PATTERN = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
_ESCAPED_MARKER_PATTERN = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")


def escape_turn(turn: Turn) -> Turn:
    """Percent-encode the role and backslash-escape every marker in the text.

    Already escaped markers get an extra backslash, so escaping is reversible.
    """
    role, text = turn
    return quote(role), _MARKER_PATTERN.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse the text escaping applied by ``escape_turn``."""
    return _ESCAPED_MARKER_PATTERN.sub(r"<\1", text)


def render(turns: Iterable[Turn]) -> str:
    """Render already escaped turns as a ChatML string."""
    return "".join([f"{START}{role}\n{text}{END}\n" for role, text in turns])


def parse(formatted: str) -> list[Turn]:
    """Parse a ChatML string back into the original, unescaped turns."""
    blocks = (block.partition("\n") for block in formatted.split(START)[1:])
    return [
        (unquote(role), unescape(body.removesuffix(f"{END}\n")))
        for role, _, body in blocks
    ]
