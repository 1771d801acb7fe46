"""BPE pre-tokenization: splits text into pieces whose boundaries merges cannot cross."""

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The English contractions that byte-level tokenizers split off.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_MAX_CONTRACTION_LENGTH = max(map(len, _CONTRACTIONS))

# The characters with Unicode's White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def pretokenizer_pattern() -> re.Pattern:
    """Build a regex that matches a contraction, a run of letters, numbers or symbols with an
    optional leading space, or the remaining whitespace.

    Letters and numbers are classified with Arrow's Unicode tables because, unlike Python's, they
    use the same Unicode version as the tokenizers library.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(map(chr, code_points.tolist()), pa.string())
    is_letter, is_number = (
        np.array(predicate(characters))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
    whitespace = re.findall(f"[{_WHITESPACE_CHARS}]", "".join(map(chr, range(0x10000))))
    is_symbol = ~(
        is_letter | is_number | np.isin(code_points, list(map(ord, whitespace)))
    )
    run_patterns = [
        f" ?{_char_run_pattern(code_points[mask])}"
        for mask in (is_letter, is_number, is_symbol)
    ]
    whitespace_patterns = [
        f"[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])",
        f"[{_WHITESPACE_CHARS}]+",
    ]
    return re.compile("|".join([*_CONTRACTIONS, *run_patterns, *whitespace_patterns]))


def pop_unstable_suffix(pieces: list[str]) -> tuple[str, str]:
    """Pop the trailing pieces that could be split differently once more text arrives.

    Returns the stable prefix of the earliest removed piece and the remainder to pre-tokenize again.
    The last two characters of a long run are enough to resume it, whatever its character class.
    """
    remainder = ""
    while pieces and len(remainder) < _MAX_CONTRACTION_LENGTH:
        piece = pieces.pop()
        if len(piece) > _MAX_CONTRACTION_LENGTH:
            return piece[:-2], piece[-2:] + remainder
        remainder = piece + remainder
    return "", remainder


def _char_run_pattern(code_points: np.ndarray) -> str:
    """Build a regex for a run of ``code_points``. A lookahead guards the slow ranges above U+FFFF."""
    bmp_class = _char_class_pattern(code_points[code_points <= 0xFFFF])
    astral_class = _char_class_pattern(code_points[code_points > 0xFFFF])
    return rf"(?:{bmp_class}++|(?=[^\x00-\uffff]){astral_class})++"


def _char_class_pattern(code_points: np.ndarray) -> str:
    contiguous_runs = np.split(
        code_points, np.flatnonzero(np.diff(code_points) > 1) + 1
    )
    return (
        "["
        + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in contiguous_runs)
        + "]"
    )
