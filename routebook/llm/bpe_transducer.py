"""Streaming byte-level BPE encoder and decoder.

A token depends on only a bounded number of the bytes after it (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so encoder and decoder state stays bounded, even within an
arbitrarily long word. Token ids are serialized as little-endian unsigned 32-bit integers.
"""

import codecs
import json
import re
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from routebook.llm.bpe_pieces import pretokenizer_pattern, pop_unstable_suffix

_NO_MERGE = 1 << 29
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes, ranked merge rules and the required lookahead in bytes."""

    token_bytes: pa.Array
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    products: list[int]
    specials: dict[str, int]
    lookahead: int

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a plain byte-level BPE tokenizer from JSON. Other types raise ``ValueError``."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _validate_byte_level_spec(spec)
        ids = spec["model"]["vocab"]
        rules = spec["model"]["merges"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        tokens = {
            ids[name]: bytes(map(alphabet.get, name))
            for name in ids.keys() - special_tokens
        }
        tokens |= {token_id: name.encode() for name, token_id in special_tokens.items()}
        pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls.of(
            [tokens.get(i, b"") for i in range(max(tokens) + 1)], merges, special_tokens
        )

    @classmethod
    def of(
        cls,
        tokens: list[bytes],
        merges: list[tuple[int, int, int]],
        special_tokens: dict[str, int],
    ) -> "Vocabulary":
        """Build a vocabulary from token bytes indexed by id and (left, right, merged) id tuples."""
        return cls(
            token_bytes=pa.array(tokens, pa.binary()),
            byte_ids=[tokens.index(bytes([byte])) for byte in range(256)],
            ranks={(left, right): rank for rank, (left, right, _) in enumerate(merges)},
            products=[merged_id for _, _, merged_id in merges],
            specials=special_tokens,
            lookahead=compute_lookahead(tokens, merges),
        )

    def merge(self, data: bytes) -> list[int]:
        """Encode ``data`` as one piece, merging the lowest rank first and the leftmost on ties."""
        get_rank = self.ranks.get
        merged_ids = self.products
        ids = list(map(self.byte_ids.__getitem__, data))
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            del ids[pos], ranks[pos]
            ids[pos] = merged_id = merged_ids[min_rank]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), _NO_MERGE)
        return ids


def compute_lookahead(tokens: list[bytes], merges: list[tuple[int, int, int]]) -> int:
    """Return the maximum number of trailing bytes whose tokens can change with more input.

    A change propagates left only when a merge consumes the preceding token, and each such merge
    ranks after the previous one. ``max_offset`` holds how far from the end of the input a token
    can start while it is the first unstable token.
    """
    max_offset = {token_id: 0 for token_id, data in enumerate(tokens) if len(data) == 1}
    for left, right, merged in merges:
        if left not in max_offset or right not in max_offset or merged in max_offset:
            raise ValueError("every merge must make a new token out of earlier ones")
        max_offset[left] = max_offset[merged] = max(
            max_offset[left], max_offset[right] + len(tokens[left])
        )
    return max(max_offset.values())


class StreamingEncoder:
    """Encode text in chunks of any size, emitting each token id once it can no longer change."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._whole_pieces = _PieceCache(vocabulary)
        self._find_pieces = pretokenizer_pattern().findall
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._longest_special = max(map(len, special_tokens), default=1)
        self._unread = ""  # Possible prefix of a special token
        self._uncut = ""  # Text whose pre-tokenization may still change
        self._unsettled = b""  # Pending bytes of the piece that continues in _uncut

    @property
    def state_size(self) -> int:
        """The number of buffered characters and bytes."""
        return len(self._unread) + len(self._uncut) + len(self._unsettled)

    def feed(self, text: str, final: bool = False) -> bytes:
        """Consume ``text`` and return the newly stable ids. ``final`` flushes and resets state."""
        *segments, tail = self._specials.split(self._unread + text)
        ids = [
            self._feed_plain(plain, final=True)
            + _pack_token_ids([self._vocabulary.specials[special]])
            for plain, special in zip(segments[::2], segments[1::2])
        ]
        safe_end = len(tail) if final else max(len(tail) - self._longest_special + 1, 0)
        self._unread = tail[safe_end:]
        return b"".join([*ids, self._feed_plain(tail[:safe_end], final)])

    def _feed_plain(self, text: str, final: bool) -> bytes:
        pieces = self._find_pieces(self._uncut + text)
        partial_piece, self._uncut = ("", "") if final else pop_unstable_suffix(pieces)
        ids = []
        if self._unsettled and pieces:
            ids.append(self._settle(pieces.pop(0), lookahead=0))
        ids += map(self._whole_pieces.__getitem__, pieces)
        if partial_piece:
            ids.append(self._settle(partial_piece, self._vocabulary.lookahead))
        return b"".join(ids)

    def _settle(self, text: str, lookahead: int) -> bytes:
        ids, self._unsettled = _merge_sliding_window(
            self._vocabulary, self._unsettled + text.encode(), lookahead
        )
        return ids


class StreamingDecoder:
    """Decode token ids in chunks of any size, buffering only an incomplete UTF-8 sequence."""

    def __init__(self, vocabulary: Vocabulary):
        self._token_bytes = vocabulary.token_bytes
        self._unfinished = b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Return newly completed characters, skipping unknown ids. Invalid UTF-8 becomes U+FFFD."""
        tokens = self._token_bytes.take(
            ids[(ids >= 0) & (ids < len(self._token_bytes))]
        )
        data = self._unfinished + tokens.buffers()[2][: tokens.total_values_length]
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text


class _PieceCache(dict):
    """A bounded cache of token ids for complete pieces. Long pieces are encoded but not cached."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > _MAX_CACHED_PIECE_LENGTH:
            return _merge_sliding_window(self._vocabulary, piece.encode(), lookahead=0)[
                0
            ]
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        self[piece] = ids = _pack_token_ids(self._vocabulary.merge(piece.encode()))
        return ids


def _merge_sliding_window(
    vocabulary: Vocabulary, data: bytes, lookahead: int
) -> tuple[bytes, bytes]:
    """Apply BPE merges to ``data`` in a sliding window. Return the ids of tokens followed by at
    least ``lookahead`` bytes, and the remaining bytes."""
    ids = []
    start = 0
    step = max(vocabulary.lookahead, 1)
    for end in [*range(2 * step, len(data), step), len(data)]:
        stable_end = end - (lookahead if end == len(data) else vocabulary.lookahead)
        window_ids = np.array(vocabulary.merge(data[start:end]), "<u4")
        offsets = vocabulary.token_bytes.take(window_ids).buffers()[1]
        boundaries = start + np.frombuffer(offsets, np.int32, len(window_ids) + 1)
        num_stable = np.count_nonzero(boundaries[1:] <= stable_end)
        ids.append(window_ids[:num_stable].tobytes())
        start = int(boundaries[num_stable])
    return b"".join(ids), data[start:]


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_alphabet() -> dict[str, int]:
    """Map visible Latin-1 characters to their own byte, and U+0100 onwards to the other bytes."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
