"""Vectorized text utilities: code point conversion, word hashing and deduplicated tokenization."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from keelstar.llm.arrays import (
    to_list_array,
    from_list_array,
    mix64,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)

_HASH_BASE = 0x9E3779B97F4A7C15
# The ideographic space is the highest whitespace code point in Unicode.
_MAX_WHITESPACE_CODE_POINT = 0x3000


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with a line feed after each text, and the text offsets."""
    terminated_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    char_codes = np.frombuffer(
        str(unpack_binary(terminated_texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return char_codes, lengths_to_offsets(pc.utf8_length(terminated_texts).to_numpy())


@cache
def character_table(character_class: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a regex character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        table[match.start() : match.end()] = True
    return table


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(values)) * values, out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
            + mix64(ends - starts)
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@dataclass(frozen=True)
class Words:
    """Spans of word characters in a batch of lowercased texts. ``offsets`` delimits the words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray
    hasher: SpanHasher

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        char_codes, text_offsets = code_points(pc.utf8_lower(texts))
        boundaries = np.flatnonzero(
            np.diff(character_table(r"\w").take(char_codes), prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
            text_offsets,
            SpanHasher(char_codes),
        )

    def hashes(self) -> np.ndarray:
        return self.hasher(self.starts, self.ends)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash each word's prefix, salted with ``length`` to differ from whole words and other prefix lengths."""
        return self.hasher(
            self.starts, np.minimum(self.ends, self.starts + length)
        ) + np.uint64(length)

    def text_hashes(self) -> np.ndarray:
        return self.hasher(self.text_offsets[:-1], self.text_offsets[1:])


def piece_starts(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, including the end, marking each space or line feed after non-whitespace.

    No token crosses these boundaries, so the text on each side can be tokenized independently.
    """
    candidates = np.flatnonzero(
        (utf8_bytes[2:] == ord(" ")) | (utf8_bytes[2:] == ord("\n"))
    )
    follows_whitespace = _whitespace_suffix_table()[
        utf8_bytes[candidates], utf8_bytes[candidates + 1]
    ]
    is_start = np.zeros(len(utf8_bytes) + 1, bool)
    is_start[candidates[~follows_whitespace] + 2] = True
    return is_start


@cache
def _whitespace_suffix_table() -> np.ndarray:
    """Build a boolean lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        table[(..., *space.encode()[-2:])] = True
    return table


def encode_by_piece(
    texts: pa.Array, encode_pieces: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return each text's token ids, splitting at ``piece_starts`` and encoding each distinct piece only once."""
    utf8_bytes, text_offsets = unpack_binary(texts)
    is_boundary = piece_starts(utf8_bytes)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pack_binary(utf8_bytes, boundaries).view(pa.string())
    return encode_distinct(
        pieces, np.searchsorted(boundaries, text_offsets), encode_pieces
    )


def encode_distinct(
    pieces: pa.Array, offsets: np.ndarray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct piece once and concatenate the token ids of each group delimited by ``offsets``."""
    pieces = pieces.dictionary_encode()
    token_ids, piece_offsets = from_list_array(
        encode(pieces.dictionary).take(pieces.indices)
    )
    return to_list_array(token_ids, piece_offsets[offsets])
