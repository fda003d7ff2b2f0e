"""Tokenize texts and extract word shape features, such as ``Aa`` for a name or ``999-9999`` for a number."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from keelstar.llm.arrays import mix64, lengths_to_offsets, run_start_mask
from keelstar.llm.text import SpanHasher, character_table, code_points

# These characters do not split a token when they appear between two letters or digits.
_JOINERS = b".@:/_+%'-"


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts. Positions are code point offsets from the start of each text.

    Attributes:
        rows: index of the text that each token belongs to.
        features: hashes of the tokens' fine shape, coarse shape, composition and lower-cased text, one row per feature.
        line_lengths: token count per line, excluding lines without tokens.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    line_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        points, offsets = code_points(texts)
        shapes = _shape_table().take(points)
        starts, ends = _token_bounds(shapes)
        is_digit = shapes == ord("9")
        is_run_start = run_start_mask(shapes)
        is_run_start[starts] = True

        def hash_shapes(mask: np.ndarray) -> np.ndarray:
            masked_offsets = lengths_to_offsets(mask)
            return SpanHasher(shapes[mask])(
                masked_offsets[starts], masked_offsets[ends]
            )

        # The composition feature encodes the digit count and the presence of letters, at signs and colons.
        digit_cumsum = lengths_to_offsets(is_digit)
        char_flags = np.bitwise_or.reduceat(_mark_table().take(shapes), starts)
        composition_hashes = mix64(
            np.minimum(digit_cumsum[ends] - digit_cumsum[starts], 20) * 8 + char_flags
        )
        lowercase_hashes = SpanHasher(
            np.where(shapes == ord("A"), points | 0x20, points)
        )(starts, ends)
        features = np.stack(
            [
                hash_shapes(is_run_start | is_digit),
                hash_shapes(is_run_start),
                composition_hashes,
                lowercase_hashes,
            ]
        )
        features += np.arange(len(features), dtype=np.uint64)[:, None]

        tokens_per_text = np.diff(np.searchsorted(starts, offsets))
        tokens_per_line = np.diff(
            np.searchsorted(starts, np.flatnonzero(points == ord("\n"))), prepend=0
        )
        rows = np.repeat(np.arange(len(texts)), tokens_per_text)
        return cls(
            rows,
            starts - offsets[rows],
            ends - offsets[rows],
            features,
            tokens_per_line[tokens_per_line > 0],
        )


def _token_bounds(shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets. A token is a word with its inner joiners, or a run of one symbol shape."""
    in_word = _shape_mask(shapes, b"aA9")
    in_word[1:-1] |= _shape_mask(shapes[1:-1], _JOINERS) & in_word[:-2] & in_word[2:]
    boundaries = np.flatnonzero(run_start_mask(np.where(in_word, 0, shapes)))
    is_token = shapes[boundaries[:-1]] != ord(" ")
    return boundaries[:-1][is_token], boundaries[1:][is_token]


def _shape_mask(shapes: np.ndarray, target_shapes: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(target_shapes)).take(shapes)


@cache
def _shape_table() -> np.ndarray:
    """Map each code point to its shape: a, A, 9, a space, itself for ASCII punctuation, or otherwise a tilde."""
    table = np.full(len(character_table(r"\s")), ord("~"), np.uint8)
    table[0x21:0x7F] = range(0x21, 0x7F)
    for shape, character_class in {
        "a": r"[\p{L}\p{M}]",
        "A": r"\p{Lu}",
        "9": "[0-9]",
        " ": r"\s",
    }.items():
        table[character_table(character_class)] = ord(shape)
    return table


@cache
def _mark_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(b"aA@:")] = 1, 1, 2, 4
    return table
