"""Byte-pair encoding (BPE) as a streaming transducer with bounded lookahead (after Berglund and van der Merwe, 2023).

Unread symbols can change earlier tokens only through a chain of merges that propagates leftwards with
increasing rank. The longest such chain in a merge list is its sufficient lookahead: a token that ends at
least that far from the last symbol read is final, regardless of the remaining input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from keelstar.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)

Merge = tuple[int, int, int]

_SYMBOLS_PER_CHUNK = 1 << 19


class MergeTransducer:
    """Encodes words of base symbols as BPE tokens, buffering at most ``window`` symbols per word.

    Args:
        merges: (left, right, merged) token ids, ordered by rank.
        stride: approximate number of symbols of a long word that are finalized per step.
    """

    def __init__(
        self, merges: Sequence[Merge], vocabulary_size: int, stride: int = 2048
    ):
        self._size = vocabulary_size
        self._widths = _token_widths(merges, vocabulary_size)
        self.lookahead = sufficient_lookahead(merges, self._widths.tolist())
        self.window = self.lookahead + int(self._widths.max()) + stride
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left * vocabulary_size + right)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words and return a flat token array with per-word offsets."""
        outputs = [(np.empty(0, np.int64),) * 2]
        for word_slice in bounded_slices(
            lengths_to_offsets(np.minimum(np.diff(offsets), self.window)),
            _SYMBOLS_PER_CHUNK,
        ):
            steps = self.stream(
                symbols, offsets[:-1][word_slice], offsets[1:][word_slice]
            )
            outputs += [
                (tokens, word_ids + word_slice.start) for tokens, word_ids in steps
            ]
        tokens, word_ids = map(np.concatenate, zip(*outputs))
        return tokens[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            np.bincount(word_ids, minlength=len(offsets) - 1)
        )

    def stream(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Slide a window over all words in lockstep, yielding the finalized tokens and their word indices."""
        positions = starts.copy()
        while (window_lengths := np.minimum(ends - positions, self.window)).any():
            tokens, word_ids = self._merge(
                symbols[concat_ranges(positions, window_lengths)].astype(np.int64),
                lengths_to_parent_indices(window_lengths),
            )
            widths = self._widths[tokens]
            symbols_after = np.cumsum(window_lengths)[word_ids] - np.cumsum(widths)
            is_final = (positions + window_lengths == ends)[word_ids] | (
                symbols_after >= self.lookahead
            )
            np.add.at(positions, word_ids[is_final], widths[is_final])
            yield tokens[is_final], word_ids[is_final]

    def _merge(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges within each window. Each pass applies every window's best-ranked merge, left to right."""
        no_merge = len(self._pairs)
        result = np.full(len(tokens), -1)
        output_indices = np.arange(len(tokens))
        lengths = np.bincount(word_ids)
        lengths = lengths[lengths > 0]
        ranks = self._ranks(tokens, output_indices)
        while len(tokens):
            bounds = lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = no_merge
            window_min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            min_ranks = np.repeat(window_min_ranks, lengths)
            done_indices = np.flatnonzero(min_ranks == no_merge)
            result[output_indices[done_indices]] = tokens[done_indices]

            keep_mask = min_ranks != no_merge
            pair_starts = _non_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            tokens[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts] = -1
            keep_mask[pair_starts + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            lengths = np.diff(np.searchsorted(keep_indices, bounds))[
                window_min_ranks != no_merge
            ]
            tokens = tokens[keep_indices]
            ranks = ranks[keep_indices]
            output_indices = output_indices[keep_indices]

            merged_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate([merged_indices, merged_indices - 1])
            ranks[stale_indices] = self._ranks(tokens, stale_indices)
        return result[result >= 0], word_ids[result >= 0]

    def _ranks(self, tokens: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair starting at each index, or the number of merges if it has no merge."""
        pair_keys = tokens[indices] * self._size + tokens.take(indices + 1, mode="wrap")
        ranks = self._pairs.get_indexer(pair_keys)
        return np.where(ranks < 0, len(self._pairs), ranks).astype(np.int32)


def sufficient_lookahead(merges: Sequence[Merge], widths: Sequence[int]) -> int:
    """Return an upper bound on the number of trailing symbols whose tokenization can change with more input.

    ``reach[token]`` is how far left of the window boundary a change can propagate when that token is the
    leftmost unstable one. A merge with it on the right makes the left token unstable too, applied or not.
    """
    reach: dict[int, int] = defaultdict(int)
    for left, right, merged in merges:
        reach[left] = reach[merged] = max(reach[left], reach[right] + widths[left])
    return max(reach.values(), default=0)


def _token_widths(merges: Sequence[Merge], vocabulary_size: int) -> np.ndarray:
    """Return the number of base symbols in each token."""
    widths, seen = [1] * vocabulary_size, set()
    for left, right, merged in merges:
        if merged in seen:
            raise ValueError(
                "The lookahead is bounded only if every token is made by one merge, before any use of it."
            )
        seen.update((left, right, merged))
        widths[merged] = widths[left] + widths[right]
    return np.array(widths)


def _non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select every other pair from each run of overlapping pairs (as in ``aaa``), starting with the first."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) & 1 == 0]
