"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Each piece is assigned to the fill level that minimises the sum of the squared counts of partly filled windows per
level. This keeps gaps of all sizes available, so later pieces are likely to find an exact fit.
Each task packs its own partition in a single streaming pass, so no shuffle is needed.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelstar.llm.arrays import (
    to_list_array,
    from_list_array,
    batch_by_size,
    lengths_to_offsets,
    text_slices,
    unpack_binary,
)
from keelstar.llm.tasks import ship_package, sanitize_text
from keelstar.llm.text import encode_by_piece, piece_starts
from keelstar.llm.vocabulary import ENCODING_SLICE_BYTES, broadcast_tokenizer

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCES_PER_TASK = 2**32
_WINDOWS_PER_BATCH = 512
_PIECES_PER_CALL = 256


class Piece(NamedTuple):
    """A contiguous slice of token ids, at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    separator_id: int,
    capacity: int = 2048,
    max_padding: int = 16,
    max_open_windows: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are doc_id, start, length, doc_tokens, sequence_id, offset, and ``ids`` as little-endian uint32.

    Each document is encoded as its token ids followed by the separator. A document longer than ``capacity`` fills
    whole sequences and its remainder is packed. At the end of a partition, or when ``max_open_windows`` are open,
    the emptiest windows are split to fill the others. Sequence ids are unique and stable across task retries,
    but not consecutive.

    A null or empty text yields only the separator. Each row is a separate document, even with a null or duplicate
    id. Ties between fill levels go to the fullest. Other columns are ignored, and empty input gives empty output.

    Args:
        tokenizer_file: a byte-level ``tokenizers`` file.
        max_padding: gaps up to this size are left unfilled. Set to ``capacity`` to never split short documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = broadcast_tokenizer(spark, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_batches(
            batches, _get_encoder(definition.value), separator_id
        )
        windows = pack_windows(documents, capacity, max_padding, max_open_windows)
        sequences = enumerate(
            windows, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        )
        return map(
            _windows_to_record_batch,
            batch_by_size(sequences, lambda _: 1, _WINDOWS_PER_BATCH),
        )

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    schema = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, schema
    )


def pack_windows(
    documents: Iterable[Piece], capacity: int, max_padding: int, max_open: int
) -> Iterator[Window]:
    """Pack a stream of documents into windows, yielding each window as soon as it is complete."""
    windows = OpenWindows(capacity)
    for remainder in documents:
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        # Copy the remainder so that an open window does not keep a long document's whole array in memory.
        if len(remainder.ids) and (
            full_window := windows.place(remainder._replace(ids=remainder.ids.copy()))
        ):
            yield full_window
        if windows.counts.sum() >= max_open:
            yield from _fill_windows(windows.take_all(), capacity, max_padding)
    yield from _fill_windows(windows.take_all(), capacity, max_padding)


class OpenWindows:
    """Partly filled windows by fill level. ``counts`` holds the number per level, excluding empty and full windows."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._by_level: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the fill level (0 for a new window) where adding a piece minimises the sum of squared counts."""
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        # A level that loses one of n windows changes the sum by 1 - 2n, and one that gains a window by 1 + 2n.
        delta = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts) + 2,
            np.iinfo(np.int32).max,
        )
        delta[0] = 2 * target_counts[0] + 1
        delta[-1] -= 1
        return len(delta) - 1 - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece and return its window if the window is now full."""
        level = self.best_level(len(piece.ids))
        window = self._by_level[level].pop() if level else []
        self.counts[level] = len(self._by_level[level])
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._by_level[level].append(window)
        self.counts[level] += 1
        return None

    def take_all(self) -> deque[Window]:
        """Remove and return all windows, fullest first."""
        windows = deque(
            window for level in reversed(self._by_level) for window in level
        )
        self._by_level = [[] for _ in range(self.capacity)]
        self.counts[:] = 0
        return windows


def _fill_windows(
    windows: deque[Window], capacity: int, max_padding: int
) -> Iterator[Window]:
    while windows:
        window = windows.popleft()
        gap = capacity - sum(len(piece.ids) for piece in window)
        while gap > max_padding and windows:
            head, remainder = windows[-1].pop().cut(gap)
            window.append(head)
            gap -= len(head.ids)
            if len(remainder.ids):
                windows[-1].append(remainder)
            elif not windows[-1]:
                windows.pop()
        yield window


class _ByteLevelEncoder:
    """Encodes multiple text pieces per tokenizer call, then splits the ids back into pieces by token byte length."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            config["normalizer"]
            or not splits_words
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "Packing needs a byte-level tokenizer that splits words and leaves the text as it is."
            )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        sizes = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        content, offsets = unpack_binary(pieces)
        is_boundary = ~piece_starts(content)[offsets]
        is_boundary[::_PIECES_PER_CALL] = True
        bounds = offsets[is_boundary]
        chunks = [
            self._encode(str(content[start:end], "utf-8"))
            for start, end in zip(bounds, bounds[1:])
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *chunks])
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _ByteLevelEncoder:
    return _ByteLevelEncoder(definition)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: _ByteLevelEncoder, separator_id: int
) -> Iterator[Piece]:
    separator = np.array([separator_id], np.uint32)
    for batch in batches:
        for rows in text_slices(batch["text"], ENCODING_SLICE_BYTES):
            ids, offsets = from_list_array(
                encode_by_piece(batch["text"][rows], encoder)
            )
            for doc_id, token_ids in zip(
                batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield Piece(
                    doc_id,
                    0,
                    len(token_ids) + 1,
                    np.concatenate([token_ids, separator]),
                )


def _windows_to_record_batch(windows: list[tuple[int, Window]]) -> pa.RecordBatch:
    rows, ids = [], []
    for sequence_id, window in windows:
        offset = 0
        for piece in window:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    len(piece.ids),
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(piece.ids.astype("<u4").tobytes())
            offset += len(piece.ids)
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return pa.record_batch(
        [*columns, pa.array(ids, pa.binary())], names=[*_NUMERIC_COLUMNS, "ids"]
    )
