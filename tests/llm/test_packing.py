import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keelstar.llm.packing import OpenWindows, Piece, pack_documents, pack_windows
from keelstar.llm.queries import (
    PACKING_TOKENIZER,
    ROUND_TRIP_TOKENIZER,
    pack_training_documents,
)
from keelstar.llm.vocabulary import tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)


def make_pieces(lengths):
    return [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def test_best_level_minimizes_sum_of_squares_and_prefers_fullest_on_ties():
    windows = OpenWindows(30)

    def sum_of_squares_after_placement(level, size):
        counts = windows.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for piece in make_pieces(random.Random(4).choices(range(1, 30), k=2000)):
        size = len(piece.ids)
        levels = [
            level
            for level in range(30 - size + 1)
            if level == 0 or windows.counts[level]
        ]
        assert windows.best_level(size) == min(
            levels,
            key=lambda level: (sum_of_squares_after_placement(level, size), -level),
        )
        windows.place(piece)


def test_achieves_high_utilization_without_splitting_documents():
    lengths = random.Random(5).choices(range(1, 100), k=20_000)
    windows = list(
        pack_windows(make_pieces(lengths), 128, max_padding=128, max_open=10_000)
    )
    assert sum(map(len, windows)) == len(lengths)
    assert sum(lengths) / (128 * len(windows)) > 0.99


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70)), st.integers(0, 4), st.integers(1, 20))
def test_packs_every_token_into_exactly_one_window(lengths, max_padding, max_open):
    windows = list(pack_windows(make_pieces(lengths), 16, max_padding, max_open))
    assert all(0 < sum(len(piece.ids) for piece in window) <= 16 for window in windows)
    pieces = sorted(
        (piece for window in windows for piece in window), key=lambda piece: piece[:2]
    )
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert [token_id for piece in pieces for token_id in piece.ids] == [
        token_id for length in lengths for token_id in range(length)
    ]


def test_pieces_reassemble_to_reference_token_ids_and_sequences_are_nearly_full(spark):
    rng = random.Random(6)
    path = tokenizer_path(PACKING_TOKENIZER)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "a",
        "é",
        "'s",
        "7",
        "!",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        "x" * 50_000,
        *(random_text(rng, rng.randint(1, 150)) for _ in range(200)),
    ]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(400)]
    pieces = pack_documents(
        documents(spark, texts), path, separator_id=1, capacity=256, max_padding=4
    ).collect()

    tokenizer = Tokenizer.from_file(path.removeprefix("file:"))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    reassembled = [[] for _ in texts]
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            len(reassembled[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        reassembled[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reassembled == expected

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, 4 * piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(piece.ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 256
    assert sum(length < 252 for length in sequence_lengths.values()) <= 3


def test_packing_is_independent_of_row_order_within_partitions(spark):
    rng = random.Random(7)
    texts = [random_text(rng, rng.randint(1, 900)) for _ in range(60)]
    input_df = documents(spark, texts)
    reversed_df = documents(spark, texts[::-1], range(59, -1, -1))
    assert collect_sorted_rows(
        pack_training_documents(input_df)
    ) == collect_sorted_rows(pack_training_documents(reversed_df))


def test_handles_edge_case_inputs(spark):
    input_df = with_clashing_columns(
        documents(spark, ["hello", "hello", None], [1, 1, None]),
        "ids",
        "start",
        "offset",
    )
    assert collect_sorted_rows(
        pack_training_documents(input_df), "doc_id", "length"
    ) == [(None, 1), (1, 2), (1, 2)]
    assert pack_training_documents(documents(spark, [])).collect() == []


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(Exception, match="byte-level"):
        pack_documents(
            documents(spark, ["a"]), tokenizer_path(ROUND_TRIP_TOKENIZER), 1
        ).collect()
