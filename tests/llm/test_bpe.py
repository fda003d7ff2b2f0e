import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keelstar.llm.arrays import lengths_to_offsets
from keelstar.llm.bpe import Codec, decode_ids, encode_texts, round_trip
from keelstar.llm.queries import PACKING_TOKENIZER, ROUND_TRIP_TOKENIZER
from keelstar.llm.transducer import MergeTransducer
from keelstar.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module", params=[ROUND_TRIP_TOKENIZER, PACKING_TOKENIZER])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return Codec(Path(path.removeprefix("file:")).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path.removeprefix("file:"))


def reference_bpe_merge(word, merges):
    for left, right, merged in merges:
        i = 0
        while i < len(word):
            if word[i : i + 2] == [left, right]:
                word = [*word[:i], merged, *word[i + 2 :]]
            i += 1
    return word


@pytest.mark.parametrize("seed", range(25))
def test_minimum_window_matches_whole_word_bpe(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 10:
        pairs.setdefault(tuple(rng.choices(range(2 + len(pairs)), k=2)), 2 + len(pairs))
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    words = [rng.choices([0, 1], k=length) for length in (0, 1, 2, 9, 250, 251)]
    transducer = MergeTransducer(merges, 12, stride=0)
    tokens, offsets = transducer.encode(
        np.array(sum(words, [])), lengths_to_offsets(list(map(len, words)))
    )
    assert [
        word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])
    ] == [reference_bpe_merge(w, merges) for w in words]


def test_lookahead_covers_merge_chain_where_first_token_depends_on_last_symbol():
    merges = [(symbol, symbol + 1, 20 + symbol) for symbol in reversed(range(19))]
    assert (
        reference_bpe_merge(list(range(20)), merges)[0]
        != reference_bpe_merge(list(range(19)), merges)[0]
    )
    assert MergeTransducer(merges, 40).lookahead == 19


def test_emits_tokens_incrementally_for_long_words(codec):
    symbols = np.random.default_rng(0).integers(64, 90, 20_000)
    token_counts = [
        len(tokens)
        for tokens, _ in codec.transducer.stream(
            symbols, np.array([0]), np.array([len(symbols)])
        )
    ]
    assert len(token_counts) > 5
    assert max(token_counts) <= codec.transducer.window


def test_rejects_merges_without_bounded_lookahead():
    with pytest.raises(ValueError, match="bounded"):
        MergeTransducer([(2, 0, 3), (0, 1, 2)], 4)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.text() | st.text(" \n\t\u00a0'sltA7!\u0301"), min_size=1, max_size=5)
)
def test_codec_matches_reference_tokenizer_on_arbitrary_text(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_dataframe_encode_and_decode_match_reference_tokenizer(spark, path, library):
    long_text = random_text(random.Random(8), 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:20_000].replace(" ", ""),
        "a" * 9001,
        "-" * 9001,
    ]
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected_texts = library.decode_batch(expected_ids, skip_special_tokens=False)
    two_step_rows = (
        decode_ids(encode_texts(documents(spark, texts), path), path)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.ids, row.decoded) for row in two_step_rows] == list(
        zip(expected_ids, expected_texts)
    )
    round_trip_rows = sorted(round_trip(documents(spark, texts), path).collect())
    assert [
        (np.frombuffer(row.id_bytes, "<u4").tolist(), row.decoded)
        for row in round_trip_rows
    ] == list(zip(expected_ids, expected_texts))


def test_stream_decoder_buffers_incomplete_characters(codec):
    text = "ünï 🦦 鬱蒼 ok"
    decoder = codec.stream_decoder(readable=True)
    outputs = [
        decoder.feed(np.array([token_id]))
        for token_id in codec.encode(pa.array([text]))[0].as_py()
    ]
    assert "".join(outputs) + decoder.finish() == text
    assert "" in outputs

    decoder = codec.stream_decoder(readable=True)
    assert (
        decoder.feed(np.array(codec.encode(pa.array(["🦦"]))[0].as_py()[:-1]))
        + decoder.finish()
        == "\ufffd"
    )


def test_handles_edge_case_inputs(spark):
    path = tokenizer_path(ROUND_TRIP_TOKENIZER)
    duplicates_df = with_clashing_columns(
        documents(spark, ["A b"] * 3, [1, 1, None]), "ids", "decoded"
    )
    rows = decode_ids(encode_texts(duplicates_df, path), path, readable=True).collect()
    assert [row.decoded for row in rows] == ["a b"] * 3
    assert keeps_clashing_columns(rows)
    invalid_ids_df = spark.createDataFrame(
        [(0, None), (1, [None, -1, 10**9, rows[0].ids[0]])],
        "doc_id long, ids array<long>",
    )
    assert collect_by_id(decode_ids(invalid_ids_df, path), "decoded") == ["", "a</w>"]
    assert round_trip(documents(spark, []), path).collect() == []
