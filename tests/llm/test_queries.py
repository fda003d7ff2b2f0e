"""Check the queries' digest columns against SQL or Python reference implementations on the same tables."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from keelstar import plain_sql
from keelstar.llm import queries
from keelstar.llm.vocabulary import tokenizer_path
from tests.comparison import assert_same_table, run_sql
from tests.llm.plain_scans import plain_pii_spans, plain_secret_spans


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name).removeprefix("file:"))


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.nearest_vectors])
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_table(
        query(spark, data_dir), run_sql(plain_sql.statement(query.__name__), data_dir)
    )


@pytest.mark.parametrize(
    ("query", "plain_spans"),
    [
        (queries.personal_data_spans, plain_pii_spans),
        (queries.secret_spans, plain_secret_spans),
    ],
)
def test_span_counts_and_digests(spark, data_dir, texts, query, plain_spans):
    result_df = query(spark, data_dir)
    rows = result_df.collect()
    count_cols = [name for name in result_df.columns if name.startswith("n_")]
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[name] for name in count_cols] == [
            sum(f"n_{span[0]}" == name for span in spans) for name in count_cols
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        # Apart from pattern matches, the only PII in these documents is card numbers with an invalid check digit.
        has_card = query is queries.personal_data_spans and re.search(
            r"\b[0-9]{16}\b", texts[row.doc_id]
        )
        assert bool(row.spans) == bool(spans or has_card)


def test_token_digests(spark, data_dir, texts):
    hf_tokenizer = tokenizer(queries.ROUND_TRIP_TOKENIZER)
    expected = []
    for doc_id, text in texts.items():
        token_ids = hf_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            hf_tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(queries.token_round_trip(spark, data_dir).collect()) == sorted(
        expected
    )


def test_packed_sequence_checksums_and_padding(spark, data_dir, texts):
    hf_tokenizer = tokenizer(queries.PACKING_TOKENIZER)
    token_ids = {
        doc_id: hf_tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_sequences(spark, data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
