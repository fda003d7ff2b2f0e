"""Test the pipeline on a synthetic corpus. All insults and credentials are made up."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keelstar.llm.queries import PACKING_TOKENIZER
from keelstar.llm.vocabulary import tokenizer_path
from tests.llm.corpus import keeps_clashing_columns, random_text, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(1)
CLEAN_TEXTS = [random_text(RNG, 80) for _ in range(30)]
FOOTER = "All rights reserved by nobody in particular."
# (input text, expected output) pairs. An expected output of None means the document is dropped.
DOCUMENT_CASES = [
    *((text, text) for text in CLEAN_TEXTS[:20]),
    *((f"{random_text(RNG, 40)} grawlix", None) for _ in range(12)),
    (f"{CLEAN_TEXTS[20]}\n{FOOTER}", f"{CLEAN_TEXTS[20]}\n{FOOTER}"),
    (f"{CLEAN_TEXTS[21]}\n{FOOTER}!", CLEAN_TEXTS[21]),
    (CLEAN_TEXTS[0], None),
    (
        "\n".join(
            " ".join(CLEAN_TEXTS[1].split()[i : i + 10]) for i in range(0, 80, 10)
        ),
        None,
    ),
    (f"{CLEAN_TEXTS[22]} password=hunter2hunter2", f"{CLEAN_TEXTS[22]} [SECRET]"),
    (None, ""),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", None, text and len(text))
        for doc_id, (text, _) in enumerate(DOCUMENT_CASES)
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        str(path / "documents.parquet")
    )
    spark.range(30).selectExpr("id AS doc_id", "int(id >= 20) AS toxic").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_packed_token_ids_decode_to_expected_texts(spark, folder):
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        tokenizer_path(PACKING_TOKENIZER).removeprefix("file:")
    )
    expected = {
        doc_id: text
        for doc_id, (_, text) in enumerate(DOCUMENT_CASES)
        if text is not None
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_preserves_schema_and_edge_case_rows(spark, folder, stage):
    rows = [
        (None, CLEAN_TEXTS[0], None, None, len(CLEAN_TEXTS[0])),
        (1, None, "en", "a", None),
        *[(2, "twice", None, "b", 5)] * 2,
    ]
    input_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "toxic",
        "kept",
        "secrets",
        "n_removed",
        "original",
    )
    result_df = stage(spark, input_df, folder)
    actual = result_df.orderBy("doc_id").collect()
    assert result_df.dtypes == input_df.dtypes
    assert actual == input_df.collect()
    assert keeps_clashing_columns(actual)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, folder, stage):
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENT_SCHEMA), folder).collect() == []
    )
