"""Turn raw documents into packed training sequences.

The pipeline filters toxic documents, deduplicates lines, removes near-duplicate documents, redacts secrets
and packs the result. Each stage's output is materialized to shared storage and read back by the next, so
losing an executor only requires rerunning its active tasks.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstar.llm.line_dedup import dedup_lines
from keelstar.llm.near_dedup import find_near_duplicates
from keelstar.llm.queries import train_severity_model, pack_training_documents
from keelstar.llm.secret_scan import find_secrets, redact_secrets
from keelstar.llm.tasks import materialize_with_cleanup
from keelstar.llm.toxicity import score_toxicity
from keelstar.runtime import build_session, temporary_scratch
from keelstar.sources.inputs import Inputs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    Null and empty texts contain no toxic terms.
    """
    return _unpack_metadata(
        score_toxicity(_pack_metadata(docs), train_severity_model(spark, sf_dir)).where(
            "NOT toxic"
        )
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents left blank as a result. Null and blank inputs are unchanged."""
    return _unpack_metadata(
        dedup_lines(_pack_metadata(docs)).where(
            (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Null and empty texts form one group. Documents with a null id are kept.
    """
    return _unpack_metadata(find_near_duplicates(_pack_metadata(docs)).where("kept"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No documents are dropped, and null texts stay null."""
    return _unpack_metadata(redact_secrets(find_secrets(_pack_metadata(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ids and checksum.

    A null text produces only the separator token.
    """
    return pack_training_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels``."""
    docs = Inputs(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the other columns in a struct so operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("original")
    )


def _unpack_metadata(nested_df: DataFrame) -> DataFrame:
    """Restore a stage's input columns, using the updated text and recomputing its length."""
    original_schema = nested_df.schema["original"].dataType
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return nested_df.select(
        *[
            updated_cols.get(name, F.col("original")[name]).alias(name)
            for name in original_schema.names
        ]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "input", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    with temporary_scratch(session := build_session()):
        run(session, arguments.input).write.parquet(arguments.output)
