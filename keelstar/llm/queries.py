"""Queries that run each corpus operator with its production settings on a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstar.llm.bpe import round_trip
from keelstar.llm.embedding_dedup import find_embedding_duplicates
from keelstar.llm.line_dedup import dedup_lines
from keelstar.llm.near_dedup import find_near_duplicates
from keelstar.llm.packing import pack_documents
from keelstar.llm.pii import find_pii, train_tagger
from keelstar.llm.pii_examples import generate_synthetic_examples
from keelstar.llm.pii_patterns import PATTERN_KINDS
from keelstar.llm.secret_scan import PATTERNS, find_secrets
from keelstar.llm.top_k import quantize, search_top_k
from keelstar.llm.toxicity import SeverityModel, fit_severity, score_toxicity
from keelstar.llm.url_filter import filter_urls, build_rule_table
from keelstar.llm.vocabulary import tokenizer_path
from keelstar.sources.inputs import Inputs

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEPARATOR_ID = 1
ROUND_TRIP_TOKENIZER = "word_bpe_49k.json"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and longest matching rule, and whether the page is allowed."""
    pages = Inputs(spark, data_dir).read("pages").select("page_id", "url")
    return filter_urls(pages, build_rule_table(spark, URL_RULES)).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token ids."""
    chunks = pack_training_documents(_read_documents(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity from 0 (clean) to 2 and whether it is rejected as toxic."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), train_severity_model(spark, data_dir)
    )
    return scored.select("doc_id", "severity", "grade", "toxic_probability", "toxic")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for each vector whose id is divisible by 50."""
    corpus = quantize(Inputs(spark, data_dir).read("embeddings"))
    return search_top_k(corpus, corpus.where("vec_id % 50 = 0"), k=5)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of the regex matches."""
    findings = find_pii(
        _read_documents(spark, data_dir),
        train_tagger(generate_synthetic_examples(spark)),
    )
    return _build_span_report(
        findings,
        F.col("pii"),
        F.filter("pii", lambda span: span.by_pattern),
        PATTERN_KINDS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, with counts and a digest of the regex matches."""
    kinds = [pattern.kind for pattern in PATTERNS]
    pattern_spans = F.filter("secrets", lambda span: span.kind.isin(kinds))
    return _build_span_report(
        find_secrets(_read_documents(spark, data_dir)),
        F.col("secrets"),
        pattern_spans,
        kinds,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return round_trip(
        _read_documents(spark, data_dir), tokenizer_path(ROUND_TRIP_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "length(id_bytes) div 4 AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count at cosine similarity >= 0.95, its connected component and whether it is kept."""
    return find_embedding_duplicates(Inputs(spark, data_dir).read("embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(_read_documents(spark, data_dir).select("doc_id", "text"))


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train the toxicity model on the labelled documents, deriving two toxic grades from their binary labels."""
    labels = Inputs(spark, data_dir).read("labels")
    return fit_severity(
        _read_documents(spark, data_dir),
        labels,
        grade_column="toxic",
        split_flags_into=2,
    )


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences using the production tokenizer and separator."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), SEPARATOR_ID)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("documents")


def _build_span_report(
    findings: DataFrame, spans: Column, pattern_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def format_spans(items: Column) -> Column:
        return F.array_join(
            F.transform(
                items, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *map(count_matches, kinds), digest, format_spans(spans).alias("spans")
    )
