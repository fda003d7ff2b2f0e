"""Find near-duplicate documents by weighted MinHash over TF-IDF word shingles.

Signatures come from improved consistent weighted sampling (Ioffe, 2010), and candidates are verified by their
weighted Jaccard similarity: the sum of per-shingle minimum weights divided by the sum of the maximum weights.
Boilerplate that is common across the corpus therefore counts for less than document-specific text.

Document frequencies are exact. Documents are hash-partitioned into batches of a few megabytes, each batch sends
its distinct shingles to the shards that count them, and the totals are returned in the same order. This
pre-aggregation limits skew: a shingle that appears in every document adds only one entry per batch to its shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.llm.arrays import (
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    run_start_mask,
    text_slices,
    unpack_binary,
)
from keelstar.llm.banding import Banding
from keelstar.llm.linking import Similarity, similar_classes
from keelstar.llm.tasks import (
    shard_count,
    materialize,
    materialize_with_cleanup,
    ship_package,
    sanitize_text,
    with_group_totals,
)
from keelstar.llm.text import SpanHasher, Words
from keelstar.operators.frames import aggregate, derive

# A pair is a candidate with probability 0.9996 at a similarity of 0.8.
BANDING = Banding(bands=20, rows=5)
# A shingle is down-weighted only if it appears in more than this fraction of all documents.
COMMON_DOC_FRACTION = 0.01
SHINGLE_BATCH_BYTES = 4 * 1024 * 1024
TERM_DTYPE = np.dtype(
    [("shingle", np.uint64), ("count", np.uint32), ("idf", np.float32)]
)

_SLICE_BYTES = 256 * 1024
_TERMS_PER_CHUNK = 256
_DRAWS_PER_SAMPLE = 5


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    banding: Banding = BANDING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and add ``class_id`` and ``kept`` columns.

    ``class_id`` is the smallest id reachable through pairs with a similarity of at least ``threshold``, and
    ``kept`` is true where it equals the document's own id.

    Words are lower-cased runs of letters and digits. A shingle's weight is its term frequency times
    ``smoothed_idf``. A text with too few words forms a single shingle, and a text with no words matches only texts
    that are identical ignoring case. Null text is treated as empty.

    Each input row produces one output row. Rows that share an id get the smallest ``class_id`` among them. Rows
    with a null id are not clustered: they get a null ``class_id`` and are kept. Existing ``class_id`` and
    ``kept`` columns are replaced.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    similarity = Similarity(
        _compute_signatures, _occurrence_features, banding, threshold
    )
    cluster_fn = partial(
        _cluster_documents, texts.where("doc_id IS NOT NULL"), similarity, shingle_words
    )
    clusters = materialize_with_cleanup(
        docs.sparkSession, cluster_fn, "document-classes"
    ).withColumnRenamed("doc_id", id_column)
    clustered = docs.drop("class_id", "kept").join(clusters, id_column, "left")
    clustered = clustered.withColumn("class_id", F.coalesce("class_id", id_column))
    return clustered.withColumn("kept", F.col("class_id").eqNullSafe(F.col(id_column)))


def smoothed_idf(doc_freq: np.ndarray, num_docs: int) -> np.ndarray:
    """Return the smoothed IDF, always at least 1, of a shingle that appears in ``doc_freq`` documents.

    IDF is constant below ``COMMON_DOC_FRACTION``. Otherwise each extra copy of a text would down-weight the shared
    shingles relative to the differing ones, and a cluster of near duplicates would fragment as it grows.
    """
    return 1 + np.log(
        (1 + num_docs) / (1 + np.maximum(doc_freq, COMMON_DOC_FRACTION * num_docs))
    )


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, samples: int
) -> np.ndarray:
    """Return consistent weighted samples, each a hash of the selected shingle and its quantized log weight.

    The random draws for a sample depend only on the shingle, so two texts match in a sample with
    probability equal to their weighted Jaccard similarity.
    """
    factors = (
        hash_multipliers(_DRAWS_PER_SAMPLE * samples)
        .astype(np.uint32)
        .reshape(_DRAWS_PER_SAMPLE, samples, 1)
    )
    seeds = (
        mix64(shingles + hash_multipliers(_DRAWS_PER_SAMPLE)[:, None, None]).astype(
            np.uint32
        )
        | 1
    )
    log_weights = np.log(weights).astype(np.float32)
    sample_idx = np.arange(samples)
    min_values = np.full(samples, np.inf)
    best_idx = np.zeros(samples, int)
    best_steps = np.zeros(samples, int)
    for start in range(0, len(shingles), _TERMS_PER_CHUNK):
        chunk = slice(start, start + _TERMS_PER_CHUNK)
        uniform = (seeds[..., chunk] * factors).astype(np.float32)
        uniform *= np.float32(0.9999999 / 2**32)
        # The negative log of a product of two uniform draws follows a Gamma(2, 1) distribution.
        stride = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        phase = uniform[4]
        steps = np.floor(log_weights[chunk] / stride + phase)
        values = np.log(scale) - stride * (steps - phase + 1)
        argmin = values.argmin(axis=1)
        improved = np.flatnonzero(values[sample_idx, argmin] < min_values)
        idx = improved, argmin[improved]
        min_values[improved], best_idx[improved], best_steps[improved] = (
            values[idx],
            start + argmin[improved],
            steps[idx],
        )
    return shingles[best_idx] + mix64(best_steps)


def _cluster_documents(
    texts: DataFrame, similarity: Similarity, shingle_words: int
) -> DataFrame:
    """Return the ``class_id`` of every document with a near duplicate. Other documents may also be included."""
    ship_package(texts.sparkSession)
    weighted = materialize(
        _compute_weighted_terms(texts, similarity.threshold, shingle_words), "terms"
    )
    roots = similar_classes(weighted.select("id", "content"), similarity)
    doc_roots = weighted.join(roots, "id", "left").selectExpr(
        "doc_id", "coalesce(root, id) AS root"
    )
    clusters = with_group_totals(
        materialize(doc_roots, "roots"), ["root"], "doc_id", class_id=("min", "doc_id")
    )
    return aggregate(clusters, ["doc_id"], class_id="min(class_id)")


@dataclass(frozen=True)
class _ShingleBatch:
    """A batch's sorted, distinct shingles and a sparse document-by-shingle matrix of their ``counts``."""

    shingles: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, shingle_words: int) -> _ShingleBatch:
        texts = docs["text"].combine_chunks()
        slices = (
            _hash_shingles(texts[rows], shingle_words)
            for rows in text_slices(texts, _SLICE_BYTES)
        )
        hashes, lengths = map(np.concatenate, zip(*slices))
        shingles, columns = np.unique(hashes, return_inverse=True)
        cells, counts = np.unique(
            lengths_to_parent_indices(lengths) << 32 | columns, return_counts=True
        )
        return cls(shingles, cells >> 32, cells & 0xFFFFFFFF, counts)


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts and the number of shingles per text."""
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    lengths = np.maximum(word_counts - size + 1, 1)
    starts = concat_ranges(words.offsets[:-1], lengths)
    hashes = SpanHasher(words.hashes())(
        starts, starts + np.repeat(np.minimum(word_counts, size), lengths)
    )
    hashes[lengths_to_offsets(lengths)[:-1][word_counts == 0]] = words.text_hashes()[
        word_counts == 0
    ]
    return hashes, lengths


def _compute_weighted_terms(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return packed terms (``content``) and their hash (``id``) for each document that could have a near duplicate."""
    num_docs, total_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text) + 8), 0)"
    ).first()
    num_shards = shard_count(texts.sparkSession, total_bytes, SHINGLE_BATCH_BYTES)

    def count_shingles(docs: pa.Table) -> pa.Table:
        batch = _ShingleBatch.of(docs, shingle_words)
        shard_ids = (batch.shingles // np.uint64(2**64 // num_shards + 1)).astype(
            np.int64
        )
        starts = np.flatnonzero(run_start_mask(shard_ids))
        offsets = np.append(starts, len(shard_ids))
        counts = np.bincount(batch.columns).astype(np.uint32)
        batch_ids = np.full(len(starts), docs["lot"][0].as_py())
        columns = [
            batch_ids,
            shard_ids[starts],
            pack_binary(batch.shingles, offsets),
            pack_binary(counts, offsets),
        ]
        return pa.table(columns, names=["sender", "shard", "shingles", "counts"])

    def apply_weights(docs: pa.Table, totals: pa.Table) -> pa.Table:
        batch = _ShingleBatch.of(docs, shingle_words)
        doc_freqs = unpack_binary(totals.sort_by("shard")["frequencies"], np.float32)[
            0
        ][batch.columns]
        rows, contents = _prune_and_pack_terms(batch, doc_freqs, num_docs, threshold)
        return pa.table({"doc_id": docs["doc_id"].take(rows), "content": contents})

    batches = derive(texts, lot=f"pmod(xxhash64(doc_id, text), {num_shards})").groupBy(
        "lot"
    )
    partial_counts = batches.applyInArrow(
        count_shingles, "sender long, shard long, shingles binary, counts binary"
    )
    total_counts = partial_counts.groupBy("shard").applyInArrow(
        _sum_document_frequencies, "sender long, shard long, frequencies binary"
    )
    cogrouped = batches.cogroup(
        materialize(total_counts, "frequencies").groupBy("sender")
    )
    return cogrouped.applyInArrow(
        apply_weights, "doc_id long, content binary"
    ).withColumn("id", F.xxhash64("content"))


def _sum_document_frequencies(questions: pa.Table) -> pa.Table:
    shingles, offsets = unpack_binary(questions["shingles"], np.uint64)
    inverse = np.unique(shingles, return_inverse=True)[1]
    totals = np.bincount(
        inverse, unpack_binary(questions["counts"], np.uint32)[0]
    ).astype(np.float32)
    return questions.select(["sender", "shard"]).append_column(
        "frequencies", pack_binary(totals[inverse], offsets)
    )


def _prune_and_pack_terms(
    batch: _ShingleBatch, doc_freqs: np.ndarray, num_docs: int, threshold: float
) -> tuple[np.ndarray, pa.Array]:
    """Return the row indices and packed terms of the documents that can reach the threshold.

    Shingles unique to a document contribute only to the union. They give an upper bound on its similarity, and
    can be merged into a single term with their total weight without changing any similarity.
    """
    terms = np.empty(len(batch.rows), TERM_DTYPE)
    terms["shingle"], terms["count"] = batch.shingles[batch.columns], batch.counts
    terms["idf"] = smoothed_idf(doc_freqs.astype(float), num_docs)
    weights = batch.counts * terms["idf"]
    is_unique = doc_freqs == 1
    unique_weights = np.bincount(batch.rows, weights * is_unique)
    can_match = unique_weights <= (1.000001 - threshold) * np.bincount(
        batch.rows, weights
    )

    unique_idx = np.flatnonzero(is_unique & can_match[batch.rows])
    merged_idx = unique_idx[run_start_mask(batch.rows[unique_idx])]
    terms["count"][merged_idx], terms["idf"][merged_idx] = (
        1,
        unique_weights[batch.rows[merged_idx]],
    )
    keep_mask = ~is_unique & can_match[batch.rows]
    keep_mask[merged_idx] = True
    lengths = np.bincount(batch.rows[keep_mask], minlength=len(can_match))[can_match]
    return np.flatnonzero(can_match), pack_binary(
        terms[keep_mask], lengths_to_offsets(lengths)
    )


def _compute_signatures(contents: pa.Array, samples: int) -> np.ndarray:
    terms, offsets = unpack_binary(contents, TERM_DTYPE)
    docs = np.split(terms, offsets[1:-1])
    return np.array(
        [
            weighted_minhash(doc["shingle"], doc["count"] * doc["idf"], samples)
            for doc in docs
        ]
    )


def _occurrence_features(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return one weighted feature per shingle occurrence, so two texts overlap by the smaller of their counts."""
    terms = np.frombuffer(content, TERM_DTYPE)
    counts = terms["count"].astype(np.int64)
    features = np.repeat(terms["shingle"], counts) + concat_ranges(0, counts).astype(
        np.uint64
    )
    return features, np.repeat(terms["idf"].astype(float), counts)
