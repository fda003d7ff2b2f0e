"""Locality-sensitive hashing (LSH): find items whose signatures match in at least one band.

Nearly all buckets are singletons, so postings are shuffled as packed binary blocks and only those in shared
buckets are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelstar.llm.arrays import (
    batch_by_size,
    mix64,
    hash_multipliers,
    pack_binary,
    run_start_mask,
    unpack_binary,
)
from keelstar.llm.tasks import shard_count, ship_package

POSTINGS_PER_SHARD = 1_000_000

_POSTINGS_PER_FLUSH = 400_000
_POSTING = np.dtype([("bucket", np.uint64), ("id", np.int64)])
# The lowest bit of a bucket hash is set when a map task has seen multiple items in that bucket.
_SHARED_BUCKET_FLAG = np.uint64(1)


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two items are candidates if all ``rows`` samples match in any of the ``bands``."""

    bands: int
    rows: int

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two items with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket hash per item and band."""
        weighted = signatures.astype(np.uint64) * hash_multipliers(self.samples)
        return mix64(weighted.reshape(-1, self.bands, self.rows).sum(axis=2))


def find_shared_buckets(
    items: DataFrame,
    signature_fn: Callable[[pa.Array, int], np.ndarray],
    banding: Banding,
) -> DataFrame:
    """Return (bucket, id) rows for buckets with at least two distinct ids. A row may appear twice.

    To avoid skew, a map task that sees multiple items in a bucket routes only one to the bucket's shard. The rest
    are flagged as shared and partitioned by id, so even a bucket with a third of all items overloads no shard.
    """
    spark = items.sparkSession
    ship_package(spark)
    num_shards = shard_count(spark, items.count() * banding.bands, POSTINGS_PER_SHARD)

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        ids, first_rows = np.unique(batch["id"].to_numpy(), return_index=True)
        postings = np.empty((len(ids), banding.bands), _POSTING)
        postings["bucket"] = (
            banding.buckets(
                signature_fn(batch["content"].take(first_rows), banding.samples)
            )
            & ~_SHARED_BUCKET_FLAG
        )
        postings["id"] = ids[:, None]
        return postings.ravel()

    def emit_posting_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffered_postings in batch_by_size(
            map(build_postings, batches), len, _POSTINGS_PER_FLUSH
        ):
            yield _partition_postings(np.concatenate(buffered_postings), num_shards)

    # Shard assignment depends on which items are batched together, so sort to keep task retries deterministic.
    blocks = items.sortWithinPartitions("id").mapInArrow(
        emit_posting_blocks, "shard long, postings binary"
    )
    return blocks.groupBy("shard").applyInArrow(
        _filter_shared_postings, "bucket long, id long"
    )


def _partition_postings(postings: np.ndarray, num_shards: int) -> pa.RecordBatch:
    postings, is_first, is_shared = _sort_by_bucket(postings)
    # In a bucket with a single id, every posting after the first is a duplicate.
    keep_mask = is_first | is_shared
    postings["bucket"] |= is_shared
    postings = postings[keep_mask]
    is_first = is_first[keep_mask]
    partition_keys = np.where(
        is_first, postings["bucket"] >> np.uint64(1), mix64(postings["id"])
    )
    shard_ids = (partition_keys % np.uint64(num_shards)).astype(np.int64)
    order = np.argsort(shard_ids)
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    blocks = pack_binary(postings.take(order), np.append(starts, len(order)))
    return pa.record_batch(
        [shard_ids[order[starts]], blocks], names=["shard", "postings"]
    )


def _filter_shared_postings(shard: pa.Table) -> pa.Table:
    postings, _, is_shared = _sort_by_bucket(
        unpack_binary(shard["postings"], _POSTING)[0]
    )
    shared = postings[is_shared | (postings["bucket"] & _SHARED_BUCKET_FLAG > 0)]
    rows = pa.table(
        {
            "bucket": (shared["bucket"] >> np.uint64(1)).astype(np.int64),
            "id": shared["id"],
        }
    )
    return rows.group_by(["bucket", "id"], use_threads=False).aggregate([])


def _sort_by_bucket(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return postings sorted by bucket, with masks for each bucket's first posting and for buckets with multiple ids."""
    postings = postings.take(np.argsort(postings["bucket"]))
    is_first = run_start_mask(postings["bucket"] >> np.uint64(1))
    bucket_indices = np.cumsum(is_first) - 1
    has_multiple_ids = np.zeros(len(postings), bool)
    has_multiple_ids[bucket_indices[run_start_mask(postings["id"]) & ~is_first]] = True
    return postings, is_first, has_multiple_ids[bucket_indices]
