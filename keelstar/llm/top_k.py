"""Exact top-k search by integer inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors with adjacent ids form a block, which stores a forward index of their weights and the maximum weight
per term. Each dimension maps to two terms, one per sign. A query visits blocks in descending order of their
score upper bound, computed from these maxima, and stops when the bound falls below its k-th best score.

Spark partitions the corpus into shards and the queries into groups, both of bounded size, then merges the
per-shard top-k results. Neither side is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.llm.arrays import run_start_mask
from keelstar.llm.tasks import shard_count, materialize, ship_package
from keelstar.llm.vectors import to_matrix, deduplicate_vectors
from keelstar.operators.frames import derive

# Target number of vector components per task, applied separately to the corpus and the queries.
VALUES_PER_TASK = 1 << 21

_BOUNDS_PER_BATCH = 1 << 20
_QUERIES_PER_BATCH = 1024
_MAX_BLOCKS_PER_ROUND = 16
_INT64_INFO = np.iinfo(np.int64)
_NO_SCORE = _INT64_INFO.min


def quantize(
    embeddings: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each ``vec_id`` with integer ``weights``, computed as floor(scale * x) and clamped to the int64 range.

    Rows with a null id, a null vector, or null or non-finite components are dropped, as are all other columns.
    Duplicate ids are resolved by keeping the minimum vector.
    """
    vectors = deduplicate_vectors(embeddings, id_column, vector_column).where(
        "vector IS NOT NULL"
    )
    weights = F.transform(
        "vector", lambda component: F.floor(component.cast("double") * scale)
    )
    return materialize(vectors.select("vec_id", weights.alias("weights")), "weights")


def search_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_size: int = 32,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as query_id, rank (starting at 1), vec_id and score.

    Both inputs must have the format returned by ``quantize``. Ties go to the smaller id. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. The result is empty if either input is empty.

    Args:
        exclude_self: skip the corpus vector with the same id as the query.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = corpus.sparkSession
    ship_package(spark)
    num_shards = shard_count(spark, _count_vector_values(corpus), VALUES_PER_TASK)
    num_groups = max(math.ceil(_count_vector_values(queries) / VALUES_PER_TASK), 1)

    def search_shard(shard: pa.Table, query_group: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64),) * 3]
        if len(shard) and len(query_group):
            index = BlockIndex(
                shard["vec_id"].to_numpy(), to_matrix(shard["weights"]), block_size
            )
            batch_size = min(_QUERIES_PER_BATCH, _BOUNDS_PER_BATCH // index.blocks + 1)
            for batch in query_group.to_batches(batch_size):
                weights = to_matrix(batch["query"], index.width)[:, : index.width]
                results.append(
                    index.search(batch["query_id"].to_numpy(), weights, k, exclude_self)
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))),
            names=["query_id", "vec_id", "score"],
        )

    sharded_corpus = corpus.selectExpr(
        "vec_id",
        "weights",
        f"pmod(xxhash64(vec_id div {block_size}), {num_shards}) AS shard",
        f"explode(sequence(0L, {num_groups - 1})) AS for_group",
    )
    query_groups = queries.selectExpr(
        "vec_id AS query_id",
        "weights AS query",
        f"explode(sequence(0L, {num_shards - 1})) AS for_shard",
        f"pmod(xxhash64(vec_id), {num_groups}) AS query_group",
    )
    cogrouped = sharded_corpus.groupBy("shard", "for_group").cogroup(
        query_groups.groupBy("for_shard", "query_group")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    ranked = derive(
        candidates,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class BlockIndex:
    """Block-max index of one shard's vectors, sorted by id. ``blocks_scored`` counts scored (query, block) pairs."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int):
        order = np.argsort(ids)
        self._ids = ids[order]
        self._weights = weights[order]
        self._block_size = block_size
        starts = np.arange(0, len(ids), block_size)
        self._highest = np.maximum.reduceat(self._weights, starts)
        self._lowest = np.minimum.reduceat(self._weights, starts)
        self.blocks, self.width = self._highest.shape
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, exclude_self: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, vector ids and scores of each query's top-k vectors.

        Queries advance together a few blocks per round, so each block is scored in one batch for all that need it.
        """
        queries = queries.astype(self._exact_type(queries))
        bounds = _clip_to_int64(
            np.maximum(queries, 0) @ self._highest.T
            + np.minimum(queries, 0) @ self._lowest.T
        )
        order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, axis=1)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_ids = np.zeros((len(queries), k), np.int64)

        visited, round_size = 0, 1
        # Also visit blocks whose upper bound equals the k-th score, since they may hold a vector that wins the tie.
        while (
            is_candidate := bounds[:, visited : visited + round_size]
            >= best_scores[:, -1:]
        ).any():
            query_rows, offsets = np.nonzero(is_candidate)
            rows, ids, scores = self._score(
                queries,
                query_rows,
                order[query_rows, visited + offsets],
                best_scores[:, -1],
            )
            if exclude_self:
                scores[ids == query_ids[rows]] = _NO_SCORE
            best_scores, best_ids = _merge_top_k(
                best_scores, best_ids, rows, scores, ids
            )
            visited = visited + round_size
            round_size = min(2 * round_size, _MAX_BLOCKS_PER_ROUND)
        has_score = best_scores != _NO_SCORE
        return (
            np.repeat(query_ids, has_score.sum(axis=1)),
            best_ids[has_score],
            best_scores[has_score],
        )

    def _score(
        self,
        queries: np.ndarray,
        query_rows: np.ndarray,
        blocks: np.ndarray,
        min_scores: np.ndarray,
    ) -> list:
        """Score each block and return the query rows, vector ids and scores that meet the query's minimum score."""
        self.blocks_scored += len(blocks)
        block_order = np.argsort(blocks)
        query_rows = query_rows[block_order]
        blocks = blocks[block_order]
        starts = np.flatnonzero(run_start_mask(blocks))
        results = []
        for block_start, rows in zip(
            blocks[starts] * self._block_size, np.split(query_rows, starts[1:])
        ):
            scores = _clip_to_int64(
                queries[rows]
                @ self._weights[block_start : block_start + self._block_size].T
            )
            hit_rows, hit_columns = np.nonzero(scores >= min_scores[rows, None])
            results.append(
                (
                    rows[hit_rows],
                    self._ids[block_start + hit_columns],
                    scores[hit_rows, hit_columns],
                )
            )
        return list(map(np.concatenate, zip(*results)))

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return the fastest dtype that computes every inner product without rounding or overflow."""
        max_abs_weight = max(float(self._highest.max()), -float(self._lowest.min()), 1)
        score_bound = np.abs(queries.astype(float)).sum(axis=1).max() * max_abs_weight
        return (
            np.float64
            if score_bound < 2**52
            else np.int64 if score_bound < 2**62 else object
        )


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    num_queries, k = best_scores.shape
    rows = np.concatenate([np.repeat(np.arange(num_queries), k), rows])
    scores = np.concatenate([best_scores.ravel(), scores])
    ids = np.concatenate([best_ids.ravel(), ids])
    order = np.lexsort((ids, ~scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return scores[top_indices], ids[top_indices]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, -_INT64_INFO.max, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)


def _count_vector_values(vectors: DataFrame) -> int:
    return vectors.selectExpr("coalesce(sum(size(weights) + 1), 0)").first()[0]
