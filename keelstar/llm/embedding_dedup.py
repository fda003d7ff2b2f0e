"""Find near-duplicate embeddings with a pivot-permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots, ordered by distance, and added to the inverted lists of the
first few. Within a list, cosine similarity is computed only for candidate pairs that share enough pivots. Long
lists are split into tiles, and each tile returns edge counts and a spanning forest instead of its pairs. The lists
are searched in multiple passes, so that shuffle files hold about one copy of the vectors at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.llm.arrays import to_list_array
from keelstar.llm.components import connected_components, union_find
from keelstar.llm.tasks import (
    materialize,
    materialize_with_cleanup,
    ship_package,
    with_group_totals,
)
from keelstar.llm.vectors import to_matrix, deduplicate_vectors
from keelstar.operators.frames import aggregate, derive, union_by_name
from keelstar.operators.joins import lookup_join
from keelstar.runtime import get_shuffle_partitions

# Inverted lists are split into blocks sized from the postings per task, within these row and vector-element limits.
MIN_BLOCK_ROWS = 256
MAX_BLOCK_VALUES = 1 << 21

_ROWS_PER_CHUNK = 512
_VALUES_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Attributes:
        max_pivots: cap on the pivot sample size, which is otherwise four times the square root of the row count.
        prefix: number of nearest pivots that represent a vector.
        lists: number of inverted lists that a vector is added to, nearest pivots first.
        min_shared: minimum number of pivots two prefixes must share for their vectors to be compared.
    """

    max_pivots: int = 16_384
    prefix: int = 16
    lists: int = 6
    min_shared: int = 5


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    index: PivotIndex = PivotIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (its component's smallest id) and ``kept``.

    An edge (link) is a candidate pair whose double-precision cosine similarity is at least ``threshold``. Exact
    duplicates are indexed once and are always connected. Vectors that are null, empty or zero, or contain null or
    non-finite elements, have no edges. Shorter vectors are zero-padded. Duplicate ids produce one row, using the
    smallest vector. Rows with a null id and all other columns are dropped.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vectors = deduplicate_vectors(embeddings, id_column, vector_column)
    return materialize_with_cleanup(
        spark,
        partial(_assign_components, vectors, threshold, index),
        "vector-components",
    )


def _assign_components(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    exact_groups = materialize_with_cleanup(
        vectors.sparkSession, partial(_group_exact_duplicates, vectors), "copies"
    )
    edges = _find_edges(
        exact_groups.where("vector IS NOT NULL").drop("vec_id"), threshold, index
    )
    roots = connected_components(edges.selectExpr("id AS a", "root AS b"))
    connected_nodes = aggregate(edges, ["id"], links="sum(links)").join(
        roots, "id", "left"
    )
    result = lookup_join(
        exact_groups.drop("vector"), connected_nodes, ["id"], spread_by=["vec_id"]
    ).selectExpr(
        "vec_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, id) AS component_id",
    )
    return derive(result, kept="vec_id = component_id")


def _group_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Group identical vectors, returning each ``vec_id`` with its group's size (``copies``) and smallest ``id``.

    Only the row with that id retains its vector. Invalid or zero vectors become null and form singleton groups.
    """
    cleaned = materialize(
        derive(vectors, vector="if(exists(vector, x -> x != 0), vector, NULL)"),
        "vectors",
    )
    hashed = derive(
        cleaned,
        low="if(vector IS NULL, vec_id, xxhash64(vector))",
        high="xxhash64(1, vector)",
    )
    with_totals = with_group_totals(
        hashed, ["low", "high"], "vec_id", id=("min", "vec_id"), copies=("sum", "1")
    )
    return with_totals.selectExpr(
        "vec_id", "id", "copies", "if(vec_id = id, vector, NULL) AS vector"
    )


def _find_edges(
    unique_vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return, per tile, each matched ``id`` with its edge count (``links``) and smallest connected id (``root``)."""
    spark = unique_vectors.sparkSession
    num_vectors, width = unique_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    pivots = spark.sparkContext.broadcast(
        _sample_pivots(unique_vectors, num_vectors, threshold, index.max_pivots)
    )

    def compute_prefixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_size = _VALUES_PER_CHUNK // max(len(pivots.value), 1) + 1
        for vectors in batches:
            for start in range(0, len(vectors), chunk_size):
                nearest = nearest_pivots(
                    vectors[start : start + chunk_size], pivots.value, index.prefix
                )
                yield to_list_array(
                    nearest.ravel().astype(np.int32),
                    np.arange(len(nearest) + 1) * nearest.shape[1],
                )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold, index)

    with_prefixes = materialize(
        unique_vectors.withColumn(
            "pivots", F.arrow_udf(compute_prefixes, "array<int>")("vector")
        ),
        "permutations",
    )
    postings = derive(with_prefixes, pivot=f"explode(slice(pivots, 1, {index.lists}))")
    postings_per_task = num_vectors * index.lists // get_shuffle_partitions(spark)
    block_rows = max(
        min(postings_per_task // 2, MAX_BLOCK_VALUES // width), MIN_BLOCK_ROWS
    )
    # Safe to broadcast: one row per pivot, so at most max_pivots rows.
    blocks_per_pivot = materialize(
        aggregate(postings, ["pivot"], blocks=f"ceil(count(*) / {block_rows})"), "lists"
    )
    with_blocks = derive(
        postings.join(F.broadcast(blocks_per_pivot), "pivot"),
        block="pmod(xxhash64(id), blocks)",
    )
    block_pairs = derive(with_blocks, other="explode(sequence(0, blocks - 1))")
    tiles = derive(
        block_pairs, low="least(block, other)", high="greatest(block, other)"
    ).drop("blocks", "other")

    def run_search_pass(pass_index: int) -> DataFrame:
        grouped_tiles = tiles.where(F.col("pivot") % index.lists == pass_index).groupBy(
            "pivot", "low", "high"
        )
        return materialize(
            grouped_tiles.applyInArrow(search, "id long, links long, root long"),
            "links",
        )

    return union_by_name(map(run_search_pass, range(index.lists)))


def _sample_pivots(
    unique_vectors: DataFrame, num_vectors: int, threshold: float, max_pivots: int
) -> np.ndarray:
    """Sample pivots, dropping near-duplicates, which would give similar vectors inconsistent permutations."""
    sample_size = min(math.ceil(4 * math.sqrt(num_vectors)), max_pivots)
    candidates = derive(
        unique_vectors, draw=f"pmod(xxhash64(id), {num_vectors + 1})"
    ).where(f"draw <= {2 * sample_size}")
    sample = _to_unit_vectors(
        candidates.orderBy("draw", "id").limit(sample_size).toArrow()["vector"]
    )
    keep_mask = [
        not (sample[:row] @ sample[row] >= threshold).any()
        for row in range(len(sample))
    ]
    return sample[keep_mask].astype(np.float32)


def nearest_pivots(vectors: pa.Array, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest pivots, nearest first."""
    width, k = pivots.shape[1], min(k, len(pivots))
    distances = (
        -_to_unit_vectors(vectors, width)[:, :width].astype(np.float32) @ pivots.T
    )
    nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, axis=1).argsort(axis=1), axis=1
    )


def _search_tile(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    tile = tile.sort_by("id")
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    ids, copy_counts, blocks = (
        tile[name].to_numpy() for name in ("id", "copies", "block")
    )
    unit_vectors = _to_unit_vectors(tile["vector"])
    prefixes = to_matrix(tile["pivots"])
    low_chunks, high_chunks = (
        _split_into_chunks(np.flatnonzero(blocks == block), _ROWS_PER_CHUNK)
        for block in (low, high)
    )

    edge_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in (
        combinations_with_replacement(low_chunks, 2)
        if low == high
        else product(low_chunks, high_chunks)
    ):
        is_candidate = _candidate_mask(prefixes[left], prefixes[right], pivot, index)
        a, b = np.nonzero(np.triu(is_candidate, 1) if left is right else is_candidate)
        is_edge = (
            _cosine_similarities(unit_vectors[left], unit_vectors[right], a, b)
            >= threshold
        )
        if is_edge.any():
            a, b = left[a[is_edge]], right[b[is_edge]]
            np.add.at(edge_counts, a, copy_counts[b])
            np.add.at(edge_counts, b, copy_counts[a])
            root_mapping, (children, parents) = np.arange(len(ids)), union_find(
                roots[a], roots[b]
            )
            root_mapping[children] = parents
            roots = root_mapping[roots]
    return pa.table({"id": ids, "links": edge_counts, "root": ids[roots]}).filter(
        edge_counts > 0
    )


def _candidate_mask(
    left: np.ndarray, right: np.ndarray, pivot: int, index: PivotIndex
) -> np.ndarray:
    """Mark prefix pairs that share enough pivots and no earlier inverted list, so each pair is counted once."""
    has_min_overlap = _count_shared_pivots(left, right) >= min(
        index.min_shared, left.shape[1]
    )
    left_lists = left[:, : index.lists]
    right_lists = right[:, : index.lists]
    return has_min_overlap & (
        _count_shared_pivots(np.where(left_lists < pivot, left_lists, -1), right_lists)
        == 0
    )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows. Entries of -1 in ``left`` are ignored."""
    membership = np.zeros((max(left.max(), right.max()) + 2, len(right)), np.uint8)
    membership[right, np.arange(len(right))[:, None]] = 1
    return sum(membership[column] for column in left.T)


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the cosine similarities of ``left[a]`` and ``right[b]``. For many pairs, one matrix product is cheaper."""
    if len(a) > 8 * _ROWS_PER_CHUNK:
        return (left @ right.T)[a, b]
    return np.einsum("ij,ij->i", left[a], right[b])


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int = 1) -> np.ndarray:
    matrix = to_matrix(vectors, width).astype(np.float64)
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring very large or small values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_into_chunks(values: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]
