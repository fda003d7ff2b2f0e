"""Cluster near-duplicate items using LSH banding, exact Jaccard verification and connected components.

Buckets are never expanded into all pairs. Each item is first compared with the leaders of its buckets, which
clusters a group of duplicates in linear time. The items in a leader's buckets form its candidate group, and those
left outside the leader's cluster are unmatched. Unmatched items are then compared with their whole candidate
group, in bounded tiles that return only a spanning forest. Every similar pair that shares a bucket therefore
ends up in the same cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelstar.llm.arrays import batch_by_size, lengths_to_parent_indices
from keelstar.llm.banding import Banding, find_shared_buckets
from keelstar.llm.components import connected_components, union_find
from keelstar.llm.tasks import materialize, with_group_totals
from keelstar.operators.frames import aggregate, derive, union_by_name

# A leader is replicated once per this many members of its candidate group.
MEMBERS_PER_TILE = 128
# Target content size for each side of a tile of unmatched items.
TILE_BYTES = 1024 * 1024

_BLOCK_FEATURES = 1 << 17
_BLOCK_ITEMS = 256
_MATRIX_CELLS = 1 << 20
_EDGES_PER_BATCH = 100_000
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Similarity:
    """Configuration for comparing item contents.

    Attributes:
        sign: maps contents and a sample count to a signature matrix, in which two rows match in a column with
            probability equal to their similarity.
        features: maps one content value to its sorted, distinct feature hashes and their weights. A feature
            must have the same weight in every item.
    """

    sign: Callable[[pa.Array, int], np.ndarray]
    features: Callable[[Any], tuple[np.ndarray, np.ndarray]]
    banding: Banding
    threshold: float


def similar_classes(items: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``id`` connected to a smaller one, with the minimum id of its cluster as ``root``.

    Args:
        items: rows of ``id`` and ``content``, where the id is a hash of the content. Duplicates are allowed.
    """
    groups = materialize(
        _build_candidate_groups(
            find_shared_buckets(items, similarity.sign, similarity.banding)
        ),
        "circles",
    )
    candidates = items.join(groups.select("id").hint("shuffle_hash"), "id", "left_semi")
    # Grouping by a struct does not rely on the join's partitioning, so AQE can still split skewed join keys.
    contents = materialize(
        candidates.selectExpr("struct(id, content) AS item")
        .distinct()
        .select("item.*"),
        "contents",
    )

    leader_tiles = groups.selectExpr(
        "id", "id AS node", "xxhash64(leader, part) AS tile", "id = leader AS held"
    )
    clusters = connected_components(
        _verify_candidates(leader_tiles, contents, similarity)
    )
    extra_edges = _verify_candidates(
        _assign_unmatched_tiles(groups, clusters, contents), contents, similarity
    )
    if extra_edges.isEmpty():
        return clusters
    return connected_components(union_by_name([clusters.toDF("a", "b"), extra_edges]))


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Return the distinct (leader, part, id) rows across all buckets. Each part of a group includes its leader.

    The item in the most shared buckets is chosen as leader, since it is likely the original of the others.
    """
    counted = materialize(
        derive(postings, shared="count(*) OVER (PARTITION BY id)"), "postings"
    )
    stats = with_group_totals(
        counted, ["bucket"], "id", best=("max", "struct(shared, id)"), size=("sum", "1")
    )
    members = aggregate(
        derive(stats, leader="best.id").where("id != leader"),
        ["leader", "id"],
        size="max(size)",
    )
    salted = derive(
        members, part=f"pmod(xxhash64(id), ceil(size / {MEMBERS_PER_TILE}))"
    )
    return salted.selectExpr(
        "leader", "part", "explode(array(id, leader)) AS id"
    ).distinct()


def _assign_unmatched_tiles(
    groups: DataFrame, clusters: DataFrame, contents: DataFrame
) -> DataFrame:
    """Assign items to tiles so that each unmatched item is compared with every other member of its group."""
    sizes = contents.selectExpr("id", "octet_length(content) AS size")
    clustered = derive(
        groups.join(clusters, "id", "left").join(sizes, "id"), node="coalesce(root, id)"
    )
    flagged = derive(
        clustered,
        is_stray="node != max(if(id = leader, node, NULL)) OVER (PARTITION BY leader, part)",
    )
    with_totals = with_group_totals(
        materialize(
            flagged.where("id != leader").select(
                "leader", "id", "node", "size", "is_stray"
            ),
            "members",
        ),
        ["leader"],
        "id",
        members=("sum", "1"),
        circle_size=("sum", "size"),
        stray_size=("sum", "if(is_stray, size, 0)"),
    )
    unresolved = with_totals.where("stray_size > 0 AND circle_size > size")
    # A few unmatched items are cheap to replicate, so split their group more finely than the tile size requires.
    min_width = f"least(circle_size / stray_size, members / {MEMBERS_PER_TILE})"
    width = f"ceil(greatest(circle_size / {TILE_BYTES}, {min_width}))"
    grid = derive(unresolved, height=f"ceil(stray_size / {TILE_BYTES})", width=width)
    with_coords = derive(
        grid, y="pmod(xxhash64(id, 'y'), height)", x="pmod(xxhash64(id, 'x'), width)"
    )
    # Unmatched items are on the build side of every tile in their grid row. All members probe the tiles in
    # their grid column, but unmatched items only probe the rows before their own.
    columns = "filter(sequence(0, width - 1), i -> is_stray)"
    rows = "filter(sequence(0, height - 1), i -> i < y OR NOT is_stray)"
    build_tiles = f"transform({columns}, i -> struct(xxhash64(leader, y, i) AS tile, true AS held))"
    probe_tiles = (
        f"transform({rows}, i -> struct(xxhash64(leader, i, x) AS tile, false AS held))"
    )
    return with_coords.selectExpr(
        "id", "node", f"inline(concat({build_tiles}, {probe_tiles}))"
    )


def _verify_candidates(
    assignments: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges spanning the nodes of similar items, comparing each tile's ``held`` items with all its items."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy(False) for column in batch.columns))
        )
        matches = (
            edges
            for _, tile in groupby(rows, itemgetter(0))
            for edges in _find_tile_edges(tile, similarity)
        )
        for edge_batch in batch_by_size(
            matches, lambda edges: len(edges[0]) + 1, _EDGES_PER_BATCH
        ):
            yield pa.record_batch(
                [*union_find(*map(np.concatenate, zip(*edge_batch)))], names=["a", "b"]
            )

    with_content = assignments.join(contents, "id").select(
        "tile", "held", "node", "content"
    )
    tiles = with_content.repartition("tile").sortWithinPartitions(
        "tile", "held", ascending=False
    )
    return materialize(tiles.mapInArrow(verify_partition, "a long, b long"), "links")


def _find_tile_edges(
    tile: Iterable[tuple], similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's edges. Build-side (``held``) rows must come first and are buffered; the rest are streamed."""
    threshold, build_items = similarity.threshold - _ROUNDING_TOLERANCE, []
    for is_build_side, rows in groupby(tile, itemgetter(1)):
        items = (
            _Item(node, *similarity.features(content)) for _, _, node, content in rows
        )
        if is_build_side:
            build_items = list(items)
        if len(build_items) == 1:
            matches = [
                item.node for item in items if build_items[0].jaccard(item) >= threshold
            ]
            yield np.full(len(matches), build_items[0].node), np.array(
                matches, np.int64
            )
        elif is_build_side:
            blocks = list(_iter_blocks(build_items))
            yield from (
                left.links(right, threshold)
                for left, right in combinations_with_replacement(blocks, 2)
            )
        elif build_items:
            yield from (
                left.links(right, threshold)
                for right in _iter_blocks(items)
                for left in blocks
            )


class _Item(NamedTuple):
    node: int
    features: np.ndarray
    weights: np.ndarray

    def jaccard(self, other: _Item) -> float:
        """Return the weighted Jaccard similarity: intersection weight divided by union weight."""
        is_common = (
            other.features[other.features[:-1].searchsorted(self.features)]
            == self.features
        )
        intersection = self.weights @ is_common
        return intersection / (self.weights.sum() + other.weights.sum() - intersection)


def _iter_blocks(items: Iterable[_Item]) -> Iterator[_Block]:
    min_size = _BLOCK_FEATURES // _BLOCK_ITEMS
    return map(
        _Block,
        batch_by_size(
            items, lambda item: max(len(item.features), min_size), _BLOCK_FEATURES
        ),
    )


class _Block:
    """A small batch of items stored as a sparse matrix over their distinct features."""

    def __init__(self, items: list[_Item]):
        nodes, features, weights = zip(*items)
        self.nodes = np.array(nodes)
        self.rows = lengths_to_parent_indices(
            [len(item_features) for item_features in features]
        )
        self.features, self.columns = np.unique(
            np.concatenate(features), return_inverse=True
        )
        self.weights = np.empty(len(self.features))
        self.weights[self.columns] = np.concatenate(weights)
        self.totals = np.bincount(self.rows, self.weights[self.columns])

    def links(self, other: _Block, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return edges between similar items of the two blocks, skipping pairs already in the same cluster."""
        is_edge = self.nodes[:, None] != other.nodes
        if is_edge.any():
            is_edge &= self._jaccard(other) >= threshold
        self_idx, other_idx = np.nonzero(is_edge)
        return self.nodes[self_idx], other.nodes[other_idx]

    def _jaccard(self, other: _Block) -> np.ndarray:
        other_columns = np.searchsorted(other.features[:-1], self.features)
        common = np.flatnonzero(other.features[other_columns] == self.features)
        intersection = np.zeros((len(self.nodes), len(other.nodes)))
        chunk_size = _MATRIX_CELLS // max(intersection.shape)
        for start in range(0, len(common), chunk_size):
            chunk = common[start : start + chunk_size]
            intersection += (self._dense(chunk) * self.weights[chunk]) @ other._dense(
                other_columns[chunk]
            ).T
        return intersection / (self.totals[:, None] + other.totals - intersection)

    def _dense(self, columns: np.ndarray) -> np.ndarray:
        column_map = np.full(len(self.features), len(columns))
        column_map[columns] = np.arange(len(columns))
        matrix = np.zeros((len(self.nodes), len(columns) + 1))
        matrix[self.rows, column_map[self.columns]] = 1
        return matrix[:, :-1]
