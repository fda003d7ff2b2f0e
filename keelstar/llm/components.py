"""Connected components using distributed union-find.

The forest is a table of edges from each node to a smaller parent, sharded by node. In each iteration, a shard
looks up its nodes' grandparents, applies pointer jumping, and merges its trees in memory. The edge count never
grows, and each root is looked up once per shard regardless of its number of children, so a very large component
does not cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelstar.llm.arrays import batch_by_size, lookup_indices
from keelstar.llm.tasks import shard_count, materialize, ship_package
from keelstar.operators.frames import aggregate, derive, union_by_name

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges between ids ``a`` and ``b``, return each ``id`` with its ``root``, the smallest id in its component.

    Roots are omitted. Edges are undirected and may be duplicated; self-loops and edges with a null endpoint are ignored.
    """
    spark = edges.sparkSession
    ship_package(spark)

    def build_local_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, batch_by_size(batches, len, links_per_task)
        ):
            yield pa.record_batch(
                [*union_find(chunk["a"].to_numpy(), chunk["b"].to_numpy())],
                names=["id", "root"],
            )

    valid_edges = edges.selectExpr("CAST(a AS long)", "CAST(b AS long)").where("a != b")
    forest = materialize(
        valid_edges.mapInArrow(build_local_forest, "id long, root long"), "forest"
    )
    num_edges = forest.count()
    shard_expr = f"pmod(xxhash64(id), {shard_count(spark, num_edges, links_per_task)})"
    changed = num_edges > 0
    while changed:
        sharded = derive(forest.select("id", "root"), shard=shard_expr, is_hint="false")
        merged = (
            union_by_name([sharded, _parent_pointers(sharded)])
            .groupBy("shard")
            .applyInArrow(_union_shard, "id long, root long, moved boolean")
        )
        forest = materialize(merged, "forest")
        changed = forest.selectExpr("any(moved)").first()[0]
    return forest.select("id", "root")


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory, returning the sorted non-root ids and their roots (each component's smallest id)."""
    ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = ids[parents]
    return ids[ids != roots], roots[ids != roots]


def _parent_pointers(forest: DataFrame) -> DataFrame:
    """For each shard, look up the parent pointer of every non-root parent it references."""
    requests = forest.selectExpr("root AS id", "shard")
    pointers = forest.select("id", "root")
    lookups = aggregate(
        union_by_name([requests, pointers]),
        ["id"],
        root="min(root)",
        shards="collect_set(shard)",
    )
    return lookups.where("root IS NOT NULL").selectExpr(
        "id", "root", "explode(shards) AS shard", "true AS is_hint"
    )


def _union_shard(shard: pa.Table) -> pa.Table:
    ids, roots, is_hint = (
        column.to_numpy()
        for column in shard.sort_by("id").select(["id", "root", "is_hint"])
    )
    local_ids = ids[~is_hint]
    local_roots = roots[~is_hint]
    hint_indices = lookup_indices(ids[is_hint], local_roots)
    updated_parents = local_roots.copy()
    updated_parents[hint_indices >= 0] = roots[is_hint][hint_indices[hint_indices >= 0]]
    new_ids, new_roots = union_find(local_ids, updated_parents)
    changed = not (
        np.array_equal(new_ids, local_ids) and np.array_equal(new_roots, local_roots)
    )
    return pa.table(
        {"id": new_ids, "root": new_roots, "moved": np.full(len(new_ids), changed)}
    )
