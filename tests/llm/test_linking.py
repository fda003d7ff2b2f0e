"""Tests for the LSH banding, tiled verification and union-find shared by the near-duplicate operators."""

import random
from collections import Counter

import numpy as np
import pytest

from keelstar.llm import banding, linking
from keelstar.llm.banding import Banding, find_shared_buckets
from keelstar.llm.components import connected_components
from keelstar.llm.linking import Similarity, similar_classes
from keelstar.llm.tasks import with_group_totals
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import brute_force_clusters, smallest_reachable


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(600)] + [
        (9999, leaf) for leaf in range(1000, 3000)
    ]
    edges += [(rng.randrange(-900, 0), rng.randrange(-900, 0)) for _ in range(600)] + [
        (5, 5),
        (2**63 - 1, -(2**63)),
    ]
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)) + edges[:9] + [(None, 1)], "a long, b long"
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(
        connected_components(edges_df, links_per_task=200)
    ) == sorted((node, root) for node, root in expected.items() if node != root)


def test_adds_group_totals_to_every_row(spark):
    input_df = spark.range(100).selectExpr("id", "least(id, 2) AS key")
    totals_df = with_group_totals(
        input_df, ["key"], "id", size=("sum", "1"), last=("max", "id")
    )
    assert Counter(collect_sorted_rows(totals_df, "key", "size", "last")) == {
        (0, 1, 0): 1,
        (1, 1, 1): 1,
        (2, 98, 99): 98,
    }


def test_finds_exactly_the_buckets_with_multiple_distinct_items(spark):
    def compute_signatures(contents, num_samples):
        return np.repeat(contents.to_numpy()[:, None], num_samples, axis=1)

    items_df = spark.range(3000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 2800) AS content"
    )
    buckets_df = find_shared_buckets(
        items_df.union(items_df), compute_signatures, Banding(bands=1, rows=2)
    )
    contents = dict(collect_sorted_rows(items_df))
    sizes = Counter(contents.values())
    assert {item for (item,) in collect_sorted_rows(buckets_df, "id")} == {
        item for item in contents if sizes[contents[item]] > 1
    }


def test_skewed_bucket_is_distributed_across_all_shards():
    postings = np.zeros(8000, banding._POSTING)
    postings["id"] = np.arange(8000)
    sizes = [
        len(block) // postings.itemsize
        for block in banding._partition_postings(postings, 16)["postings"].to_pylist()
    ]
    assert (sum(sizes), max(sizes) < 600) == (8000, True)


@pytest.mark.parametrize(
    "tile_bytes", [linking.TILE_BYTES, 400], ids=["one tile", "a grid of tiles"]
)
def test_clusters_match_brute_force_when_bucket_leader_has_no_matches(
    spark, monkeypatch, tile_bytes
):
    monkeypatch.setattr(linking, "TILE_BYTES", tile_bytes)
    rng = random.Random(2)
    contents = [
        *{bytes(sorted(rng.sample(range(15), 6))) for _ in range(400)},
        bytes([200]),
    ]

    def make_constant_signatures(batch, num_samples):
        return np.zeros((len(batch), num_samples), int)

    def extract_features(content):
        return np.frombuffer(content, np.uint8), np.ones(len(content))

    items_df = spark.createDataFrame(
        list(enumerate(contents)), "id long, content binary"
    )
    actual = dict(
        collect_sorted_rows(
            similar_classes(
                items_df,
                Similarity(
                    make_constant_signatures, extract_features, Banding(1, 1), 5 / 7
                ),
            )
        )
    )
    expected = brute_force_clusters(
        list(map(set, contents)), lambda a, b: len(a & b) >= 5
    )
    assert [actual.get(item, item) for item in range(len(contents))] == expected
    assert 3 < len(set(expected)) < 100
