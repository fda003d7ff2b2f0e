import math

import numpy as np
import pytest

from keelstar.llm import top_k
from keelstar.llm.top_k import BlockIndex, quantize, search_top_k
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import embeddings, with_clashing_columns


def brute_force_top_k(weights, query_ids, k):
    scores = weights @ weights.T
    rows = []
    for query_id in query_ids:
        candidates = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores[query_id])
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    "values_per_task", [top_k.VALUES_PER_TASK, 300], ids=["one query group", "many"]
)
@pytest.mark.parametrize("spread", [1, 1 / 256], ids=["distinct scores", "many ties"])
def test_top_k_matches_brute_force(spark, monkeypatch, values_per_task, spread):
    monkeypatch.setattr(top_k, "VALUES_PER_TASK", values_per_task)
    vectors = np.random.default_rng(1).normal(0, spread, (900, 6)).astype(np.float32)
    corpus_df = quantize(embeddings(spark, vectors))
    result_df = search_top_k(
        corpus_df, corpus_df.where("vec_id % 7 = 0"), k=5, block_size=4
    )
    weights = np.floor(256 * vectors.astype(float)).astype(int)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        weights, range(0, 900, 7), 5
    )


def test_prunes_most_blocks_when_adjacent_ids_have_similar_vectors():
    rng = np.random.default_rng(2)
    weights = np.repeat(rng.integers(-100, 100, (100, 16)), 32, axis=0) + rng.integers(
        -3, 4, (3200, 16)
    )
    index = BlockIndex(np.arange(3200), weights, 32)
    query_ids = np.arange(0, 3200, 50)
    actual = list(
        zip(*index.search(query_ids, weights[query_ids], 5, exclude_self=True))
    )
    assert actual == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(weights, query_ids, 5)
    ]
    assert index.blocks_scored < 0.05 * index.blocks * len(query_ids)


def test_scores_stay_exact_beyond_double_precision():
    for magnitude in (2**29, 2**31):
        weights = np.array([[magnitude, 1], [magnitude, 0], [magnitude, 1]])
        _, ids, scores = BlockIndex(np.arange(3), weights, 2).search(
            np.array([0]), weights[:1], 2, exclude_self=True
        )
        assert (ids.tolist(), scores.tolist()) == (
            [2, 1],
            [magnitude**2 + 1, magnitude**2],
        )


def test_handles_edge_case_vectors_and_tables(spark):
    vectors = [
        [1, 1],
        None,
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [],
        [-1],
        [2, 0],
        [3, 0],
        [5, 5],
        [1e30, 0],
    ]
    input_df = embeddings(spark, vectors, [0, 1, 2, 3, 4, 5, 6, 7, 7, None, 9])
    corpus_df = quantize(
        with_clashing_columns(
            input_df, "weights", "score", "rank", "query_id", "vector"
        )
    )
    result_df = search_top_k(corpus_df, corpus_df.where("vec_id = 0"), k=5)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 9, 2**63 - 1),
        (0, 2, 7, 2 * 256**2),
        (0, 3, 5, 0),
        (0, 4, 6, -(256**2)),
    ]

    empty_df = quantize(embeddings(spark, []))
    assert (
        search_top_k(empty_df, corpus_df, k=5).collect()
        == search_top_k(corpus_df, empty_df, k=5).collect()
        == []
    )
