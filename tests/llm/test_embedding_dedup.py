import math

import numpy as np

from keelstar import runtime
from keelstar.llm import embedding_dedup
from keelstar.llm.embedding_dedup import find_embedding_duplicates
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import embeddings, smallest_reachable, with_clashing_columns


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    normalized = normalize_vectors(vectors.astype(np.float32).astype(float))
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = smallest_reachable(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_finds_nearly_all_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals[:1500], 0.9501),
            rotate_to_cosine(rng, originals[1500:], 0.9499),
        ]
    )
    actual = np.array(
        collect_sorted_rows(
            find_embedding_duplicates(embeddings(spark, vectors.tolist())),
            "vec_id",
            "n_links",
        )
    )[:, 1]
    expected = np.array([n_links for _, n_links, _, _ in brute_force_dedup(vectors)])
    assert expected.sum() == 3000
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


def test_skewed_cluster_matches_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_BLOCK_VALUES", 1)
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(1200, 32)))
    chain = [originals[2:3]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.97))
    cluster = rotate_to_cosine(rng, np.repeat(originals[:1], 700, axis=0), 0.976)
    vectors = rng.permutation(
        np.vstack(
            [
                originals,
                cluster,
                np.repeat(cluster[:2], 100, axis=0),
                7 * originals[1:2],
                *chain,
            ]
        )
    )
    assert collect_sorted_rows(
        find_embedding_duplicates(embeddings(spark, vectors.tolist()))
    ) == brute_force_dedup(vectors)


def test_counts_heavily_duplicated_vector_without_broadcasts_and_removes_intermediate_files(
    spark, without_broadcasts, monkeypatch, tmp_path
):
    monkeypatch.setattr(runtime, "shared_folder", lambda _: tmp_path.as_uri())
    rng = np.random.default_rng(3)
    originals = normalize_vectors(rng.normal(size=(200, 32)))
    vectors = np.vstack(
        [
            originals,
            np.repeat(originals[:1], 200, axis=0),
            rotate_to_cosine(rng, originals[:20], 0.99),
        ]
    )
    assert collect_sorted_rows(
        find_embedding_duplicates(embeddings(spark, vectors.tolist()))
    ) == brute_force_dedup(vectors)
    assert len(list(tmp_path.iterdir())) == 1


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [math.inf, 1],
    ]
    vectors = [*invalid_vectors, [1e30, 0], [1e-30], [1, 0], [1, 0], [1, 0]]
    input_df = with_clashing_columns(
        embeddings(spark, vectors, [*range(11), 10, None]), "n_links", "kept", "vector"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(8)] + [
        (8, 2, 8, True),
        (9, 2, 8, False),
        (10, 2, 8, False),
    ]
    assert collect_sorted_rows(find_embedding_duplicates(input_df)) == expected


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
