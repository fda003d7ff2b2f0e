import random
from collections import Counter

import numpy as np
import pytest

from keelstar.llm.arrays import mix64
from keelstar.llm.near_dedup import smoothed_idf, find_near_duplicates, weighted_minhash
from tests.llm.corpus import (
    collect_by_id,
    brute_force_clusters,
    documents,
    replace_random_words,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)


def tf_idf(texts):
    shingle_counts = [
        Counter(zip(*(text.split()[shift:] for shift in range(5)))) for text in texts
    ]
    doc_frequencies = Counter(
        shingle for counts in shingle_counts for shingle in counts
    )
    idf = {
        shingle: float(smoothed_idf(frequency, len(texts)))
        for shingle, frequency in doc_frequencies.items()
    }
    return [
        {shingle: count * idf[shingle] for shingle, count in counts.items()}
        for counts in shingle_counts
    ]


def weighted_jaccard(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection and intersection / (
        sum(a.values()) + sum(b.values()) - intersection
    )


def test_minhash_agreement_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    shingles = mix64(np.arange(1, 601))
    weights = rng.gamma(1, 3, 600)
    signature = weighted_minhash(shingles, weights, 4000)
    for other_weights in (
        weights,
        2 * weights,
        weights[:400],
        weights * rng.uniform(0.5, 1.5, 600),
        rng.gamma(1, 3, 600),
    ):
        agreement = (
            signature
            == weighted_minhash(shingles[: len(other_weights)], other_weights, 4000)
        ).mean()
        assert agreement == pytest.approx(
            weighted_jaccard(dict(enumerate(weights)), dict(enumerate(other_weights))),
            abs=0.03,
        )


def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    originals = [random_text(rng, rng.randint(60, 200)) for _ in range(30)]
    originals += [f"{random_text(rng, 9)} " * 12 + "end" for _ in range(3)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.choice([0, 1, 1, 2, 3, 9]))
        for _ in range(200)
    ]
    common_text = random_text(rng, 250)
    texts += [
        replace_random_words(rng, common_text, rng.choice([0, 1, 2, 4]))
        for _ in range(100)
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(
        tf_idf(texts), lambda a, b: weighted_jaccard(a, b) >= 0.8
    )
    assert (
        collect_by_id(find_near_duplicates(documents(spark, texts)), "class_id")
        == expected
    )
    assert 40 < len(set(expected)) < 250


def test_idf_downweights_shared_boilerplate(spark):
    rng = random.Random(3)
    boilerplate = random_text(rng, 200)
    texts = [f"{boilerplate} {random_text(rng, 20)}" for _ in range(60)]
    unweighted = [dict.fromkeys(shingles, 1) for shingles in tf_idf(texts)]
    assert weighted_jaccard(*unweighted[:2]) > 0.8
    assert all(collect_by_id(find_near_duplicates(documents(spark, texts)), "kept"))


def test_finds_near_duplicates_in_large_and_small_clusters(spark):
    rng = random.Random(4)
    rare_text = random_text(rng, 200)
    common_text = random_text(rng, 200)
    texts = [
        rare_text,
        replace_random_words(rng, rare_text, 4),
        common_text,
        *(replace_random_words(rng, common_text, 4) for _ in range(80)),
    ]
    texts += [
        replace_random_words(rng, common_text, 30),
        *(random_text(rng, 8) for _ in range(9000)),
    ]
    cluster_ids = collect_by_id(
        find_near_duplicates(documents(spark, texts)), "class_id"
    )
    assert cluster_ids == [0] * 2 + [2] * 81 + list(range(83, len(texts)))


def test_handles_edge_case_inputs(spark):
    prefix, suffix, other_suffix = (
        random_text(random.Random(seed), 30_000) for seed in range(3)
    )
    cases = [
        (None, "few words", None, True),
        (1, None, 1, True),
        (2, "", 1, False),
        (3, "Few, WORDS!", 3, True),
        (4, "few words", 3, False),
        (5, "words few", 5, True),
        (5, "words few", 5, True),
        (6, "!!!", 6, True),
        (7, "???", 7, True),
        (8, "???", 7, False),
        (9, f"{prefix} {suffix}", 9, True),
        (10, f"{prefix} {other_suffix}", 10, True),
        (11, f"preface {prefix} {suffix}", 9, False),
    ]
    input_df = documents(
        spark, [case[1] for case in cases], [case[0] for case in cases]
    )
    rows = (
        find_near_duplicates(with_clashing_columns(input_df, "class_id", "kept"))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text, row.class_id, row.kept) for row in rows] == cases
    assert keeps_clashing_columns(rows)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
