import random

import pyarrow as pa
import pytest

from keelstar.llm.line_dedup import BANDING, dedup_lines, signatures
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    brute_force_clusters,
    documents,
    replace_random_words,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)


def shingles(line):
    return {line[i : i + 5] for i in range(max(len(line) - 4, 1))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_signature_agreement_approximates_jaccard_similarity():
    rng = random.Random(1)
    line = random_text(rng, 40)
    variants = [
        replace_random_words(rng, line, num_edits) for num_edits in (0, 2, 10, 40)
    ]
    base_signature, *variant_signatures = signatures(
        pa.array([line, *variants]), 4000, 5
    )
    expected = [jaccard(shingles(line), shingles(variant)) for variant in variants]
    assert [
        (base_signature == signature).mean() for signature in variant_signatures
    ] == pytest.approx(expected, abs=0.03)


def test_banding_has_high_recall_at_threshold():
    rng = random.Random(2)
    pairs = [
        (line, replace_random_words(rng, line, 2))
        for line in (random_text(rng, 30) for _ in range(3000))
    ]
    left_lines, right_lines = zip(
        *(pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) <= 0.82)
    )
    left_buckets, right_buckets = (
        BANDING.buckets(signatures(pa.array(lines), BANDING.samples, 5))
        for lines in (left_lines, right_lines)
    )
    assert len(left_lines) > 500
    assert (
        (left_buckets == right_buckets).any(axis=1).mean()
        >= BANDING.recall(0.8) - 0.01
        > 0.98
    )


def test_keeps_first_line_of_each_brute_force_cluster(spark):
    rng = random.Random(3)
    originals = [random_text(rng, rng.randint(8, 60)) for _ in range(50)]
    lines = [
        replace_random_words(rng, rng.choice(originals), rng.choice([0, 1, 1, 2, 6]))
        for _ in range(400)
    ]
    lines += [
        replace_random_words(rng, max(originals, key=len), 1) for _ in range(192)
    ] + ["ok", "ok", "oK", "😀"] * 2
    rng.shuffle(lines)
    cluster_ids = brute_force_clusters(
        list(map(shingles, lines)), lambda a, b: jaccard(a, b) >= 0.8
    )
    doc_ranges = [range(start, start + 6) for start in range(0, len(lines), 6)]
    texts = ["\n".join(lines[i] for i in doc_range) for doc_range in doc_ranges]
    expected = [
        "\n".join(lines[i] for i in doc_range if cluster_ids[i] == i)
        for doc_range in doc_ranges
    ]
    assert collect_by_id(dedup_lines(documents(spark, texts)), "text") == expected


def test_handles_edge_case_inputs(spark):
    long_line = random_text(random.Random(4), 40_000)
    cases = [
        (None, "no id", "no id", 1, 0),
        (1, None, None, 0, 0),
        (2, "", "", 1, 0),
        (3, "menu\n\n \r\nmenu\nbody\n", "menu\n\n \r\nbody\n", 6, 1),
        (4, "menu\nno id", "", 2, 2),
        (5, "twice\nmenu", "twice", 2, 1),
        (5, "twice\nmenu", "twice", 2, 1),
        (6, long_line, long_line, 1, 0),
        (
            7,
            f"{long_line} and more\n" + "x\n" * 20_000 + "end",
            "x\nend",
            20_002,
            20_000,
        ),
    ]
    input_df = documents(
        spark, [case[1] for case in cases], [case[0] for case in cases]
    )
    rows = (
        dedup_lines(with_clashing_columns(input_df, "n_lines", "positions", "staying"))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text, row.n_lines, row.n_removed) for row in rows] == [
        (c[0], *c[2:]) for c in cases
    ]
    assert keeps_clashing_columns(rows)


def test_handles_empty_input(spark):
    assert collect_sorted_rows(dedup_lines(documents(spark, []))) == []
