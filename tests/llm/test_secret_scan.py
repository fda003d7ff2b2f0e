"""All credentials in these tests are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelstar.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_clashing_columns,
    get_physical_plan,
    with_clashing_columns,
)
from tests.llm.plain_scans import plain_secret_spans

ACCESS_KEY = "AKIA" + "Q7" * 8
RANDOM_TOKEN = "xK9mQ2vL8pR4tY7wZ3nB6cF1hJ5dG0sA"


def collect_secret_spans(spark, texts):
    return [
        list(map(tuple, spans))
        for spans in collect_by_id(find_secrets(documents(spark, texts)), "secrets")
    ]


def test_pattern_spans_match_reference_implementation(spark):
    rng = random.Random(2)
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "Secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "abc",
        "0f" * 6,
        "AKIA",
    ]
    texts = ["".join(rng.choices([*parts, ACCESS_KEY], k=40)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token: abcdefg",
        f"é password={'a1' * 12} " * 3000,
        "z" * 300_000 + ACCESS_KEY,
    ]
    actual = [
        [span for span in spans if not span[0].startswith("entropy")]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == list(map(plain_secret_spans, texts))


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_incremental_entropy_matches_per_window_recomputation(spark, characters):
    rng = random.Random(3)
    window_size = characters.window
    tokens = [
        "".join(rng.choices(characters.alphabet[:n_symbols], k=size))
        for n_symbols in (1, 3, 99)
        for size in (24, 25, 400)
    ]

    def entropy(text):
        return -sum(
            count / window_size * math.log2(count / window_size)
            for count in Counter(text).values()
        )

    expected = [
        max(
            entropy(token[i : i + window_size])
            for i in range(len(token) - window_size + 1)
        )
        for token in tokens
    ]
    entropy_df = documents(spark, [*tokens, "A1"]).withColumn(
        "peak", max_window_entropy(F.col("text"), characters)
    )
    assert collect_by_id(entropy_df, "peak") == pytest.approx(
        [*expected, None], abs=1e-6
    )


def test_entropy_finds_unlabelled_tokens_even_within_padding(spark):
    padded = "A" * 500 + RANDOM_TOKEN + "A" * 500
    texts = [
        f"é😀 {RANDOM_TOKEN}.",
        padded,
        "9F86D081884C7D659A2FEAA0C55AD015",
        "JBSW3DPEHPK7XQ2MZ4NV6TRY",
    ]
    assert collect_secret_spans(spark, texts) == [
        [("entropy_base64", 3, 35)],
        [("entropy_base64", 0, len(padded))],
        [("entropy_hex", 0, 32)],
        [("entropy_base32", 0, 24)],
    ]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    benign_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "2718281409563704951826",
        f"sha256-{RANDOM_TOKEN}",
        f"{RANDOM_TOKEN}EXAMPLE",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "org/2024/quick-brown-fox-jumps-9785",
        "Zq_3f2504e1-7b89-46dc-9a0c-0305e82c3301",
    ]
    assert all(
        collect_by_id(
            find_secrets(documents(spark, benign_texts), allow_list=[]), "secrets"
        )[:-1]
    )
    assert collect_secret_spans(spark, [*benign_texts, "password=example"]) == [
        []
    ] * len(benign_texts) + [[("assign", 0, 16)]]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{"0123abcd" * 5}"\ufeff and {ACCESS_KEY}\ufeff': '😀 [SECRET]"\ufeff and [SECRET]\ufeff',
        f"{RANDOM_TOKEN} é " * 1000: "[SECRET] é " * 1000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert collect_by_id(
        redact_secrets(find_secrets(documents(spark, list(cases)))), "text"
    ) == list(cases.values())


def test_scans_edge_case_tables_without_python_udfs(spark):
    input_df = with_clashing_columns(
        documents(spark, [ACCESS_KEY] * 3, [1, 1, None]), "secrets", "kind", "start"
    )
    redacted_df = redact_secrets(find_secrets(input_df))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(redacted_df))
    rows = redacted_df.collect()
    assert [row.text for row in rows] == ["[SECRET]"] * 3
    assert keeps_clashing_columns(rows)
    assert find_secrets(documents(spark, [])).collect() == []
