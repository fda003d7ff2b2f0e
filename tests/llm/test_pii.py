"""All names, addresses and numbers in these tests are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from keelstar.llm.crf import PackedSequences, forward_backward, viterbi
from keelstar.llm.pii import find_pii, redact_pii, train_tagger
from keelstar.llm.pii_examples import generate_synthetic_examples
from keelstar.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
)
from tests.llm.plain_scans import plain_pii_spans

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def extract_pii_values(spark, tagger, texts):
    spans_per_doc = collect_by_id(find_pii(documents(spark, texts), tagger), "pii")
    return [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(texts, spans_per_doc)
    ]


def test_batched_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2, 5])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    packed = PackedSequences(lengths)
    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        weights = np.exp(
            emissions[np.arange(len(emissions)), paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        path_probs = weights / weights.sum()
        best_labels += list(paths[path_probs.argmax()])
        marginals += list(np.einsum("p,ptl->tl", path_probs, np.eye(3)[paths]))
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])

    assert (
        viterbi(scores[packed.order], transitions, packed).tolist()
        == np.array(best_labels)[packed.order].tolist()
    )
    actual_marginals, actual_transition_counts = forward_backward(
        scores[packed.order], transitions, packed
    )
    np.testing.assert_allclose(actual_marginals, np.array(marginals)[packed.order])
    np.testing.assert_allclose(actual_transition_counts, transition_counts)


def test_pattern_spans_match_reference_implementation():
    rng = random.Random(2)
    parts = [
        "a",
        "@",
        "b.c",
        ".",
        "-",
        " ",
        "+",
        "(",
        "\n",
        "😀",
        "1",
        "007",
        "255.",
        "256.",
        "1.2.",
        "4111111111111111",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=25))
        assert sorted(find_pattern_spans(text)) == sorted(plain_pii_spans(text))


def test_crf_detects_formats_not_covered_by_patterns(spark, tagger):
    cases = {
        "😀 You can reach us on (415) 555-0132 until noon.": [
            ("phone", "(415) 555-0132")
        ],
        "Her number is 212-555-0147, I think.": [("phone", "212-555-0147")],
        "The form listed 078-05-1120 under his name.": [("ssn", "078-05-1120")],
        "Seen from 2001:db8:85a3:1f:2b:8a2e:370:7334 today": [
            ("ip", "2001:db8:85a3:1f:2b:8a2e:370:7334")
        ],
        "Please ask Dr. Zoë Müller about it.": [("name", "Zoë Müller")],
        "Mail robin [at] example [dot] com or call": [
            ("email", "robin [at] example [dot] com")
        ],
        "Paid with 4111.1111.1111.1111 yesterday": [("card", "4111.1111.1111.1111")],
        "Mistyped as 4111111111111112 at first": [("card", "4111111111111112")],
        "+1 (415) 555-0132 or kim@example.org": [
            ("email", "kim@example.org"),
            ("phone", "+1 (415) 555-0132"),
        ],
    }
    assert extract_pii_values(spark, tagger, list(cases)) == list(cases.values())


def test_no_false_positives_on_lookalikes_or_edge_cases(spark, tagger):
    texts = [
        "Released on 2024-03-15 at 10:45 as version 2.10.3 for $1,299.00.",
        "Licensed under the General Public License, see pages 120-135.",
        "Neither 300.1.1.1 nor 41111111 is valid.",
        "Between 1990-1995 about 12 500 000 people visited New York City.",
        *EDGE_CASE_TEXTS,
    ]
    assert extract_pii_values(spark, tagger, texts) == [[]] * len(texts)


def test_span_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out = (
        generate_synthetic_examples(spark, 2500)
        .subtract(generate_synthetic_examples(spark))
        .collect()
    )
    expected = {
        (i, span.kind, span.start, span.end)
        for i, example in enumerate(held_out)
        for span in example.spans
    }
    tagged = tagger.tag(pa.array([example.text for example in held_out]))
    predicted = {(i, *span) for i, spans in enumerate(tagged) for span in spans}
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected), 400)


def test_learns_new_entity_type_from_few_examples_despite_invalid_rows(spark):
    rows = [
        (f"badge EMP-{number} issued", [("staff", 6, 15)])
        for number in range(10_000, 10_020)
    ]
    rows += [(None, None), ("plain words 12", [None, (None, 0, 1)])]
    custom_tagger = train_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert extract_pii_values(spark, custom_tagger, ["she lost EMP-73519 twice"]) == [
        [("staff", "EMP-73519")]
    ]


def test_empty_training_set_yields_only_pattern_matches(spark):
    untrained_tagger = train_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    assert extract_pii_values(spark, untrained_tagger, ["10.0.0.1 212-555-0147"]) == [
        [("ip", "10.0.0.1")]
    ]


def test_detects_pii_at_end_of_very_long_texts(spark, tagger):
    texts = [
        "word " * 30_000 + "212-555-0147",
        "a" * 300_000 + " x@example.org",
        "1" * 300_000 + ".1.1.1, 10.0.0.1",
    ]
    expected = [
        [("phone", "212-555-0147")],
        [("email", "x@example.org")],
        [("ip", "10.0.0.1")],
    ]
    assert extract_pii_values(spark, tagger, texts) == expected


def test_redaction_orders_spans_by_position_not_kind(spark, tagger):
    tagged_df = find_pii(
        documents(spark, ["Call 212-555-0147 or x@example.org today", None]), tagger
    )
    assert collect_by_id(redact_pii(tagged_df), "text") == [
        "Call [PRIVATE] or [PRIVATE] today",
        None,
    ]


def test_handles_duplicate_and_null_ids_clashing_columns_and_empty_input(spark, tagger):
    input_df = with_clashing_columns(
        documents(spark, ["x@example.org"] * 3, [1, 1, None]), "pii", "spans"
    )
    rows = find_pii(input_df, tagger).collect()
    assert [row.pii for row in rows] == [[("email", 0, 13, True)]] * 3
    assert keeps_clashing_columns(rows)
    assert find_pii(documents(spark, []), tagger).collect() == []
