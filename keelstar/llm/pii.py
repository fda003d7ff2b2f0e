"""Detect PII with a conditional random field (CRF) over word shapes.

Regex patterns detect fixed-format values. The CRF tags every line and adds what they miss, such as national phone
numbers, mistyped card numbers, IPv6 and obfuscated e-mail addresses, social security numbers and names after a title.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.llm.arrays import lengths_to_offsets, run_start_mask
from keelstar.llm.crf import LinearChainCrf
from keelstar.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    is_plausible,
    find_pattern_spans,
)
from keelstar.llm.spans import redact
from keelstar.llm.tasks import make_text_udf, sanitize_text
from keelstar.llm.word_shapes import Tokens

# Decoding is vectorized across the lines of a slice, so a slice should contain thousands of lines.
_SLICE_BYTES = 1024 * 1024
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with BIO labels: 0 is outside, ``2n + 1`` begins a ``kinds[n]`` span, ``2n + 2`` continues it."""

    kinds: tuple[str, ...]
    field: LinearChainCrf

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans in each text, using the highest-scoring label sequence for each line."""
        tokens = Tokens.of(texts)
        labels = self.field.decode(tokens.features, tokens.line_lengths)
        kind_ids = (labels - 1) // 2
        is_boundary = run_start_mask(kind_ids) | (labels % 2 == 1)
        is_boundary[lengths_to_offsets(tokens.line_lengths)[:-1]] = True
        boundaries = np.append(np.flatnonzero(is_boundary), len(labels))
        is_span = kind_ids[boundaries[:-1]] >= 0
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for first, last in zip(boundaries[:-1][is_span], boundaries[1:][is_span] - 1):
            span = Span(
                self.kinds[kind_ids[first]],
                int(tokens.starts[first]),
                int(tokens.ends[last]),
            )
            spans[tokens.rows[first]].append(span)
        return spans


def train_tagger(labelled: DataFrame, max_rows: int = 5000) -> Tagger:
    """Train a tagger on a small table of short ``text`` rows and their ``spans`` (kind, start, end).

    At most ``max_rows`` rows, sampled by text hash, are collected to the driver. Null texts are treated as empty.
    Null spans and spans with a null field are ignored. A table without spans gives a tagger that detects nothing.
    """
    examples = labelled.select(sanitize_text("text").alias("text"), "spans")
    table = examples.orderBy(F.xxhash64("text"), "spans").limit(max_rows).toArrow()
    annotations = [
        (row, Span(span["kind"], span["start"], span["end"]))
        for row, spans in enumerate(table["spans"].to_pylist())
        for span in spans or []
        if span and None not in span.values()
    ]
    kinds = tuple(sorted({span.kind for _, span in annotations}))
    tokens = Tokens.of(table["text"].combine_chunks())
    labels = np.zeros(len(tokens.rows), np.int64)
    for row, span in annotations:
        row_tokens = np.arange(*np.searchsorted(tokens.rows, [row, row + 1]))
        span_tokens = row_tokens[
            (tokens.starts[row_tokens] < span.end)
            & (tokens.ends[row_tokens] > span.start)
        ]
        labels[span_tokens] = 2 * kinds.index(span.kind) + 2
        labels[span_tokens[:1]] -= 1
    return Tagger(
        kinds,
        LinearChainCrf.fit(
            tokens.features, tokens.line_lengths, labels, 2 * len(kinds) + 1
        ),
    )


def find_pii(docs: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """Add or replace a ``pii`` column with the spans (kind, start, end, by_pattern) detected in each full text.

    All regex matches are included. A tagged span is added if it is plausible for its kind and overlaps no match.
    Offsets are zero-based code point positions with exclusive ends. Spans are ordered by kind (email, ip, card,
    phone, then the tagger's other kinds), then by start.

    Null and empty texts have no spans. Rows are processed independently, without a shuffle, so duplicate rows and
    nulls in other columns pass through unchanged.
    """
    kinds = list(dict.fromkeys([*PATTERN_KINDS, *tagger.kinds]))

    def merge_findings(text: str, tagged: list[Span]) -> list[tuple]:
        matched = find_pattern_spans(text)
        is_matched = np.zeros(len(text), bool)
        for span in matched:
            is_matched[span.start : span.end] = True
        non_overlapping = (
            span for span in tagged if not is_matched[span.start : span.end].any()
        )
        added = [
            (*span, False)
            for span in non_overlapping
            if is_plausible(span.kind, text[span.start : span.end])
        ]
        return sorted(
            [(*span, True) for span in matched] + added,
            key=lambda span: (kinds.index(span[0]), span[1]),
        )

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(merge_findings, texts.to_pylist(), tagger.tag(texts))),
            pa.list_(_FINDING_ARROW_TYPE),
        )

    return docs.withColumn(
        "pii",
        make_text_udf(docs.sparkSession, scan, _FINDINGS_SCHEMA, _SLICE_BYTES)(
            text_column
        ),
    )


def redact_pii(
    docs: DataFrame, text_column: str = "text", replacement: str = "[PRIVATE]"
) -> DataFrame:
    """Redact the spans added by ``find_pii``. Overlapping spans are merged; null texts stay null."""
    return redact(docs, "pii", text_column, replacement)
