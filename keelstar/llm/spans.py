"""Find and replace text spans with built-in Spark functions, in time roughly linear in the text length."""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstar.llm.tasks import sanitize_text

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, value: string>>"
_SCAN_BLOCK_SIZE = 128


def redact(
    docs: DataFrame, spans_column: str, text_column: str, replacement: str
) -> DataFrame:
    """Replace the spans (start, end) in each text, merging overlaps. Texts without spans are unchanged."""
    bounds = F.transform(
        spans_column,
        lambda span: F.struct(span.start.alias("start"), span.end.alias("end")),
    )
    text = F.col(text_column)
    spans = F.sort_array(bounds)

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips one leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(replacement)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(utf32))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # UTF-32 allows constant-time indexing, whereas UTF-8 would be scanned from the start for every span.
    utf32_text = F.encode(sanitize_text(text_column), "UTF-32")
    running_max_ends = _prefix_scan(
        F.transform(spans, lambda span: span.end), F.greatest
    )
    redacted = let(
        utf32_text,
        lambda utf32: let(
            running_max_ends, lambda max_ends: replace_spans(utf32, max_ends)
        ),
    )
    return docs.withColumn(
        text_column, F.when(F.size(spans_column) > 0, redacted).otherwise(text)
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return regex matches with their offsets, computed from the lengths of the matches and the gaps between them."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = _prefix_scan(segment_lengths, operator.add)
        spans = F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(end - F.length(value), end, value),
        )
        return (
            F.when(F.size(matches) > 0, spans).otherwise(F.array()).cast(_SPANS_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of a non-empty array, in small blocks because each append copies the array."""

    def reduce_values(values: Column) -> Column:
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda acc, value: combine(acc, value)
        )

    def append_total(totals: Column, value: Column) -> Column:
        return F.array_append(totals, combine(F.element_at(totals, -1), value))

    def scan_array(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_BLOCK_SIZE))

        def scan_block(start: Column, prev_totals: Column) -> Column:
            seeded_scan = F.aggregate(
                F.slice(values, start, _SCAN_BLOCK_SIZE),
                F.array(reduce_values(prev_totals)),
                append_total,
            )
            return F.slice(seeded_scan, 2, _SCAN_BLOCK_SIZE)

        def concat_block_scans(totals: Column) -> Column:
            return F.flatten(
                F.transform(
                    starts,
                    lambda start, block: scan_block(start, F.slice(totals, 1, block)),
                )
            )

        return let(
            F.transform(
                starts,
                lambda start: reduce_values(F.slice(values, start, _SCAN_BLOCK_SIZE)),
            ),
            concat_block_scans,
        )

    return let(numbers, scan_array)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside lambdas, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), body)[0]
