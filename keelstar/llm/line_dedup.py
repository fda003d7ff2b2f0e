"""Remove exact and near-duplicate lines across a corpus using MinHash over character shingles."""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstar.llm.arrays import hash_multipliers, run_start_mask, text_slices
from keelstar.llm.banding import Banding
from keelstar.llm.linking import Similarity, similar_classes
from keelstar.llm.tasks import materialize_with_cleanup
from keelstar.llm.text import code_points
from keelstar.operators.frames import aggregate, derive

# A pair is a candidate with probability 0.992 at a similarity of 0.8, and 0.9995 at 0.85.
BANDING = Banding(bands=16, rows=6)

# Every hash function rescans a slice's shingles, so slices should fit in the L1/L2 CPU cache.
_SLICE_BYTES = 96 * 1024


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    banding: Banding = BANDING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each text, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared without normalisation. Two lines match if the Jaccard similarity of
    their character shingles is at least ``threshold``; a line shorter than a shingle matches only exact duplicates.
    One line per connected component is kept across the corpus: the first by document id, then by position.

    Blank lines are always kept. A null text stays null and has no lines, and a text with every line removed becomes
    empty. Each input row produces one output row. Null ids sort first; rows with the same id and text count as one
    document and get the same result. Existing ``n_lines`` and ``n_removed`` columns are replaced; others are preserved.
    """
    text = F.col(text_column).cast("string")
    doc_key = F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")
    ).alias("document")
    # Hash the text before splitting it; otherwise Spark would recompute the hash for every line.
    keyed = docs.select(doc_key, text.alias("text"))
    exploded = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("position", "content")
    )
    occurrences = exploded.where(_is_non_blank(F.col("content"))).withColumn(
        "id", F.xxhash64("content")
    )

    signature_fn = partial(signatures, shingle_size=shingle_size)
    feature_fn = partial(_shingle_set, shingle_size=shingle_size)
    lines = occurrences.select("id", "content")
    similarity = Similarity(signature_fn, feature_fn, banding, threshold)
    clusters = materialize_with_cleanup(
        docs.sparkSession, partial(similar_classes, lines, similarity), "line-classes"
    )

    rows = docs.select(doc_key, F.struct("*").alias("row"))
    joined = rows.join(
        _first_occurrence_positions(occurrences, clusters).hint("shuffle_hash"),
        "document",
        "left",
    )
    return _rebuild_documents(
        joined, docs.drop("n_lines", "n_removed").columns, text_column
    )


def signatures(lines: pa.Array, samples: int, shingle_size: int) -> np.ndarray:
    """Compute each line's MinHash signature: its minimum shingle hash under each of ``samples`` hash functions."""
    min_hashes = np.empty((samples, len(lines)), np.uint32)
    multipliers = hash_multipliers(samples).astype(np.uint32)
    for row_slice in text_slices(lines, _SLICE_BYTES):
        char_codes, offsets = code_points(
            pc.utf8_rpad(lines[row_slice], shingle_size, "\n")
        )
        shingles = _rolling_hashes(char_codes, shingle_size)
        starts = offsets[:-1]
        # Replace windows that overrun the end of a line with its first shingle, which does not affect the minimum.
        for overrun in range(1, shingle_size + 1):
            shingles[offsets[1:] - overrun] = shingles[starts]
        hashed = np.empty_like(shingles)
        for sample, multiplier in enumerate(multipliers):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=hashed),
                starts,
                out=min_hashes[sample, row_slice],
            )
    return min_hashes.T


def _shingle_set(line: str, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    char_codes = np.frombuffer(
        line.ljust(shingle_size, "\n").encode("utf-32-le"), np.uint32
    )
    shingles = np.correlate(char_codes, _position_multipliers(shingle_size))
    shingles.sort()
    shingles = shingles[run_start_mask(shingles)]
    return shingles, np.ones(len(shingles))


def _rolling_hashes(char_codes: np.ndarray, size: int) -> np.ndarray:
    """Return an odd 32-bit hash of the window starting at each character."""
    hashes = np.zeros_like(char_codes)
    for shift, multiplier in enumerate(_position_multipliers(size).astype(np.uint32)):
        hashes[: len(char_codes) - shift] += char_codes[shift:] * multiplier
    hashes ^= hashes >> 15
    return hashes | 1


@cache
def _position_multipliers(size: int) -> np.ndarray:
    return hash_multipliers(size)


def _first_occurrence_positions(
    occurrences: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return, per document, the positions of lines that are the first occurrence in their duplicate cluster."""
    # Adaptive query execution handles join skew from frequent lines, and partial aggregation combines their
    # duplicates before the next shuffle.
    clustered = derive(
        occurrences.join(clusters.hint("shuffle_hash"), "id", "left"),
        root="coalesce(root, id)",
    )
    first_occurrences = aggregate(
        clustered, ["root"], first="min(struct(document, position))"
    ).select("first.*")
    return aggregate(
        first_occurrences, ["document"], positions="collect_list(position)"
    )


def _rebuild_documents(
    joined: DataFrame, columns: list[str], text_column: str
) -> DataFrame:
    original_text = F.col("row")[text_column].cast("string")
    lines = F.col("lines")
    blank_positions = F.array_compact(
        F.transform(
            lines, lambda line, position: F.when(~_is_non_blank(line), position)
        )
    )
    with_lines = joined.withColumn("lines", F.split(original_text, "\n"))
    with_retained_positions = with_lines.withColumn(
        "staying",
        F.sort_array(F.concat(F.coalesce("positions", F.array()), blank_positions)),
    )
    text = F.array_join(
        F.transform("staying", lambda position: F.get(lines, position)), "\n"
    )
    return with_retained_positions.select(
        *[
            (text if name == text_column else F.col("row")[name]).alias(name)
            for name in columns
        ],
        F.expr("CAST(coalesce(array_size(lines), 0) AS long) AS n_lines"),
        F.expr(
            "CAST(coalesce(array_size(lines) - array_size(staying), 0) AS long) AS n_removed"
        ),
    )


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r")) != ""
