"""Grade toxicity by cumulative-link ordinal regression over sparse text features.

A text's score is the weighted sum of its features, and ``P(grade > k) = sigmoid(score - thresholds[k])``. All
grades share the weights and differ only in their ordered thresholds. Terms are words and word stems. Each has
two features: presence and density. Density helps distinguish abusive usage from an incidental mention.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_parent_indices,
    lookup_indices,
)
from keelstar.llm.optimize import minimize
from keelstar.llm.tasks import materialize, make_text_udf
from keelstar.llm.text import Words
from keelstar.operators.frames import aggregate

# Coordinate (COO) format: the row indices, column indices and values of the nonzero entries.
SparseMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]

_STEM_LENGTHS = (4, 5, 7)
# Density is the square root of a term's count per this many words. Shorter texts are treated as this length.
_PASSAGE_WORDS = 200
# Feature selection: a term's minimum fraction of toxic examples and minimum log-likelihood ratio to the base rate.
_MIN_TOXIC_FRACTION = 0.3
_MIN_TERM_SUPPORT = 5
# When deriving grades from binary labels, a term is abusive if at least this fraction of its examples are positive.
_ABUSIVE_TERM_THRESHOLD = 0.95
_SLICE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with term hashes, feature weights and increasing thresholds between adjacent ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        rows, columns, values = _build_features(
            *_known_term_densities(texts, self.terms)
        )
        scores = np.bincount(rows, values * self.weights[columns], len(texts))
        return -np.diff(
            _sigmoid(scores[:, None] - _with_infinite_bounds(self.thresholds))
        )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "grade",
    split_flags_into: int = 1,
    max_examples: int = 30_000,
    max_terms: int = 8192,
    penalty: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit a severity model to integer grades, where 0 is clean and higher grades are more severe.

    Spark counts terms across the examples and selects those most associated with toxicity. Only the sparse
    rows for these terms are collected to the driver for fitting. Labels with a null id, a null or negative
    grade, or no matching document are ignored. Examples are deduplicated by id and by text, keeping the
    highest grade. With no examples, the model predicts every text as clean.

    Args:
        split_flags_into: for binary labels, split the positive examples into up to this many
            grades by their number of distinct abusive terms.
        max_examples: the maximum number of labels to train on, sampled by a hash of the id.
        penalty: the L1 (lasso) penalty. Weights are non-negative, so one word cannot offset another's toxicity.
    """
    spark = docs.sparkSession
    examples = _sample_training_examples(
        docs, labels, grade_column, max_examples, id_column, text_column
    )
    terms = _select_predictive_terms(examples, max_terms)

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, *fields = _known_term_densities(texts, terms)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [to_list_array(values, offsets) for values in fields],
            ["numbers", "densities"],
        )

    return_type = "struct<numbers: array<bigint>, densities: array<double>>"
    vectorized = examples.withColumn(
        "row", make_text_udf(spark, vectorize, return_type, _SLICE_BYTES)("text")
    )
    table = (
        vectorized.select("text_hash", "grade", "row.*").toArrow().sort_by("text_hash")
    )
    (term_ids, offsets), targets = (
        from_list_array(table["numbers"]),
        table["grade"].to_numpy(),
    )
    rows = lengths_to_parent_indices(np.diff(offsets))
    if targets.max(initial=0) == 1:
        targets = _flags_to_grades(rows, term_ids, targets, split_flags_into)
    grades, levels = np.unique(targets, return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            terms,
            np.zeros(2 * len(terms)),
            np.empty(0),
            np.array([targets.max(initial=0)]),
        )
    features = _build_features(rows, term_ids, from_list_array(table["densities"])[0])
    return SeverityModel(
        terms, *fit_cumulative_link(features, levels, 2 * len(terms), penalty), grades
    )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add each full text's expected ``severity``, most likely ``grade``, ``toxic_probability`` and ``toxic`` flag.

    A text is toxic if the probability of a grade above 0 is at least ``threshold``. Ties go to the lower
    grade. Null and empty texts score the same as any text with no known terms. Existing columns with these
    names are replaced; other columns and duplicate rows pass through. No shuffle is required.
    """

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.grade_probabilities(texts)
        predicted_grades = model.grades[probabilities.argmax(axis=1)].astype(np.int32)
        columns = [
            probabilities @ model.grades,
            predicted_grades,
            probabilities @ (model.grades > 0),
        ]
        return pa.StructArray.from_arrays(
            columns, ["severity", "grade", "toxic_probability"]
        )

    return_type = "struct<severity: double, grade: int, toxic_probability: double>"
    prediction = make_text_udf(docs.sparkSession, predict, return_type, _SLICE_BYTES)(
        text_column
    )
    scored = docs.withColumns(
        {name: prediction[name] for name in ("severity", "grade", "toxic_probability")}
    )
    return scored.withColumn("toxic", F.col("toxic_probability") >= threshold)


def fit_cumulative_link(
    features: SparseMatrix,
    levels: np.ndarray,
    num_features: int,
    penalty: float,
    steps: int = 300,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a cumulative-link model to ordinal levels 0, 1, ... and return its weights and thresholds."""
    (rows, columns, values), num_thresholds = features, levels.max()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:num_features], np.cumsum(params[num_features:])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, thresholds = unpack_params(params)
        scores = np.bincount(rows, values * weights[columns], len(levels))
        bounds = _with_infinite_bounds(thresholds)
        p_at_least = _sigmoid(scores - bounds[levels])
        p_above = _sigmoid(scores - bounds[levels + 1])
        gap_term = 1 / np.expm1(np.diff(bounds))[levels]
        bound_grad = np.bincount(levels, 1 - p_at_least + gap_term, num_thresholds + 2)
        bound_grad -= np.bincount(levels + 1, p_above + gap_term, num_thresholds + 2)
        weight_grad = (
            np.bincount(
                columns, values * (p_at_least + p_above - 1)[rows], num_features
            )
            + penalty
        )
        return np.concatenate(
            [weight_grad, np.cumsum(bound_grad[num_thresholds:0:-1])[::-1]]
        )

    # The parameter vector holds the weights, the first threshold, and positive increments to the later thresholds.
    initial_params = np.concatenate([np.zeros(num_features), np.ones(num_thresholds)])
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(num_thresholds - 1, 0.01)]
    )
    return unpack_params(
        minimize(compute_gradient, initial_params, steps, rate=0.3, floor=lower_bounds)
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    grades = labels.select(
        F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")
    )
    sampled = (
        grades.where("id IS NOT NULL AND grade >= 0")
        .orderBy(F.xxhash64("id"), "grade")
        .limit(max_examples)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    per_id = aggregate(
        texts.join(F.broadcast(sampled), "id"),
        ["id"],
        text="min(text)",
        grade="max(grade)",
    )
    deduplicated = aggregate(per_id, ["text"], grade="max(grade)")
    return materialize(
        deduplicated.withColumn("text_hash", F.xxhash64("text")), "examples"
    )


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    def extract_terms(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_terms(texts)
        return to_list_array(hashes.ravel(), offsets * hashes.shape[1])

    term_hashes = make_text_udf(
        examples.sparkSession, extract_terms, "array<bigint>", _SLICE_BYTES
    )("text")
    doc_terms = examples.select(
        "grade", F.explode(F.array_distinct(term_hashes)).alias("term")
    )
    counts = materialize(
        aggregate(
            doc_terms,
            ["term"],
            toxic="count_if(grade > 0)",
            clean="count_if(grade = 0)",
        ),
        "terms",
    )
    base_rate = counts.selectExpr(
        "coalesce((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5)"
    ).first()[0]
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * F.log(toxic_rate / base_rate) + F.coalesce(
        clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    predictive_terms = counts.where(
        (toxic_rate >= max(_MIN_TOXIC_FRACTION, base_rate)) & (llr >= _MIN_TERM_SUPPORT)
    )
    top_terms = predictive_terms.orderBy(llr.desc(), "term").limit(max_terms)
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _flags_to_grades(
    rows: np.ndarray, columns: np.ndarray, flags: np.ndarray, num_grades: int
) -> np.ndarray:
    """Assign grade 0 to clean examples and grade positive examples by the quantile of their abusive term count."""
    is_abusive = np.bincount(
        columns, flags[rows]
    ) >= _ABUSIVE_TERM_THRESHOLD * np.bincount(columns)
    abusive_counts = np.bincount(rows, is_abusive[columns], len(flags))
    bin_edges = np.quantile(
        abusive_counts[flags > 0], np.arange(1, num_grades) / num_grades
    )
    return flags * (1 + np.searchsorted(bin_edges, abusive_counts))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of term hashes with one row per word, and each text's row offset."""
    words = Words.of(texts)
    return (
        np.column_stack([words.hashes(), *map(words.stem_hashes, _STEM_LENGTHS)]).view(
            np.int64
        ),
        words.offsets,
    )


def _known_term_densities(texts: pa.Array, vocabulary: np.ndarray) -> SparseMatrix:
    """Return a sparse matrix of vocabulary term densities, sorted by text and then by term index."""
    hashes, offsets = _hash_terms(texts)
    term_ids = lookup_indices(vocabulary, hashes.ravel())
    hits = np.flatnonzero(term_ids >= 0)
    num_terms = max(len(vocabulary), 1)
    text_indices = np.searchsorted(offsets, hits // hashes.shape[1], "right") - 1
    flat_indices, counts = np.unique(
        text_indices * num_terms + term_ids[hits], return_counts=True
    )
    rows, term_ids = np.divmod(flat_indices, num_terms)
    return (
        rows,
        term_ids,
        np.sqrt(counts / np.maximum(np.diff(offsets)[rows] / _PASSAGE_WORDS, 1)),
    )


def _build_features(
    rows: np.ndarray, term_ids: np.ndarray, densities: np.ndarray
) -> SparseMatrix:
    return (
        np.tile(rows, 2),
        np.append(2 * term_ids, 2 * term_ids + 1),
        np.append(np.ones(len(rows)), densities),
    )


def _with_infinite_bounds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
