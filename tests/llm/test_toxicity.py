import random

import numpy as np
import pytest

from keelstar.llm.toxicity import fit_cumulative_link, fit_severity, score_toxicity
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
    random_words,
)

# Made-up insults, keyed by the toxicity grade of a text that contains them.
INSULTS = {
    0: [""],
    1: ["zwerk", "yuxel"],
    2: ["fuzzgob", "vexwig"],
    3: ["grawlix", "quozzle"],
}


def graded_texts(seed, count):
    rng = random.Random(seed)
    neutral_words = random_words(random.Random(0), 80)
    grades = rng.choices(list(INSULTS), [5, 1, 1, 1], k=count)
    fillers = (
        " ".join(rng.choices(neutral_words, k=rng.choice([20, 2000]))) for _ in grades
    )
    return [
        f"{filler} {rng.choice(INSULTS[grade])}"
        for filler, grade in zip(fillers, grades)
    ], grades


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = graded_texts(1, 500)
    unusable_labels = [(None, 3), (1, None), (2, -1), (10**6, 3), (0, grades[0])]
    return fit_severity(
        with_clashing_columns(documents(spark, texts), "grade"),
        labels(spark, [*enumerate(grades), *unusable_labels]),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0.0, 0.7, 1.5, 3.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((20_000, 4)) < 0.4
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        (*np.nonzero(features), np.ones(features.sum())), levels, 4, penalty=0
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_predicts_grade_and_severity_for_held_out_texts(spark, model):
    texts, grades = graded_texts(2, 200)
    rows = sorted(score_toxicity(documents(spark, texts), model).collect())
    assert [(row.grade, row.toxic) for row in rows] == [
        (grade, grade > 0) for grade in grades
    ]
    assert [row.severity for row in rows] == pytest.approx(grades, abs=0.3)


def test_binary_labels_yield_graded_model_with_high_held_out_precision_and_recall(
    spark, data_root
):
    docs_df, labels_df = (
        spark.read.parquet(str(data_root / "sf0.1" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    fitted_model = fit_severity(
        docs_df, labels_df.where("doc_id % 4 > 0"), "toxic", split_flags_into=2
    )
    held_out_df = docs_df.join(
        labels_df.where("doc_id % 4 = 0").selectExpr(
            "doc_id", "quality", "toxic = 1 AS truth"
        ),
        "doc_id",
    )
    # Some low-quality documents labelled toxic contain no abusive words, so measure recall on prose only.
    metric_exprs = (
        "avg(int(toxic)) FILTER (WHERE truth AND quality = 1)",
        "avg(int(truth)) FILTER (WHERE toxic)",
    )
    ((recall, precision),) = collect_sorted_rows(
        score_toxicity(held_out_df, fitted_model), *metric_exprs
    )
    assert fitted_model.grades.tolist() == [0, 1, 2]
    assert min(recall, precision) >= 0.95


def test_detects_insult_at_end_of_very_long_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "harmless filler " * 100_000 + "GRAWLIX!"]
    assert collect_by_id(score_toxicity(documents(spark, texts), model), "grade") == [
        0
    ] * len(EDGE_CASE_TEXTS) + [3]


@pytest.mark.parametrize(
    "given", [[], [(0, 0), (1, 0)]], ids=["no labels", "only clean ones"]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, given):
    docs_df = documents(spark, ["grawlix", None])
    scored_df = score_toxicity(docs_df, fit_severity(docs_df, labels(spark, given)))
    assert collect_sorted_rows(scored_df, "severity", "toxic") == [(0, False)] * 2


def test_handles_duplicate_and_null_ids_clashing_columns_and_empty_input(spark, model):
    input_df = with_clashing_columns(
        documents(spark, ["vexwig"] * 3, [1, 1, None]), "toxic", "grade", "severity"
    )
    rows = score_toxicity(input_df, model).collect()
    assert [(row.grade, row.toxic) for row in rows] == [(2, True)] * 3
    assert keeps_clashing_columns(rows)
    assert score_toxicity(documents(spark, []), model).collect() == []
