"""Test the quality model's ranking of held-out documents, and its quantile threshold against exact counts."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from airtrust.llm import quality_model
from airtrust.llm.quality_model import (
    fit_quality_model,
    sample_preference_pairs,
    estimate_rejection_rate,
    with_strength,
    with_quality_prediction,
)
from tests.builders import make_df, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_text,
    with_clashing_columns,
)

LABELS = "doc_id bigint, quality int"
PAIRS = "better bigint, worse bigint"


def make_graded_text(seed: int) -> str:
    """Generate text in one of four quality grades (`seed % 4`), from clean to deliberately full of symbols."""
    return " ".join(
        word + "$$" * (position % 3 < seed % 4)
        for position, word in enumerate(make_text(seed, 200).split())
    )


@pytest.fixture(scope="module")
def model(spark):
    pairs = [(doc_id, doc_id + 1) for doc_id in range(120) if doc_id % 4 < 3] + [
        (None, 1),
        (1, 999),
    ]
    docs = documents(
        spark, [(doc_id, make_graded_text(doc_id)) for doc_id in [*range(120), 0]]
    )
    return fit_quality_model(with_clashing_columns(docs), make_df(spark, PAIRS, pairs))


def test_learns_full_ranking_from_adjacent_grade_pairs(model):
    strengths = np.array(
        [
            model.strength(make_graded_text(doc_id).encode())
            for doc_id in range(200, 240)
        ]
    ).reshape(-1, 4)
    assert (strengths.min(axis=0)[:-1] > strengths.max(axis=0)[1:]).all()


def test_fitted_weights_minimize_pairwise_loss(model):
    features = np.array(
        [
            quality_model.text_features(make_graded_text(doc_id).encode())
            for doc_id in range(120)
        ]
    )

    def loss(weights: np.ndarray) -> float:
        odds = np.exp(features @ weights)
        probabilities = [
            odds[doc_id] / (odds[doc_id] + odds[doc_id + 1])
            for doc_id in range(120)
            if doc_id % 4 < 3
        ]
        return -np.log(probabilities).mean() + 1e-4 * weights @ weights / 2

    perturbations = 1e-3 * np.eye(len(model.weights))
    assert loss(model.weights) < min(
        loss(model.weights + delta) for delta in [*perturbations, *-perturbations]
    )


def test_preference_pairs_skip_ambiguous_labels_and_respect_max_pairs(spark):
    labels = make_df(
        spark,
        LABELS,
        [(1, 1), (1, 1), (2, 1), (3, 0), (4, 0), (5, None), (None, 0), (6, 0), (6, 1)],
    )
    assert rows(sample_preference_pairs(with_clashing_columns(labels))) == [
        (1, 3),
        (1, 4),
        (2, 3),
        (2, 4),
    ]
    assert sample_preference_pairs(labels, max_pairs=1).count() == 1
    assert sample_preference_pairs(labels.filter("quality = 1")).isEmpty()


def test_threshold_is_quantile_of_all_rows_despite_biased_label_sample(with_task_rows):
    spark = with_task_rows(30)
    scored = spark.range(100).select(
        col("id").alias("doc_id"), (col("id") / 10).alias("strength")
    )
    rejection_rate = estimate_rejection_rate(
        scored, make_df(spark, LABELS, [(3, 0), (10, 0), (19, 0), (20, 1)])
    )
    assert rejection_rate == 0.2
    assert rows(
        with_quality_prediction(scored, rejection_rate), "doc_id", "predicted"
    ) == [(n, int(n >= 20)) for n in range(100)]


def test_edge_case_rows(spark, model):
    docs = with_clashing_columns(
        documents(
            spark, [(1, None), (2, ""), *[(3, "x")] * 2, (None, make_text(1, 100_000))]
        )
    )
    predictions = with_quality_prediction(with_strength(docs, model), 0.5)
    scores = [score for _, score in rows(predictions, "doc_id", "score")]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[1] == scores[2]
        and scores[3] == scores[4]
    )
    assert_columns_preserved(predictions)

    tied = with_strength(docs, fit_quality_model(docs, make_df(spark, PAIRS, [])))
    unlabelled = with_quality_prediction(
        tied, estimate_rejection_rate(tied, make_df(spark, LABELS, []))
    )
    assert set(rows(unlabelled, "score", "predicted")) == {(0.5, 1)}
    assert with_quality_prediction(
        with_strength(documents(spark, []), model), 0.5
    ).isEmpty()
