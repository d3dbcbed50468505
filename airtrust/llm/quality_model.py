"""Learn document quality from pairwise preferences with a Bradley-Terry model, and keep the top fraction of a corpus.

A document's strength is a linear function of its text features. The probability that one document is preferred to
another is the sigmoid of their strength difference. Pairs only define a ranking, so the classification threshold is a
quantile of the strengths.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    lit,
    pmod,
    xxhash64,
    zip_with,
)

from airtrust.llm.columns import apply_arrow_udf, text_as_utf8
from airtrust.scale.arrays import to_matrix
from airtrust.scale.joins import broadcast_if_small
from airtrust.scale.ordering import compute_exact_quantiles, add_row_numbers
from airtrust.scale.scratch import materialize

# Bytes grouped by character class. All unlisted bytes share one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".,;:",
    b"!?",
    b"\"'()-",
)
_CLASS_COUNT = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    [*(code in members for members in _BYTE_CLASSES), True].index(True)
    for code in range(256)
)
_MAX_WORD_LENGTH = 16


def text_features(text: bytes) -> np.ndarray:
    """Return features for character-class bigrams, word lengths, text length and lexical diversity."""
    classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    bigram_counts = np.bincount(
        classes[:-1] * np.uint8(_CLASS_COUNT) + classes[1:], minlength=_CLASS_COUNT**2
    )
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    lengths = np.minimum(
        np.fromiter(map(len, words), np.int64, len(words)), _MAX_WORD_LENGTH
    )
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    summary_stats = [
        np.log(n_words) / 10,
        1 / np.sqrt(n_words),
        np.log(n_words / n_lines) / 10,
        len(set(words)) / n_words,
        len(set(zip(words, words[1:]))) / n_words,
        len(set(lines)) / n_lines,
    ]
    frequencies = (
        bigram_counts / max(len(text), 1),
        np.bincount(lengths, minlength=_MAX_WORD_LENGTH + 1) / n_words,
    )
    return np.concatenate([*map(np.sqrt, frequencies), summary_stats])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def strength(self, text: bytes) -> float:
        return float((text_features(text) * self.weights).sum())


def _unambiguous_labels(labels: DataFrame) -> DataFrame:
    """Return one ``quality`` label (0 or 1) per ``doc_id``, dropping null values and ids with conflicting labels."""
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .dropna()
        .filter(col("quality").isin(0, 1))
    )
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    return label_bounds.filter(col("quality") == col("highest")).drop("highest")


def sample_preference_pairs(
    labels: DataFrame, max_pairs: int = 20_000, seed: int = 0
) -> DataFrame:
    """Sample by hash up to ``max_pairs`` pairs of a ``better`` id (label 1) and a ``worse`` id (label 0)."""
    numbered = materialize(
        add_row_numbers(
            _unambiguous_labels(labels), [], ["quality", "doc_id"], "number"
        )
    )
    row_ranges = {
        row[0]: row[1:]
        for row in numbered.groupBy("quality")
        .agg(F.min("number"), count("*"))
        .collect()
    }
    pairs = labels.sparkSession.range(max_pairs, numPartitions=1)
    for side, quality in (("better", 1), ("worse", 0)):
        first_row, n_rows = row_ranges.get(quality, (0, 1))
        sampled_row = first_row + pmod(
            xxhash64(lit(seed), lit(side), "id"), lit(n_rows)
        )
        ids = numbered.filter(col("quality") == quality).select(
            "number", col("doc_id").alias(side)
        )
        pairs = ids.join(
            broadcast_if_small(pairs.withColumn("number", sampled_row), max_pairs),
            "number",
        ).drop("number")
    return pairs.select("better", "worse").distinct()


def fit_quality_model(
    documents: DataFrame, pairs: DataFrame, max_pairs: int = 20_000, ridge: float = 1e-4
) -> QualityModel:
    """Minimise the logistic loss on the feature differences of ``better`` and ``worse`` ids using Newton's method.

    At most ``max_pairs`` pairs are sampled by hash and collected to the driver, at under 1 KB each. Pairs with a null
    or unknown id are ignored, and documents are deduplicated by id. With no pairs, all texts get the same strength.
    """
    sampled = (
        pairs.select("better", "worse")
        .dropna()
        .orderBy(xxhash64("better", "worse"))
        .limit(max_pairs)
    )
    sampled = materialize(sampled)
    ids = sampled.select(explode(array("better", "worse")).alias("doc_id"))
    texts = documents.select("doc_id", "text").join(
        broadcast_if_small(ids, 2 * max_pairs), "doc_id", "left_semi"
    )
    features = texts.select(
        "doc_id",
        apply_arrow_udf(lambda: text_features, "array<double>", text_as_utf8()).alias(
            "features"
        ),
    )
    features = materialize(
        features.groupBy("doc_id").agg(F.min("features").alias("features"))
    )
    for side in ("better", "worse"):
        sampled = sampled.join(features.toDF(side, f"{side}_features"), side)
    difference = zip_with(
        "better_features", "worse_features", lambda better, worse: better - worse
    )
    pair_table = sampled.select(
        "better", "worse", difference.alias("difference")
    ).toArrow()

    weights = np.zeros(len(text_features(b"")))
    if not len(pair_table):
        return QualityModel(weights)
    differences = to_matrix(
        pair_table.sort_by([("better", "ascending"), ("worse", "ascending")])[
            "difference"
        ]
    )
    for _ in range(50):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - differences.T @ misrank_prob / len(misrank_prob)
        hessian = (
            differences.T
            * (misrank_prob * (1 - misrank_prob))
            @ differences
            / len(misrank_prob)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return QualityModel(weights)


def with_strength(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``strength`` column computed from each row's text alone. Null text is treated as empty.

    Duplicate rows and null ids do not affect the result, and empty input gives empty output. Text is never truncated,
    and an existing column with the same name is overwritten.
    """
    return documents.withColumn(
        "strength", apply_arrow_udf(lambda: model.strength, "double", text_as_utf8())
    )


def _quantile(strengths: DataFrame, fraction: float) -> float:
    """Return the exact ``fraction`` quantile of ``strength``, or 0 for empty input."""
    values = strengths.select(col("strength").alias("value"))
    return compute_exact_quantiles(values, [], {"quantile": fraction}).first()[0] or 0.0


def estimate_rejection_rate(strengths: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of rows whose ``strength`` is as low as that of documents labelled 0, or 0 without labels.

    The labelled documents may not be representative of the corpus, so their negative rate is converted to a strength
    threshold, which is then applied to all rows.
    """
    labelled = materialize(
        strengths.select("doc_id", "strength").join(
            _unambiguous_labels(labels), "doc_id"
        )
    )
    negative_rate = labelled.agg(avg(1 - col("quality"))).first()[0]
    if not negative_rate:
        return 0.0
    return strengths.agg(
        avg((col("strength") < _quantile(labelled, negative_rate)).cast("int"))
    ).first()[0]


def with_quality_prediction(strengths: DataFrame, rejection_rate: float) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``: 0 for the lowest ``rejection_rate`` fraction of rows, else 1.

    The score is the probability of being preferred to a document at that exact quantile, so the threshold is 0.5 and
    ties are kept. ``strengths`` is scanned more than once and should be materialized. Empty input gives empty output.
    """
    scored = strengths.withColumn(
        "score", 1 / (1 + exp(_quantile(strengths, rejection_rate) - col("strength")))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
