"""Allow or block pages by URL using explicit rules, with a trained model as the fallback. Uses only Spark SQL.

The model is a logistic regression on hashed character n-grams of the host and path. Gradients are computed as window
sums, and the weights are embedded in the plan as one array literal, so scoring a crawl needs no shuffle or join. It
can be trained on any labelled URLs, or on the pages of the crawl itself that match a rule.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    crc32,
    exp,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from airtrust.llm.columns import temp_column_name
from airtrust.llm.literals import constant_array
from airtrust.llm.words import lower_ascii
from airtrust.scale.scratch import materialize

_NGRAM_LENGTHS = (3, 4, 5)
_LEARNING_RATE = 0.5
_STEPS_PER_JOB = 5


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with one weight per n-gram bucket, followed by the intercept. Higher scores mean block."""

    weights: tuple[float, ...]

    def probability(self, features: Column) -> Column:
        weights = constant_array(self.weights)
        weight_sum = aggregate(
            features, lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return _sigmoid(
            weight_sum * _normalized_feature_value(features) + self.weights[-1]
        )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (with A-Z lowercased) and ``path`` columns. Both are empty if ``url`` has no ``://``."""
    url, pattern = coalesce(col("url").cast("string"), lit("")), r"://([^/?#]*)([^?#]*)"
    return pages.withColumns(
        {
            "host": lower_ascii(regexp_extract(url, pattern, 1)),
            "path": regexp_extract(url, pattern, 2),
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching a row's host and path, with its ``verdict``, or null if none matches."""
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule:string,verdict:string>"))


def label_urls_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``url``, ``host``, ``rule`` and the ``blocked`` label for each row that matches a rule."""
    matched_rule = _longest_matching_rule(rules)
    label_cols = matched_rule["rule"].alias("rule"), (
        matched_rule["verdict"] == "block"
    ).alias("blocked")
    return (
        with_url_parts(pages.select("url"))
        .select("url", "host", *label_cols)
        .filter(col("rule").isNotNull())
    )


def sample_training_examples(labelled_urls: DataFrame, per_host: int = 16) -> DataFrame:
    """Sample ``url`` and ``blocked`` from :func:`label_urls_by_rules`, to train a model for sites the rules miss.

    At most ``per_host`` examples per host and rule are sampled by hash, so that large sites cannot dominate. Sampling
    happens before the shuffle. Duplicate rows do not affect the result, and empty input gives empty output.
    """
    url_hash = xxhash64("url")
    grouped = labelled_urls.groupBy(
        "host", "rule", "blocked", pmod(url_hash, lit(per_host))
    )
    return grouped.agg(min_by("url", url_hash).alias("url")).select("url", "blocked")


def _features(num_buckets: int) -> Column:
    """Return the distinct n-gram hash buckets. Host and path are hashed separately, with start and end markers."""

    def hash_ngrams(url_part: str) -> Column:
        text = concat(lit("^"), lower_ascii(col(url_part)), lit("$"))
        ngrams = concat(
            *[
                regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1)
                for n in _NGRAM_LENGTHS
            ]
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(url_part), ngram), lit(num_buckets))
        )

    return array_union(hash_ngrams("host"), hash_ngrams("path"))


def _normalized_feature_value(features: Column) -> Column:
    """Return the feature value that gives a URL's vector unit L2 norm."""
    return 1 / sqrt(greatest(size(features), lit(1)))


def fit_url_model(
    labelled_urls: DataFrame,
    buckets: int = 2**16,
    max_examples: int = 20_000,
    steps: int = 15,
    ridge: float = 1e-4,
) -> UrlModel:
    """Fit with AdaGrad on at most ``max_examples`` distinct (``url``, ``blocked``) rows, sampled by hash.

    Unlabelled rows are ignored, and a URL with both labels yields one example of each. With no examples, all weights
    are 0.
    """
    sample = (
        labelled_urls.select("url", col("blocked").cast("boolean"))
        .filter(col("blocked").isNotNull())
        .distinct()
    )
    example_id = xxhash64("url", "blocked")
    sample = with_url_parts(sample.orderBy(example_id).limit(max_examples))
    examples = materialize(
        sample.select(
            example_id.alias("example"), "blocked", _features(buckets).alias("grams")
        )
    )
    feature_rows = examples.withColumn("value", _normalized_feature_value(col("grams")))
    feature_rows = feature_rows.withColumn(
        "bucket", explode(array_append("grams", buckets))
    ).drop("grams")
    feature_value = when(col("bucket") == buckets, 1.0).otherwise(col("value"))
    feature_rows = feature_rows.withColumns(
        {"value": feature_value, "weight": lit(0.0), "squares": lit(1e-6)}
    )

    num_examples = examples.count()
    weights = [0.0] * (buckets + 1)
    for step in range(steps if num_examples else 0):
        # The sample size is bounded, so a single partition is enough and no step needs a shuffle.
        feature_rows = _descend(
            (
                feature_rows
                if step % _STEPS_PER_JOB
                else materialize(feature_rows).coalesce(1)
            ),
            num_examples,
            ridge,
        )
    for bucket, weight in (
        feature_rows.select("bucket", F.round("weight", 6)).distinct().collect()
    ):
        weights[bucket] = weight
    return UrlModel(tuple(weights))


def _descend(feature_rows: DataFrame, num_examples: int, ridge: float) -> DataFrame:
    """Run one AdaGrad step. Each (example, bucket) row holds its bucket's weight and sum of squared gradients."""
    margin = F.sum(col("weight") * col("value")).over(Window.partitionBy("example"))
    feature_rows = feature_rows.withColumn(
        "error", _sigmoid(margin) - col("blocked").cast("double")
    )
    gradient_sum = F.sum(col("error") * col("value")).over(Window.partitionBy("bucket"))
    feature_rows = feature_rows.withColumn(
        "gradient", gradient_sum / num_examples + ridge * col("weight")
    )
    feature_rows = feature_rows.withColumn(
        "squares", col("squares") + col("gradient") * col("gradient")
    )
    updated_weight = col("weight") - _LEARNING_RATE * col("gradient") / sqrt("squares")
    return feature_rows.withColumn("weight", updated_weight).drop("error", "gradient")


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``block_probability`` and the ``verdict``.

    The longest matching rule (host plus path) takes precedence, and ties go to the first one listed. If no rule
    matches, a page is blocked when its probability exceeds ``threshold``. A null or malformed URL has no n-grams and is
    scored by the intercept alone. Rows are classified independently, and empty input gives empty output. URLs are never
    truncated, and existing columns with the same names are overwritten.
    """
    matched_rule = _longest_matching_rule(rules)
    features_col = temp_column_name()
    # Without the explode, Spark scores an in-memory table during planning and re-parses the weights for every n-gram.
    scored = with_url_parts(pages).withColumn(
        features_col, explode(array(_features(len(model.weights) - 1)))
    )
    scored = scored.withColumn(
        "block_probability", model.probability(col(features_col))
    ).drop(features_col)
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": coalesce(matched_rule["verdict"], model_verdict),
        }
    )


def evaluate_holdout_accuracy(
    pages: DataFrame, rules: Sequence[UrlRule], folds: int = 4, fold: int = 0
) -> DataFrame:
    """Measure how well a model trained on rule labels predicts them, on both training and held-out hosts.

    Hosts are hashed into ``folds`` folds, and those in ``fold`` are ``held_out``. Returns one row per rule and split
    that has pages, with the number of ``hosts`` and ``pages`` and the model's ``accuracy`` over all those pages. Pages
    that match no rule are excluded.
    """
    labelled_urls = materialize(
        label_urls_by_rules(pages, rules).withColumn(
            "held_out", crc32("host") % folds == fold
        )
    )
    model = fit_url_model(
        sample_training_examples(labelled_urls.filter(~col("held_out")))
    )
    predictions = classify_urls(
        labelled_urls.withColumnRenamed("rule", "deciding_rule"), model
    )
    is_correct = (col("verdict") == "block") == col("blocked")
    return predictions.groupBy(
        col("deciding_rule").alias("rule"), "blocked", "held_out"
    ).agg(
        count_distinct("host").alias("hosts"),
        count("*").alias("pages"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )
