"""Predefined corpus reports. Each runs one operator with production settings on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from airtrust.llm import mixing, quality_model, quality_rules
from airtrust.llm.columns import text_as_utf8
from airtrust.llm.decontamination import find_contamination
from airtrust.llm.languages import fit_language_model, identify_languages
from airtrust.llm.lexical_search import search
from airtrust.llm.licenses import scan_licenses
from airtrust.llm.near_duplicates import find_near_duplicate_groups
from airtrust.llm.personal_data import find_personal_data
from airtrust.llm.personal_patterns import PATTERN_KINDS
from airtrust.llm.recipe import URL_RULES, load, compute_source_rates
from airtrust.llm.repeated_passages import remove_repeated_passages
from airtrust.llm.similar_embeddings import group_similar_embeddings
from airtrust.llm.source_divergence import audit_sources
from airtrust.llm.url_filter import (
    fit_url_model,
    evaluate_holdout_accuracy,
    classify_urls,
    sample_training_examples,
    label_urls_by_rules,
)
from airtrust.llm.words import word_count
from airtrust.scale.scratch import materialize


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _count(values: Column | str) -> Column:
    return size(values).cast("bigint")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept after deduplication."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and language spans, using a model trained on 75% of the documents."""
    documents = load(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(4, 2)
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _format_spans("lang_spans", "lang").alias("spans"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, failure bitmask, and results under the minimal and standard policies."""
    return quality_rules.apply_policy(
        quality_rules.evaluate_rules(load(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes_policy(quality_rules.MINIMAL_POLICY)).alias(
            "base_failed"
        ),
        "kept",
        "failure_bits",
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents and words each quality policy keeps, as is and with any one rule removed or added."""
    return quality_rules.compute_rule_ablations(
        quality_rules.evaluate_rules(load(spark, data_dir, "documents"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document repeats an earlier passage of 100 or more bytes, and a hash of the rest."""
    n_bytes = length(text_as_utf8()).cast("bigint")
    return remove_repeated_passages(load(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        _count("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a hash of those items' ids."""
    return find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _format_spans(spans_col: str, label: str) -> Column:
    return array_join(
        transform(
            spans_col,
            lambda span: concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a hash of the pattern matches, plus all detected spans."""

    def count_pattern_matches(kind: str) -> Column:
        return _count(
            F.filter("pattern_spans", lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    return find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_pattern_matches, PATTERN_KINDS),
        sha2(_format_spans("pattern_spans", "kind"), 256).alias("base_sha256"),
        _format_spans("personal_spans", "kind").alias("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions a licence and which licence notices it contains."""
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count("phrase_hits").alias("n_base"),
        array_min("phrase_hits.word").alias("first_word"),
        array_max("phrase_hits.word").alias("last_word"),
        array_join(array_sort(array_distinct("phrase_hits.label")), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def page_verdicts(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    """Classify pages as allowed or blocked by rule, falling back to a model fitted on ``url`` and ``blocked`` rows."""
    classified = classify_urls(
        load(spark, data_dir, "pages"), fit_url_model(labelled), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`page_verdicts` with a model trained on the pages labelled by the URL rules."""
    return page_verdicts(
        spark,
        data_dir,
        sample_training_examples(
            label_urls_by_rules(load(spark, data_dir, "pages"), URL_RULES)
        ),
    )


def url_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL model's agreement with each rule, on a 25% holdout of hosts and on the remaining hosts."""
    return evaluate_holdout_accuracy(load(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the mix, with its source's size and target."""
    doc_sizes = materialize(
        load(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed = mixing.with_copy_counts(
        doc_sizes, compute_source_rates(doc_sizes, col("size"))
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on preference pairs from two thirds of the labelled set."""
    documents = load(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    labels = load(spark, data_dir, "labels").filter(~held_out)
    model = quality_model.fit_quality_model(
        documents, quality_model.sample_preference_pairs(labels)
    )
    strengths = materialize(
        quality_model.with_strength(documents, model).select("doc_id", "strength")
    )
    predictions = quality_model.with_quality_prediction(
        strengths, quality_model.estimate_rejection_rate(strengths, labels)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each other source's vocabulary divergence and ten most overrepresented terms, per language and source."""
    return audit_sources(load(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and duplicate group at a cosine similarity of 0.9 or more, and whether it is kept."""
    return group_similar_embeddings(load(spark, data_dir, "embeddings"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    return search(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
