"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact, mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. It returns exactly the
columns of ``documents``, except that the mix stage adds a ``copy`` number. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from airtrust.llm.decontamination import find_contamination
from airtrust.llm.mixing import mix
from airtrust.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from airtrust.llm.personal_data import find_personal_data
from airtrust.llm.quality_rules import STANDARD_POLICY, passes_policy, evaluate_rules
from airtrust.llm.recipe import load, compute_source_rates
from airtrust.scale.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts.

    Duplicate rows get the same result. Long texts are evaluated without truncation.
    """
    return (
        evaluate_rules(docs.select(*COLUMNS))
        .filter(passes_policy(STANDARD_POLICY))
        .select(*COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group, and one row per duplicate ID.

    Rows with no words or a null ID are not grouped. Long texts are compared using all their shingles.
    """
    docs = docs.select(*COLUMNS)
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text.

    Texts with no words are kept, and duplicate rows get the same result. Long texts are scanned in full and use the
    same threshold.
    """
    flagged_df = find_contamination(
        docs.select(*COLUMNS), load(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(*COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with placeholders and recompute ``n_chars`` for the redacted texts.

    All rows are kept, and null texts stay null. Long texts are scanned and redacted in full.
    """
    n_chars = when(size("personal_spans") > 0, length("redacted_text")).otherwise(
        col("n_chars")
    )
    redacted_df = find_personal_data(docs.select(*COLUMNS))
    return redacted_df.withColumns(
        {"text": col("redacted_text"), "n_chars": n_chars}
    ).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source, returning one row per sampled ``copy``.

    A null source is treated as its own source, null texts have zero weight, and duplicate rows get the same result.
    Long texts are weighted by their full word count and are never split or truncated.
    """
    docs = docs.select(*COLUMNS)
    return mix(docs, compute_source_rates(docs)).select(*COLUMNS, "copy")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
