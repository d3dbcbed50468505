"""Input table schemas and curation settings shared by the reports and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from airtrust.llm.mixing import compute_sampling_rates, compute_source_sizes
from airtrust.llm.url_filter import UrlRule
from airtrust.scale.ordering import add_row_numbers

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<table_name>.parquet``, which must have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def compute_source_rates(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Compute sampling rates for a corpus-sized mix. Weights cycle 1, 2, 3 over sources sorted by name, nulls last."""
    sizes = compute_source_sizes(documents, size)
    numbered = add_row_numbers(
        sizes.select("source"), [], [asc_nulls_last("source")], "number"
    )
    weights = numbered.select("source", ((col("number") - 1) % 3 + 1).alias("weight"))
    return compute_sampling_rates(sizes, weights)
