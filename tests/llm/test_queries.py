"""Test the built-in corpus reports on the sample tables against reference SQL, brute force or held-out labels."""

import hashlib
from itertools import product
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from airtrust.llm import expected, queries
from airtrust.llm.recipe import SCHEMAS, load
from tests.builders import make_df, rows
from tests.compare import assert_same_rows
from tests.llm.brute_force import proven_spans, removals, text_measurements, words_of


@pytest.fixture(scope="module")
def texts(tiny_data):
    table = pq.read_table(f"{tiny_data}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicates",
        "benchmark_contamination",
        "source_divergence",
        "benchmark_search",
    ],
)
def test_report_matches_reference_sql(spark, small_data, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
        expected_table = connection.sql(
            getattr(expected, name.upper())
        ).to_arrow_table()
    assert_same_rows(
        getattr(queries, name)(spark, small_data).toArrow(), expected_table
    )


def test_repeated_passages(spark, tiny_data, texts):
    assert rows(queries.repeated_passages(spark, tiny_data)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for text, (doc_id, spans, kept_bytes) in zip(texts, removals(texts, 100))
    ]


def test_quality_ledger(spark, tiny_data, texts):
    actual = rows(queries.quality_ledger(spark, tiny_data))
    for row, metrics in zip(actual, map(text_measurements, texts), strict=True):
        failed = metrics[0] < 50 or 2 * metrics[4] > metrics[0]
        assert row[1:7] == (*metrics, failed) and not (failed and row[7])


def test_personal_data(spark, tiny_data, texts):
    actual = rows(queries.personal_data(spark, tiny_data))
    for (_, *counts, digest, reported_spans), spans in zip(
        actual, map(proven_spans, texts), strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(expected_spans).encode())
        assert [
            entry
            for entry in reported_spans.split(",")
            if entry and not entry.startswith("secret")
        ] == expected_spans


def test_license_notices(spark, tiny_data, texts):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    actual = rows(queries.license_notices(spark, tiny_data))
    for row, words in zip(actual, map(words_of, texts), strict=True):
        candidates = product(range(len(words)), phrases.items())
        matches = {
            start: label
            for start, (label, phrase) in candidates
            if words[start : start + len(phrase)] == phrase
        }
        start_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *start_bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row[6].split(",")) and (row[7] > 0) == bool(
            row[6]
        )


def test_language_accuracy_on_held_out_documents(spark, small_data):
    result = queries.language_spans(spark, small_data).join(
        load(spark, small_data, "documents"), "doc_id"
    )
    assert (
        result.where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.98
    )


def test_quality_accuracy_on_held_out_documents(spark, small_data):
    result = queries.quality_scores(spark, small_data).join(
        load(spark, small_data, "labels"), "doc_id"
    )
    pass_rates = dict(
        result.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.9


def test_standard_policy_matches_labels(spark, small_data):
    result = queries.quality_ledger(spark, small_data).join(
        load(spark, small_data, "labels"), "doc_id"
    )
    assert result.where("kept <> (quality = 1 AND NOT base_failed)").isEmpty()
    kept_count = (
        queries.quality_rule_ablations(spark, small_data)
        .where("policy = 'standard-1'")
        .first()
        .kept_documents
    )
    assert kept_count == queries.quality_ledger(spark, small_data).where("kept").count()


def test_page_verdicts(spark, tiny_data):
    # Synthetic labels that block one top-level domain.
    labels = [
        (f"https://site{n}.example.{domain}/", domain == "net")
        for n in range(20)
        for domain in ("com", "net")
    ]
    result = queries.page_verdicts(
        spark, tiny_data, make_df(spark, "url string, blocked boolean", labels)
    )
    assert rows(result, "page_id") == rows(load(spark, tiny_data, "pages"), "page_id")
    assert {("org/", "allow"), (None, "allow"), (None, "block")} <= set(
        rows(result, "rule", "verdict")
    )


def test_url_verdicts_use_rules_or_model_trained_on_rules(
    spark, tiny_data, only_spark_sql
):
    result = queries.url_verdicts(spark, tiny_data)
    assert rows(result, "page_id") == rows(load(spark, tiny_data, "pages"), "page_id")
    assert {("org/", "allow"), (None, "allow"), (None, "block")} <= set(
        rows(result, "rule", "verdict")
    )


def test_url_model_accuracy_on_held_out_hosts(spark, small_data):
    # Use sf0.1 because the smaller datasets hold out only about twenty pages.
    result = (
        queries.url_model_accuracy(spark, str(Path(small_data).with_name("sf0.1")))
        .where("held_out")
        .toPandas()
    )
    assert set(result["blocked"]) == {False, True}
    assert (result["accuracy"] * result["pages"]).sum() > 0.9 * result["pages"].sum()


def test_source_mix(spark, small_data):
    result = queries.source_mix(spark, small_data).toPandas()
    sources = result.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (
        sources["size"].equals(sources["source_size"])
        and (result["taken"] <= 3 * result["size"]).all()
    )
    assert sources["target"].sum() == pytest.approx(result["size"].sum())
    assert sources["taken"].sum() == pytest.approx(result["size"].sum(), rel=0.05)
    extra_copy_prob = result["target"] / result["source_size"] % 1
    stddevs = (result["size"] ** 2 * extra_copy_prob * (1 - extra_copy_prob)).groupby(
        result["source"]
    ).sum() ** 0.5
    assert ((sources["taken"] - sources["target"]).abs() <= 4 * stddevs + 1e-6).all()
