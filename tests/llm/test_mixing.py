"""Test source mixing targets and sampled copy counts against hand-computed values."""

import math

import pytest
from xxhash import xxh64_intdigest

from airtrust.llm import mixing
from airtrust.llm.mixing import (
    mix,
    compute_sampling_rates,
    compute_source_sizes,
    with_copy_counts,
)
from airtrust.llm.recipe import compute_source_rates
from tests.builders import make_df, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    uses_python_workers,
    with_clashing_columns,
)

# The weights are 1, 2, 3, 1, 2 in order. Redistributing a's excess pushes b over its cap, forcing a second iteration.
SIZES = {"Z": 6000, "a": 100, "b": 1100, "é": 0, None: 1800}
TARGETS = {"Z": 1800, "a": 300, "b": 3300, "é": 0, None: 3600}


@pytest.fixture(scope="module")
def made():
    sources = [source for source, size in SIZES.items() for _ in range(size // 2)]
    return [
        (doc_id, "two\twords", None, source) for doc_id, source in enumerate(sources)
    ] + [(-1, None, None, "é")]


def test_mix_meets_capped_targets_without_python_workers(spark, made, only_spark_sql):
    docs = documents(spark, made)
    rates = compute_source_rates(docs)
    assert dict(rows(rates, "source", "source_size")) == SIZES
    assert dict(rows(rates, "source", "target")) == pytest.approx(TARGETS)

    mixed = mix(docs, rates)
    sampled_words = {
        source: 2 * count for source, count in rows(mixed.groupBy("source").count())
    }
    # Source Z has 3,000 two-word documents, each sampled with probability 0.3.
    stddev = 2 * math.sqrt(3000 * 0.3 * 0.7)
    assert sampled_words == {
        "Z": pytest.approx(1800, abs=4 * stddev),
        "a": 300,
        "b": 3300,
        None: 3600,
    }
    assert rows(mixed.filter("doc_id = 3000"), "copy") == [(1,), (2,), (3,)]
    assert not uses_python_workers(mixed)


def test_copy_count_depends_only_on_doc_id_and_source_rate(spark, made):
    def compute_copy_count(doc_id: int, rate: float) -> int:
        uniform_hash = (
            xxh64_intdigest(str(doc_id).encode(), xxh64_intdigest(bytes(8), 42)) / 2**64
        )
        return math.floor(rate) + (uniform_hash < rate % 1)

    docs = documents(spark, made)
    expected = [
        (doc_id, compute_copy_count(doc_id, TARGETS[source] / (SIZES[source] or 1)))
        for doc_id, _, _, source in made
    ]
    assert rows(
        with_copy_counts(docs, compute_source_rates(docs)), "doc_id", "copies"
    ) == sorted(expected)


def test_sampling_depends_on_seed_but_not_partitioning_or_join_strategy(
    with_task_rows, made, monkeypatch
):
    docs = documents(with_task_rows(500), made)
    rates = compute_source_rates(docs)
    baseline = rows(with_copy_counts(docs, rates), "doc_id", "copies")
    assert (
        rows(
            with_copy_counts(docs, rates.withColumn("seed", rates["seed"] + 1)),
            "doc_id",
            "copies",
        )
        != baseline
    )
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_BYTES", 0)
    assert (
        rows(with_copy_counts(docs.repartition(7), rates), "doc_id", "copies")
        == baseline
    )


def test_extra_copy_probability_equals_fractional_part_of_rate(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a' AS source", "'word' AS text"
    )
    rates = compute_sampling_rates(
        compute_source_sizes(docs),
        make_df(spark, "source string, weight int", [("a", 1)]),
        total_share=1.3,
    )
    counts = dict(rows(with_copy_counts(docs, rates).groupBy("copies").count()))
    assert counts == pytest.approx({1: 14_000, 2: 6_000}, abs=250)


def test_edge_case_rows(spark):
    records = [
        (None, "w " * 99_996, None, "a"),
        *[(1, "w w", None, "a")] * 2,
        (2, "", None, "a"),
        (3, None, None, "a"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*records, (4, "w " * 100_000, None, "unweighted")])
    )
    weights = make_df(
        spark, "source string, weight int", [("a", 1), ("a", None), ("absent", 5)]
    )
    result = with_copy_counts(
        docs, compute_sampling_rates(compute_source_sizes(docs), weights)
    )
    assert rows(result, "doc_id", "copies") == [
        (None, 2),
        (1, 2),
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 0),
    ]
    assert_columns_preserved(result)
    for empty_corpus in (documents(spark, []), documents(spark, [None])):
        assert mix(empty_corpus, compute_source_rates(empty_corpus)).isEmpty()
