import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtrust.llm.pattern_tree import PatternTree
from airtrust.llm.source_divergence import audit_sources
from airtrust.llm.terms import LETTERS_AND_DIGITS, TermCounts, rechunk_batches
from tests.builders import rows
from tests.llm.brute_force import source_report, words_of
from tests.llm.corpus import documents, make_text, with_clashing_columns


def make_corpus(spark, records):
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(records)])


@settings(deadline=None)
@given(
    st.lists(st.text("aAzZ09éÉ中 _@[`{\n\0 ", max_size=30), min_size=1, max_size=12),
    st.integers(1, 40),
)
def test_tokenization_matches_regex_and_respects_document_boundaries(
    texts, chunk_bytes
):
    actual = []
    for chunk in rechunk_batches(
        [pa.record_batch({"text": [text.encode() for text in texts]})], chunk_bytes
    ):
        counts = TermCounts.of(chunk["text"], LETTERS_AND_DIGITS)
        doc_counters = [Counter() for _ in range(len(chunk))]
        for term, row, count in zip(
            counts.terms.take(counts.term).to_pylist(), counts.row, counts.count
        ):
            doc_counters[row][term.decode()] = count
        actual += doc_counters
    assert actual == [Counter(words_of(text)) for text in texts]


def test_pattern_tree_shares_nodes_for_common_prefixes():
    paths = {(0, 1, 2): 5, (3, 1): 1, (0, 1, 4): 2, (0, 1): 10}
    tree = PatternTree(
        np.concatenate(list(paths)),
        np.array([*map(len, paths)]),
        np.array([*paths.values()]),
    )
    nodes = [
        (prefix.tolist(), item, weight)
        for level, ancestors in tree.with_ancestors()
        for prefix, item, weight in zip(ancestors, level.item, level.weight)
    ]
    assert nodes == [
        ([], 0, 17),
        ([], 3, 1),
        ([0], 1, 17),
        ([3], 1, 1),
        ([0, 1], 2, 5),
        ([0, 1], 4, 2),
    ]


def test_two_source_divergence_matches_hand_computed_values(spark):
    # Smoothed counts of x and y: 6 and 2 of 8 in source a, 3 and 5 of 8 in source b, 7 and 5 of 12 in the language.
    report = audit_sources(
        make_corpus(spark, [("X x,x1x", "en", "a"), ("x y y y", "en", "b")]),
        min_documents=1,
    )
    pair_divergence = 375_000_000**2 // 1_125_000_002 + 375_000_000**2 // 875_000_002
    assert rows(report) == [
        ("en", "a", "pair", "b", pair_divergence, 1),
        ("en", "a", "term", "x", 166_666_667**2 // 1_333_333_335, 1),
        ("en", "b", "pair", "a", pair_divergence, 1),
        ("en", "b", "term", "y", 208_333_334**2 // 1_041_666_668, 1),
    ]


@pytest.mark.parametrize(("task_rows", "tile_sources"), [(200_000, 128), (6, 3)])
def test_audit_matches_brute_force_regardless_of_tile_size(
    with_task_rows, task_rows, tile_sources
):
    spark = with_task_rows(task_rows)
    rng = random.Random(1)
    spark.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "-1" if task_rows < 100 else "10m"
    )
    vocabulary = [*make_text(0, 120).split(), "É", "é", "中文", "\U0001f600", "￮"]
    sources = ["hot"] * 6 + [None, "", "é", "Z", "\U0001f600", "￮", *"abcde"]
    weights = [1 / rank for rank in range(len(vocabulary), 0, -1)]
    records = [
        (
            " ".join(rng.choices(vocabulary, weights, k=rng.randrange(30))),
            rng.choice(["en", "en", None]),
            source,
        )
        for source in rng.choices(sources, k=150)
    ]
    records += records[:5] + [
        (None, "en", "silent"),
        ("", "en", "mute"),
        ("once", "xx", "a"),
        ("12 !", "xx", "b"),
    ]
    records += [("only one source", "yy", "a")] * 4 + [
        (f"{vocabulary[0]} " * 200_000 + "É", "en", "long")
    ]
    report = audit_sources(
        with_clashing_columns(make_corpus(spark, records)), 3, 4, tile_sources
    )
    assert rows(report) == source_report(records, 3, 4)


def test_empty_corpus_returns_empty_report(spark):
    assert rows(audit_sources(documents(spark, []))) == []
