import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtrust.llm.lexical_search import SearchIndex, extract_query_terms, search
from airtrust.llm.presence_masks import Segment
from airtrust.llm.recipe import SCHEMAS
from tests.builders import make_df, rows
from tests.llm.brute_force import top_k_documents
from tests.llm.corpus import documents, make_text, with_clashing_columns


def items(spark, records):
    return make_df(spark, SCHEMAS["benchmark"], records)


def make_segment(impacts: np.ndarray) -> Segment:
    """Build a segment from a term-by-document impact matrix, where 0 means the term is absent."""
    terms, doc_indices = np.nonzero(impacts)
    starts = np.searchsorted(terms, np.arange(len(impacts) + 1))
    return Segment(impacts.shape[1], starts, doc_indices, impacts[terms, doc_indices])


def test_mask_groups_are_sorted_by_score_upper_bound():
    segment = make_segment(np.array([[1, 0, 3, 0, 2, 0], [0, 5, 4, 0, 0, 1]]))
    groups = segment.mask_groups(np.array([0, 1]), np.array([10, 1]))
    assert [
        group.tolist() for group in np.split(groups.documents, groups.starts[1:-1])
    ] == [[2], [0, 4], [1, 5], [3]]
    assert groups.bounds.tolist() == [35, 30, 5, 0]


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 3, 64, 65, 140]),
    st.integers(1, 12),
    st.sampled_from([1, 3, 50]),
)
def test_early_termination_returns_exact_top_k_including_ties(
    seed, n_terms, k, max_impact
):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, max_impact + 1, (n_terms, 90)) * (
        rng.random((n_terms, 90)) < 0.05
    )
    impacts[np.arange(n_terms), rng.integers(0, 90, n_terms)] = 1
    terms = rng.permutation(n_terms)
    weights = rng.integers(1, 3, n_terms)
    scores = weights @ impacts[terms]
    expected = [
        document
        for document in np.argsort(-scores, kind="stable")[:k]
        if scores[document]
    ]
    top_docs, top_scores = make_segment(impacts).best(terms, weights, k)
    assert (
        top_docs.tolist() == expected
        and top_scores.tolist() == scores[expected].tolist()
    )


def test_pruning_skips_scoring_most_documents(monkeypatch):
    rng = np.random.default_rng(0)
    scored_docs = []
    original_scores = Segment.scores
    rates = 0.5 ** np.arange(10)
    impacts = rng.integers(50, 100, (10, 20_000)) * (
        rng.random((10, 20_000)) < rates[:, None]
    )
    monkeypatch.setattr(
        Segment,
        "scores",
        lambda self, docs, *args: scored_docs.extend(docs)
        or original_scores(self, docs, *args),
    )
    make_segment(impacts).best(np.arange(10), np.arange(10) + 1, 20)
    assert len(scored_docs) < 1_000


def test_scores_match_hand_computed_values(spark):
    # Two documents with six terms in total: m is 108 and 91. A term's weight is 693 if it occurs in one, 182 if in both.
    docs = documents(spark, ["Smoke, smoke and dust", "dust storm", "?!"])
    result = search(docs, items(spark, [(7, "smoke DUST dust")]))
    top_score = 693 * (2 * 10**9 // 3296) + 2 * 182 * (10**9 // 2296)
    assert rows(result) == [(7, 1, 0, top_score), (7, 2, 1, 2 * 182 * (10**9 // 2092))]


@pytest.fixture(scope="module")
def made():
    rng = random.Random(2)
    vocabulary = [*make_text(0, 400).split(), "É", "é", "42", "中文"]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [texts[0]] * 150 + [None, "", "...", "filler " * 200_000 + "Needle"]
    doc_rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    queries = [" ".join(rng.choices(vocabulary, k=size)) for size in (1, 2, 5, 30, 200)]
    queries += [texts[0], "needle", "É 42", "unheard", "", None]
    return doc_rows + doc_rows[:3], list(enumerate(queries))


def test_search_matches_brute_force_with_duplicates_and_edge_cases(spark, made):
    doc_rows, query_rows = made
    tables = documents(spark, doc_rows), items(spark, query_rows + query_rows[:2])
    assert rows(search(*map(with_clashing_columns, tables))) == top_k_documents(
        doc_rows, query_rows, 20
    )


def test_saved_index_matches_brute_force_with_small_segments_and_blocks(
    with_task_rows, made, tmp_path
):
    spark, (doc_rows, query_rows) = with_task_rows(8), made
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    SearchIndex.build(
        documents(spark, doc_rows), segment_bytes=4_000
    ).rows.write.parquet(str(tmp_path / "index"))
    index = SearchIndex(spark.read.parquet(str(tmp_path / "index")))
    assert index.rows.filter("term IS NULL").count() > 15
    assert rows(
        index.search(extract_query_terms(items(spark, query_rows)), 5, block_terms=60)
    ) == top_k_documents(doc_rows, query_rows, 5)


def test_null_ids_are_included_and_empty_inputs_return_no_rows(spark):
    docs = documents(spark, [(None, "smoke"), (5, "smoke"), (6, "dust")])
    queries = items(spark, [(None, "smoke")])
    assert rows(search(docs, queries), "item_id", "rank", "doc_id") == [
        (None, 1, 5),
        (None, 2, None),
    ]
    assert (
        rows(search(docs, items(spark, [])))
        == rows(search(documents(spark, []), queries))
        == []
    )
