"""Test near-duplicate groups against an all-pairs comparison, and the Hamming index's recall guarantee."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airtrust.llm.hamming_index import HammingIndex
from airtrust.llm.near_duplicates import (
    SimilaritySettings,
    _SimilarityJoiner,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.builders import rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_text,
    with_clashing_columns,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets, components = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and 4 * len(left_set & right_set) >= 3 * len(left_set | right_set):
            low, high = sorted((components[left_id], components[right_id]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, component == doc_id)
        for doc_id, component in enumerate(components)
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    """Build near duplicates around the threshold, shared boilerplate, a long chain, exact duplicates and edge cases."""
    base = make_text(1, 120)
    boilerplate = make_text(2, 70)
    chain_words = make_text(3, 400).split()
    texts = [apply_random_edits(base, 1 + seed % 5, seed) for seed in range(60)]
    texts += [
        f"{boilerplate} {make_text(100 + seed, 9 + seed % 12)}" for seed in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [make_text(4, 30)] * 45 + [
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "a b c",
        "É",
        "é",
        "x\u00a0y",
        "x y",
    ]
    random.Random(0).shuffle(texts)
    return texts


@given(st.integers(0, 2), st.randoms(use_true_random=False))
def test_signatures_within_max_distance_share_a_bucket(chunk_errors, rng):
    index = HammingIndex(chunks=6, chunk_errors=chunk_errors)
    signatures = np.tile(
        np.array([rng.randrange(2**16) for _ in range(index.width)], np.uint16), (2, 1)
    )
    signatures[1, rng.sample(range(index.width), index.max_distance)] ^= 1
    left_buckets, right_buckets = index.buckets_of(signatures)
    assert (left_buckets == right_buckets).any()


@given(st.text(" \n\x1cabAé", max_size=40))
def test_one_hash_per_shingle(text):
    assert len(SimilaritySettings().shingle_hashes(text.encode())) == len(
        SimilaritySettings().shingles(text.encode())
    )
    assert {
        tuple(map(bytes.decode, shingle))
        for shingle in SimilaritySettings().shingles(text.encode())
    } == shingles(text)


def test_groups_match_brute_force_when_buckets_and_duplicates_are_split(with_task_rows):
    texts = make_near_duplicate_texts()
    result = find_near_duplicate_groups(
        documents(with_task_rows(40), texts), index=HammingIndex(tile_side=8)
    )
    assert rows(result) == brute_force_groups(texts)


def test_exhaustive_search_alone_finds_all_edges(spark, monkeypatch):
    original_nearest = _SimilarityJoiner._nearest_leaders
    monkeypatch.setattr(
        _SimilarityJoiner,
        "_nearest_leaders",
        lambda self, members: original_nearest(self, members).limit(0),
    )
    words = make_text(5, 50).split()
    at_threshold = [" ".join(words[:34]), " ".join(words[:44])]
    below_threshold = [make_text(6, 33), make_text(6, 43)]
    texts = [*at_threshold, *below_threshold, *make_near_duplicate_texts()]
    actual = rows(find_near_duplicate_groups(documents(spark, texts)))
    assert actual[:4] == [
        (0, 30, 0, True),
        (1, 40, 0, False),
        (2, 29, 2, True),
        (3, 39, 3, True),
    ]
    assert actual == brute_force_groups(texts)


def test_edge_case_rows(spark):
    text_a = make_text(1, 20)
    text_b = make_text(2, 20)
    long_text = make_text(3, 100_000)
    records = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (None, None),
        (4, None),
    ]
    docs = with_clashing_columns(
        documents(
            spark, [*records, (5, long_text), (6, apply_random_edits(long_text, 50, 0))]
        )
    )
    groups = find_near_duplicate_groups(docs)
    assert rows(groups, "doc_id", "component_id", "kept") == [
        *[(None, None, True)] * 2,
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
        (4, 4, True),
        (5, 5, True),
        (6, 5, False),
    ]
    deduplicated = drop_near_duplicates(docs, groups)
    assert (
        rows(deduplicated, "doc_id") == [(None,), (None,), (1,), (4,), (5,)]
        and deduplicated.columns == docs.columns
    )
    assert_columns_preserved(deduplicated)


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input(spark, texts):
    assert rows(
        find_near_duplicate_groups(documents(spark, texts))
    ) == brute_force_groups(texts)
