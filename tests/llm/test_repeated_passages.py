"""Test the run-length index against naive suffix sorting, and passage removal against a set of all earlier substrings."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtrust.llm import repeated_passages
from airtrust.llm.repeated_passages import remove_repeated_passages
from airtrust.llm.run_length_index import (
    TEXT_START,
    RunLengthIndex,
    find_repeated_starts,
    build_suffix_array,
)
from tests.builders import rows
from tests.llm.brute_force import removals
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_text,
    with_clashing_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababababab"]), min_size=1
).map(b"".join)


@settings(deadline=None)
@given(REPETITIVE_BYTES)
def test_run_samples_recover_suffix_predecessors_and_lcp(data):
    suffix_array = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == suffix_array
    index, suffix_array = RunLengthIndex.build(data), [len(data), *suffix_array]
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        data[pos - 1] if pos else TEXT_START for pos in suffix_array
    ]
    run_ends = np.cumsum(index.lengths)
    assert index.first.tolist() == [
        suffix_array[row] for row in run_ends - index.lengths
    ]
    assert index.last.tolist() == [suffix_array[row] for row in run_ends - 1]
    (sources, lengths), _ = index.matching_statistics(data, len(data))
    assert sources[suffix_array[1:]].tolist() == suffix_array[:-1]
    lcp_lengths = [
        len(os.path.commonprefix([data[left:], data[right:]]))
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    assert lengths[suffix_array[1:]].tolist() == lcp_lengths


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_BYTES, REPETITIVE_BYTES | st.binary(min_size=1), st.integers(1, 40))
def test_matching_statistics_find_longest_match_at_each_position(
    text, pattern, max_length
):
    def common_prefix_length(start: int, source: int) -> int:
        return len(
            os.path.commonprefix([pattern[start : start + max_length], text[source:]])
        )

    predecessors, successors = RunLengthIndex.build(text).matching_statistics(
        pattern, max_length
    )
    for sources, lengths in (predecessors, successors):
        assert lengths.tolist() == [
            common_prefix_length(start, source) for start, source in enumerate(sources)
        ]
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    next_suffix = dict(zip(suffix_array, [*suffix_array[1:], len(text)]))
    assert successors.sources.tolist() == [
        next_suffix[source] for source in predecessors.sources
    ]
    longest = [
        max(common_prefix_length(start, source) for source in range(len(text)))
        for start in range(len(pattern))
    ]
    assert np.maximum(predecessors.lengths, successors.lengths).tolist() == longest


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    st.lists(st.integers(0, 3), min_size=1),
    st.integers(1, 12),
)
def test_streaming_finds_duplicates_when_only_original_is_indexed(
    base_texts, indices, length
):
    texts = [base_texts[i % len(base_texts)].ljust(length) for i in indices]
    seen, expected = set(), set()
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                expected.add((doc_id, start))
            seen.add(text[start : start + length])
    repeats = repeated_passages._find_repeats(
        [(doc_id, 0, 0, text, False) for doc_id, text in enumerate(texts)], length
    )
    assert {
        (doc_id, start)
        for doc_id, _, begin, end, _ in repeats
        for start in range(begin, end - length + 1)
    } == expected


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 12))
def test_start_is_repeated_when_earlier_eligible_substring_matches(data, length):
    eligible = (np.arange(len(data)) % 3 > 0) & (
        np.arange(len(data)) <= len(data) - length
    )
    substrings = [
        data[start : start + length] if eligible[start] else None
        for start in range(len(data))
    ]
    expected = [
        substring is not None and substring in substrings[:start]
        for start, substring in enumerate(substrings)
    ]
    assert find_repeated_starts(data, eligible, length).tolist() == expected


def test_index_size_stays_nearly_constant_for_repeated_text():
    text = make_text(0, 200).encode()
    assert (
        len(RunLengthIndex.build(text * 50).lengths)
        <= len(RunLengthIndex.build(text).lengths) + 5
    )


def test_removal_matches_brute_force(spark):
    passage, rng = make_text(1, 60), random.Random(0)
    texts = [
        passage[:99],
        passage[:99],
        passage[:100],
        f"x{passage[:100]}y",
        passage[:60],
        passage[60:160],
        None,
        "",
    ]
    texts += [
        "a" * 250,
        "é€" * 80,
        "€é" * 80,
        f"{make_text(2, 40)} {make_text(2, 40)}",
        make_text(3, 20_000) + make_text(3, 15_000),
    ]
    texts += [
        f"{make_text(10 + n, 30)} {passage[rng.randrange(150) :][:220]} {make_text(n % 7, 25)}"
        for n in range(40)
    ]
    result = remove_repeated_passages(documents(spark, texts))
    assert rows(result, "doc_id", "removed_spans", "kept_bytes") == removals(texts, 100)


def test_passage_too_frequent_for_one_shard_is_kept_exactly_once(
    with_task_rows, monkeypatch
):
    passage = make_text(1, 25)
    pass_seeds = []
    original_findings = repeated_passages._findings
    texts = [
        f"{make_text(10 + n % 50, 3)} {passage[n % 5 :]} {make_text(100 + n, 3)}"
        for n in range(150)
    ] + ["ab" * 2_000]
    monkeypatch.setattr(
        repeated_passages,
        "_findings",
        lambda *args, seed: pass_seeds.append(seed) or original_findings(*args, seed),
    )
    result = remove_repeated_passages(
        documents(with_task_rows(50), texts), min_length=20, shard_bytes=4_000
    )
    assert rows(result, "doc_id", "removed_spans", "kept_bytes") == removals(texts, 20)
    assert len(pass_seeds) > 1


def test_edge_case_rows(spark):
    text = make_text(1, 40)
    tied_text = make_text(2, 40)
    records = [
        (None, text),
        (7, text),
        (7, text),
        (8, f"è{text}"),
        (9, f"¨{text}"),
        (10, f"a{tied_text}"),
        (10, f"b{tied_text}"),
    ]
    result = remove_repeated_passages(with_clashing_columns(documents(spark, records)))
    actual = rows(result, "doc_id", "kept_text")
    assert actual[:5] == [
        (None, ""),
        (7, text),
        (7, text),
        (8, "è"),
        (9, "\N{REPLACEMENT CHARACTER}"),
    ]
    assert sorted(len(text) for _, text in actual[5:]) == [1, len(tied_text) + 1]
    assert_columns_preserved(result)


def test_empty_input_returns_no_rows_and_invalid_shard_size_raises(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), shard_bytes=10**9)
