"""Test text metrics against their definitions, and policies and ablations against rerunning the filter."""

import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from airtrust.llm import quality_rules
from airtrust.llm.quality_rules import (
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityRule,
    compute_rule_ablations,
    apply_policy,
    measure,
    evaluate_rules,
)
from tests.builders import rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_text,
    with_clashing_columns,
)

WORDS = make_text(1, 80).split()
LINES = [make_text(seed, 12) for seed in range(10, 20)]
# Deliberately low-quality texts, each keyed by the single rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": make_text(1, 49),
    "repeated_phrases": f"{make_text(1, 30)} {make_text(1, 30)}",
    "symbols": "## ".join(WORDS),
    "repeated_lines": "\nmenu\n\nmenu\n".join(LINES),
    "short_words": " ".join("".join(WORDS[:20])),
    "long_words": " ".join(word * 5 for word in WORDS),
    "capitals": " ".join(WORDS).upper(),
    "exclamations": "! ".join(WORDS),
    "digits": "2024 ".join(WORDS),
    "bullets": "\n".join(f"• {line}" for line in LINES),
    "ellipses": "…\n".join(LINES),
    "broken_encoding": "\N{REPLACEMENT CHARACTER} ".join(WORDS),
}


@given(st.text(" \n\r\x1c\u00a0ab#é😀", max_size=60))
def test_text_metrics_match_definitions(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if Counter(trigrams)[trigram] > 1
        for offset in range(3)
    }
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    assert measure(text.encode())[:5] == (
        len(words),
        len("".join(words)),
        text.count("#"),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_each_rule_rejects_its_violation_and_clean_text_passes(spark):
    result = apply_policy(
        evaluate_rules(
            documents(
                spark, [*LOW_QUALITY_TEXTS.values(), make_text(1, 50), "\n".join(LINES)]
            )
        )
    )
    decisions = [row[1:] for row in rows(result, "doc_id", "rejected_by", "kept")]
    assert (
        decisions
        == [([name], False) for name in STANDARD_POLICY.rules] + [([], True)] * 2
    )


def test_ablations_match_refiltering_with_each_rule_toggled(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "SHORT!",
        make_text(1, 50),
        "\n".join([*LINES, "a", "a", "a", "a", "a"]),
    ]
    rule_results = evaluate_rules(documents(spark, texts))
    result_rows = rows(rule_results, "failure_bits", "n_words")
    failures = [
        ({rule.name for rule in RULES if bits >> rule.bit & 1}, n_words)
        for bits, n_words in result_rows
    ]

    def get_passing_word_counts(rule_names):
        return [
            n_words
            for failed_rules, n_words in failures
            if not failed_rules & rule_names
        ]

    expected = []
    for policy in (STANDARD_POLICY, STRICT_POLICY):
        for name in (rule.name for rule in RULES):
            baseline = get_passing_word_counts(set(policy.rules))
            toggled = get_passing_word_counts(set(policy.rules) ^ {name})
            counts = (
                len(texts) - len(get_passing_word_counts({name})),
                len(baseline),
                len(toggled),
                sum(baseline),
                sum(toggled),
            )
            expected.append((policy.version, name, name in policy.rules, *counts))
    assert rows(
        compute_rule_ablations(rule_results, [STANDARD_POLICY, STRICT_POLICY])
    ) == sorted(expected)
    assert (
        len(get_passing_word_counts(set(STANDARD_POLICY.rules))) == 2
        and len(get_passing_word_counts(set(STRICT_POLICY.rules))) == 1
    )


def test_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, make_text(1, 60)),
            (3, make_text(1, 60)),
            (None, make_text(2, 200_000)),
        ],
    )
    result = apply_policy(
        evaluate_rules(with_clashing_columns(docs).withColumn("KEPT", lit("stale")))
    )
    expected = [
        (None, 200_000, True),
        (1, 0, False),
        (2, 0, False),
        (3, 60, True),
        (3, 60, True),
    ]
    assert rows(result, "doc_id", "n_words", "kept") == expected
    assert_columns_preserved(result)
    assert compute_rule_ablations(evaluate_rules(documents(spark, []))).isEmpty()


def test_duplicate_rule_bit_raises(spark):
    with pytest.raises(ValueError):
        evaluate_rules(
            documents(spark, []),
            [*quality_rules.RULES, QualityRule(0, "again", lambda: lit(True))],
        )
