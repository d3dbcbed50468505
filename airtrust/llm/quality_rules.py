"""Heuristic quality rules, with failures recorded in a per-document bitmask.

Scanning the text is the expensive step, so it is done once: the results hold each document's metrics and one bit per
failed rule. A policy is just a mask over those bits, so evaluating another policy or running a rule ablation only
needs bitwise operations on a narrow table.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    getbit,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from airtrust.llm.columns import apply_arrow_udf, text_as_utf8, expand_struct


class TextMetrics(NamedTuple):
    """Counts for one text. Words are split on ASCII whitespace and lines on line feeds. Characters are code points."""

    n_words: int
    word_chars: int
    # Occurrences of the characters # * $ % & | < >.
    n_symbols: int
    # Non-blank lines that duplicate an earlier line.
    n_dup_lines: int
    # Words covered by a trigram that occurs more than once.
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_digits: int
    n_exclamations: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_broken_chars: int


def _build_byte_class_table(*byte_classes: bytes) -> np.ndarray:
    return np.array(
        [np.isin(np.arange(256), list(members)) for members in byte_classes], np.int64
    )


_BYTE_CLASSES = _build_byte_class_table(
    string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    b"#*$%&|<>",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"!",
)
_BULLETS = (b"- ", b"* ", "•".encode())
_ELLIPSES = (b"...", "…".encode())


def measure(text: bytes) -> TextMetrics:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    excluded_bytes, symbols, capitals, digits, exclamations = (
        _BYTE_CLASSES @ histogram
    ).tolist()
    return TextMetrics(
        n_words=len(words),
        word_chars=len(text) - excluded_bytes,
        n_symbols=symbols,
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_capitals=capitals,
        n_digits=digits,
        n_exclamations=exclamations,
        n_bullet_lines=sum(line.lstrip().startswith(_BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        n_broken_chars=text.count("\N{REPLACEMENT CHARACTER}".encode()),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    first_positions: dict[tuple[bytes, ...], int] = {}
    trigram_ids = np.fromiter(
        map(first_positions.setdefault, zip(words, words[1:], words[2:]), count()),
        np.int64,
    )
    if len(first_positions) == len(trigram_ids):
        return 0
    return int(
        np.count_nonzero(
            np.convolve(np.bincount(trigram_ids)[trigram_ids] > 1, [1, 1, 1])
        )
    )


@dataclass(frozen=True)
class QualityRule:
    """A rule with a ``fails`` predicate over the metrics. Its ``bit`` never changes, so stored results stay valid."""

    bit: int
    name: str
    fails: Callable[[], Column]


def _exceeds_percent(
    numerator_col: str, percent: int, denominator_col: str
) -> Callable[[], Column]:
    return lambda: 100 * col(numerator_col) > percent * col(denominator_col)


RULES = (
    QualityRule(0, "too_short", lambda: col("n_words") < 50),
    QualityRule(
        1, "repeated_phrases", _exceeds_percent("n_repeat_words", 50, "n_words")
    ),
    QualityRule(2, "symbols", _exceeds_percent("n_symbols", 10, "n_words")),
    QualityRule(3, "repeated_lines", _exceeds_percent("n_dup_lines", 50, "n_lines")),
    QualityRule(4, "short_words", lambda: col("word_chars") < 2 * col("n_words")),
    QualityRule(5, "long_words", lambda: col("word_chars") > 15 * col("n_words")),
    QualityRule(6, "capitals", _exceeds_percent("n_capitals", 30, "word_chars")),
    QualityRule(7, "exclamations", _exceeds_percent("n_exclamations", 25, "n_words")),
    QualityRule(8, "digits", _exceeds_percent("n_digits", 30, "word_chars")),
    QualityRule(9, "bullets", _exceeds_percent("n_bullet_lines", 90, "n_lines")),
    QualityRule(10, "ellipses", _exceeds_percent("n_ellipsis_lines", 30, "n_lines")),
    QualityRule(
        11, "broken_encoding", _exceeds_percent("n_broken_chars", 1, "word_chars")
    ),
    QualityRule(
        12, "some_repeated_lines", _exceeds_percent("n_dup_lines", 20, "n_lines")
    ),
    QualityRule(
        13, "some_repeated_phrases", _exceeds_percent("n_repeat_words", 25, "n_words")
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that reject a document. Published versions are immutable; add a new one instead."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[QualityRule] = RULES) -> int:
        bits = {rule.name: rule.bit for rule in rules}
        return sum(1 << bits[name] for name in set(self.rules))


MINIMAL_POLICY = QualityPolicy("minimal-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy("standard-1", tuple(rule.name for rule in RULES[:12]))
STRICT_POLICY = QualityPolicy(
    "strict-1", (*STANDARD_POLICY.rules, "some_repeated_lines", "some_repeated_phrases")
)


def evaluate_rules(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the :class:`TextMetrics` columns for each text, and a ``failure_bits`` bitmask of the rules it fails.

    Null text is treated as empty: all its metrics are 0 and it fails ``too_short``. Rows are evaluated independently,
    so duplicate rows and null ids do not affect the result, and empty input gives empty output. Text is never
    truncated, and existing columns with the same names are overwritten.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    return_type = (
        "struct<" + ",".join(f"{name}:bigint" for name in TextMetrics._fields) + ">"
    )
    with_metrics = expand_struct(
        documents, apply_arrow_udf(lambda: measure, return_type, text_as_utf8())
    )
    failures = [shiftleft(rule.fails().cast("bigint"), rule.bit) for rule in rules]
    return with_metrics.withColumn("failure_bits", sum(failures, lit(0).cast("bigint")))


def passes_policy(
    policy: QualityPolicy = STANDARD_POLICY, rules: Sequence[QualityRule] = RULES
) -> Column:
    """Return a boolean column that is true where ``failure_bits`` contains none of the policy's rules."""
    return col("failure_bits").bitwiseAND(policy.mask(rules)) == 0


def apply_policy(
    rule_results: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the ``policy`` version, the names of its failed rules as ``rejected_by``, and a ``kept`` flag."""
    failed_rules = [
        when(getbit("failure_bits", lit(r.bit)) == 1, r.name)
        for r in rules
        if r.name in policy.rules
    ]
    rejected_by = array_compact(array(*failed_rules)).cast("array<string>")
    return rule_results.withColumns(
        {
            "policy": lit(policy.version),
            "rejected_by": rejected_by,
            "kept": passes_policy(policy, rules),
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame,
    policies: Sequence[QualityPolicy] = (
        MINIMAL_POLICY,
        STANDARD_POLICY,
        STRICT_POLICY,
    ),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """For each policy and rule, count the documents and words kept with and without that rule toggled.

    ``in_policy`` indicates whether toggling removes the rule or adds it. The input is first aggregated by
    ``failure_bits``, so additional policies need no extra scan. Empty input gives empty output.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(rule.name in policy.rules).alias("in_policy"),
            lit(policy.mask(rules)).cast("bigint").alias("mask"),
            lit(1 << rule.bit).cast("bigint").alias("bit"),
        )
        for policy in policies
        for rule in rules
    ]

    def sum_passing(count_col: str, mask: Column) -> Column:
        return F.sum(
            when(col("failure_bits").bitwiseAND(mask) == 0, col(count_col)).otherwise(0)
        )

    mask = col("mask")
    toggled_mask = col("mask").bitwiseXOR(col("bit"))
    return (
        bitmask_counts.select("*", inline(array(*ablations)))
        .groupBy("policy", "rule", "in_policy")
        .agg(
            (F.sum("documents") - sum_passing("documents", col("bit"))).alias(
                "failing_documents"
            ),
            sum_passing("documents", mask).alias("kept_documents"),
            sum_passing("documents", toggled_mask).alias("kept_documents_if_toggled"),
            sum_passing("words", mask).alias("kept_words"),
            sum_passing("words", toggled_mask).alias("kept_words_if_toggled"),
        )
    )
