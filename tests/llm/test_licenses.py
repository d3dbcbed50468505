"""Test the filtered license join against a brute-force comparison of every block with every template."""

import random
from fractions import Fraction

import pytest

from airtrust.llm.licenses import _tokenize, scan_licenses
from tests.builders import make_df, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_text,
    uses_python_workers,
    with_clashing_columns,
)

TEMPLATES_SCHEMA = "label string, text string"


@pytest.mark.parametrize(
    ("containment", "size", "words"), [("0.6", 1, 25), ("1.0", 1, 25), ("0.6", 2, 6)]
)
def test_filtered_join_matches_brute_force(spark, containment, size, words):
    rng = random.Random(0)
    vocabulary = make_text(1, words).split()

    def make_sentence(max_words: int) -> list[str]:
        return rng.choices(
            vocabulary, range(1, words + 1), k=rng.randint(size, max_words)
        )

    def compute_containment(template: list[str], block: list[str]) -> Fraction:
        template_ngrams, block_ngrams = (
            set(zip(*(tokens[offset:] for offset in range(size))))
            for tokens in (template, block)
        )
        return Fraction(len(template_ngrams & block_ngrams), len(template_ngrams))

    templates = {f"t{i}": make_sentence(12) for i in range(15)}
    doc_blocks = [[make_sentence(25) for _ in range(3)] for _ in range(40)]
    expected = [
        [
            {
                "block": block_index,
                "label": label,
                "containment": float(compute_containment(template, block)),
            }
            for block_index, block in enumerate(blocks)
            for label, template in sorted(templates.items())
            if compute_containment(template, block) >= Fraction(containment)
        ]
        for blocks in doc_blocks
    ]
    docs = documents(
        spark, ["\n\n".join(map(" ".join, blocks)) for blocks in doc_blocks]
    )
    templates_df = make_df(
        spark,
        TEMPLATES_SCHEMA,
        [(label, " ".join(template)) for label, template in templates.items()] * 2
        + [("x", None)],
    )
    result = scan_licenses(docs, templates_df, float(containment), token_words=size)
    assert rows(result, "doc_id", "template_hits") == list(enumerate(expected))
    assert any(expected)


def test_ignores_scattered_words_and_prefers_more_specific_license(spark):
    texts = [
        "Please cc Tom; the parcel was sent by Acme SA yesterday.",
        "All guests have equal rights, and the front seats are reserved for children.",
        "Licensed under CC BY-NC, the Creative Commons Attribution-NonCommercial licence.",
        "Text: Creative Commons Attribution 4.0.\nPhotos: CC BY-SA.",
    ]
    actual = rows(scan_licenses(documents(spark, texts)), "doc_id", "licenses")
    assert [labels for _, labels in actual] == [
        [],
        [],
        ["cc-by-nc"],
        ["cc-by", "cc-by-sa"],
    ]


def test_handles_phrases_reworded_notices_and_edge_cases_without_python_workers(
    spark, only_spark_sql
):
    wrapped_notice = (
        "# Permission is hereby granted, free of charge, to anybody obtaining a copy of this\n"
        '# software and associated documentation files (the "Software"), to deal in the\n'
        "# Software without restriction."
    )
    records = [
        (1, None),
        (2, ""),
        (3, "MIT_License or mit\nlicense, GNU General-Public License"),
        (4, "license"),
    ]
    records += [
        (5, wrapped_notice),
        (5, wrapped_notice),
        (5, "All rights.\nReserved, admit licenses"),
        (6, "ALL RIGHTS RESERVED"),
    ]
    records += [(None, f"{make_text(1, 50_000)} apache license")]
    result = scan_licenses(with_clashing_columns(documents(spark, records)))
    assert rows(
        result.selectExpr(
            "doc_id",
            "licenses",
            "n_words",
            "phrase_hits.word",
            "round(score, 2) AS score",
        )
    ) == [
        (None, ["apache"], 50_002, [50_000], 1),
        (1, [], 0, [], 0),
        (2, [], 0, [], 0),
        (3, ["gpl", "mit"], 9, [0, 3, 6], 1),
        (4, [], 1, [], 0),
        (5, [], 5, [], 0),
        *[(5, ["mit"], 28, [], 0.89)] * 2,
        (6, ["all-rights-reserved"], 3, [], 1),
    ]
    assert_columns_preserved(result)
    assert not uses_python_workers(result)


def test_empty_tables(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    phrase_matches = scan_licenses(
        documents(spark, ["MIT license"]), make_df(spark, TEMPLATES_SCHEMA, [])
    )
    assert rows(phrase_matches, "licenses") == [(["mit"],)]


def test_tokenize_builds_only_tokens_passing_outline_prefilter(spark):
    outlines = (
        _tokenize(documents(spark, ["Éa 0b Zc"]), [], 2)
        .filter("token <> ''")
        .select("outline")
    )
    result = _tokenize(
        documents(spark, ["Some other words, ÉA 0B zC; ea 0b longer"]), [], 2, outlines
    )
    assert rows(result, "token") == [("0b zc",), ("Éa 0b",)]
