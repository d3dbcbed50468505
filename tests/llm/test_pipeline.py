"""Test the pipeline end to end on synthetic data, and each stage on edge cases. The email address is fictitious."""

import pytest

import corpus_pipeline
from airtrust.llm.recipe import SCHEMAS
from tests.builders import make_df, rows
from tests.llm.corpus import documents, make_text, with_clashing_columns

ITEM = make_text(1, 20)
CLEAN = make_text(2, 100)
PRIVATE = f"{make_text(3, 99)} nobody@mail.example"


@pytest.fixture
def data(spark, tmp_path):
    make_df(spark, SCHEMAS["benchmark"], [(1, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, data):
    texts = [
        CLEAN.upper(),
        CLEAN,
        f"{CLEAN} indeed",
        f"{make_text(4, 80)} {ITEM}",
        PRIVATE,
        "too short",
        None,
    ]
    records = [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)] + [
        (7, make_text(5, 100), "en", "b")
    ]
    documents(spark, [*records, (8, make_text(6, 900), "en", "Z")]).write.parquet(
        f"{data}/documents.parquet"
    )

    # Of the 1,200-word budget, source a (200 words) is allocated 400 and b is capped at 300.
    # Redistributing the excess brings a up to its cap too.
    mixed = corpus_pipeline.run(spark, data).filter("source <> 'Z'")
    redacted = PRIVATE.replace("nobody@mail.example", "[EMAIL]")
    retained_texts = {1: CLEAN, 4: redacted, 7: make_text(5, 100)}
    expected = [
        (doc_id, copy, text, len(text))
        for doc_id, text in retained_texts.items()
        for copy in (1, 2, 3)
    ]
    assert rows(mixed, "doc_id", "copy", "text", "n_chars") == expected


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("personal_data", [None, 1, 2, 3, 3, 4]),
        ("source_mix", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, data, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(
        spark,
        [
            (None, CLEAN),
            (1, None),
            (2, ""),
            (3, CLEAN),
            (3, CLEAN),
            (4, make_text(7, 50_000)),
        ],
    )
    result = stage(spark, with_clashing_columns(docs), data)
    assert rows(result, "doc_id") == [(doc_id,) for doc_id in ids]
    assert result.drop("copy").dtypes == docs.dtypes
    assert stage(spark, documents(spark, []), data).isEmpty()
