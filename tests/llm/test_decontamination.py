"""Test benchmark contamination detection against a brute-force search for each n-gram window."""

import random

import pytest

from airtrust.llm import decontamination
from airtrust.llm.decontamination import find_contamination
from tests.builders import make_df, rows
from tests.llm.brute_force import benchmark_hits
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "symbols", [decontamination._SYMBOLS, b"0" * 256], ids=["usual", "one"]
)
def test_hits_match_brute_force_even_when_all_symbols_collide(
    spark, symbols, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SYMBOLS", symbols)
    rng = random.Random(0)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "ab", "é", "É", "7"]) + rng.choice(" _\n,")
            for _ in range(n_words)
        )

    items = [
        (item_id, make_random_text(rng.randint(3, 9))) for item_id in range(12)
    ] + [(20, None), (21, "--")]
    texts = [make_random_text(rng.randrange(150)) for _ in range(60)] + [
        items[0][1] + make_text(1, 200)
    ]
    benchmark = make_df(spark, ITEMS_SCHEMA, items * 2)
    result = find_contamination(documents(spark, texts), benchmark, window=4)
    expected = [
        (doc_id, *benchmark_hits(text, items, 4)) for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert {(row[2] > 0, row[4]) for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }


def test_question_and_answer_spans_use_original_character_offsets(spark):
    benchmark = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "Wer wär's?", "the blue one")],
    )
    text = "😀 Quiz: WER  wär-s...\nnot the blue ones, but The (blue) one!"
    result = find_contamination(
        documents(spark, [text]), benchmark, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.hit_spans] == [
        "WER  wär-s",
        "The (blue) one",
    ]
    assert result.item_ids == ["q"]


@pytest.mark.parametrize("window", [1, 2, 13])
def test_matches_only_full_windows_at_any_offset_in_long_item(spark, window):
    words = [f"w{i}" for i in range(2_020)]
    full_windows = [
        " ".join(words[start : start + window])
        for start in range(len(words) - window + 1)
    ]
    partial_windows = [
        " ".join(words[start : start + window - 1]) for start in range(len(words))
    ]
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, " ".join(words))])
    result = find_contamination(
        documents(spark, full_windows + [f"a {text} b" for text in partial_windows]),
        benchmark,
        window=window,
    )
    assert [n_hit for _, n_hit in rows(result, "doc_id", "n_hit")] == [window] * len(
        full_windows
    ) + [0] * len(partial_windows)


def test_large_benchmark_needs_one_scan_and_no_join(spark):
    words_expr = "transform(sequence(1, 40), n -> hex(hash(id, n) & 1048575))"
    benchmark = spark.range(45_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    assert benchmark.selectExpr("sum(length(text))").first()[0] > 10**7
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    contaminated_texts = [
        f"{make_text(1, 30)} {text}"
        for (text,) in rows(benchmark.filter("item_id IN (0, 44999)"), "text")
    ]
    docs = documents(spark, [make_text(2, 500), *contaminated_texts])
    result = find_contamination(
        docs.mapInArrow(count_rows, docs.schema), benchmark
    ).collect()
    assert sorted((row.n_hit, row.item_ids) for row in result) == [
        (0, []),
        (40, ["0"]),
        (40, ["44999"]),
    ]
    assert rows_read.value == 3
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(docs, benchmark.limit(9), max_benchmark_bytes=1000)


def test_preserves_duplicate_ids_null_ids_and_extra_columns(spark):
    items = [(item_id, make_text(item_id, 13)) for item_id in range(3)]
    input_rows = [
        (1, items[0][1]),
        (1, items[0][1]),
        (1, items[1][1]),
        (2, None),
        (None, " ".join(dict(items).values())),
    ]
    docs = with_clashing_columns(documents(spark, input_rows))
    result = find_contamination(docs, make_df(spark, ITEMS_SCHEMA, items))
    assert rows(result, "doc_id", "n_hit", "item_ids") == [
        (None, 39, ["0", "1", "2"]),
        *[(1, 13, ["0"])] * 2,
        (1, 13, ["1"]),
        (2, 0, []),
    ]
    assert_columns_preserved(result)


def test_handles_edge_case_rows(spark):
    item_text = make_text(1, 13)
    input_rows = [
        (1, None),
        (2, ""),
        (3, item_text),
        (3, item_text),
        (4, make_text(1, 12)),
        (None, f"{make_text(2, 100_000)} {item_text}"),
    ]
    input_rows += [
        (5, f"{item_text} {make_text(3, 247)}"),
        (6, f"{item_text} {make_text(3, 248)}"),
    ]
    docs = with_clashing_columns(documents(spark, input_rows))
    result = find_contamination(
        docs, with_clashing_columns(make_df(spark, ITEMS_SCHEMA, [(None, item_text)]))
    )
    assert rows(result, "doc_id", "n_hit", "item_ids", "contaminated") == [
        (None, 13, [""], False),
        (1, 0, [], False),
        (2, 0, [], False),
        *[(3, 13, [""], True)] * 2,
        (4, 0, [], False),
        (5, 13, [""], True),
        (6, 13, [""], False),
    ]
    assert_columns_preserved(result)
    assert set(
        rows(find_contamination(docs, make_df(spark, ITEMS_SCHEMA, [])), "n_hit")
    ) == {(0,)}
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, item_text)])
    ).isEmpty()
