"""Test Viterbi decoding against exhaustive search, and language span detection on synthetic languages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtrust.llm.languages import Viterbi, fit_language_model, identify_languages
from tests.builders import rows
from tests.llm.brute_force import best_language_labels
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_text,
    with_clashing_columns,
)

# Synthetic languages, each defined by a few syllables.
SYLLABLES = {
    "ka": "ka ki tu ta na",
    "lo": "lo ré mé vou an",
    "ru": "да не ко ст ры",
    "hi": "कि मा नु ते रो",
}


def make_language_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (seed, make_language_text(language, 100, seed), language)
        for language in SYLLABLES
        for seed in range(1, 4)
    ]
    return fit_language_model(
        documents(
            spark,
            [*training_rows, (9, None, "ka"), (10, "zzz", None), (11, "123", "digits")],
        )
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-6, 0)] * 3), min_size=1, max_size=6),
    st.integers(0, 7),
    st.integers(1, 6),
)
def test_viterbi_path_is_optimal_for_any_batch_size(word_scores, penalty, batch_size):
    def path_score(labels):
        switches = sum(
            previous != current for previous, current in zip(labels, labels[1:])
        )
        return (
            sum(
                scores[label] for scores, label in zip(word_scores, labels, strict=True)
            )
            - penalty * switches
        )

    decoder = Viterbi(3, penalty)
    for offset in range(0, len(word_scores), batch_size):
        decoder.feed(np.array(word_scores[offset : offset + batch_size], float).T)
    labels = [
        label for label, start, end in decoder.segments() for _ in range(start, end)
    ]
    assert path_score(labels) == max(
        map(path_score, product(range(3), repeat=len(word_scores)))
    )


def test_creates_spans_for_passages_but_not_isolated_words(spark, model):
    passages = [
        make_language_text("ka", 40),
        make_language_text("lo", 12),
        make_language_text("ru", 20),
        make_language_text("hi", 10),
    ]
    texts = [
        ". ".join(passages),
        f"{passages[0]} {make_language_text('lo', 2)} {make_language_text('ru', 1)} {passages[0]}".upper(),
    ]
    result = rows(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
        "lang_spans",
    )
    assert [
        (span["lang"], texts[0][span["start"] : span["end"]]) for span in result[0][3]
    ] == [*zip(SYLLABLES, passages)]
    assert result[0][1] == "ka" and 0.4 < result[0][2] < 0.6
    assert result[1][1:] == (
        "ka",
        1.0,
        [{"lang": "ka", "start": 0, "end": len(texts[1])}],
    )


def test_spans_match_brute_force_with_exact_ngram_counts(spark, model):
    rng = random.Random(1)
    samples = {
        lang: " ".join(make_language_text(lang, 100, seed) for seed in (1, 2, 3))
        for lang in ("ka", "lo")
    }
    texts = [
        " ".join(
            make_language_text(lang, rng.randint(1, 4), rng.random())
            for lang in ("ka", "lo", "ka")
        )
        for _ in range(12)
    ]
    result = rows(
        identify_languages(documents(spark, texts), model, switch_penalty=12),
        "text",
        "lang_spans",
    )
    for text, spans in result:
        labels = tuple(
            span["lang"]
            for span in spans
            for _ in text[span["start"] : span["end"]].split()
        )
        assert labels == best_language_labels(text.split(), samples, 12)
    assert {len(spans) for _, spans in result} == {1, 2, 3}


def test_handles_edge_case_rows(spark, model):
    input_rows = [(1, None), (2, ""), (3, "12 -- \u0301"), (4, "Ж"), (4, "Ж")]
    input_rows += [(None, "ka" * 50_000), (5, make_language_text("lo", 50_000))]
    result = identify_languages(
        with_clashing_columns(documents(spark, [*input_rows, (6, "ελληνικά")])), model
    )
    long_word_row, *other_rows, unknown_script_row = rows(
        result, "doc_id", "lang_pred", "score"
    )
    # A word's log-likelihood margin over the other language in its script is capped at 10 nats, regardless of length.
    assert long_word_row == (None, "ka", pytest.approx(1 / (1 + np.exp(-10))))
    assert other_rows == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        *[(4, "ru", 1)] * 2,
        (5, "lo", 1),
    ]
    assert unknown_script_row[1] in model.languages == tuple(sorted(SYLLABLES))
    assert_columns_preserved(result)


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    untrained_model = fit_language_model(documents(spark, []))
    assert rows(
        identify_languages(documents(spark, ["ka"]), untrained_model), "lang_pred"
    ) == [("und",)]


def test_model_supports_300_languages(spark):
    docs = documents(spark, [(i, make_text(i, 30), f"l{i}") for i in range(300)])
    assert (
        identify_languages(docs, fit_language_model(docs))
        .filter("lang_pred = lang")
        .count()
        > 290
    )
    with pytest.raises(ValueError, match="max_model_bytes"):
        fit_language_model(docs, max_model_bytes=2**20)
