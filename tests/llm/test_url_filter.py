"""Test URL rules against hand-written cases and the model on held-out URLs. All sites are fictional."""

import random

import numpy as np

from airtrust.llm.recipe import URL_RULES
from airtrust.llm.url_filter import (
    fit_url_model,
    evaluate_holdout_accuracy,
    classify_urls,
    sample_training_examples,
    label_urls_by_rules,
)
from tests.builders import make_df, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_text,
    uses_python_workers,
    with_clashing_columns,
)

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
TOPICS = {
    True: ["poker", "jackpot", *make_text(1, 30).split()],
    False: make_text(2, 30).split(),
}


def make_labelled_urls(seed: int, count: int) -> set[tuple[str, bool]]:
    """Generate labelled URLs whose hostnames combine two topic words for their label."""
    rng = random.Random(seed)
    hosts = [
        ("-".join(rng.sample(TOPICS[blocked], 2)), blocked)
        for blocked in [True, False] * (count // 2)
    ]
    return {
        (f"https://{name}.example.{rng.choice(['com', 'net', 'org'])}/", blocked)
        for name, blocked in hosts
    }


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    long_path = "/" + "é/" * 50_000
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/a?x=/#y",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        (
            "x://a.example.com/de/\n?u=http://b/",
            "a.example.com",
            "/de/\n",
            "com/de/",
            "block",
        ),
        ("https://example.org?/", "example.org", "", None, "allow"),
        ("https://É.example.org:80/", "É.example.org:80", "/", None, "allow"),
        (f"://org{long_path}", "org", long_path, "org/", "allow"),
        *[("example.org/es/", "", "", None, "allow")] * 2,
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_clashing_columns(
        make_df(
            spark, "page_id bigint, url string", enumerate(row[0] for row in expected)
        )
    )
    untrained_model = fit_url_model(
        make_df(spark, LABELLED_URLS_SCHEMA, [("https://example.org/", None)])
    )
    classified_df = classify_urls(pages_df, untrained_model, URL_RULES)
    assert [
        row[1:]
        for row in rows(
            classified_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == expected
    assert_columns_preserved(classified_df)
    assert classify_urls(pages_df.limit(0), untrained_model).isEmpty()


def test_classifies_held_out_urls_accurately_without_python_workers(
    spark, only_spark_sql
):
    training_urls = make_labelled_urls(0, 1_000)
    model = fit_url_model(make_df(spark, LABELLED_URLS_SCHEMA, training_urls))
    classified_df = classify_urls(
        make_df(
            spark, LABELLED_URLS_SCHEMA, make_labelled_urls(1, 400) - training_urls
        ),
        model,
    )
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.95
    )
    assert not uses_python_workers(classified_df)

    pages_df = make_df(
        spark,
        "url string",
        [(f"http://poker-jackpot.example.{tld}/",) for tld in ("net", "org")],
    )
    assert rows(classify_urls(pages_df, model, URL_RULES), "rule", "verdict") == [
        (None, "block"),
        ("org/", "allow"),
    ]


def test_training_examples_are_labelled_by_rules_and_capped_per_host(spark):
    large_host_urls = [f"https://large.example.com/de/{n}" for n in range(500)]
    small_host_urls = [
        "https://small.example.org/es/1",
        "https://small.example.org/de/1",
    ]
    urls = [
        *large_host_urls,
        *small_host_urls * 3,
        "https://unruled.example.net/de/",
        "",
        None,
    ]
    pages_df = with_clashing_columns(
        make_df(spark, "url string", [(url,) for url in urls])
    )
    examples = rows(
        sample_training_examples(label_urls_by_rules(pages_df, URL_RULES), per_host=4)
    )
    assert len(examples) == 6 and all(
        url in large_host_urls and blocked for url, blocked in examples[:4]
    )
    assert examples[4:] == [(small_host_urls[1], False), (small_host_urls[0], True)]
    assert (
        rows(
            sample_training_examples(
                label_urls_by_rules(pages_df.repartition(3), URL_RULES), per_host=4
            )
        )
        == examples
    )
    assert (
        sample_training_examples(label_urls_by_rules(pages_df, [])).isEmpty()
        and evaluate_holdout_accuracy(pages_df.limit(0), URL_RULES).isEmpty()
    )


def test_model_learns_path_and_host_features_separately(spark):
    examples = [(f"http://site{n}.example/login/{n}", True) for n in range(20)]
    examples += [(f"http://login.site{n}.example/{n}", False) for n in range(20)] + [
        (None, True),
        (None, False),
    ]
    model = fit_url_model(
        with_clashing_columns(make_df(spark, LABELLED_URLS_SCHEMA, examples * 2)),
        steps=5,
    )
    pages_df = make_df(
        spark,
        "url string",
        [("http://login.other.example/",), ("http://other.example/login/",)],
    )
    assert [
        verdict for _, verdict in rows(classify_urls(pages_df, model), "url", "verdict")
    ] == ["allow", "block"]


def test_model_matches_dense_logistic_regression_without_hash_collisions(spark):
    def extract_ngrams(host: str, path: str) -> set[tuple]:
        parts = {"host": f"^{host}$", "path": f"^{path}$"}
        suffixes = [
            (name, text[start:])
            for name, text in parts.items()
            for start in range(len(text))
        ]
        return {
            (name, suffix[:n])
            for name, suffix in suffixes
            for n in (3, 4, 5)
            if len(suffix) >= n
        }

    sites = [
        ("bet.ex", "/a", True),
        ("bets.ex", "/b", True),
        ("news.ex", "/a", False),
        ("new.ex", "/bet", False),
    ]
    vocabulary = sorted(set().union(*(extract_ngrams(*site[:2]) for site in sites)))
    vectors = np.array(
        [
            [ngram in extract_ngrams(*site[:2]) for ngram in vocabulary]
            for site in sites
        ],
        float,
    )
    vectors = np.column_stack(
        [vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones(len(sites))]
    )
    weights = np.zeros(vectors.shape[1])
    squared_gradient_sum = 1e-6
    for _ in range(4):
        errors = 1 / (1 + np.exp(-vectors @ weights)) - [site[2] for site in sites]
        gradient = errors @ vectors / len(sites) + 1e-4 * weights
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)

    labelled_df = make_df(
        spark,
        LABELLED_URLS_SCHEMA,
        [(f"http://{host}{path}", blocked) for host, path, blocked in sites],
    )
    actual = dict(
        rows(
            classify_urls(labelled_df, fit_url_model(labelled_df, steps=4)),
            "host",
            "block_probability",
        )
    )
    np.testing.assert_allclose(
        [actual[site[0]] for site in sites],
        1 / (1 + np.exp(-vectors @ weights)),
        atol=1e-5,
    )
