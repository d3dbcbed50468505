"""Brute-force reference implementations of the corpus operators, written directly from their definitions."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def benchmark_hits(text: str | None, items: list[tuple], window_size: int) -> tuple:
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text)
        for window in [
            item_words[start : start + window_size]
            for start in range(max(len(item_words) - window_size + 1, 1))
            if item_words
        ]:
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def proven_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(extract_digits(candidate)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def removals(texts: list[str | None], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            removed_mask[start : start + length] |= data[start : start + length] in seen
            seen.add(data[start : start + length])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [{"start": start, "end": end} for start, end in spans],
                deduplicated,
            )
        )
    return results


def source_report(docs: list[tuple], min_documents: int, top_k: int) -> list[tuple]:
    """Compute the source divergence report from (text, language, source) rows."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    def divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    def term_distribution(
        term_lists: list[list[str]], vocab: list[str]
    ) -> dict[str, int]:
        counts = Counter(term for terms in term_lists for term in terms)
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    report = []
    tokenized = [
        (tokenize(text), lang or "", source or "") for text, lang, source in docs
    ]
    for lang in {row[1] for row in tokenized}:
        lang_docs = [terms for terms, doc_lang, _ in tokenized if doc_lang == lang]
        docs_by_source = {
            name: [row[0] for row in tokenized if row[1:] == (lang, name)]
            for _, doc_lang, name in tokenized
            if doc_lang == lang
        }
        vocab = [
            term
            for term, n in Counter(t for terms in lang_docs for t in set(terms)).items()
            if n >= min_documents
        ]
        q, source_dists = term_distribution(lang_docs, vocab), {
            source: term_distribution(source_docs, vocab)
            for source, source_docs in docs_by_source.items()
        }
        for source, p in source_dists.items():
            pair_scores = {
                other: sum(divergence(p[t], source_dists[other][t]) for t in vocab)
                for other in source_dists
                if other != source
            }
            term_scores = {
                t: divergence(p[t], q[t])
                for t in vocab
                if p[t] > q[t] and any(t in terms for terms in docs_by_source[source])
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_k),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                report += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(report)


def top_k_documents(docs: list[tuple], queries: list[tuple], top_k: int) -> list[tuple]:
    term_counts = [
        (doc_id, Counter(words_of(text))) for doc_id, text in docs if words_of(text)
    ]
    n_docs = len(term_counts)
    total_words = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    results = []
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for query_id, query in queries:
        scores = []
        for doc_id, tf in term_counts:
            length_norm = 100 - 25 + 25 * tf.total() * n_docs // total_words
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * length_norm))
                for t in words_of(query)
                if t in tf
            )
            scores += [(-score, doc_id)] * (score > 0)
        results += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:top_k], 1)
        ]
    return sorted(results)


def vector_groups(vectors: np.ndarray, min_cosine: float) -> list[tuple]:
    """Group vectors into connected components by cosine similarity. Vector IDs are zero-based row indices."""
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency, labels = unit_vectors @ unit_vectors.T >= min_cosine, np.arange(
        len(vectors)
    )
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels
    return [
        (i, int(adjacency[i].sum()) - 1, int(label), i == label)
        for i, label in enumerate(labels)
    ]


def text_measurements(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def best_language_labels(
    words: list[str], samples: dict[str, str], penalty: float
) -> tuple[str, ...]:
    """Find the best language label sequence by exhaustive search, using exact rather than hashed n-gram counts.

    Words must be lowercase and in a single script.
    """

    def char_ngrams(word: str) -> list[str]:
        padded = f"  {word} "
        offsets = ((0, 1), (1, 1), (1, 2), (2, 2))
        return [
            padded[i - left : i + right]
            for i in range(2, len(word) + 2)
            for left, right in offsets
        ]

    def log_likelihood(word: str, language: str) -> float:
        ngram_freqs = [
            {
                lang: counter[ngram] / counter.total()
                for lang, counter in ngram_counts.items()
            }
            for ngram in char_ngrams(word)
        ]
        return sum(
            math.log(
                0.9 * freqs[language]
                + 0.1 * (np.mean([*freqs.values()]) + 0.01 / 2**16)
            )
            for freqs in ngram_freqs
        )

    def path_score(labels: tuple[str, ...]) -> float:
        switches = sum(
            previous != current for previous, current in zip(labels, labels[1:])
        )
        return (
            sum(
                max(scores[label] - max(scores.values()), -10)
                for scores, label in zip(word_scores, labels)
            )
            - penalty * switches
        )

    ngram_counts = {
        lang: Counter(ngram for word in text.split() for ngram in char_ngrams(word))
        for lang, text in samples.items()
    }
    word_scores = [
        {language: log_likelihood(word, language) for language in samples}
        for word in words
    ]
    return max(product(samples, repeat=len(words)), key=path_score)
