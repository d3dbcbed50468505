"""Detect benchmark questions and answers in training text using a single Aho-Corasick automaton.

Both inputs are normalised to lowercase, space-separated words, so matching ignores case, punctuation and line breaks.
Each item is indexed once as non-overlapping *tiles* of half a window, since every window (word n-gram) contains a full
tile. Words are encoded as short hashes, which keeps the automaton small enough to hold a large benchmark suite.
Each document is scanned once for the tiles of all items. The few candidate windows around each matched tile are then
verified exactly, and matches are mapped back to character offsets in the original document.
"""

import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    size,
)
from xxhash import xxh3_64_intdigest

from airtrust.llm.columns import apply_arrow_udf, text_as_utf8, expand_struct
from airtrust.llm.words import WORD_PATTERN, lower_ascii, extract_words

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMAL_FORM = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_HITS = (
    "struct<n_words:bigint,item_ids:array<string>,"
    "hit_spans:array<struct<start:bigint,end:bigint,first_word:bigint,words:bigint>>>"
)
_WINDOWS_PER_PASSAGE = 1_000
# Maps a word's low checksum byte to a symbol. The alphabet must be small: the automaton searches edges linearly.
_SYMBOLS = bytes(ord("0") + code % 32 for code in range(256))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    max_benchmark_bytes: int = 2**28,
) -> DataFrame:
    """Flag the words in each document that are covered by a ``window``-word n-gram from a benchmark item.

    Each item has an ``item_id`` and ``text_columns``, such as a question and an answer; a text shorter than ``window``
    is treated as a single n-gram. Adds ``n_words``, ``hit_spans`` (maximal spans of matched words, with end-exclusive
    code point offsets into the original text), ``n_hit``, the sorted ``item_ids`` as strings, and ``contaminated``,
    which is true if the document has a match and at least ``min_percent`` of its words are matched.

    Documents are scanned once, regardless of benchmark size. Each worker builds the automaton once and needs roughly
    ten times the benchmark size in memory, so the size is first validated against ``max_benchmark_bytes``.

    Null text is treated as empty in both inputs. Duplicate items count once, and a null ``item_id`` becomes an empty
    string. Document rows are processed independently, and empty input returns an empty result. An empty benchmark
    matches nothing. Texts are never truncated, and output columns overwrite input columns of the same name.
    """
    passages = _benchmark_passages(benchmark, text_columns, window)
    size_bytes = (
        passages.agg(F.sum(octet_length("passage") + octet_length("item_id"))).first()[
            0
        ]
        or 0
    )
    if size_bytes > max_benchmark_bytes:
        raise ValueError(
            f"a benchmark of {size_bytes} bytes needs a larger max_benchmark_bytes, and memory to match"
        )
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"passages": passages.toArrow()}
    )
    hits_df = expand_struct(
        documents,
        apply_arrow_udf(
            partial(_make_scanner, broadcast, window), _HITS, text_as_utf8()
        ),
    )

    n_hit = aggregate(
        "hit_spans", lit(0).cast("bigint"), lambda acc, span: acc + span["words"]
    )
    meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
    return hits_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (col("n_hit") > 0) & meets_threshold
    )


def _benchmark_passages(
    benchmark: DataFrame, text_columns: Sequence[str], window: int
) -> DataFrame:
    """Return distinct normalised ``(passage, item_id)`` pairs. Long items are chunked with overlap to keep all n-grams."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    texts_df = benchmark.select(item_id, explode(F.array(*text_columns)).alias("text"))
    tokenized_df = texts_df.select(
        "item_id", extract_words(lower_ascii(col("text"))).alias("words")
    )
    starts = sequence(
        lit(1), greatest(size("words") - window + 1, lit(1)), lit(_WINDOWS_PER_PASSAGE)
    )
    chunks_df = tokenized_df.filter(size("words") > 0).withColumn(
        "start", explode(starts)
    )
    passage = array_join(
        F.slice("words", "start", _WINDOWS_PER_PASSAGE + window - 1), " "
    )
    return chunks_df.select(passage.alias("passage"), "item_id").distinct()


def _encode_words(words: Sequence[bytes]) -> str:
    return (
        np.fromiter(map(crc32, words), np.uint32, len(words))
        .astype(np.uint8)
        .tobytes()
        .translate(_SYMBOLS)
        .decode()
    )


class _Matcher:
    """An Aho-Corasick automaton over all tiles, plus a sorted index from n-gram hash to passage.

    A passage no longer than one window is indexed as a single tile.
    """

    def __init__(self, passages: pa.Table, window: int) -> None:
        self.window, self.tile = window, (window + 1) // 2
        self.texts = passages["passage"].cast(pa.binary()).to_pylist()
        self.item_ids = passages["item_id"].to_pylist()
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        hashes, passage_indices = array("Q"), array("I")
        for passage_idx, text in enumerate(self.texts):
            words = text.split()
            ngram_size, offsets = min(window, len(words)), [
                0,
                *accumulate(len(word) + 1 for word in words),
            ]
            hashes.extend(
                xxh3_64_intdigest(text[start : end - 1])
                for start, end in zip(offsets, offsets[ngram_size:])
            )
            passage_indices.extend([passage_idx] * (len(words) - ngram_size + 1))
            symbols = _encode_words(words)
            tile_size = self.tile if len(words) > window else len(words)
            for tile_start in range(0, len(words) - tile_size + 1, tile_size):
                self.automaton.add_word(symbols[tile_start : tile_start + tile_size])
        self.automaton.make_automaton()
        sort_order = np.argsort(hashes)
        self.hashes = np.asarray(hashes)[sort_order]
        self.owners = np.asarray(passage_indices)[sort_order]

    def candidates(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the start word index and length of each candidate tile match and each window that contains one."""
        next_start = 0
        for last_idx, length in (
            self.automaton.iter(_encode_words(words)) if self.texts else ()
        ):
            end = last_idx + 1
            yield end - length, length
            if length == self.tile:
                starts = range(
                    max(end - self.window, next_start),
                    min(end - length, len(words) - self.window) + 1,
                )
                yield from ((start, self.window) for start in starts)
                next_start = end - length + 1

    def items_with(self, candidate: bytes, length: int) -> set[str]:
        """Return the IDs of items that match the candidate, either as a full window or as an entire shorter text."""
        digest = np.uint64(xxh3_64_intdigest(candidate))
        indices = self.owners[
            self.hashes.searchsorted(digest) : self.hashes.searchsorted(digest, "right")
        ].tolist()
        if length < self.window:
            return {
                self.item_ids[idx] for idx in indices if candidate == self.texts[idx]
            }
        return {
            self.item_ids[idx]
            for idx in indices
            if b" %b " % candidate in b" %b " % self.texts[idx]
        }

    def scan(self, text: bytes) -> tuple:
        words = text.translate(_NORMAL_FORM).split()
        spans_by_candidate = defaultdict(list)
        runs = []
        item_ids = set()
        for start, length in self.candidates(words):
            spans_by_candidate[b" ".join(words[start : start + length]), length].append(
                (start, length)
            )
        for candidate, spans in spans_by_candidate.items():
            if matched_ids := self.items_with(*candidate):
                runs += spans
                item_ids |= matched_ids
        return (
            len(words),
            sorted(item_ids),
            _merge_word_spans(text, runs, len(words)) if runs else [],
        )


def _make_scanner(shipped: Broadcast, window: int):
    """Return the scan function, caching the matcher in the broadcast value, which workers reuse across tasks."""
    cache = shipped.value
    if "matcher" not in cache:
        cache["matcher"] = _Matcher(cache["passages"], window)
    return cache["matcher"].scan


def _merge_word_spans(
    text: bytes, runs: list[tuple[int, int]], n_words: int
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent ``(start, length)`` word spans and map them to offsets in the original text."""
    starts, lengths = np.array(runs).T
    coverage_deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        starts + lengths, minlength=n_words + 1
    )
    merged_spans = (
        np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
        .reshape(-1, 2)
        .tolist()
    )
    word_offsets = [
        word.span() for word in re.finditer(WORD_PATTERN, text.decode(errors="replace"))
    ]
    return [
        (word_offsets[start][0], word_offsets[end - 1][1], start, end - start)
        for start, end in merged_spans
    ]
