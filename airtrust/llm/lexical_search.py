"""Exact top-k BM25 search: find the best-matching documents for each query.

Texts are read once to build an inverted index, split into segments of a few megabytes. A term has one row per segment,
so even a term that occurs in every document does not create a large group. Each segment is searched with one block of
queries at a time, using presence masks to find its local top-k documents. Only those enter the global ranking.

Scores are integers. With N documents and L terms in total, a term with document frequency df has the weight
``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms with term frequency tf scores that weight times
``10^9 tf div (1000 tf + 12 (75 + 25 n N div L))``, which is BM25 with k1 = 1.2 and b = 0.25.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    pmod,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from airtrust.llm.columns import text_as_utf8
from airtrust.llm.presence_masks import Segment
from airtrust.llm.terms import (
    CHUNK_BYTES,
    LETTERS_AND_DIGITS,
    TermCounts,
    rechunk_batches,
)
from airtrust.scale.parallel import get_parallelism
from airtrust.scale.scratch import materialize
from airtrust.scale.skew import salted_join

BM25_K1_TENTHS = 12
BM25_B_PERCENT = 25

# Each segment has one header row (null term) listing its documents, and one postings row per term.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "documents": pa.int64(),
        "postings": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)
_INDEX_DDL = "segment bigint, term binary, documents bigint, postings binary, doc_ids array<bigint>, lengths array<bigint>"
_POSTING_DTYPE = np.dtype([("document", "<u4"), ("count", "<u4")])
_COGROUP_KEYS = ["segment", "block"]
_SEGMENTS_PER_TASK = 2_000


@dataclass(frozen=True)
class SearchIndex:
    """Inverted index backed by a materialized table. Save ``rows`` and pass them to the constructor to reload it."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        vocabulary: DataFrame | None = None,
        segment_bytes: int = CHUNK_BYTES,
    ) -> "SearchIndex":
        """Index the full texts. If ``vocabulary`` is given, keep only the postings for its ``term`` values."""
        texts = documents.select(
            col("doc_id").cast("bigint"), text_as_utf8().alias("text")
        )
        rows = texts.mapInArrow(
            partial(_index_segments, segment_bytes=segment_bytes), _INDEX_DDL
        )
        if vocabulary is not None:
            allowed_terms = materialize(
                vocabulary.select(
                    col("term").cast("binary"), lit(True).alias("kept")
                ).distinct()
            )
            rows = (
                rows.join(allowed_terms, "term", "left")
                .filter("kept OR term IS NULL")
                .select(*rows.columns)
            )
        return cls(materialize(rows))

    def search(
        self, query_terms: DataFrame, top_k: int = 20, block_terms: int = 50_000
    ) -> DataFrame:
        """Return the ``top_k`` documents per item for :func:`extract_query_terms` output. See :func:`search`."""
        if top_k < 1:
            raise ValueError("a search returns at least one document for each item")
        headers = self.rows.filter("term IS NULL").select(
            "segment", "documents", "doc_ids", "lengths"
        )
        postings = self.rows.filter("term IS NOT NULL").select(
            "segment", "term", "documents", "postings"
        )
        totals = headers.agg(
            F.sum("documents"),
            F.sum(expr("reduce(lengths, 0L, (all, own) -> all + own)")),
        ).first()
        n_documents, n_terms = (total or 0 for total in totals)

        n_blocks = max(math.ceil(query_terms.count() / block_terms), 1)
        weighted_terms = _weight_query_terms(
            query_terms, postings, n_documents
        ).withColumn("block", pmod(F.hash("item_id"), n_blocks))
        weighted_terms = materialize(weighted_terms)
        items = weighted_terms.groupBy("block", "item_id").agg(
            collect_list(struct("term", "weight")).alias("terms")
        )
        items = materialize(
            items.groupBy("block").agg(
                collect_list(struct("item_id", "terms")).alias("items")
            )
        )

        segment_blocks = headers.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        cogroup_inputs = (
            salted_join(
                segment_blocks, items, ["block"], ["segment"], limit=_SEGMENTS_PER_TASK
            ),
            salted_join(
                postings,
                weighted_terms.select("block", "term").distinct(),
                ["term"],
                ["segment"],
            ),
        )
        n_partitions = get_parallelism(query_terms.sparkSession)
        segment_blocks, postings = (
            df.toDF(*df.columns)
            .repartition(n_partitions, *_COGROUP_KEYS)
            .groupBy(*_COGROUP_KEYS)
            for df in cogroup_inputs
        )
        schema = StructType(
            [
                query_terms.schema["item_id"],
                *StructType.fromDDL("doc_id bigint, score bigint"),
            ]
        )
        segment_hits = segment_blocks.cogroup(postings).applyInArrow(
            lambda segment_block, block_postings: _search_segment(
                segment_block, block_postings, n_documents, n_terms, top_k
            ),
            schema,
        )
        rank_window = Window.partitionBy("item_id").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        ranked = segment_hits.select(
            "item_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        return ranked.filter(col("rank") <= top_k)


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Materialize each ``term`` and its ``repeats`` per ``item_id``. Distinct texts with one id form a single query."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            term_counts = TermCounts.of(chunk["text"], LETTERS_AND_DIGITS)
            columns = [
                chunk["item_id"].take(term_counts.row),
                term_counts.terms.take(term_counts.term),
                term_counts.count,
            ]
            yield pa.record_batch(columns, ["item_id", "term", "repeats"])

    texts = queries.select("item_id", text_as_utf8().alias("text")).distinct()
    schema = StructType(
        [texts.schema["item_id"], *StructType.fromDDL("term binary, repeats bigint")]
    )
    return materialize(
        texts.mapInArrow(count_terms, schema)
        .groupBy("item_id", "term")
        .agg(F.sum("repeats").alias("repeats"))
    )


def search(documents: DataFrame, queries: DataFrame, top_k: int = 20) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's ``top_k`` documents scoring above 0.

    ``queries`` has any number of rows of ``item_id`` and ``text``; only ``doc_id`` and ``text`` are read from
    ``documents``. Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are
    never truncated. A term counts once per occurrence in the query. Ties are broken by ``doc_id``, nulls last.

    A null or empty text has no terms: such a document is not counted, and such a query returns no results. Duplicate
    documents are counted and ranked separately, duplicate queries are deduplicated, and null is a valid ``item_id``.
    If either input is empty, so is the result.
    """
    query_terms = extract_query_terms(queries)
    return SearchIndex.build(documents, query_terms).search(query_terms, top_k)


def _index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    def make_batch(n_rows: int, **columns) -> pa.RecordBatch:
        arrays = [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _INDEX_SCHEMA
        ]
        return pa.record_batch(arrays, schema=_INDEX_SCHEMA)

    for segment_id, chunk in enumerate(
        rechunk_batches(batches, segment_bytes), TaskContext.get().partitionId() << 32
    ):
        chunk = chunk.sort_by("doc_id")
        term_counts = TermCounts.of(chunk["text"], LETTERS_AND_DIGITS)
        lengths = np.bincount(term_counts.row, term_counts.count, len(chunk)).astype(
            np.int64
        )
        doc_ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"])
        yield make_batch(
            1,
            segment=[segment_id],
            documents=[np.count_nonzero(lengths)],
            doc_ids=doc_ids,
            lengths=[lengths],
        )

        doc_freqs = np.bincount(term_counts.term)
        entries = np.rec.fromarrays(
            [term_counts.row, term_counts.count], _POSTING_DTYPE
        ).tobytes()
        offsets = (np.append(0, np.cumsum(doc_freqs)) * _POSTING_DTYPE.itemsize).astype(
            np.int32
        )
        posting_lists = pa.Array.from_buffers(
            pa.binary(),
            len(doc_freqs),
            [None, pa.py_buffer(offsets), pa.py_buffer(entries)],
        )
        segment_ids = np.full(len(posting_lists), segment_id)
        yield make_batch(
            len(posting_lists),
            segment=segment_ids,
            term=term_counts.terms,
            documents=doc_freqs,
            postings=posting_lists,
        )


def _weight_query_terms(
    query_terms: DataFrame, postings: DataFrame, n_documents: int
) -> DataFrame:
    """Return the query terms with a positive IDF, each with a ``weight`` of its IDF times its ``repeats``."""
    idf = floor(1000 * ln(lit(2.0 * n_documents + 2) / (2 * F.sum("documents") + 1)))
    term_idfs = postings.groupBy("term").agg(idf.alias("rarity")).filter("rarity > 0")
    weight = (col("rarity") * col("repeats")).alias("weight")
    return salted_join(query_terms, term_idfs, ["term"], ["item_id"]).select(
        "item_id", "term", weight
    )


def _load_segment(
    lengths: np.ndarray, postings: pa.Table, n_documents: int, n_terms: int
) -> Segment:
    # Use Python integers because the product can overflow 64 bits on a very large corpus.
    relative_lengths = (
        BM25_B_PERCENT * n_documents * lengths.astype(object) // n_terms
    ).astype(np.int64)
    length_norms = BM25_K1_TENTHS * (100 - BM25_B_PERCENT + relative_lengths)
    entries = np.frombuffer(b"".join(postings["postings"].to_pylist()), _POSTING_DTYPE)
    doc_indices = entries["document"].astype(np.int64)
    term_freqs = entries["count"].astype(np.int64)
    impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
    return Segment(
        len(lengths),
        np.append(0, np.cumsum(postings["documents"].to_numpy())),
        doc_indices,
        impacts,
    )


def _search_segment(
    segment_block: pa.Table,
    postings: pa.Table,
    n_documents: int,
    n_terms: int,
    top_k: int,
) -> pa.Table:
    """Return one segment's top-k documents for each item in one query block."""
    item_ids, item_terms = segment_block["items"].combine_chunks().flatten().flatten()
    hits = [np.empty((3, 0), np.int64)]
    if len(postings):
        segment = _load_segment(
            pc.list_flatten(segment_block["lengths"]).to_numpy(),
            postings,
            n_documents,
            n_terms,
        )
        terms, weights = item_terms.flatten().flatten()
        term_ids = (
            pc.index_in(terms, postings["term"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        ends = np.cumsum(item_terms.value_lengths().to_numpy())[:-1]
        for item_index, (item_term_ids, item_weights) in enumerate(
            zip(np.split(term_ids, ends), np.split(weights.to_numpy(), ends))
        ):
            if (in_segment := item_term_ids >= 0).any():
                doc_indices, scores = segment.best(
                    item_term_ids[in_segment], item_weights[in_segment], top_k
                )
                hits.append(
                    np.stack([np.full(len(scores), item_index), doc_indices, scores])
                )
    item_indices, doc_indices, scores = np.hstack(hits)
    doc_ids = pc.list_flatten(segment_block["doc_ids"]).take(doc_indices)
    return pa.table(
        {"item_id": item_ids.take(item_indices), "doc_id": doc_ids, "score": scores}
    )
