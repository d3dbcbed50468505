"""Pairwise vocabulary divergence between the sources of a language, and each source's most distinctive terms.

Each source assigns every term a smoothed probability (``share``), scaled by 1e9. The divergence of two sources is the
triangular discrimination: the sum over all terms of (p - q)^2 / (p + q). Integer arithmetic keeps the results exact.

The term-source matrix is sparse, and all terms absent from a source have the same probability. The sum is therefore
first computed as if the vocabularies were disjoint, which needs only a histogram of counts per source, and then
corrected for shared terms. Each term's nonzero counts, ordered by source, form a path in a frequent-pattern tree
(FP-tree), so a node is compared with each of its ancestors only once for all terms that pass through it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from airtrust.llm.columns import text_as_utf8
from airtrust.llm.pattern_tree import PatternTree
from airtrust.llm.terms import LETTERS, TermCounts, rechunk_batches
from airtrust.scale.arrays import group_indices_by_name
from airtrust.scale.ordering import add_running_totals
from airtrust.scale.parallel import run_concurrently, get_parallelism
from airtrust.scale.scratch import materialize, short_lived_shuffles
from airtrust.scale.skew import join_lookup

PROBABILITY_SCALE = 1_000_000_000
PSEUDO_COUNT = 2

_SOURCE_KEYS = ["lang", "source"]
_PAIR_KEYS = ["lang", "low", "high"]
_SHARE_BITS = 32
_PATHS_PER_TREE = 10_000


def audit_sources(
    documents: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    tile_sources: int = 128,
) -> DataFrame:
    """Compare the sources of each language on terms that occur in at least ``min_documents`` of its documents.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows with part ``pair`` give the
    divergence from every other source of the language. Rows with part ``term`` give the source's ``top_terms`` most
    overrepresented terms relative to the whole language. Rows are ranked by descending value, then by item bytes.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Texts are never truncated. Only
    ``text``, ``lang`` and ``source`` are read, and nulls are treated as empty strings. Rows are not deduplicated.
    Sources without terms are still compared, a language without frequent terms has divergences of 0, and empty input
    gives an empty report. ``tile_sources`` bounds memory per task and does not affect the result.
    """
    normalized_docs = documents.select(
        *[
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in _SOURCE_KEYS
        ],
        text_as_utf8().alias("text"),
    )
    with short_lived_shuffles(documents.sparkSession):
        counts = materialize(_frequent_term_counts(normalized_docs, min_documents))
    sources = materialize(_index_sources(normalized_docs, counts))
    term_probs = materialize(
        join_lookup(counts, sources, _SOURCE_KEYS, ["term"]).select(
            *_SOURCE_KEYS,
            "term",
            "number",
            "absent",
            _smoothed_probability("count", "total").alias("share"),
            _smoothed_probability("lang_count", "lang_total").alias("lang_share"),
        )
    )
    partial_sums = run_concurrently(
        documents.sparkSession,
        lambda: materialize(_disjoint_divergences(term_probs, sources)),
        lambda: materialize(_overlap_corrections(term_probs, tile_sources)),
    )
    pairs = _to_named_pairs(
        DataFrame.union(*partial_sums)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("value").alias("value")),
        sources,
    )
    overrepresented = term_probs.filter("share > lang_share").select(
        *_SOURCE_KEYS,
        col("term").cast("string").alias("item"),
        _divergence_term("share", "lang_share").alias("value"),
    )
    return _rank_items(pairs, "pair").union(
        _rank_items(overrepresented, "term").filter(col("rank") <= top_terms)
    )


def _smoothed_probability(count: str, total: str) -> Column:
    smoothed = f"CAST({count} + {PSEUDO_COUNT} AS decimal(20))"
    return expr(
        f"1 + {PROBABILITY_SCALE} * {smoothed} div greatest({total} + {PSEUDO_COUNT} * vocabulary, 1)"
    )


def _divergence_term(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _divergence_terms_numpy(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _count_terms_by_source(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        term_counts = TermCounts.of(chunk["text"], LETTERS)
        lang_ids, source_ids = (
            chunk[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _SOURCE_KEYS
        )
        _, first_rows, group_ids = np.unique(
            lang_ids * len(chunk) + source_ids, return_index=True, return_inverse=True
        )
        keys, key_ids = np.unique(
            term_counts.term * len(first_rows) + group_ids[term_counts.row],
            return_inverse=True,
        )
        term_ids, group_ids = np.divmod(keys, len(first_rows))
        totals = np.bincount(key_ids, term_counts.count).astype(np.int64), np.bincount(
            key_ids
        )
        columns = [
            *chunk.select(_SOURCE_KEYS).take(first_rows[group_ids]).columns,
            term_counts.terms.take(term_ids),
            *totals,
        ]
        yield pa.record_batch(columns, [*_SOURCE_KEYS, "term", "count", "documents"])


def _frequent_term_counts(documents: DataFrame, min_documents: int) -> DataFrame:
    """Return the nonzero ``count`` of each frequent term per source, with its language-wide ``lang_count``."""
    schema = "lang string, source string, term binary, count bigint, documents bigint"
    totals = [F.sum(name).alias(name) for name in ("count", "documents")]
    counts = (
        documents.mapInArrow(_count_terms_by_source, schema)
        .groupBy(*_SOURCE_KEYS, "term")
        .agg(*totals)
    )
    # After aggregation a term has at most one row per source, so common terms do not skew this window.
    term_window = Window.partitionBy("term", "lang")
    counts = counts.withColumns(
        {
            "lang_count": F.sum("count").over(term_window),
            "documents": F.sum("documents").over(term_window),
        }
    )
    return counts.filter(col("documents") >= min_documents).drop("documents")


def _index_sources(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each source with its totals, its index (``number``) and the probability of an ``absent`` term.

    Sources are indexed by descending size: the largest contain the most terms, so FP-tree paths share more prefixes.
    """
    totals = counts.groupBy(*_SOURCE_KEYS).agg(F.sum("count").alias("total"))
    vocab_sizes = counts.groupBy("lang").agg(count_distinct("term").alias("vocabulary"))
    sources = (
        documents.select(*_SOURCE_KEYS)
        .distinct()
        .join(totals, _SOURCE_KEYS, "left")
        .join(vocab_sizes, "lang", "left")
    )
    sources = materialize(sources.fillna(0).withColumn("one", lit(1)))
    return add_running_totals(
        sources, ["lang"], [-col("total"), "source"], ["one", "total"]
    ).select(
        *_SOURCE_KEYS,
        "total",
        "vocabulary",
        col("total_total").alias("lang_total"),
        col("one_total").alias("lang_sources"),
        (col("one_upto") - 1).alias("number"),
        _smoothed_probability("0", "total").alias("absent"),
    )


def _disjoint_divergences(term_probs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return partial sums of each source pair's divergence (``value``), assuming the two share no terms."""
    histograms = term_probs.groupBy("lang", "number", "absent", "share").agg(
        F.count("*").alias("terms")
    )
    source_pairs = sources.select(
        "lang",
        col("number").alias("other"),
        col("absent").alias("other_absent"),
        explode(sequence(lit(0), col("lang_sources") - 1)).alias("number"),
    )
    pair_keys = [
        "lang",
        least("number", "other").alias("low"),
        greatest("number", "other").alias("high"),
    ]
    both_absent = _divergence_term("absent", "other_absent")
    baseline_pairs = source_pairs.filter("number < other").join(
        sources, ["lang", "number"]
    )
    pair_histograms = source_pairs.filter("number <> other").join(
        histograms, ["lang", "number"]
    )
    return baseline_pairs.select(
        *pair_keys, (col("vocabulary") * both_absent).alias("value")
    ).union(
        pair_histograms.groupBy(*pair_keys).agg(
            F.sum(
                col("terms") * (_divergence_term("share", "other_absent") - both_absent)
            )
        )
    )


def _build_term_paths(term_probs: DataFrame, tile_sources: int) -> DataFrame:
    """Return each distinct ``path`` of two or more sources, with the number of terms that have that path.

    Sources are grouped into blocks, and each term yields one path per pair of blocks it occurs in. This limits a path
    to two blocks regardless of the number of sources. Paths hold smoothed probabilities instead of raw counts.
    """
    path_entry = struct("number", "share", "absent")
    blocks = term_probs.groupBy(
        "lang", "term", expr(f"number div {tile_sources}").alias("low")
    )
    blocks = blocks.agg(sort_array(collect_list(path_entry)).alias("path"))
    within_block = blocks.filter(size("path") > 1).select(
        "lang", "low", col("low").alias("high"), "path"
    )
    cross_block = blocks.join(
        blocks.toDF("lang", "term", "high", "rest").filter("high > 0"), ["lang", "term"]
    )
    cross_block = cross_block.filter("low < high").select(
        *_PAIR_KEYS, concat("path", "rest")
    )
    return (
        within_block.union(cross_block)
        .groupBy(*_PAIR_KEYS, "path")
        .agg(F.count("*").alias("terms"))
    )


def _overlap_corrections(term_probs: DataFrame, tile_sources: int) -> DataFrame:
    """Return partial sums of the correction to each source pair's divergence (``value``) for shared terms."""

    def compute_corrections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, row_indices in group_indices_by_name(batch["tile"]):
                for start in range(0, len(row_indices), _PATHS_PER_TREE):
                    yield _compute_tile_corrections(
                        batch.take(row_indices[start : start + _PATHS_PER_TREE]),
                        tile_sources,
                    )

    # Sorting keeps paths with a common prefix adjacent. Range partitioning splits up even a dominant language.
    sort_keys = [*_PAIR_KEYS, "path"]
    paths = materialize(_build_term_paths(term_probs, tile_sources)).repartitionByRange(
        get_parallelism(term_probs.sparkSession), *sort_keys
    )
    paths = paths.sortWithinPartitions(*sort_keys).withColumn(
        "tile", concat_ws("/", *_PAIR_KEYS)
    )
    return paths.mapInArrow(
        compute_corrections, "lang string, low bigint, high bigint, value bigint"
    )


def _compute_tile_corrections(
    paths: pa.RecordBatch, tile_sources: int
) -> pa.RecordBatch:
    lang, low_block, high_block = (paths[name][0].as_py() for name in _PAIR_KEYS)
    source_ids, prob, absent_prob = (
        field.to_numpy() for field in pc.list_flatten(paths["path"]).flatten()
    )
    _, first_idx, items = np.unique(
        source_ids << _SHARE_BITS | prob, return_index=True, return_inverse=True
    )
    (block, offset), prob, absent_prob = (
        np.divmod(source_ids[first_idx], tile_sources),
        prob[first_idx],
        absent_prob[first_idx],
    )
    tree = PatternTree(
        items, pc.list_value_length(paths["path"]).to_numpy(), paths["terms"].to_numpy()
    )

    totals = np.zeros(tile_sources**2, np.int64)
    for level, ancestors in tree.with_ancestors():
        node, depth = np.nonzero(
            (block[ancestors] == low_block) & (block[level.item, None] == high_block)
        )
        left = ancestors[node, depth]
        right = level.item[node]
        baseline = _divergence_terms_numpy(
            prob[left], absent_prob[right]
        ) + _divergence_terms_numpy(absent_prob[left], prob[right])
        baseline -= _divergence_terms_numpy(absent_prob[left], absent_prob[right])
        correction = level.weight[node] * (
            _divergence_terms_numpy(prob[left], prob[right]) - baseline
        )
        np.add.at(totals, offset[left] * tile_sources + offset[right], correction)

    nonzero_idx = np.flatnonzero(totals)
    low = low_block * tile_sources + nonzero_idx // tile_sources
    high = high_block * tile_sources + nonzero_idx % tile_sources
    return pa.record_batch(
        [pa.repeat(lang, len(nonzero_idx)), low, high, totals[nonzero_idx]],
        [*_PAIR_KEYS, "value"],
    )


def _to_named_pairs(divergences: DataFrame, sources: DataFrame) -> DataFrame:
    """Map source indices to names and emit each pair in both directions, with the other source as ``item``."""
    source_names = sources.select("lang", "number", "source")
    for side in ("low", "high"):
        divergences = divergences.join(
            source_names.toDF("lang", side, f"{side}_name"), ["lang", side]
        )
    both_directions = expr(
        "stack(2, low_name, high_name, high_name, low_name) AS (source, item)"
    )
    return divergences.select("lang", both_directions, "value")


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_SOURCE_KEYS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_SOURCE_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
