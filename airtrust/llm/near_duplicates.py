"""Group near-duplicate documents using b-bit MinHash signatures and a multi-index Hamming join.

Exact duplicates are collapsed first, so later stages work on distinct shingle sets. A large cluster of near duplicates
has quadratically many edges, but a spanning subset is enough. Each set is therefore first compared with one of its
bucket leaders, and only pairs still in different components are searched exhaustively. Texts that only share
boilerplate also produce dense buckets. Two exact bounds prune those pairs before their texts are joined: the number of
shingles unique to a set, and the Hamming distance between parity bitmaps (Sandes, Teodoro and Melo, 2020).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from airtrust.llm.columns import (
    apply_arrow_udf,
    temp_column_name,
    text_as_utf8,
    expand_struct,
    join_lookup,
)
from airtrust.llm.hamming_index import HammingIndex, binary_to_matrix
from airtrust.scale.components import connected_components
from airtrust.scale.joins import broadcast_if_small
from airtrust.scale.ordering import task_rows
from airtrust.scale.scratch import materialize, short_lived_shuffles
from airtrust.scale.skew import salted_join

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024
_PARITY_BITS = 2048
# Approximate cost of a row containing document text, relative to a narrow row.
_TEXT_ROW_WEIGHT = 50
# Above this many unresolved pairs in a bucket, counting unique shingles is cheaper than verifying the pairs.
_DENSE_PAIR_THRESHOLD = 64


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts are near duplicates when the Jaccard similarity of their word shingles is at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.75

    @property
    def least_overlap(self) -> Fraction:
        """Minimum intersection size for a match, as a fraction of the sum of the two set sizes."""
        threshold = Fraction(str(self.threshold))
        return threshold / (1 + threshold)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_size = max(1, min(self.shingle_words, len(words)))
        hashes = word_hashes[shingle_size - 1 :].copy()
        for offset in range(shingle_size - 1):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    index: HammingIndex = HammingIndex(),
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Every match is verified on the full shingle sets, and no pair within the index's signature distance is missed. With
    the defaults, a pair exactly at the threshold exceeds that distance with probability 0.00007, and a pair with
    similarity 0.8 with probability 0.00000005. A lower threshold requires an index that tolerates more errors.

    Rows with a null id, or with text that is null or has no words, never match and are kept. Rows with the same id are
    treated as one document, which can match through any of its texts. Other columns are ignored. Empty input produces
    empty output. Texts are never truncated.
    """
    with short_lived_shuffles(documents.sparkSession):
        texts = documents.select(
            col("doc_id").cast("bigint").alias("id"), text_as_utf8().alias("text")
        )
        fingerprints = materialize(
            _compute_fingerprints(texts, similarity, index.width, seed)
        )
        eligible = fingerprints.filter((col("n_shingles") > 0) & col("id").isNotNull())
        shingle_sets = eligible.groupBy(
            "digest", "checksum", "n_shingles", "signature", "parity"
        )
        shingle_sets = materialize(
            shingle_sets.agg(F.min("id").alias("id"), count("*").alias("count"))
        )

        canonical_ids = shingle_sets.filter(col("count") > 1).select(
            "digest", col("id").alias("dst")
        )
        exact_edges = salted_join(
            eligible.select("digest", "id"),
            canonical_ids,
            ["digest"],
            ["id"],
            sizes=shingle_sets,
        )
        exact_edges = exact_edges.filter(col("id") != col("dst")).select(
            col("id").alias("src"), "dst"
        )
        similarity_edges = _SimilarityJoiner(
            texts, shingle_sets, similarity, index
        ).spanning_links()
        components = materialize(
            connected_components(similarity_edges.union(exact_edges))
        )

    component_id = coalesce("component", "id")
    return fingerprints.join(components, "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one document per group from :func:`find_near_duplicate_groups`, preserving all columns.

    Rows with the same id are deduplicated to the one whose JSON form sorts first. All rows with a null id are kept.
    """
    id_counts = (
        groups.filter(col("doc_id").isNotNull()).groupBy("doc_id", "kept").count()
    )
    keep_one_col = temp_column_name()
    duplicate_ids = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)).select(
            "doc_id", col("kept")
        )
    )
    counts = dict(duplicate_ids.groupBy("kept").count().collect())
    duplicate_ids = broadcast_if_small(
        duplicate_ids.withColumnRenamed("kept", keep_one_col), sum(counts.values())
    )
    flagged = join_lookup(documents, duplicate_ids, {"doc_id": col("doc_id")})
    unique_rows = flagged.filter(col(keep_one_col).isNull()).drop(keep_one_col)
    if True not in counts:
        return unique_rows
    repeated_rows = (
        flagged.filter(col(keep_one_col))
        .drop(keep_one_col)
        .select("doc_id", struct("*").alias("row"))
    )
    return unique_rows.union(
        repeated_rows.groupBy("doc_id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _compute_fingerprints(
    texts: DataFrame, similarity: SimilaritySettings, width: int, seed: int
) -> DataFrame:
    """Compute each text's shingle count, digest, checksum, ``width`` 16-bit MinHash values and parity bitmap."""
    permutations = (
        np.random.default_rng(seed).integers(2**32, size=(width, 1), dtype=np.uint32)
        | 1
    )

    def compute_fingerprint(text: bytes) -> tuple[int, bytes, int, bytes, bytes]:
        hashes = similarity.shingle_hashes(text)
        hashes32 = hashes.astype(np.uint32)
        minhashes = np.full(width, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minhashes,
                (permutations * hashes32[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=minhashes,
            )
        digest = xxhash.xxh3_128_digest(hashes.tobytes())
        checksum = int(hashes.view(np.int64).sum())
        parity = np.packbits(
            np.bincount(hashes32 % _PARITY_BITS, minlength=_PARITY_BITS).astype(
                np.uint8
            )
            & 1
        )
        return (
            len(hashes),
            digest,
            checksum,
            minhashes.astype("<u2").tobytes(),
            parity.tobytes(),
        )

    schema = "struct<n_shingles:bigint,digest:binary,checksum:bigint,signature:binary,parity:binary>"
    return expand_struct(
        texts, apply_arrow_udf(lambda: compute_fingerprint, schema, "text")
    ).drop("text")


def _make_similarity_predicate(similarity: SimilaritySettings):
    get_shingles = lru_cache(maxsize=8)(similarity.shingles)
    min_overlap = similarity.least_overlap

    def is_similar(left_text: bytes, right_text: bytes) -> bool:
        left = get_shingles(left_text)
        right = get_shingles(right_text)
        return (
            len(left & right) * min_overlap.denominator
            >= (len(left) + len(right)) * min_overlap.numerator
        )

    return is_similar


def _make_overlap_filter(similarity: SimilaritySettings, details: pa.StructArray):
    """Build an overlap upper-bound filter. Each differing parity bit implies a shingle present in only one set."""
    sizes = details.field("n_shingles").to_numpy()
    shareable = details.field("shareable").to_numpy()
    parities = binary_to_matrix(details.field("parity"), "<u8")
    min_overlap = similarity.least_overlap

    def can_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_size = sizes[left] + sizes[right]
        parity_distance = np.bitwise_count(parities[left] ^ parities[right]).sum(
            axis=1, dtype=np.int64
        )
        max_shared = np.minimum(
            np.minimum(shareable[left], shareable[right]),
            (total_size - parity_distance) // 2,
        )
        return (
            max_shared * min_overlap.denominator >= total_size * min_overlap.numerator
        )

    return can_match


@dataclass(frozen=True)
class _SimilarityJoiner:
    """Similarity self-join over distinct shingle ``sets``, each keyed by its smallest document id in ``texts``."""

    texts: DataFrame
    sets: DataFrame
    similarity: SimilaritySettings
    index: HammingIndex

    def spanning_links(self) -> DataFrame:
        """Return verified ``src``-``dst`` edges that yield the same connected components as the full edge set."""
        entries = self.index.entries(self.sets)
        buckets = entries.groupBy("bucket").agg(
            count("*").alias("count"), F.min("id").alias("leader")
        )
        buckets = materialize(buckets.filter(col("count") > 1))
        leaders = buckets.drop("count").hint("shuffle_hash")
        members = materialize(
            salted_join(entries, leaders, ["bucket"], ["id"], sizes=buckets)
        )

        edges, prev_pairs, iteration = None, math.inf, 0
        while True:
            new_edges = self._confirm(self._nearest_leaders(members))
            edges = new_edges if edges is None else edges.union(new_edges)
            iteration += 1
            members, member_count, unresolved_pairs, redundant_pairs = (
                self._mixed_buckets(members, edges, iteration)
            )
            if not member_count:
                return edges
            # Retry with new leaders only while the pair count is far from linear, still shrinking, and largely between
            # clusters, where one edge resolves many pairs. A singleton that missed its nearest leader rarely matches another.
            if (
                unresolved_pairs <= 8 * member_count
                or 2 * unresolved_pairs > prev_pairs
                or 4 * redundant_pairs < unresolved_pairs
            ):
                break
            prev_pairs = unresolved_pairs
        candidates = self.index.close_pairs(
            self._with_details(members), partial(_make_overlap_filter, self.similarity)
        )
        return edges.union(self._confirm(candidates))

    def _texts_of(self, ids: DataFrame) -> DataFrame:
        return self.texts.join(
            broadcast_if_small(ids.select("id"), ids.count()), "id", "left_semi"
        ).distinct()

    def _with_details(self, members: DataFrame) -> DataFrame:
        """Keep members that could share enough shingles to match, and add their signatures and overlap bounds.

        A set in a dense bucket can only share shingles that also occur in another set from a dense bucket.
        """

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 100):
                    chunk = batch.slice(start, 100)
                    hashes = [
                        similarity.shingle_hashes(text.as_py()).view(np.int64)
                        for text in chunk["text"]
                    ]
                    checksums = np.repeat(
                        [doc_hashes.sum() for doc_hashes in hashes],
                        [len(doc_hashes) for doc_hashes in hashes],
                    )
                    yield pa.record_batch(
                        {"checksum": checksums, "shingle": np.concatenate(hashes)}
                    )

        similarity = self.similarity
        is_dense = col("outsiders") > _DENSE_PAIR_THRESHOLD / col("count")
        dense_ids = materialize(members.filter(is_dense).select("id").distinct())
        shingles = self._texts_of(dense_ids).mapInArrow(
            explode_shingles, "checksum bigint, shingle bigint"
        )
        shingle_counts = shingles.groupBy("shingle").agg(
            F.min("checksum").alias("checksum"), count("*").alias("n")
        )
        unique_counts = (
            shingle_counts.filter(col("n") == 1)
            .groupBy("checksum")
            .agg(count("*").alias("alone"))
        )

        sets = self.sets.join(unique_counts, "checksum", "left").select(
            "id", "signature", "parity", "n_shingles", "alone"
        )
        shareable = col("n_shingles") - coalesce(when(is_dense, col("alone")), lit(0))
        min_overlap = similarity.least_overlap
        can_match = (
            shareable * min_overlap.denominator
            >= (col("n_shingles") + shareable) * min_overlap.numerator
        )
        details = struct("n_shingles", shareable.alias("shareable"), "parity")
        return members.join(sets, "id").filter(can_match).withColumn("details", details)

    def _nearest_leaders(self, members: DataFrame) -> DataFrame:
        """Pair each set with the leader it shares the most buckets with, if at least half a match's expected count."""
        matching_symbols = self.index.chunk_symbols - self.index.chunk_errors
        buckets_per_set = self.index.chunks * math.comb(
            self.index.chunk_symbols, matching_symbols
        )
        expected_collisions = (
            buckets_per_set * self.similarity.threshold**matching_symbols
        )
        collisions = (
            members.filter(col("id") != col("leader")).groupBy("id", "leader").count()
        )
        candidates = collisions.filter(col("count") >= expected_collisions / 2).groupBy(
            col("id").alias("src")
        )
        return candidates.agg(
            max_by("leader", struct("count", bitwise_not("leader"))).alias("dst")
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose full shingle sets meet the similarity threshold."""
        pairs = materialize(pairs)
        degrees = materialize(
            pairs.select(explode(array("src", "dst")).alias("id")).groupBy("id").count()
        )
        texts = materialize(self._texts_of(degrees))
        max_rows = math.ceil(task_rows(pairs.sparkSession) / _TEXT_ROW_WEIGHT)
        for join_key, salt_key in (("src", "dst"), ("dst", "src")):
            key_counts = degrees.withColumnRenamed("id", join_key)
            pairs = salted_join(
                pairs,
                texts.toDF(join_key, f"{join_key}_text"),
                [join_key],
                [salt_key],
                sizes=key_counts,
                limit=max_rows,
            )
        is_similar = apply_arrow_udf(
            partial(_make_similarity_predicate, self.similarity),
            "boolean",
            "src_text",
            "dst_text",
        )
        return materialize(
            pairs.withColumn("is_link", is_similar)
            .filter("is_link")
            .select("src", "dst")
        )

    def _mixed_buckets(
        self, members: DataFrame, edges: DataFrame, seed: int
    ) -> tuple[DataFrame, int, float, float]:
        """Return the members of buckets that still span multiple components, their count, the unresolved pair count,
        and the number of pairs saved if every component but a bucket's largest had a single member.

        Members outside a bucket's largest component get a newly sampled member of that component as their ``leader``.
        """
        labels = materialize(connected_components(edges))
        labelled = members.select("bucket", "id").join(
            broadcast_if_small(labels, labels.count()), "id", "left"
        )
        labelled = materialize(
            labelled.withColumn("component", coalesce("component", "id"))
        )
        component_sizes = labelled.groupBy("bucket", "component").agg(
            count("*").alias("n"),
            min_by("id", xxhash64(lit(seed), "id")).alias("leader"),
        )
        largest = F.max(struct("n", "component", "leader"))
        buckets = component_sizes.groupBy("bucket").agg(
            F.sum("n").alias("count"),
            (F.sum("n") - largest["n"]).alias("outsiders"),
            (F.sum("n") - largest["n"] - count("*") + 1).alias("companions"),
            largest["component"].alias("main"),
            largest["leader"].alias("leader"),
        )
        buckets = materialize(buckets.filter(col("outsiders") > 0))
        pair_counts = [
            F.sum(col("count").cast("double") * col(column))
            for column in ("outsiders", "companions")
        ]
        totals = buckets.agg(F.sum("count"), *pair_counts).first()
        unresolved = salted_join(labelled, buckets, ["bucket"], ["id"], sizes=buckets)
        return (
            unresolved.withColumn(
                "leader", when(col("component") != col("main"), col("leader"))
            ),
            *totals,
        )
