"""A pivot-permutation index (Chávez, Figueroa and Navarro, 2008; Amato and Savino, 2008).

Nearby vectors rank a set of reference points (pivots) in a similar order by distance. A vector's signature lists its
nearest pivots, nearest first, and the vector is added to the inverted lists of the first few. Two vectors form a
candidate pair if they appear in the same list and their signatures share enough pivots.

A pivot's *core* contains the vectors close enough to it that, by the triangle inequality, any two of them match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, size, xxhash64

from airtrust.scale.arrays import to_matrix, group_indices_by_value

NO_CORE = -1

_MAX_BATCH_CELLS = 2**22
# Unit vectors are stored as float32, whose rounding error in a cosine is well below this tolerance.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotSettings:
    """Signatures have ``described`` pivots and are indexed under ``posted``; candidates need ``shared`` in common.

    Pivots are selected from a sample of ``pivots_per_root`` times the square root of the vector count, which balances
    the cost of computing signatures against that of comparing vectors. The sample is capped at ``max_pivots`` vectors
    and ``max_numbers`` total components, which also bounds the broadcast size.
    """

    described: int = 24
    posted: int = 6
    shared: int = 5
    pivots_per_root: float = 8.0
    max_pivots: int = 65_536
    max_numbers: int = 2**23
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.posted <= self.described < 256
            and 0 < self.shared <= self.described
        ):
            raise ValueError(
                "posted and shared must lie between 1 and described, which is 255 at most"
            )


@dataclass(frozen=True)
class Pivots:
    """Pivots for each embedding dimension, stored as matrices with one unit vector per row."""

    settings: PivotSettings
    min_cosine: float
    by_length: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        min_cosine: float,
        settings: PivotSettings = PivotSettings(),
    ) -> "Pivots":
        """Select pivots from a materialized table of distinct, valid ``embedding`` values, independent of row order."""
        count, max_dimension = vectors.agg(
            F.count("*"), F.max(size("embedding"))
        ).first()
        target_size = math.ceil(settings.pivots_per_root * math.sqrt(count))
        sample_size = min(
            target_size,
            settings.max_pivots,
            settings.max_numbers // (max_dimension or 1),
        )
        sample_key = xxhash64(lit(settings.seed), "embedding") / 2.0**64 + 0.5
        sample = (
            vectors.select("embedding")
            .filter(sample_key * count <= 2 * sample_size)
            .orderBy(sample_key)
            .limit(sample_size)
            .toArrow()
        )
        groups = _unit_vectors_by_dimension(sample["embedding"].combine_chunks())
        return cls(
            settings,
            min_cosine,
            {group.shape[1]: _select_pivots(group, min_cosine) for _, group in groups},
        )

    def describe(self, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest pivot ids, nearest first, and the id of the pivot whose core contains it.

        If a dimension has too few pivots, all its signatures are padded with the same ids, which only adds candidates.
        """
        signatures = np.tile(
            np.arange(self.settings.described, dtype=np.int32), (len(embeddings), 1)
        )
        nearest_cosines = np.full(len(embeddings), -np.inf)
        for rows, vectors in _unit_vectors_by_dimension(embeddings):
            if (pivots := self.by_length.get(vectors.shape[1])) is not None:
                k, batch_size = min(self.settings.described, len(pivots)), max(
                    _MAX_BATCH_CELLS // len(pivots), 1
                )
                for batch in (
                    slice(start, start + batch_size)
                    for start in range(0, len(rows), batch_size)
                ):
                    signatures[rows[batch], :k] = _nearest_pivots(
                        vectors[batch], pivots, k
                    )
                nearest_cosines[rows] = np.einsum(
                    "ij,ij->i", vectors, pivots[signatures[rows, 0]], dtype=np.float64
                )
        in_core = (
            nearest_cosines
            >= math.cos(math.acos(self.min_cosine) / 2) + _ROUNDING_TOLERANCE
        )
        return signatures, np.where(in_core, signatures[:, 0], NO_CORE)

    def with_descriptions(self, df: DataFrame) -> DataFrame:
        """Add ``pivots`` and ``core`` columns computed from each row's ``embedding``."""
        # Broadcast plain arrays, since a broadcast can only reference classes installed on the executors.
        empty_index = replace(self, by_length={})
        pivots_broadcast = df.sparkSession.sparkContext.broadcast(self.by_length)

        @arrow_udf("struct<pivots:array<int>, core:int>")
        def compute_signatures(embeddings: pa.Array) -> pa.Array:
            signatures, cores = replace(
                empty_index, by_length=pivots_broadcast.value
            ).describe(embeddings)
            offsets = np.arange(
                0, signatures.size + 1, signatures.shape[1], dtype=np.int32
            )
            pivots = pa.ListArray.from_arrays(offsets, signatures.ravel())
            return pa.StructArray.from_arrays([pivots, cores], ["pivots", "core"])

        return df.withColumn("described", compute_signatures("embedding")).select(
            *df.columns, "described.*"
        )


def candidates(
    left: np.ndarray, right: np.ndarray, pivot: int, settings: PivotSettings
) -> np.ndarray:
    """Return a mask of the candidate pairs among signatures in one pivot's inverted list.

    A pair that appears in several lists is assigned to the lowest pivot id, so it is verified only once.
    """
    lower_pivots = np.where(
        right[:, : settings.posted] < pivot, right[:, : settings.posted], -1
    )
    shares_lower_pivot = (
        count_shared_pivots(left[:, : settings.posted], lower_pivots) > 0
    )
    return (count_shared_pivots(left, right) >= settings.shared) & ~shares_lower_pivot


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each left-right pair of signatures by summing the right side's inverted lists."""
    unique_pivots, inverse = np.unique(np.vstack([left, right]), return_inverse=True)
    left, right = np.split(inverse.reshape(-1, left.shape[1]), [len(left)])
    inverted_lists = np.zeros((len(unique_pivots), len(right)), np.uint8)
    inverted_lists[right, np.arange(len(right))[:, None]] = 1
    counts = np.zeros((len(left), len(right)), np.uint8)
    for pivots in left.T:
        counts += inverted_lists[pivots]
    return counts


def rescale_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert same-dimension vectors to float64, scaling each by a power of two so that squaring cannot overflow."""
    vectors = to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each embedding dimension."""
    for _, rows in group_indices_by_value(pc.list_value_length(embeddings).to_numpy()):
        vectors = rescale_embeddings(embeddings.take(rows))
        yield rows, (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
            np.float32
        )


def _select_pivots(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Greedily select pivots separated by 1.5 times the match angle, then move each to the centroid of its matches.

    Many pivots inside one near-duplicate cluster would spread its members across disjoint inverted lists.
    """
    max_pivot_cosine = math.cos(min(1.5 * math.acos(min_cosine), math.pi / 2))
    is_pivot = np.zeros(len(sample), bool)
    sums = sample.astype(np.float64)
    batch_size = max(_MAX_BATCH_CELLS // len(sample), 1)
    for start in range(0, len(sample), batch_size):
        for row, cosines in enumerate(
            sample[start : start + batch_size] @ sample[: start + batch_size].T, start
        ):
            nearby_pivots = np.flatnonzero(
                (cosines[:row] > max_pivot_cosine) & is_pivot[:row]
            )
            is_pivot[row] = not len(nearby_pivots)
            sums[nearby_pivots[cosines[nearby_pivots] >= min_cosine]] += sample[row]
    return (
        sums[is_pivot] / np.linalg.norm(sums[is_pivot], axis=1, keepdims=True)
    ).astype(np.float32)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    distances = -vectors @ pivots.T
    nearest = np.argpartition(distances, k - 1)[:, :k]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, axis=1).argsort(), axis=1
    )
