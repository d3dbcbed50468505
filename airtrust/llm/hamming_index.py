"""Find all pairs of signatures within a Hamming distance, by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A signature is a vector of 16-bit symbols, and the distance between two is the number of positions where they differ.
Signatures are split into chunks. By the pigeonhole principle, two signatures within ``max_distance`` have a chunk with
at most ``chunk_errors`` differences. Each chunk is therefore hashed once per combination of that many positions, with
those positions masked out, which guarantees that the two signatures share at least one *bucket*.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from airtrust.scale.parallel import get_parallelism

_PAIR_BATCH_SIZE = 2**14
_SIGNATURE_BATCH_SIZE = 2**10

# Takes the members' ``details`` and returns a vectorized predicate over pairs of member indices.
PairPredicateFactory = Callable[
    [pa.StructArray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def binary_to_matrix(values: pa.Array, dtype: str = "<u2") -> np.ndarray:
    """Convert a column of equal-length binary values to a matrix with one row per value."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


@dataclass(frozen=True)
class HammingIndex:
    """Chunking and bucketing scheme for signatures. ``tile_side`` limits how much of a bucket a task holds at once."""

    chunks: int = 28
    chunk_symbols: int = 5
    chunk_errors: int = 1
    tile_side: int = 256

    @property
    def width(self) -> int:
        """Number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """Maximum distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def buckets_of(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's buckets, one per chunk and combination of masked positions."""
        unmasked = np.array(
            list(
                combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
                )
            )
        )
        positions = (
            self.chunk_symbols * np.arange(self.chunks)[:, None, None] + unmasked
        ).reshape(-1, unmasked.shape[1])
        buckets = np.arange(len(positions), dtype=np.uint64) << np.uint64(16)
        for position in positions.T:
            buckets = (buckets ^ signatures[:, position]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            buckets ^= buckets >> np.uint64(32)
        return buckets.view(np.int64)

    def entries(self, signatures_df: DataFrame) -> DataFrame:
        """Expand each row of ``id`` and ``signature`` into one row of ``id`` and ``bucket`` per bucket."""

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), _SIGNATURE_BATCH_SIZE):
                    sub_batch = batch.slice(offset, _SIGNATURE_BATCH_SIZE)
                    buckets = self.buckets_of(binary_to_matrix(sub_batch["signature"]))
                    ids = np.repeat(sub_batch["id"].to_numpy(), buckets.shape[1])
                    yield pa.record_batch({"id": ids, "bucket": buckets.ravel()})

        return signatures_df.select("id", "signature").mapInArrow(
            assign_buckets, "id bigint, bucket bigint"
        )

    def close_pairs(
        self, members: DataFrame, predicate_factory: PairPredicateFactory
    ) -> DataFrame:
        """Return ``src`` and ``dst`` for each pair within ``max_distance`` that is not already in one ``component``.

        ``members`` has ``bucket``, ``id``, ``signature`` and ``component``, plus the bucket's ``count``, its ``main``
        component and its number of ``outsiders`` (members of any other component). Only outsiders are compared with
        the other members, in tiles, so a bucket dominated by one component takes linear time. Pairs whose ``details``
        fail the predicate from ``predicate_factory`` are filtered out within the tile.
        """
        is_outsider = col("component") != col("main")
        n_rows, n_cols = (
            ceil(col(size_col) / self.tile_side) for size_col in ("outsiders", "count")
        )
        tile_row, tile_col = (
            pmod(xxhash64("id"), n_blocks) for n_blocks in (n_rows, n_cols)
        )
        target_tiles = sequence(tile_col, n_rows * n_cols - 1, n_cols)
        probe_tiles = sequence(tile_row * n_cols, (tile_row + 1) * n_cols - 1)
        tiles = when(is_outsider, array_union(target_tiles, probe_tiles)).otherwise(
            target_tiles
        )
        member = struct(
            "id",
            "component",
            "signature",
            "details",
            is_outsider.alias("is_outsider"),
            (is_outsider & (floor(col("tile") / n_cols) == tile_row)).alias("is_probe"),
            (col("tile") % n_cols == tile_col).alias("is_target"),
        )
        tiled = members.withColumn("tile", explode(tiles)).select(
            "bucket", "tile", member.alias("member")
        )
        tiled = tiled.repartition(
            get_parallelism(members.sparkSession), "bucket", "tile"
        )
        tiled = tiled.groupBy("bucket", "tile").agg(
            collect_list("member").alias("members")
        )
        return tiled.mapInArrow(
            partial(self._compare_tiles, predicate_factory), "src bigint, dst bigint"
        )

    def _compare_tiles(
        self, predicate_factory: PairPredicateFactory, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_slice in _slice_by_weight(
                batch["members"].value_lengths().to_numpy(), 8 * _SIGNATURE_BATCH_SIZE
            ):
                yield from self._compare(batch[tile_slice], predicate_factory)

    def _compare(
        self, tiles: pa.RecordBatch, predicate_factory: PairPredicateFactory
    ) -> Iterator[pa.RecordBatch]:
        members = tiles["members"].flatten()
        tile_sizes = tiles["members"].value_lengths().to_numpy()
        ids, components, is_outsider, is_probe, is_target = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("id", "component", "is_outsider", "is_probe", "is_target")
        )
        signatures = binary_to_matrix(members.field("signature"))
        member_tiles = np.repeat(np.arange(len(tiles)), tile_sizes)
        tile_offsets = np.cumsum(tile_sizes) - tile_sizes
        member_buckets = tiles["bucket"].to_numpy()[member_tiles]
        all_probes = np.flatnonzero(is_probe)
        buckets = self.buckets_of(signatures)
        predicate = predicate_factory(members.field("details"))

        for probe_slice in _slice_by_weight(
            tile_sizes[member_tiles[all_probes]], _PAIR_BATCH_SIZE
        ):
            probes = all_probes[probe_slice]
            counts = tile_sizes[member_tiles[probes]]
            left = np.repeat(probes, counts)
            right = np.arange(len(left)) + np.repeat(
                tile_offsets[member_tiles[probes]] - (np.cumsum(counts) - counts),
                counts,
            )
            is_candidate = is_target[right] & (components[left] != components[right])
            is_candidate &= ~is_outsider[right] | (ids[left] < ids[right])
            left = left[is_candidate]
            right = right[is_candidate]
            is_candidate = predicate(left, right)
            left = left[is_candidate]
            right = right[is_candidate]
            is_close = (
                np.count_nonzero(signatures[left] != signatures[right], axis=1)
                <= self.max_distance
            )
            left, right = left[is_close], right[is_close]
            # A pair can share many buckets. Emit it only from the first one to avoid duplicates.
            is_first_bucket = (
                buckets[left, np.argmax(buckets[left] == buckets[right], axis=1)]
                == member_buckets[left]
            )
            if is_first_bucket.any():
                yield pa.record_batch(
                    {
                        "src": ids[left[is_first_bucket]],
                        "dst": ids[right[is_first_bucket]],
                    }
                )


def _slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total weight below ``budget`` plus its largest item weight."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // budget, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])
