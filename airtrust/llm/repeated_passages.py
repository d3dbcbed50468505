"""Exact substring deduplication with run-length indexes: remove every later occurrence of a long passage.

A corpus does not fit in a single index, so the text is first sharded such that equal substrings are co-located:

1. Every window (substring of the minimum length) has an *anchor*, or minimizer: its substring with the lowest hash.
   Equal windows have equal anchors, and adjacent windows usually share one, so there is about one row per 40 bytes.
2. Text whose anchor occurs only once is unique. Each repeated anchor is routed to the shard of one text block that
   contains it. Contiguous segments of a passage therefore land in the same shard, which consists of variants of the
   same few passages. A run-length index compresses such repetitive text well.
3. Each shard is indexed, and all its text is streamed against that index. The matching statistics identify the
   windows that also occur earlier.

A passage too frequent for one shard is split across several. The first occurrence within each shard then goes through
another pass, with the whole window as its anchor. Hashes are only used for routing; matches are always byte-exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airtrust.llm.columns import (
    apply_arrow_udf,
    temp_column_name,
    text_as_utf8,
    expand_struct,
    join_lookup,
)
from airtrust.llm.run_length_index import (
    MAX_INDEX_BYTES,
    uint64_windows,
    find_repeated_starts,
)
from airtrust.scale.parallel import get_parallelism
from airtrust.scale.scratch import materialize, short_lived_shuffles
from airtrust.scale.skew import salted_join

# A piece is a document, or a slice of one starting at byte ``offset``. This key sorts pieces from earliest to latest.
_KEY = [("doc", pa.int64()), ("variant", pa.int64()), ("offset", pa.int32())]
_PIECE = [name for name, _ in _KEY]
_ANCHORS = pa.schema(
    [*_KEY, ("start", pa.int32()), ("strings", pa.int32()), ("anchor", pa.int64())]
)
_STRETCHES = pa.schema(
    [("shard", pa.int64()), *_KEY, ("data", pa.binary()), ("is_split", pa.bool_())]
)
# Bytes ``offset`` to ``end`` are a confirmed duplicate if ``data`` is null; otherwise they need another pass.
_FINDINGS = pa.schema([*_KEY, ("end", pa.int32()), ("data", pa.binary())])
_RESULT = (
    "struct<removed_spans:array<struct<start:bigint,end:bigint>>,kept_bytes:binary>"
)

_MIXER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_ANCHORS = 100_000
_BATCH_ROWS = 1_000
# Pack small shards into one index up to this size, so each streaming step has enough lanes to amortise its overhead.
_PACK_BYTES = 2**18


@dataclass(frozen=True)
class _ShardLayout:
    min_length: int
    anchor_length: int
    shard_bytes: int

    @property
    def block(self) -> int:
        """Number of windows per block. A full shard holds several times as many, so each pass resolves most of them."""
        return min(self.shard_bytes // (4 * self.min_length), 2**14)


def remove_repeated_passages(
    documents: DataFrame, min_length: int = 100, shard_bytes: int = 1_000_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Occurrences may
    overlap but never span documents, and are matched against the original input. ``shard_bytes`` limits the size of
    each index and does not affect the result.

    Adds ``removed_spans`` (maximal byte ranges, end exclusive), ``kept_bytes`` and ``kept_text``, in which the remains
    of a partially removed character become U+FFFD. Null text is treated as empty, and text shorter than ``min_length``
    is unchanged. Rows with the same id and text count as one document and get the same result. Other ties on
    ``doc_id`` are broken by a hash of the text, and null ids sort last. Empty input gives empty output. Text is never
    truncated, and existing columns with the same names are overwritten.
    """
    if (
        not 8 <= min_length <= 2**14
        or not 4 * min_length <= shard_bytes <= MAX_INDEX_BYTES // 2
    ):
        raise ValueError(
            f"min_length must be 8 to 16384, shard_bytes 4 * min_length to {MAX_INDEX_BYTES // 2}"
        )
    doc_key = {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)),
        "variant": xxhash64(text_as_utf8()),
    }
    pieces = documents.select(*doc_key.values(), lit(0), text_as_utf8()).toDF(
        *_PIECE, "data"
    )
    layout = _ShardLayout(min_length, max(8, min_length // 32 * 8), shard_bytes)
    pass_results = []
    with short_lived_shuffles(documents.sparkSession):
        while not pass_results or not pieces.isEmpty():
            pass_results.append(
                materialize(_findings(pieces, layout, seed=len(pass_results)))
            )
            pieces = pass_results[-1].where(col("data").isNotNull()).drop("end")
            layout = replace(layout, anchor_length=min_length)

    spans_col = temp_column_name()
    repeated = reduce(DataFrame.union, pass_results).where(col("data").isNull())
    repeated = repeated.groupBy(*doc_key).agg(
        collect_list(array("offset", "end")).alias(spans_col)
    )
    with_spans = join_lookup(documents, repeated.hint("shuffle_hash"), doc_key)
    deduplicated = expand_struct(
        with_spans,
        apply_arrow_udf(lambda: _remove_spans, _RESULT, text_as_utf8(), spans_col),
    ).drop(spans_col)
    return deduplicated.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _findings(pieces: DataFrame, layout: _ShardLayout, seed: int) -> DataFrame:
    routed = pieces.join(
        _route_to_shards(pieces, layout, seed).hint("shuffle_hash"), _PIECE
    )
    segments = routed.mapInArrow(
        partial(_extract_shard_ranges, layout), from_arrow_schema(_STRETCHES)
    )
    shards = segments.repartition(
        get_parallelism(pieces.sparkSession), "shard"
    ).sortWithinPartitions("shard")
    return shards.mapInArrow(
        partial(_search_shards, layout), from_arrow_schema(_FINDINGS)
    )


def _route_to_shards(pieces: DataFrame, layout: _ShardLayout, seed: int) -> DataFrame:
    """For each piece with a repeated anchor, return the window ranges to check and their target shards."""
    anchors = materialize(
        pieces.mapInArrow(partial(_find_anchors, layout), from_arrow_schema(_ANCHORS))
    )
    block_hash = xxhash64(
        lit(seed), "doc", "variant", floor(col("start") / layout.block)
    )
    repeated = anchors.groupBy("anchor").agg(
        F.count("*").alias("count"),
        F.min(block_hash).alias("home"),
        F.sum("strings").alias("strings"),
    )
    max_bytes = F.sum(col("strings") + col("count") * layout.min_length).over(
        Window.partitionBy("home")
    )
    n_shards = ceil(max_bytes / layout.shard_bytes).alias("shards")
    repeated = materialize(
        repeated.where(col("count") > 1).select("anchor", "count", "home", n_shards)
    )

    shard_lookup = repeated.drop("count").hint("shuffle_hash")
    matched = salted_join(
        anchors, shard_lookup, ["anchor"], ["doc", "variant", "start"], sizes=repeated
    )
    shard = xxhash64("home", pmod(block_hash, "shards")).alias("shard")
    route = struct("start", "strings", shard, (col("shards") > 1).alias("is_split"))
    return materialize(matched.groupBy(*_PIECE).agg(collect_set(route).alias("routes")))


def _compute_anchors(
    data: bytes, layout: _ShardLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position and each candidate anchor's hash. ``data`` must be under 64 KB."""
    words = uint64_windows(data) * _MIXER
    words ^= words >> np.uint64(32)
    count = len(data) - layout.anchor_length + 1
    hashes = np.zeros(count, np.uint64)
    for shift in (*range(0, layout.anchor_length - 8, 8), layout.anchor_length - 8):
        hashes += words[shift : shift + count]
        hashes *= _MIXER

    # Pack the hash's top 16 bits above the position, so the minimum is the lowest hash and ties go to the leftmost.
    minimizers = (hashes >> np.uint64(48)).astype(np.uint32) << 16 | np.arange(
        count, dtype=np.uint32
    )
    covered = 1
    n_candidates = layout.min_length - layout.anchor_length + 1
    while step := min(covered, n_candidates - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return minimizers & 0xFFFF, hashes


def _find_anchors(
    layout: _ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each range of consecutive windows that share a block and an anchor."""
    keys, ranges, n_buffered = [], [], 0

    def build_batch() -> pa.RecordBatch:
        row_keys = np.repeat(
            np.array(keys), [len(starts) for starts, _, _ in ranges], axis=0
        )
        return pa.record_batch(
            [*row_keys.T, *map(np.concatenate, zip(*ranges))], _ANCHORS
        )

    for doc, variant, offset, data in _iter_rows(batches):
        for chunk_start in range(0, len(data) - layout.min_length + 1, 2**15):
            positions, hashes = _compute_anchors(
                data[chunk_start : chunk_start + 2**15 + layout.min_length - 1], layout
            )
            is_boundary = np.concatenate(
                [[True], positions[1:] != positions[:-1], [True]]
            )
            is_boundary[-(offset + chunk_start) % layout.block :: layout.block] = True
            bounds = np.flatnonzero(is_boundary)
            starts = bounds[:-1]
            keys.append((doc, variant, offset))
            ranges.append(
                (
                    starts + (offset + chunk_start),
                    bounds[1:] - starts,
                    hashes[positions[starts]].view(np.int64),
                )
            )
            n_buffered += len(starts)
            if n_buffered >= _BATCH_ANCHORS:
                yield build_batch()
                keys, ranges, n_buffered = [], [], 0
    if n_buffered:
        yield build_batch()


def _extract_shard_ranges(
    layout: _ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text of each piece's routes, merging adjacent ranges that share a block and a shard."""

    def iter_segments() -> Iterator[tuple]:
        for batch in batches:
            seen = set()
            for (*key, data), routes in zip(
                _iter_rows([batch.drop_columns("routes")]), batch["routes"]
            ):
                doc, variant, offset = key = tuple(key)
                if key in seen:
                    continue
                seen.add(key)
                fields = [
                    field.to_numpy(zero_copy_only=False)
                    for field in routes.values.flatten()
                ]
                order = np.argsort(fields[0])
                starts, window_counts, shards, is_split = (
                    field[order] for field in fields
                )
                ends = starts + window_counts
                can_merge = (
                    (starts[1:] == ends[:-1])
                    & (shards[1:] == shards[:-1])
                    & (starts[1:] % layout.block != 0)
                )
                bounds = np.flatnonzero(np.concatenate([[True], ~can_merge, [True]]))
                for first, stop in zip(bounds[:-1], bounds[1:]):
                    text = data[
                        starts[first]
                        - offset : ends[stop - 1]
                        - offset
                        + layout.min_length
                        - 1
                    ]
                    yield int(shards[first]), doc, variant, int(
                        starts[first]
                    ), text, bool(is_split[first])

    return _batches(iter_segments(), _STRETCHES)


def _search_shards(
    layout: _ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_results() -> Iterator[tuple]:
        buffer, buffered_bytes = [], 0
        for _, rows in groupby(_iter_rows(batches), key=itemgetter(0)):
            shard = {row[1:] for row in rows}
            buffer += shard
            buffered_bytes += sum(len(data) for *_, data, _ in shard)
            if buffered_bytes >= min(_PACK_BYTES, layout.shard_bytes):
                yield from _find_repeats(sorted(buffer), layout.min_length)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from _find_repeats(sorted(buffer), layout.min_length)

    return _batches(iter_results(), _FINDINGS)


def _find_repeats(segments: list[tuple], min_length: int) -> Iterator[tuple]:
    """Yield the duplicate and unresolved byte ranges in ``segments``, which must be sorted from earliest to latest."""
    # Duplicate segments would only lengthen the index's runs. Move them last, where they are streamed but not indexed.
    originals: dict[bytes, tuple] = {}
    duplicates = [
        segment
        for segment in segments
        if originals.setdefault(segment[3], segment) is not segment
    ]
    segments = [*originals.values(), *duplicates]

    # A unique terminator after each segment stops matches at its end, which saves sorting rounds.
    parts = [
        data + b"\xff" + segment_id.to_bytes(3, "little")
        for segment_id, (*_, data, _) in enumerate(segments)
    ]
    concatenated = b"".join(parts)
    part_offsets = np.cumsum([0, *map(len, parts)])
    eligible, unresolved = np.zeros((2, len(concatenated)), bool)
    for part_offset, (*_, data, is_split) in zip(part_offsets.tolist(), segments):
        window_starts = slice(part_offset, part_offset + len(data) - min_length + 1)
        eligible[window_starts], unresolved[window_starts] = True, is_split
    repeated = find_repeated_starts(
        concatenated, eligible, min_length, indexed=part_offsets[len(originals)]
    )

    for mask, include_text in ((repeated, False), (unresolved & ~repeated, True)):
        starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        segment_ids = np.searchsorted(part_offsets, starts, side="right") - 1
        starts = starts - part_offsets[segment_ids]
        ends = ends - part_offsets[segment_ids] + min_length - 1
        for segment_id, start, end in zip(
            segment_ids.tolist(), starts.tolist(), ends.tolist()
        ):
            doc, variant, offset, data, _ = segments[segment_id]
            yield doc, variant, offset + start, offset + end, (
                data[start:end] if include_text else None
            )


def _remove_spans(
    data: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    merged_spans, kept_parts, cursor = [], [], 0
    for start, end in sorted(spans or []):
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            kept_parts.append(data[cursor:start])
        cursor = max(cursor, end)
        merged_spans.append((start, cursor))
    return merged_spans, b"".join([*kept_parts, data[cursor:]])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from zip(
                *[
                    column.to_pylist()
                    for column in batch.slice(start, _BATCH_ROWS).columns
                ]
            )


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := [row for _, row in zip(range(_BATCH_ROWS), rows)]:
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema)
