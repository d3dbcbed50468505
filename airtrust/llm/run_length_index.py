"""Run-length compressed Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

The more repetitive a text is, the fewer runs its BWT has. A pattern is scanned from right to left, using one rank query
and one LF-mapping step per byte. Inside a run, the current matches are extended by that byte; otherwise they restart
from the samples of the nearest runs (Gagie, Navarro and Prezza, 2020; Bannai, Gagie and I, 2020).
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Two ranks and a position must fit in one 64-bit sort key.
MAX_INDEX_BYTES = 2**21 - 1
# BWT sentinel for the byte preceding the start of the text.
TEXT_START = -1
# The fixed overhead of one vectorised search step, as the number of lanes that cost about the same to process.
_STEP_OVERHEAD = 400
_LOW_BIT_MASKS = np.array([2**bit - 1 for bit in range(64)], np.uint64)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes in each round."""
    size, bits = len(text), len(text).bit_length()
    if size > MAX_INDEX_BYTES:
        raise ValueError(f"one index holds at most {MAX_INDEX_BYTES} bytes, not {size}")
    codes = np.cumsum(np.bincount(text) > 0)
    code_bits = int(codes[-1]).bit_length()
    prefix_len = (63 - bits) // code_bits
    padded = np.concatenate([codes[text], np.zeros(prefix_len, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << code_bits | padded[offset : offset + size]

    rows = np.arange(1, size + 1, dtype=np.int32)
    suffixes = np.arange(size)
    rank = np.zeros(size + 1, np.int32)
    while len(rows):
        packed = keys << bits | suffixes
        # Long repeats stay tied, and therefore sorted, between rounds. Merge sort is fast on such nearly sorted input.
        packed.sort(
            kind=(
                "stable"
                if np.count_nonzero(packed[1:] < packed[:-1]) < len(packed) // 3
                else "quicksort"
            )
        )
        keys = packed >> bits
        suffixes = packed & (2**bits - 1)
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(rows * is_group_start[:-1])
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = group_ranks[tied].astype(np.int64) << bits | rank.take(
            suffixes + prefix_len, mode="clip"
        )
        prefix_len *= 2
    suffix_array = np.empty(size, np.int32)
    suffix_array[rank[:size] - 1] = np.arange(size)
    return suffix_array


class MatchingStatistics(NamedTuple):
    """The match position in the indexed text and the match length in bytes, for each position of a pattern."""

    sources: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class RunLengthIndex:
    """A text and its run-length BWT: the symbol, length, and first and last suffix array sample of each run.

    The first BWT row corresponds to the empty suffix.
    """

    text: bytes
    symbols: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, data: bytes) -> "RunLengthIndex":
        """Index a non-empty text. The full suffix array is discarded once the runs are sampled."""
        text = np.frombuffer(data, np.uint8)
        suffix_array = np.concatenate(
            [[len(text)], build_suffix_array(text)], dtype=np.int32
        )
        bwt = np.concatenate([[TEXT_START], text], dtype=np.int16)[suffix_array]
        bounds = np.flatnonzero(np.concatenate([[True], bwt[1:] != bwt[:-1], [True]]))
        return cls(
            data,
            bwt[bounds[:-1]],
            np.diff(bounds),
            suffix_array[bounds[:-1]],
            suffix_array[bounds[1:] - 1],
        )

    def matching_statistics(
        self, pattern: bytes, max_length: int
    ) -> tuple[MatchingStatistics, MatchingStatistics]:
        """Match each pattern suffix against its lexicographic predecessor and successor among the text's suffixes.

        The successor may equal the pattern suffix, and match lengths are capped at ``max_length``. The longer of the
        two is the position's longest match in the text. A missing neighbour is represented by the empty suffix.
        """
        pred, succ = self._neighbours(pattern, max_length)
        return self._measured(pattern, pred, max_length), self._measured(
            pattern, succ, max_length
        )

    def _neighbours(
        self, pattern: bytes, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the predecessor and successor of each pattern suffix by backward search, vectorised over lanes.

        Each lane covers one chunk of the pattern, and starts far enough to the right to have read ``max_length`` bytes
        by the time it records a result.
        """
        # Each symbol gets its own offset range covering all BWT rows. Counting the runs that start before a position is
        # then a rank query, and the cumulative sum of their lengths is the LF mapping.
        width = math.isqrt(max_length * len(pattern) // _STEP_OVERHEAD) + 1
        n_lanes = -(-len(pattern) // width)
        n_rows = len(self.text) + 1
        symbols = (
            np.frombuffer(pattern.ljust(n_lanes * width + max_length), np.uint8).astype(
                np.int16
            )
            - TEXT_START
        )
        is_present = (
            np.bincount(np.concatenate([self.symbols - TEXT_START, symbols])) > 0
        )
        symbol_offsets = _start_offsets(is_present * (n_rows + 1))
        by_symbol = np.argsort(self.symbols, kind="stable")
        run_heads = (
            symbol_offsets[self.symbols - TEXT_START] + _start_offsets(self.lengths)
        )[by_symbol]
        head_bits = _RankBitVector(run_heads, is_present.sum() * (n_rows + 1))
        lengths = self.lengths[by_symbol]
        run_end = self.last[by_symbol]
        next_run_start = np.roll(self.first[by_symbol], -1)
        samples = (run_end - 1) % n_rows, (next_run_start - 1) % n_rows
        runs = np.stack(
            [run_heads + lengths, np.cumsum(lengths), *samples], axis=1, dtype=np.int32
        )

        row, pred, succ = np.zeros((3, n_lanes), np.int32)
        neighbours = np.empty((2, width, n_lanes), np.int32)
        for step in reversed(range(width + max_length - 1)):
            position = symbol_offsets.take(symbols[step::width][:n_lanes]) + row
            end, mapped_end, pred_sample, succ_sample = runs.take(
                head_bits.last_before(position), axis=0
            ).T
            in_run = position < end
            row = mapped_end + np.minimum(position - end, 0)
            pred = np.where(in_run, pred - 1, pred_sample)
            succ = np.where(in_run, succ - 1, succ_sample)
            # A lane still past the end of the pattern has read nothing, so it sorts before every suffix.
            row[max(0, -((step - len(pattern)) // width)) :] = 0
            if step < width:
                neighbours[0, step], neighbours[1, step] = pred, succ
        return tuple(side.T.ravel()[: len(pattern)] for side in neighbours)

    def _measured(
        self, pattern: bytes, sources: np.ndarray, max_length: int
    ) -> MatchingStatistics:
        """Compute the match length at each pattern position, capped at ``max_length``.

        A match that extends the one at the next position is one byte longer, so only the others need comparing.
        """
        same_byte = np.frombuffer(self.text, np.uint8).take(
            sources, mode="clip"
        ) == np.frombuffer(pattern, np.uint8)
        restarts = np.flatnonzero(~(same_byte & (np.diff(sources, append=0) == 1)))
        ends = restarts + _common_prefix_lengths(
            pattern, restarts, self.text, sources[restarts], max_length
        )
        lengths = np.repeat(ends, np.diff(restarts, prepend=-1)) - np.arange(
            len(pattern)
        )
        return MatchingStatistics(sources, np.minimum(lengths, max_length))


class _RankBitVector:
    """Bit vector built from ascending positions, with a cumulative popcount per word for rank queries."""

    def __init__(self, places: np.ndarray, size: int):
        self._words = np.zeros(size // 64 + 1, np.uint64)
        np.add.at(self._words, places >> 6, _LOW_BIT_MASKS[places & 63] + np.uint64(1))
        self._last = np.cumsum(
            np.concatenate([[-1], np.bitwise_count(self._words)], dtype=np.int32),
            dtype=np.int32,
        )

    def last_before(self, places: np.ndarray) -> np.ndarray:
        """Return the zero-based rank of the last set bit before each position."""
        word = places >> 6
        return self._last.take(word) + np.bitwise_count(
            self._words.take(word) & _LOW_BIT_MASKS.take(places & 63)
        )


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _common_prefix_lengths(
    a: bytes, a_starts: np.ndarray, b: bytes, b_starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix length for each pair of start positions, capped at ``max_length``."""
    limits = np.minimum(np.minimum(len(a) - a_starts, len(b) - b_starts), max_length)
    a_words = uint64_windows(a).copy()
    b_words = uint64_windows(b).copy()
    lengths = np.zeros(len(a_starts), np.int64)
    active = np.arange(len(a_starts))
    offset = 0
    while len(active) and offset < max_length:
        diff = a_words.take(a_starts + offset, mode="clip") ^ b_words.take(
            b_starts + offset, mode="clip"
        )
        lengths[active] += np.bitwise_count(~diff & (diff - np.uint64(1))) >> 3
        matched = np.flatnonzero(diff == 0)
        active = active[matched]
        a_starts = a_starts[matched]
        b_starts = b_starts[matched]
        offset = offset + 8
    return np.minimum(lengths, limits)


def _find_long_matches(
    index: RunLengthIndex, pattern: bytes, length: int
) -> np.ndarray:
    """Return the text position of a ``length``-byte match for each pattern position, or 0 if there is none.

    A match at a lexicographically smaller suffix is preferred.
    """
    pred, succ = index.matching_statistics(pattern, length)
    return np.where(
        pred.lengths == length, pred.sources, succ.sources * (succ.lengths == length)
    )


def find_repeated_starts(
    data: bytes, eligible: np.ndarray, min_length: int, indexed: int | None = None
) -> np.ndarray:
    """Return a mask of the eligible positions whose ``min_length``-byte substring also starts at an earlier one.

    All of ``data`` is matched against an index of its first ``indexed`` bytes (all by default), which must contain
    every eligible substring at least once. Following the matches leads from any occurrence of a substring to the one
    that sorts first, which serves as its canonical id.
    """
    index = RunLengthIndex.build(data[:indexed])
    patterns = index.text, data[len(index.text) :]
    matches = np.concatenate(
        [
            _find_long_matches(index, pattern, min_length)
            for pattern in patterns
            if pattern
        ]
    )
    roots = matches[: len(index.text)]
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots

    starts = np.flatnonzero(eligible)
    substring_ids = roots[matches[starts]]
    earliest = np.full(len(roots), len(data))
    np.minimum.at(earliest, substring_ids, starts)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = earliest[substring_ids] < starts
    return is_repeated
