"""Top-k retrieval within one index segment, using score upper bounds to skip most documents.

A document's bitmask has one bit set for each query term it contains. The sum of those terms' maximum impacts is an
upper bound on the score of any document with that mask. Masks are processed in descending order of this bound, and the
search terminates early at the first bound below the current k-th best score.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_WORD_BITS = 64
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_MAX_LOOKUPS = 2**21


@dataclass(frozen=True)
class MaskGroups:
    """``documents`` grouped by mask, in descending bound order. Group g spans ``starts[g]`` to ``starts[g + 1]``."""

    documents: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Segment:
    """Posting lists for ``size`` documents, numbered from 0 in tie-break order.

    The postings of term t span ``starts[t]`` to ``starts[t + 1]``. Each list is non-empty and sorted by ``documents``
    in ascending order. ``impacts`` holds the per-posting values that are multiplied by the query term weight.
    """

    size: int
    starts: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray

    @cached_property
    def _largest_impacts(self) -> np.ndarray:
        return np.maximum.reduceat(self.impacts, self.starts[:-1])

    @cached_property
    def _cells(self) -> np.ndarray:
        return (
            np.repeat(np.arange(len(self.starts) - 1) * self.size, np.diff(self.starts))
            + self.documents
        )

    def mask_groups(self, terms: np.ndarray, weights: np.ndarray) -> MaskGroups:
        """Group documents by the query terms they contain."""
        masks = np.zeros((-(-len(terms) // _WORD_BITS), self.size), "<u8")
        for bit, term in enumerate(terms):
            postings = self.documents[self.starts[term] : self.starts[term + 1]]
            masks[bit // _WORD_BITS][postings] |= np.uint64(1 << bit % _WORD_BITS)
        docs_by_mask = np.lexsort(masks)
        masks = masks[:, docs_by_mask]
        run_starts = np.flatnonzero(
            np.append(True, (masks[:, 1:] ^ masks[:, :-1]).any(axis=0))
        )

        bounds = _sum_of_set_bits(
            masks[:, run_starts], weights * self._largest_impacts[terms]
        )
        order = np.argsort(-bounds)
        sizes = np.diff(run_starts, append=self.size)[order]
        starts = np.append(0, np.cumsum(sizes))
        positions = np.repeat(run_starts[order] - starts[:-1], sizes) + np.arange(
            self.size
        )
        return MaskGroups(docs_by_mask[positions], starts, bounds[order])

    def scores(
        self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the given documents."""
        totals = np.zeros(len(documents), np.int64)
        batch_size = max(_MAX_LOOKUPS // len(documents), 1)
        for start in range(0, len(terms), batch_size):
            keys = terms[start : start + batch_size, None] * self.size + documents
            positions = np.searchsorted(self._cells, keys).clip(
                max=len(self._cells) - 1
            )
            totals += weights[start : start + batch_size] @ np.where(
                self._cells[positions] == keys, self.impacts[positions], 0
            )
        return totals

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents with a positive score, and their scores. Requires at least one term."""
        groups = self.mask_groups(terms, weights)
        documents = scores = np.empty(0, np.int64)
        next_group, min_score = 0, 1
        # A mask whose bound equals the k-th score may still contain a document that wins the tie-break.
        while next_group < (
            num_candidate_groups := np.count_nonzero(groups.bounds >= min_score)
        ):
            # Score whole groups, roughly doubling the documents scored so far, to keep the iteration count low.
            end_group = min(
                np.searchsorted(groups.starts, 2 * (groups.starts[next_group] + k)),
                num_candidate_groups,
            )
            batch = np.sort(
                groups.documents[groups.starts[next_group] : groups.starts[end_group]]
            )
            documents = np.append(documents, batch)
            scores = np.append(scores, self.scores(batch, terms, weights))
            top_indices = np.lexsort((documents, -scores))[
                : min(k, np.count_nonzero(scores))
            ]
            documents = documents[top_indices]
            scores = scores[top_indices]
            next_group = end_group
            min_score = scores[-1] if len(scores) == k else min_score
        return documents, scores


def _sum_of_set_bits(masks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each column of mask words, sum the values whose bit is set, using one lookup table per byte."""
    lookup_tables = (
        np.pad(values, (0, -len(values) % 8)).reshape(-1, 8) @ _BYTE_TO_BITS.T
    )
    mask_bytes = np.ascontiguousarray(masks.T).view(np.uint8)
    return sum(
        table[byte_values] for table, byte_values in zip(lookup_tables, mask_bytes.T)
    )
