"""A frequent-pattern tree (Han, Pei and Yin, 2000), built level by level with vectorized array operations."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeLevel:
    """Nodes at one depth, with each node's ``item``, ``parent`` index in the previous level, and path count."""

    item: np.ndarray
    parent: np.ndarray
    weight: np.ndarray


class PatternTree:
    """Prefix tree in which a node's weight is the total count of the paths passing through it."""

    def __init__(self, items: np.ndarray, lengths: np.ndarray, counts: np.ndarray):
        """Build the tree from paths flattened into non-negative ``items``, given each path's length and count."""
        self.levels: list[TreeLevel] = []
        vocab_size = int(items.max(initial=0)) + 1
        offsets, node_ids = np.cumsum(lengths) - lengths, np.zeros(
            len(lengths), np.int64
        )
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            offsets, node_ids, lengths, counts = (
                array[is_active] for array in (offsets, node_ids, lengths, counts)
            )
            child_keys, node_ids = np.unique(
                node_ids * vocab_size + items[offsets + depth], return_inverse=True
            )
            weights = np.zeros(len(child_keys), np.int64)
            np.add.at(weights, node_ids, counts)
            self.levels.append(
                TreeLevel(child_keys % vocab_size, child_keys // vocab_size, weights)
            )

    def with_ancestors(self) -> Iterator[tuple[TreeLevel, np.ndarray]]:
        """Yield each level with a matrix of ancestor items, one row per node, ordered from the root down."""
        paths = np.empty((1, 0), np.int64)
        for level in self.levels:
            ancestors = paths[level.parent]
            yield level, ancestors
            paths = np.column_stack([ancestors, level.item])
