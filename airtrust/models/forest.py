"""Isolation Forest (Liu, Ting and Zhou, 2008), with one forest per feature space.

By design each tree is trained on a small subsample, so the model size is independent of the number of points.
Spark samples points by a hash of their key, fits the forests on executors, and scores every point map-side,
without a shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from airtrust.models.scaling import lookup_by_space
from airtrust.scale.arrays import to_matrix, group_indices_by_name
from airtrust.scale.ordering import task_rows, compute_value_distribution
from airtrust.scale.scratch import materialize

SCHEMA = "space string, threshold double, trees int, axes array<int>, cuts array<double>, paths array<double>"

# Floating-point sums vary slightly between runs; round coordinates to this many decimals to keep trees deterministic.
_DECIMALS = 6
_SCORE_BATCH_SIZE = 256


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters. ``contamination`` is the target fraction of training points flagged as anomalies."""

    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class Forests:
    """Fitted forests, one row per space. Trees are complete and in heap order; unsplit nodes route all points left."""

    table: pa.Table

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        keys: Sequence[str],
        row_counts: Mapping[str, int],
        settings: ForestSettings,
    ) -> "Forests":
        """Fit on rows of ``space`` and ``coords`` that are unique by ``keys``; ``row_counts`` is keyed by space."""
        forests = cls.grow(points, keys, row_counts, settings)
        scores = points.select("space", forests.score().alias("score"))
        should_materialize = max(row_counts.values(), default=0) > task_rows(
            points.sparkSession
        )
        return forests.calibrated(
            materialize(scores) if should_materialize else scores,
            "score",
            row_counts,
            settings,
        )

    @classmethod
    def grow(
        cls,
        points: DataFrame,
        keys: Sequence[str],
        row_counts: Mapping[str, int],
        settings: ForestSettings,
    ) -> "Forests":
        """Run :meth:`fit` without calibration, for jobs that persist the scores anyway. Thresholds are sample-based."""
        target_rows = settings.trees * settings.sample_size
        uniform_hash = pmod(xxhash64(lit(settings.seed), *keys), lit(2**53)) / 2**53
        sampled_df = points.select(
            "space", "coords", uniform_hash.alias("draw")
        ).filter(col("draw") * lookup_by_space(row_counts) < target_rows)
        forests_df = sampled_df.groupBy("space").applyInArrow(
            lambda sample: _fit_forest_for_space(sample, settings), SCHEMA
        )
        return cls(forests_df.toArrow().sort_by("space"))

    def calibrated(
        self,
        scored_df: DataFrame,
        score_col: str,
        row_counts: Mapping[str, int],
        settings: ForestSettings,
    ) -> "Forests":
        """Return forests with thresholds from the exact distribution of ``score_col`` over all training points."""
        # Small spaces were fitted on all their points, so their thresholds are already exact.
        sampled_spaces = [
            name
            for name, row_count in row_counts.items()
            if row_count > settings.trees * settings.sample_size
        ]
        if not sampled_spaces:
            return self
        scores = scored_df.filter(col("space").isin(sampled_spaces)).select(
            "space", col(score_col).alias("value")
        )
        distribution = compute_value_distribution(scores, ["space"], {"n": lit(1)})
        flagged_fraction = (col("n_total") - col("n_upto") + col("n")) / col("n_total")
        candidate = struct("value", flagged_fraction.alias("flagged"))
        meets_target = flagged_fraction >= settings.contamination
        bound_aggs = F.max(when(meets_target, candidate)), F.min(
            when(~meets_target, candidate)
        )
        thresholds = self.thresholds
        for name, *bounds in distribution.groupBy("space").agg(*bound_aggs).collect():
            thresholds[name] = _select_threshold(
                *np.array([bound for bound in bounds if bound]).T,
                settings.contamination
            )
        return Forests(
            self.table.set_column(1, "threshold", pa.array(thresholds.values()))
        )

    @property
    def thresholds(self) -> dict[str, float]:
        """The minimum score at which a point is flagged, by space."""
        return dict(
            zip(self.table["space"].to_pylist(), self.table["threshold"].to_pylist())
        )

    def score(self) -> Column:
        """Score ``space`` and ``coords`` in (0, 1], where higher is more anomalous; null for an unknown space."""
        forests = {
            name: [
                self.table[field][row].values.to_numpy().reshape(num_trees, -1)
                for field in ("axes", "cuts", "paths")
            ]
            for row, (name, num_trees) in enumerate(
                zip(self.table["space"].to_pylist(), self.table["trees"].to_pylist())
            )
        }

        @arrow_udf("double")
        def forest_score(space: pa.Array, coords: pa.Array) -> pa.Array:
            scores = np.full(len(space), np.nan)
            for name, indices in group_indices_by_name(space):
                if name in forests:
                    scores[indices] = _anomaly_scores(
                        to_matrix(coords)[indices].round(_DECIMALS), *forests[name]
                    )
            return pa.array(scores, mask=np.isnan(scores))

        return forest_score("space", "coords")

    def flag(self, score: Column) -> Column:
        """Return whether the score is at or above the threshold for the row's space."""
        return coalesce(score >= lookup_by_space(self.thresholds), lit(False))


def _fit_forest_for_space(sample: pa.Table, settings: ForestSettings) -> pa.Table:
    points = to_matrix(sample.sort_by("draw")["coords"]).round(_DECIMALS)
    split_axes, split_values, path_lengths = _grow_trees(points, settings)
    distinct_scores, counts = np.unique(
        _anomaly_scores(points, split_axes, split_values, path_lengths),
        return_counts=True,
    )
    threshold = _select_threshold(
        distinct_scores,
        np.cumsum(counts[::-1])[::-1] / len(points),
        settings.contamination,
    )
    forest = {
        "axes": [split_axes.ravel()],
        "cuts": [split_values.ravel()],
        "paths": [path_lengths.ravel()],
    }
    num_trees = pa.array([settings.trees], pa.int32())
    return pa.table(
        {
            "space": sample["space"][:1],
            "threshold": [threshold],
            "trees": num_trees,
            **forest,
        }
    )


def average_path_length(num_points: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``num_points`` points."""
    n = np.maximum(num_points, 2)
    return np.where(
        num_points > 2,
        2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n,
        num_points - 1.0,
    )


def _grow_trees(
    training_points: np.ndarray, settings: ForestSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build all trees level by level, vectorised across trees."""
    rng = np.random.default_rng(settings.seed)
    sample_size = min(settings.sample_size, len(training_points))
    depth = max(1, math.ceil(math.log2(sample_size)))
    shape = (settings.trees, 2**depth)
    split_axes = np.zeros(shape, dtype=np.int32)
    split_values = np.full(shape, np.inf)
    path_lengths = np.zeros(shape)

    points = training_points[
        np.concatenate(
            [
                rng.choice(len(training_points), sample_size, replace=False)
                for _ in range(settings.trees)
            ]
        )
    ]
    tree = np.repeat(np.arange(settings.trees), sample_size)
    node = np.ones(len(points), dtype=np.int64)
    for level in range(depth + 1):
        order = np.lexsort((node, tree))
        points = points[order]
        tree = tree[order]
        node = node[order]
        _, group_starts, group_idx, group_sizes = np.unique(
            (tree << depth + 1) + node, True, True, True
        )
        low, high = np.minimum.reduceat(points, group_starts), np.maximum.reduceat(
            points, group_starts
        )
        can_split = (high > low).any(axis=1) & (level < depth)

        leaf_starts = group_starts[~can_split]
        path_lengths[
            tree[leaf_starts], (node[leaf_starts] << depth - level) - 2**depth
        ] = level + average_path_length(group_sizes[~can_split])
        if not can_split.any():
            break
        axis = np.argmax((1 + rng.random(low.shape)) * (high > low), axis=1)
        split_value = rng.uniform(
            *(bound[np.arange(len(group_starts)), axis] for bound in (low, high))
        )
        split_idx = tree[group_starts[can_split]], node[group_starts[can_split]]
        split_axes[split_idx], split_values[split_idx] = (
            axis[can_split],
            split_value[can_split],
        )

        node = 2 * node + (
            points[np.arange(len(points)), axis[group_idx]] > split_value[group_idx]
        )
        points = points[can_split[group_idx]]
        tree = tree[can_split[group_idx]]
        node = node[can_split[group_idx]]
    return (
        split_axes,
        split_values,
        path_lengths / max(float(average_path_length(sample_size)), 1.0),
    )


def _anomaly_scores(
    points: np.ndarray,
    split_axes: np.ndarray,
    split_values: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    num_trees, num_leaves = path_lengths.shape
    tree_offsets = np.arange(num_trees) * num_leaves
    scores = np.empty(len(points))
    for start in range(0, len(points), _SCORE_BATCH_SIZE):
        batch = np.ascontiguousarray(points[start : start + _SCORE_BATCH_SIZE])
        row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
        node = np.ones((len(batch), num_trees), dtype=np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            flat_idx = tree_offsets + node
            node = 2 * node + (
                batch.take(row_offsets + split_axes.take(flat_idx))
                > split_values.take(flat_idx)
            )
        scores[start : start + _SCORE_BATCH_SIZE] = np.exp2(
            -path_lengths.take(tree_offsets + node - num_leaves).mean(axis=1)
        )
    return scores.round(12)


def _select_threshold(
    distinct_scores: np.ndarray, flagged_fractions: np.ndarray, contamination: float
) -> float:
    """Return the score whose flagged fraction is closest to ``contamination`` and at most four times as large.

    Scores must be ascending. Ties are flagged together, so a tiny or constant space may get a threshold above them all.
    """
    candidates = np.flatnonzero(flagged_fractions <= 4 * contamination)
    if not candidates.size:
        return float(np.nextafter(distinct_scores[-1], np.inf))
    return float(
        distinct_scores[
            candidates[np.argmin(np.abs(flagged_fractions[candidates] - contamination))]
        ]
    )
