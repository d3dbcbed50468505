"""Standardise model inputs with statistics from the training rows."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, from_json, lit, try_element_at

from airtrust.scale.moments import exact_moments

_MIN_STDDEV = 1e-9


def lookup_by_space(values: Mapping[str, float]) -> Column:
    """Look up each row's ``space`` in ``values``; null if the key is missing."""
    return try_element_at(
        from_json(lit(json.dumps(values)), "map<string, double>"), "space"
    )


@dataclass(frozen=True)
class Scaling:
    """Per-space statistics: the training row count, and the mean and standard deviation of each non-constant feature."""

    rows: dict[str, int]
    means: dict[str, dict[str, float]]
    deviations: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, Column]) -> "Scaling":
        """Compute feature statistics per ``space``, ignoring nulls. Results are bit-identical for any row order."""
        moments_by_space = dict(sorted(exact_moments(df, "space", features).items()))
        row_counts = {}
        means = {name: {} for name in features}
        stddevs = {name: {} for name in features}
        for space, feature_moments in moments_by_space.items():
            for name, moments in feature_moments.items():
                row_counts[space] = moments.rows
                if (moments.deviation or 0) >= _MIN_STDDEV:
                    means[name][space], stddevs[name][space] = (
                        moments.mean,
                        moments.deviation,
                    )
        return cls(row_counts, means, stddevs)

    def apply(self, features: Mapping[str, Column]) -> dict[str, Column]:
        """Convert the features to z-scores. Null values and features that were constant in training become 0."""
        return {
            name: coalesce(
                (value - lookup_by_space(self.means[name]))
                / lookup_by_space(self.deviations[name]),
                lit(0.0),
            )
            for name, value in features.items()
        }
