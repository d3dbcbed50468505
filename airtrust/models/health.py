"""The health model: an Isolation Forest over station-day metrics.

It detects days on which several metrics are mildly abnormal although no single rule fires. Its only inputs are
the metrics; it never uses labels, reports or rule results.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, lit, log, log1p

from airtrust.functions.stats import clamp, zero_if_null
from airtrust.models import store
from airtrust.models.forest import Forests, ForestSettings
from airtrust.models.scaling import Scaling
from airtrust.scale.scratch import materialize
from airtrust.schema import STATION_DAY_KEYS
from airtrust.sources.cards import ReportPage
from airtrust.sources.files import Folder

_SPACE = "network"
# Readings with a variance below this are effectively constant.
_COLLAPSED_VARIANCE_THRESHOLD = 0.01


def _inputs() -> dict[str, Column]:
    """Return the feature expressions, defined so that a healthy day is 0.

    Reporting frequency, early file arrival and natural variability in air quality do not indicate data health.
    Smoke raises the variance, so only variance collapse is a feature; otherwise real events would look like faults.
    """
    return {
        "silent": (col("readings_received") == 0).cast("double"),
        "missing_rate": clamp(zero_if_null("missing_rate"), -1.0, 1.0),
        "null_rate": zero_if_null("null_rate"),
        "log_negatives": log1p("negative_count"),
        "log_stuck_run": log(greatest("max_stuck_run", lit(1))),
        "variance_collapse": zero_if_null(
            exp(-col("value_variance") / _COLLAPSED_VARIANCE_THRESHOLD)
        ),
        "log_hours_late": log1p(greatest("file_lateness_hours", lit(0.0))),
        "schema_changed": zero_if_null(col("schema_changed").cast("double")),
    }


def _to_scaled_points(metrics: DataFrame, scaling: Scaling) -> DataFrame:
    return metrics.withColumn("space", lit(_SPACE)).withColumn(
        "coords", array(*scaling.apply(_inputs()).values())
    )


@dataclass(frozen=True)
class HealthModel:
    settings: ForestSettings
    scaling: Scaling
    forests: Forests

    @classmethod
    def fit(
        cls, metrics: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> "HealthModel":
        """Fit the scaling, the forest and the threshold on a materialized metrics table."""
        return cls.fit_and_score(metrics, settings)[0]

    @classmethod
    def fit_and_score(
        cls, metrics: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> tuple["HealthModel", DataFrame]:
        """Fit the model and also return the scored rows used for calibration, to avoid scoring them twice."""
        scaling = Scaling.fit(metrics.withColumn("space", lit(_SPACE)), _inputs())
        points = _to_scaled_points(metrics, scaling)
        forests = Forests.grow(points, STATION_DAY_KEYS, scaling.rows, settings)
        scored_df = materialize(
            points.withColumn("anomaly_score", forests.score()).drop("coords")
        )
        model = cls(
            settings,
            scaling,
            forests.calibrated(scored_df, "anomaly_score", scaling.rows, settings),
        )
        return model, model._flagged(scored_df)

    def score(self, metrics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``is_incident``, which depend only on each row's own metrics."""
        return self._flagged(
            _to_scaled_points(metrics, self.scaling).withColumn(
                "anomaly_score", self.forests.score()
            )
        )

    def _flagged(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.withColumn(
            "is_incident", self.forests.flag(col("anomaly_score"))
        ).drop("space", "coords")

    def save(self, folder: Folder) -> None:
        """Save a new version, with a model card listing the features, hyperparameters and threshold."""
        store.save_version(
            folder,
            {"settings": asdict(self.settings), "scaling": asdict(self.scaling)},
            self.forests,
        )
        metadata = {
            "features": ", ".join(_inputs()),
            "training rows": self.scaling.rows.get(_SPACE, 0),
            **asdict(self.settings),
            "threshold": self.forests.thresholds.get(_SPACE),
        }
        self.card(folder).record_facts("Isolation Forest", metadata)

    @classmethod
    def load(cls, folder: Folder) -> "HealthModel":
        """Load the latest version saved in ``folder``."""
        manifest, forests = store.load_version(store.latest_version(folder))
        return cls(
            ForestSettings(**manifest["settings"]),
            Scaling(**manifest["scaling"]),
            forests,
        )

    @staticmethod
    def card(folder: Folder) -> ReportPage:
        """Return the model card of the latest version saved in ``folder``."""
        return store.model_card(folder, "Data-health model")
