"""Event detection ensemble: Isolation Forest, LOF and DBSCAN, fitted separately for each scope and pollutant.

The detectors are complementary: they flag points that are easy to isolate, points with lower density than their
neighbours, and points outside every dense cluster. Alerts are raised by vote rather than by any single score. Labels
and data health are never used as features.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit, when

from airtrust.functions.stats import is_true, signed_asinh
from airtrust.models import dbscan, lof, store
from airtrust.models.forest import Forests, ForestSettings
from airtrust.models.graph import Nodes
from airtrust.models.scaling import Scaling, lookup_by_space
from airtrust.scale.cells import plan_cells
from airtrust.scale.neighbours import MIN_CELL_SIZE, nearest_neighbours
from airtrust.scale.ordering import add_row_numbers_materialized
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.scratch import materialize
from airtrust.schema import SCOPED_DAY_KEYS
from airtrust.sources.cards import ReportPage
from airtrust.sources.files import Folder

FEATURE_COLUMNS = ("x_level", "x_z", "x_rate", "x_agreement", "x_comovement")
_SORT_KEYS = ("scope_id", "local_date")
_TRAINING_POINTS_SCHEMA = "space string, id bigint, coords array<double>, k_distance double, density double, is_core boolean"


@dataclass(frozen=True)
class EnsembleSettings:
    forest: ForestSettings = ForestSettings()
    lof_neighbours: int = lof.NEIGHBOURS
    lof_threshold: float = lof.THRESHOLD
    dbscan_radius: float = dbscan.RADIUS
    dbscan_min_points: int = dbscan.MIN_POINTS
    votes_for_alert: int = 2

    def __post_init__(self) -> None:
        if self.dbscan_min_points > self.lof_neighbours + 1:
            raise ValueError(
                "the detectors share one search, so dbscan_min_points may be lof_neighbours + 1 at most"
            )


def _inputs() -> dict[str, Column]:
    """Return the unscaled feature expressions. asinh compresses extremes like a log, but accepts zero and negatives."""
    expressions = [
        *map(signed_asinh, ("level", "z", "rate")),
        col("agreement"),
        col("comovement").cast("double"),
    ]
    return dict(zip(FEATURE_COLUMNS, expressions))


def _to_feature_spaces(features: DataFrame) -> DataFrame:
    """Add the ``space`` key and drop rows with a null ``z``, which have no baseline and cannot be scored."""
    return features.filter(col("z").isNotNull()).withColumn(
        "space", concat_ws("/", "scope", "parameter")
    )


def fit_scaling(features: DataFrame) -> Scaling:
    """Fit the feature scaling for each scope and pollutant on a materialized feature table."""
    return Scaling.fit(_to_feature_spaces(features), _inputs())


def scale_features(features: DataFrame, scaling: Scaling) -> DataFrame:
    """Keep rows with a non-null ``z`` and add ``space``, the scaled ``FEATURE_COLUMNS`` and their array ``coords``."""
    return (
        _to_feature_spaces(features)
        .withColumns(scaling.apply(_inputs()))
        .withColumn("coords", array(*FEATURE_COLUMNS))
    )


def _score_and_calibrate(
    points: DataFrame,
    uncalibrated_forests: Forests,
    sizes: dict[str, int],
    settings: ForestSettings,
) -> tuple[Forests, DataFrame]:
    """Score and materialize the training points, then derive both the thresholds and the flags from those scores."""
    scored = materialize(
        points.withColumn("forest_score", uncalibrated_forests.score()).drop("coords")
    )
    forests = uncalibrated_forests.calibrated(scored, "forest_score", sizes, settings)
    return forests, scored.withColumn("forest_flag", forests.flag(col("forest_score")))


def forest_scores(
    features: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit isolation forests and return the training points with ``forest_score`` and ``forest_flag``."""
    scaling = fit_scaling(features)
    points = scale_features(features, scaling)
    uncalibrated_forests = Forests.grow(points, SCOPED_DAY_KEYS, scaling.rows, settings)
    return _score_and_calibrate(points, uncalibrated_forests, scaling.rows, settings)[1]


def _build_nodes(features: DataFrame, k: int) -> tuple[Nodes, dict[str, int]]:
    scaling = fit_scaling(features)
    points = scale_features(features, scaling).select(
        *SCOPED_DAY_KEYS, "space", *FEATURE_COLUMNS
    )
    return Nodes.of(points, FEATURE_COLUMNS, _SORT_KEYS, k), scaling.rows


def lof_scores(features: DataFrame, k: int = lof.NEIGHBOURS) -> DataFrame:
    """Return the points with exact ``k_distance`` and ``lof`` (null in spaces of at most k points) and ``lof_flag``."""
    nodes, sizes = _build_nodes(features, k)
    neighbourhoods = lof.Neighbourhoods.of(nodes.neighbours(sizes), k)
    scored = nodes.spread(
        neighbourhoods.outlier_factors(neighbourhoods.local_densities())
    )
    return scored.withColumn("lof_flag", lof.is_outlier(col("lof")))


def approx_lof_scores(
    features: DataFrame,
    k: int = lof.NEIGHBOURS,
    cell_points: int = MIN_CELL_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the points with ``lof_estimate`` and ``lof_flag``, shuffling far less data than exact LOF.

    Errors occur at cell boundaries, so larger cells are more accurate. Results are deterministic on any cluster.
    """
    nodes, sizes = _build_nodes(features, k)
    cells = plan_cells(nodes.table, sizes, cell_points, _SORT_KEYS, seed)
    scored = nodes.spread(lof.estimate_outlier_factors(nodes.table, cells, k))
    return scored.withColumn("lof_flag", lof.is_outlier(col("lof_estimate")))


def dbscan_clusters(
    features: DataFrame,
    radius: float = dbscan.RADIUS,
    min_points: int = dbscan.MIN_POINTS,
) -> DataFrame:
    """Return the points with ``dbscan_role`` and ``cluster_no``. Clusters are air quality regimes, noise is anomalous."""
    nodes, sizes = _build_nodes(features, min_points - 1)
    clustered = dbscan.assign_clusters(
        nodes.table,
        nodes.neighbours(sizes, radius),
        len(FEATURE_COLUMNS),
        radius,
        min_points,
    )
    return nodes.spread(clustered).fillna({"dbscan_role": "noise"})


@dataclass(frozen=True)
class _Fitted:
    """Fitted detectors before forest calibration. ``judged`` holds the LOF and DBSCAN results, evaluated lazily."""

    scaling: Scaling
    grown: Forests
    known: DataFrame
    judged: DataFrame

    @classmethod
    def on(cls, features: DataFrame, settings: EnsembleSettings) -> "_Fitted":
        k = settings.lof_neighbours
        dbscan_params = (settings.dbscan_radius, settings.dbscan_min_points)
        scaling = fit_scaling(features)
        points = scale_features(features, scaling)
        sizes = scaling.rows

        def build_knn_graph() -> tuple[Nodes, DataFrame]:
            graph_nodes = Nodes.of(points, FEATURE_COLUMNS, _SORT_KEYS, k)
            return graph_nodes, graph_nodes.neighbours(sizes)

        uncalibrated_forests, (nodes, neighbours) = run_concurrently(
            features.sparkSession,
            lambda: Forests.grow(points, SCOPED_DAY_KEYS, sizes, settings.forest),
            build_knn_graph,
        )
        neighbourhoods = lof.Neighbourhoods.of(neighbours, k)
        densities = neighbourhoods.local_densities()

        core_flags = neighbours.select(
            "id", dbscan.is_core(*dbscan_params).alias("is_core")
        )
        training_points = (
            nodes.table.select("space", "id", "coords")
            .join(densities, "id")
            .join(core_flags, "id")
        )
        results = dbscan.roles(neighbours, *dbscan_params).join(
            neighbourhoods.outlier_factors(densities), "id", "left"
        )
        return cls(
            scaling, uncalibrated_forests, training_points, nodes.spread(results)
        )


@dataclass(frozen=True)
class Ensemble:
    """A fitted ensemble. LOF and DBSCAN are instance-based, so ``known`` keeps the training points as a DataFrame."""

    settings: EnsembleSettings
    scaling: Scaling
    forests: Forests
    known: DataFrame

    @classmethod
    def train(
        cls, features: DataFrame, settings: EnsembleSettings = EnsembleSettings()
    ) -> "Ensemble":
        """Fit on a materialized feature table and return only the model, for scoring new points."""
        fitted = _Fitted.on(features, settings)
        points = scale_features(features, fitted.scaling).select("space", "coords")
        sizes = fitted.scaling.rows
        forests, _ = _score_and_calibrate(points, fitted.grown, sizes, settings.forest)
        return cls(settings, fitted.scaling, forests, fitted.known)

    @classmethod
    def fit(
        cls, features: DataFrame, settings: EnsembleSettings = EnsembleSettings()
    ) -> tuple["Ensemble", DataFrame]:
        """Fit on a materialized feature table and return the model with the scored training points.

        The scores are materialized, and each point is excluded from its own neighbours.
        """
        fitted = _Fitted.on(features, settings)
        scored = fitted.judged.withColumn("dbscan_noise", col("dbscan_role") == "noise")
        forests, scored = _score_and_calibrate(
            scored, fitted.grown, fitted.scaling.rows, settings.forest
        )
        ensemble = cls(settings, fitted.scaling, forests, fitted.known)
        return ensemble, ensemble._with_votes(scored)

    def score(self, features: DataFrame) -> DataFrame:
        """Score new points against the training points only, so that new points do not affect each other.

        Scores are null in feature spaces that had too few training points to be modelled.
        """
        k = self.settings.lof_neighbours
        radius = self.settings.dbscan_radius
        sizes = self.scaling.rows
        nodes = Nodes.of(
            scale_features(features, self.scaling), FEATURE_COLUMNS, _SORT_KEYS, k
        )
        neighbours = lof.bucket_neighbour_lists(
            nearest_neighbours(self.known, sizes, k, nodes.table), nodes.table.count()
        )
        near_core_ids = dbscan.find_points_near_core(
            nodes.table, neighbours, self.known.filter("is_core"), sizes, radius
        )
        results = (
            lof.Neighbourhoods.of(neighbours, k)
            .outlier_factors(self.known)
            .join(near_core_ids.withColumn("dbscan_noise", lit(False)), "id", "left")
            .fillna({"dbscan_noise": True})
        )
        forest_score = when(lookup_by_space(sizes) > k, self.forests.score())
        scored = nodes.spread(results).withColumn("forest_score", forest_score)
        return self._with_votes(
            scored.withColumn("forest_flag", self.forests.flag(col("forest_score")))
        )

    def _with_votes(self, scored: DataFrame) -> DataFrame:
        is_outlier = lof.is_outlier(col("lof"), self.settings.lof_threshold)
        flags = {"lof_flag": is_outlier, "dbscan_flag": is_true("dbscan_noise")}
        votes = sum(col(name).cast("int") for name in ("forest_flag", *flags))
        with_votes = scored.withColumns(flags).withColumn("votes", votes)
        return with_votes.withColumn(
            "is_alert", col("votes") >= self.settings.votes_for_alert
        ).drop("space", "coords")

    def save(self, folder: Folder) -> None:
        """Save all three detectors and the scaling as a new version, with a model card listing the hyperparameters."""
        manifest = {"settings": asdict(self.settings), "scaling": asdict(self.scaling)}
        store.save_version(folder, manifest, self.forests, known_points=self.known)
        settings = dict(manifest["settings"])
        forest_params = {
            f"forest_{name}": value for name, value in settings.pop("forest").items()
        }
        card = self.card(folder)
        card.record_facts(
            "Hyperparameters",
            {"features": ", ".join(FEATURE_COLUMNS), **forest_params, **settings},
        )
        card.record_facts("Training points", self.scaling.rows)
        card.record_facts("Forest thresholds", self.forests.thresholds)

    @classmethod
    def load(cls, folder: Folder) -> "Ensemble":
        """Load the latest version saved in ``folder``."""
        version = store.latest_version(folder)
        manifest, forests = store.load_version(version)
        settings = {
            **manifest["settings"],
            "forest": ForestSettings(**manifest["settings"]["forest"]),
        }
        training_points = folder.spark.read.schema(_TRAINING_POINTS_SCHEMA).parquet(
            (version / "known_points").path
        )
        return cls(
            EnsembleSettings(**settings),
            Scaling(**manifest["scaling"]),
            forests,
            training_points,
        )

    @staticmethod
    def card(folder: Folder) -> ReportPage:
        """Return the model card of the latest version saved in ``folder``."""
        return store.model_card(folder, "Event detector ensemble")


def rank_by_votes(scored: DataFrame) -> DataFrame:
    """Add ``alert_rank`` to materialized scores, per scope and pollutant, by descending votes and then combined score.

    LOF is unbounded, so it is mapped into (0, 1) to match the forest score, with a typical inlier at 0.5.
    """
    combined_score = F.round(
        coalesce("forest_score", lit(0.5)) + 1 - 1 / (1 + coalesce("lof", lit(1.0))), 6
    )
    return add_row_numbers_materialized(
        scored,
        ["scope", "parameter"],
        [-col("votes"), -combined_score, *_SORT_KEYS],
        "alert_rank",
    )
