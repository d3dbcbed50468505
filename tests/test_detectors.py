"""Test detectors against brute-force references and check that fitted models find the expected anomalies."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit, rand, randn, xxhash64

from airtrust.models import dbscan, ensemble, lof
from airtrust.models.ensemble import FEATURE_COLUMNS, Ensemble
from airtrust.models.forest import Forests, ForestSettings, average_path_length
from airtrust.models.graph import Nodes
from airtrust.models.health import HealthModel
from airtrust.operators import evaluation
from airtrust.plans import training
from airtrust.queries import evaluation as evaluation_queries
from airtrust.scale.scratch import materialize
from airtrust.schema import LOCATION_DAY_KEYS, SCOPED_DAY_KEYS, STATION_DAY_KEYS
from airtrust.sources.files import Folder
from tests import brute_force
from tests.builders import day, make_df, rows
from tests.compare import query_expected_rows

FIRST_NEW_DAY = date(2024, 3, 1)
FEATURES_SCHEMA = (
    "scope string, scope_id bigint, parameter string, local_date date, level double, z double, rate double, "
    "agreement double, coherence double, comovement boolean"
)


def to_sorted_pandas(df, keys=SCOPED_DAY_KEYS) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(keys, ignore_index=True)


def iter_feature_spaces(pdf: pd.DataFrame):
    for _, space_pdf in pdf.groupby(["scope", "parameter"]):
        yield space_pdf, space_pdf[list(FEATURE_COLUMNS)].to_numpy()


@pytest.fixture(scope="module")
def features(spark, small_data):
    """Return real feature rows plus three edge-case feature spaces: many duplicates, 20 points and a single point."""
    duplicate_rows = [
        ("station", n, "pile", day(n % 80), 5.0, 1.0, 0.0, None, None, None)
        for n in range(300)
    ]
    lattice_rows = [
        ("station", n, "pile", day(n % 80), n % 17, n % 5 - 2, n % 3, 0.5, None, True)
        for n in range(300, 400)
    ]
    small_space_rows = [
        ("region", 1, "few", day(n), n, n % 4, None, None, None, None)
        for n in range(50, 70)
    ]
    edge_cases_df = make_df(
        spark,
        FEATURES_SCHEMA,
        [
            *duplicate_rows,
            *lattice_rows,
            *small_space_rows,
            ("region", 1, "one", day(70), 1, 1, 1, None, None, None),
        ],
    )
    return materialize(
        spark.createDataFrame(
            query_expected_rows("build_event_features", small_data)
        ).union(edge_cases_df)
    )


@pytest.fixture(scope="module")
def metrics(spark, small_data):
    reference_tables = [
        query_expected_rows(name, small_data)
        for name in ("station_day_metrics", "rule_incidents")
    ]
    metrics_df, incidents_df = map(spark.createDataFrame, reference_tables)
    rule_flags_df = incidents_df.select(
        *STATION_DAY_KEYS, col("is_incident").alias("breaks_a_rule")
    )
    return materialize(
        metrics_df.join(rule_flags_df, STATION_DAY_KEYS).withColumn(
            "foreign_units", lit(0)
        )
    )


@pytest.fixture(scope="module")
def detectors(spark, tmp_path_factory):
    return Folder(spark, str(tmp_path_factory.mktemp("detectors")))


@pytest.fixture(scope="module")
def ranked(features, detectors):
    return materialize(training.detect_events(features, detectors))


def test_lof_and_dbscan_match_hand_computed_values_for_collinear_points(spark):
    points_df = materialize(
        make_df(spark, "space string, x double", [("a", x) for x in (0, 1, 2, 10)])
    )
    nodes = Nodes.of(points_df.withColumn("key", col("x")), ["x"], ["key"], k=2)
    space_sizes = {"a": 4}
    neighbours_df = nodes.neighbours(space_sizes)
    neighbourhoods = lof.Neighbourhoods.of(neighbours_df, 2)
    lof_df = neighbourhoods.outlier_factors(neighbourhoods.local_densities())
    actual = rows(
        nodes.spread(lof_df.join(dbscan.roles(neighbours_df, 1.0, 3), "id")),
        "x",
        "lof",
        "dbscan_role",
    )
    assert [row[1] for row in actual] == pytest.approx([0.875, 4 / 3, 0.875, 4.958333])
    assert [row[2] for row in actual] == ["border", "core", "border", "noise"]


def test_scaling_preserves_precision_for_large_negative_and_positive_rates(spark):
    rates = [-1e9, -3e5, 0.0, 2.0, 3e5]
    features_df = make_df(
        spark,
        FEATURES_SCHEMA,
        [
            {"scope": "station", "parameter": "co", "z": 1.0, "rate": rate}
            for rate in rates
        ],
    )
    scaled_pdf = to_sorted_pandas(
        ensemble.scale_features(features_df, ensemble.fit_scaling(features_df)),
        ["rate"],
    )
    asinh_rates = np.arcsinh(rates)
    np.testing.assert_allclose(
        scaled_pdf["x_rate"],
        (asinh_rates - asinh_rates.mean()) / asinh_rates.std(),
        rtol=1e-12,
    )


def test_average_path_length():
    assert average_path_length(np.array([1, 2, 256])) == pytest.approx(
        [0, 1, 10.244771]
    )


def test_ensemble_lof_and_dbscan_roles_match_brute_force(features, ranked):
    scored_pdf = to_sorted_pandas(ranked)
    assert len(scored_pdf) == features.where("z IS NOT NULL").count()
    for space_pdf, points in iter_feature_spaces(scored_pdf):
        expected = (
            brute_force.outlier_factors(points, 20) if len(points) > 20 else np.nan
        )
        np.testing.assert_allclose(space_pdf["lof"], expected, rtol=1e-9)
        assert space_pdf["dbscan_role"].tolist() == [
            role for role, _ in brute_force.dbscan(points, 0.5, 5)
        ]


def test_alerts_require_majority_vote_and_rank_by_votes_first(ranked):
    scored_pdf = to_sorted_pandas(ranked, ["alert_rank"])
    votes = (
        scored_pdf["forest_flag"].astype(int)
        + (scored_pdf["lof"] >= 1.5)
        + (scored_pdf["dbscan_role"] == "noise")
    )
    assert (scored_pdf["votes"] == votes).all() and (
        scored_pdf["is_alert"] == (votes >= 2)
    ).all()
    for space_pdf, _ in iter_feature_spaces(scored_pdf):
        assert space_pdf["alert_rank"].tolist() == list(range(1, len(space_pdf) + 1))
        assert space_pdf["votes"].is_monotonic_decreasing


def test_forests_detect_large_deviations_with_low_flag_rate(ranked):
    scored_pdf = to_sorted_pandas(ranked)
    assert scored_pdf["forest_score"].between(0, 1, inclusive="right").all()
    assert 0.01 < scored_pdf["forest_flag"].mean() < 0.1
    assert (
        brute_force.pairwise_auc(
            scored_pdf["forest_score"].to_numpy(),
            scored_pdf["z"].abs().ge(3).to_numpy(),
        )
        > 0.9
    )
    assert (
        scored_pdf.groupby(["scope", "parameter", *FEATURE_COLUMNS])["forest_score"]
        .nunique()
        .max()
        == 1
    )


def test_forest_scores_depend_on_seed_but_not_row_order(features, ranked):
    expected = to_sorted_pandas(ranked)["forest_score"]
    shuffled_df = materialize(features.orderBy(xxhash64("level")).repartition(7))
    assert to_sorted_pandas(ensemble.forest_scores(shuffled_df))["forest_score"].equals(
        expected
    )
    assert not to_sorted_pandas(
        ensemble.forest_scores(shuffled_df, ForestSettings(seed=1))
    )["forest_score"].equals(expected)


def test_detector_agreement_is_computed_and_written_to_model_card(ranked, detectors):
    scored_pdf = to_sorted_pandas(ranked).query(
        "scope == 'station' and parameter == 'pm25'"
    )
    lof_flags = scored_pdf["lof"] >= 1.5
    dbscan_flags = scored_pdf["dbscan_role"] == "noise"
    agreement_df = evaluation.detector_agreement(ranked)
    pair_df = agreement_df.where(
        "scope = 'station' AND parameter = 'pm25' AND detector_pair = 'lof_dbscan'"
    )
    assert rows(pair_df, "both_flag", "first_only", "second_only", "jaccard") == [
        (
            sum(lof_flags & dbscan_flags),
            sum(lof_flags & ~dbscan_flags),
            sum(~lof_flags & dbscan_flags),
            pytest.approx(
                sum(lof_flags & dbscan_flags) / sum(lof_flags | dbscan_flags)
            ),
        )
    ]
    model_card = Ensemble.card(detectors).read()
    assert (
        "## Hyperparameters" in model_card
        and "## Detector agreement" in model_card
        and "| lof_dbscan |" in model_card
    )


def test_precision_at_k_for_each_ranking(spark, small_data, ranked):
    labels = query_expected_rows("weak_labels", small_data)
    scored_pdf = to_sorted_pandas(ranked).query(
        "scope == 'station' and parameter == 'pm25'"
    )
    scored_pdf = scored_pdf.rename(columns={"scope_id": "location_id"}).merge(
        labels.to_pandas(), on=LOCATION_DAY_KEYS
    )
    sort_keys = {
        "ensemble": scored_pdf["alert_rank"],
        "forest": -scored_pdf["forest_score"],
        "lof": -scored_pdf["lof"],
    }
    hits = {
        name: scored_pdf["label"].to_numpy()[np.argsort(key.to_numpy(), kind="stable")]
        for name, key in sort_keys.items()
    }
    precision_df = evaluation.ensemble_precision_at_k(
        ranked, spark.createDataFrame(labels)
    )
    assert rows(precision_df, "ranking", "k", "hits", "base_rate") == [
        (name, k, hits[name][:k].sum(), pytest.approx(scored_pdf["label"].mean()))
        for name in sort_keys
        for k in evaluation.TOP_KS
    ]


def test_dbscan_clusters_match_brute_force(with_task_rows, features):
    clustered_pdf = to_sorted_pandas(
        ensemble.dbscan_clusters(materialize(features, with_task_rows(1000)))
    )
    for space_pdf, points in iter_feature_spaces(clustered_pdf):
        expected = [
            (role, cluster_no or 0)
            for role, cluster_no in brute_force.dbscan(points, 0.5, 5)
        ]
        assert (
            list(zip(space_pdf["dbscan_role"], space_pdf["cluster_no"].fillna(0)))
            == expected
        )


def test_approx_lof_is_close_to_exact_with_small_cells(features, ranked):
    exact_lof = to_sorted_pandas(ranked)["lof"]
    approx_pdf = to_sorted_pandas(ensemble.approx_lof_scores(features, cell_points=500))
    assert approx_pdf["lof_estimate"].isna().equals(exact_lof.isna())
    assert (
        (approx_pdf["lof_estimate"] / exact_lof - 1).dropna().abs() <= 0.1
    ).mean() > 0.98
    assert approx_pdf["lof_flag"][exact_lof >= 2].mean() > 0.95


def test_approx_lof_is_independent_of_row_order_and_parallelism(
    with_task_rows, features
):
    other_session = with_task_rows(700)
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    input_dfs = (
        features,
        features,
        materialize(features.orderBy(rand(1)).repartition(5), other_session),
    )
    baseline_pdf, *rerun_pdfs = (
        to_sorted_pandas(ensemble.approx_lof_scores(df, cell_points=300))
        for df in input_dfs
    )
    for rerun_pdf in rerun_pdfs:
        np.testing.assert_allclose(
            rerun_pdf["lof_estimate"], baseline_pdf["lof_estimate"], rtol=1e-9
        )


def test_exact_lof_is_independent_of_row_order_and_floating_point_noise(
    with_task_rows, features
):
    other_session = with_task_rows(700)
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    shuffled_df = materialize(features.orderBy(rand(1)).repartition(5), other_session)
    assert ensemble.fit_scaling(shuffled_df) == ensemble.fit_scaling(features)

    baseline_pdf, rerun_pdf = (
        to_sorted_pandas(ensemble.lof_scores(df))[["k_distance", "lof"]]
        for df in (features, shuffled_df)
    )
    assert rerun_pdf.equals(baseline_pdf)
    lattice_df = features.where("parameter = 'pile' AND scope_id >= 300")
    perturbed_df = lattice_df.withColumn(
        "level", col("level") * (1 + col("level") % 3 * 2.0**-51)
    )
    np.testing.assert_allclose(
        *(
            to_sorted_pandas(ensemble.lof_scores(df))["lof"]
            for df in (lattice_df, perturbed_df)
        ),
        rtol=1e-9,
    )


@pytest.mark.parametrize("keys", [(1, 2, 3), (3, 2, 1)])
def test_neighbour_distance_ties_are_broken_by_lower_key(spark, keys):
    assert 0.2 - 0.1 != 0.3 - 0.2
    points_df = materialize(
        make_df(
            spark, "space string, key int, x double", zip("aaa", keys, (0.1, 0.2, 0.3))
        )
    )
    nodes = Nodes.of(points_df, ["x"], ["key"], k=1)
    id_by_key = dict(rows(nodes.table, "key", "id"))
    assert dict(rows(nodes.neighbours({"a": 3}), "id", "neighbour_ids"))[
        id_by_key[2]
    ] == [id_by_key[1]]


def test_scales_and_scores_hundreds_of_feature_spaces(spark):
    feature_rows = [
        ("station", n, f"p{space}", day(1), n * space, n, 0, 0, 0, False)
        for space in range(300)
        for n in range(2)
    ]
    scored_pdf = to_sorted_pandas(
        ensemble.forest_scores(
            make_df(spark, FEATURES_SCHEMA, feature_rows), ForestSettings(trees=2)
        )
    )
    assert (
        scored_pdf["x_z"].tolist() == [-1] * 300 + [1] * 300
        and scored_pdf["forest_score"].notna().all()
    )


def test_forest_threshold_uses_all_points_not_training_sample(spark):
    points_df = spark.range(4000).select(
        "id", lit("a").alias("space"), array(randn(1), randn(2)).alias("coords")
    )
    forests = Forests.fit(
        points_df, ["id"], {"a": 4000}, ForestSettings(trees=20, sample_size=32)
    )
    scores = np.array(
        [score for (score,) in rows(points_df.select(forests.score().alias("score")))]
    )
    assert forests.thresholds["a"] == min(
        np.unique(scores),
        key=lambda threshold: abs(np.mean(scores >= threshold) - 0.05),
    )


def test_ensemble_fit_computes_forest_scores_once(spark, monkeypatch):
    feature_rows = [
        ("station", n, "pm25", day(1), n % 17, n % 7, n % 5, 0, 0, False)
        for n in range(200)
    ]
    score_calls, original_score = [], Forests.score
    monkeypatch.setattr(
        Forests,
        "score",
        lambda forests: score_calls.append(forests) or original_score(forests),
    )
    settings = ensemble.EnsembleSettings(ForestSettings(trees=4, sample_size=16))
    model, scored_df = ensemble.Ensemble.fit(
        make_df(spark, FEATURES_SCHEMA, feature_rows), settings
    )
    assert (
        len(score_calls) == 1
        and "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()
    )
    threshold = model.forests.thresholds["station/pm25"]
    actual = rows(scored_df, "forest_score", "forest_flag")
    assert len(actual) == 200 and all(
        flag == (score >= threshold) for score, flag in actual
    )


def test_model_evaluation_reports_are_consistent(spark, tiny_data):
    reduction_pdf = evaluation_queries.ensemble_false_alert_reduction(
        spark, tiny_data
    ).toPandas()
    rules_pdf, combined_pdf = (
        group.set_index("scope").sort_index()
        for _, group in reduction_pdf.groupby("health")
    )
    assert (
        rules_pdf["false_alerts"].equals(combined_pdf["false_alerts"])
        and rules_pdf["false_alerts"].sum() > 0
    )
    assert (
        rules_pdf["false_quarantined"] <= combined_pdf["false_quarantined"]
    ).all() and (combined_pdf["reduction"] <= 1).all()

    known_events_df = evaluation_queries.quality_model_known_events(spark, tiny_data)
    expected_rows = query_expected_rows("validate_known_events", tiny_data).to_pylist()
    expected_counts = {row["code"]: row["event_count"] for row in expected_rows}
    assert (
        dict(rows(known_events_df, "code", "event_count")).items()
        <= expected_counts.items()
    )
    assert (
        0
        < sum(detected for (detected,) in rows(known_events_df, "detected"))
        <= sum(expected_counts.values())
    )


def test_saved_detectors_score_new_points_against_training_points_only(
    with_task_rows, features, tmp_path
):
    spark = with_task_rows(1000)
    features = materialize(features, spark)
    folder = Folder(spark, str(tmp_path))
    train_df = features.where(col("local_date") < FIRST_NEW_DAY)
    test_df = features.where(col("local_date") >= FIRST_NEW_DAY)
    training.fit_event_detectors(train_df, folder)
    train_pdf = to_sorted_pandas(
        ensemble.scale_features(train_df, Ensemble.load(folder).scaling)
    )
    scored_pdf = to_sorted_pandas(training.score_events(test_df, folder))

    assert len(scored_pdf) == test_df.where("z IS NOT NULL").count()
    for space_pdf, points in iter_feature_spaces(scored_pdf):
        train_points = train_pdf.merge(space_pdf[["scope", "parameter"]].head(1))[
            list(FEATURE_COLUMNS)
        ].to_numpy()
        if len(train_points) <= 20:
            assert (
                space_pdf[["lof", "dbscan_noise", "forest_score"]].isna().all(axis=None)
            )
            continue
        core_points = train_points[
            (brute_force.pairwise_distances(train_points, train_points) <= 0.5).sum(
                axis=1
            )
            >= 5
        ]
        np.testing.assert_allclose(
            space_pdf["lof"],
            brute_force.outlier_factors(train_points, 20, points),
            rtol=1e-9,
        )
        assert (
            space_pdf["dbscan_noise"].tolist()
            == (brute_force.pairwise_distances(points, core_points) > 0.5)
            .all(axis=1)
            .tolist()
        )
        assert space_pdf["forest_score"].between(0, 1, inclusive="right").all()


def test_finds_core_point_within_radius_but_outside_nearest_neighbours(spark):
    points_schema = "space string, id bigint, coords array<double>"
    queries_df = make_df(spark, points_schema, [("a", 1, [0.0]), ("a", 2, [5.0])])
    cores_df = make_df(spark, points_schema, [("a", 7, [0.4])])
    neighbours_schema = (
        "id bigint, neighbour_ids array<bigint>, distances array<double>"
    )
    neighbours_df = make_df(
        spark, neighbours_schema, [(1, [8], [0.1]), (2, [9], [0.1])]
    )
    assert rows(
        dbscan.find_points_near_core(queries_df, neighbours_df, cores_df, {"a": 3})
    ) == [(1,)]


def test_health_model_detects_rule_violations_on_held_out_days(metrics, folder):
    is_holdout = col("local_date") >= FIRST_NEW_DAY
    model = training.fit_health_model(metrics.where(~is_holdout), folder)
    scored_pdf = to_sorted_pandas(
        training.score_health(metrics.where(is_holdout), folder), STATION_DAY_KEYS
    )

    assert (
        brute_force.pairwise_auc(
            scored_pdf["anomaly_score"], scored_pdf["breaks_a_rule"]
        )
        > 0.9
    )
    assert scored_pdf["is_incident"].equals(
        scored_pdf["anomaly_score"] >= model.forests.thresholds["network"]
    )
    scored_in_full_batch_pdf = to_sorted_pandas(
        model.score(metrics).where(is_holdout), STATION_DAY_KEYS
    )
    assert scored_in_full_batch_pdf["anomaly_score"].equals(scored_pdf["anomaly_score"])
    assert "| threshold |" in HealthModel.card(folder).read()


def test_health_model_passes_quality_gate(metrics):
    gate_df = evaluation.quality_model_gate(HealthModel.fit(metrics).score(metrics))
    assert dict(rows(gate_df, "category", "passed")) == {
        "stuck": True,
        "negative": True,
        "dropout": True,
        "healthy": None,
    }


def test_incomplete_save_does_not_replace_current_model(metrics, folder):
    with pytest.raises(FileNotFoundError):
        HealthModel.load(folder)
    training.fit_health_model(metrics, folder, ForestSettings(trees=3, seed=1))
    (folder / "version-000002").write_text("manifest.json", "{")
    assert HealthModel.load(folder).settings.seed == 1
    training.fit_health_model(metrics, folder, ForestSettings(trees=3, seed=2))
    assert HealthModel.load(folder).settings.seed == 2
