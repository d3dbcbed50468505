"""End-to-end tests of the scheduled job, through both the library API and the CLI."""

from datetime import date

import pytest

from airtrust import cli
from airtrust.plans import scheduled_run
from airtrust.plans.analysis import event_features
from airtrust.plans.scheduled_run import RunSettings, Zones
from airtrust.schema import SCOPED_DAY_KEYS
from airtrust.sources.bronze import BronzeZone
from airtrust.sources.files import Folder
from airtrust.sources.gold import GoldZone
from airtrust.sources.inputs import Inputs
from airtrust.sources.silver import SilverZone
from tests.builders import rows
from tests.compare import assert_same_rows
from tests.interruptions import stopping_at
from tests.test_zones import snapshot_files


@pytest.fixture(scope="module")
def root(spark, tiny_data, tmp_path_factory):
    """Return the zones root after a first run that was interrupted after ingest, merge and staging, then completed."""
    root = str(tmp_path_factory.mktemp("zones"))
    inputs = Inputs(spark, tiny_data)
    cli.main(["backfill", "--data", tiny_data, "--zones", root], spark)
    failure_points = [
        (BronzeZone, "take_in", True),
        (SilverZone, "merge_files", True),
        (GoldZone, "stage", True),
    ]
    for zone_class, method_name, after in failure_points:
        with stopping_at(zone_class, method_name, after):
            scheduled_run.run(inputs, Zones.under(spark, root))
    cli.main(["run", "--data", tiny_data, "--zones", root], spark)
    return root


def test_maintenance_commands_change_nothing_after_completed_run(
    spark, tiny_data, root, tmp_path
):
    def run_command(command: str, *options: str):
        cli.main(
            [
                command,
                "--data",
                tiny_data,
                "--zones",
                root,
                "--output",
                f"{tmp_path}/{command}",
                *options,
            ],
            spark,
        )
        return spark.read.parquet(f"{tmp_path}/{command}")

    date_args = ["--start", "2023-01-01", "--end", "2025-01-01"]
    files_before = snapshot_files(Folder(spark, root))
    assert (
        run_command("advance", "--run-date", "2024-04-03").isEmpty()
        and run_command("reconform").isEmpty()
    )
    assert run_command(
        "audit", "--source", f"{root}/bronze", "--report", f"{tmp_path}/verdicts"
    ).isEmpty()
    assert (
        run_command("compact", *date_args)
        .groupBy("local_date")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    quarantined_df = (
        Zones.under(spark, root).gold.standing_alerts().where("status = 'quarantined'")
    )
    assert rows(run_command("reviews", *date_args), *SCOPED_DAY_KEYS) == rows(
        quarantined_df, *SCOPED_DAY_KEYS
    )
    assert all(
        "/silver/index/" in path
        for (path,) in rows(run_command("superseded", "--keep", "1"))
    )
    assert snapshot_files(Folder(spark, root)) == files_before


def test_cli_reports_missing_folder_option(spark):
    with pytest.raises(SystemExit, match="--zones"):
        cli.main(["slice", "--locations", "1"], spark)


def test_run_with_models_assigns_status_to_exactly_the_ensemble_alerts(
    spark, tiny_data, root, tmp_path, capsys
):
    zones = Zones.at(
        spark,
        f"{root}/bronze",
        f"{root}/silver",
        str(tmp_path / "gold"),
        f"{root}/models",
    )
    scored_df = scheduled_run.run(
        Inputs(spark, tiny_data), zones, RunSettings(use_models=True)
    )
    actual = scored_df.toArrow().to_pandas()
    alerts = actual[actual["is_alert"]]

    assert actual["status"].notna().equals(actual["is_alert"]) and actual[
        "trust_score"
    ].notna().equals(actual["is_alert"])
    assert (actual["rule_flagged"] <= actual["incidents"]).all() and (
        actual["incidents"] <= actual["contributors"]
    ).all()
    assert set(alerts["status"]) == {"escalated", "quarantined"}
    assert (alerts["status"] == "quarantined").equals(alerts["incidents"] > 0)
    assert (alerts["status"] == "escalated").equals(alerts["trust_score"] > 0.5)
    assert rows(zones.gold.standing_alerts(), *SCOPED_DAY_KEYS) == rows(
        scored_df.where("is_alert"), *SCOPED_DAY_KEYS
    )
    assert zones.gold.scored_alerts.read().where(
        "forest_score IS NOT NULL"
    ).count() == len(actual)

    cli.main(
        ["score-health", "--data", tiny_data, "--zones", root, "--start", "2024-04-01"],
        spark,
    )
    assert "anomaly_score" in capsys.readouterr().out


def test_run_with_saved_models_skips_refit_and_publishes_only_its_date_range(
    spark, tiny_data, root, tmp_path
):
    inputs = Inputs(spark, tiny_data)
    start_date = date(2024, 3, 27)
    zones = Zones.at(
        spark,
        f"{root}/bronze",
        f"{root}/silver",
        str(tmp_path / "gold"),
        str(tmp_path / "models"),
    )
    training_settings = RunSettings(days=(date(2024, 2, 20), date(2024, 3, 26)))
    analysis = scheduled_run.analyse_silver(inputs, zones)
    scheduled_run.fit_models(analysis, zones, training_settings)
    scheduled_run.detect_and_publish(analysis, zones, training_settings)
    model_files = snapshot_files(zones.models)
    gold_files = snapshot_files(zones.gold.folder)

    scored_df = scheduled_run.run(
        inputs,
        zones,
        RunSettings(use_models=True, refit=False, days=(start_date, date.max)),
    )
    assert (
        snapshot_files(zones.models) == model_files
        and gold_files.items() <= snapshot_files(zones.gold.folder).items()
    )
    features_df = event_features(analysis.levels, analysis.stations)
    expected_df = features_df.where(
        features_df["z"].isNotNull() & (features_df["local_date"] >= start_date)
    )
    assert_same_rows(scored_df[expected_df.columns].toArrow(), expected_df.toArrow())

    actual = scored_df.toArrow().to_pandas().sort_values("alert_rank")
    for _, group in actual.groupby(["scope", "parameter"]):
        assert (
            group["alert_rank"].tolist() == list(range(1, len(group) + 1))
            and group["votes"].is_monotonic_decreasing
        )
    assert (
        actual["status"].notna().equals(actual["votes"] >= 2)
        and actual["is_alert"].any()
    )
    assert rows(zones.gold.standing_alerts(start_date), *SCOPED_DAY_KEYS) == rows(
        scored_df.where("is_alert"), *SCOPED_DAY_KEYS
    )
