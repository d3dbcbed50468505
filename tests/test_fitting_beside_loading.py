"""Models are fitted on the input readings, so fitting can run concurrently with the silver load."""

from threading import Barrier
from unittest.mock import MagicMock

from airtrust.plans import scheduled_run
from airtrust.queries import trust
from airtrust.sources.silver import SilverZone
from tests.builders import make_readings
from tests.lake import Lake


def test_model_fitting_and_silver_load_are_concurrent_and_finish_before_run(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, tmp_path, measurements=make_readings(1, [1.0]), stations=[])
    barrier = Barrier(2, timeout=30)
    completed = []
    monkeypatch.setattr(
        SilverZone, "replace_days", lambda *_: completed.append(barrier.wait())
    )
    monkeypatch.setattr(
        scheduled_run, "fit_models", lambda *_: completed.append(barrier.wait())
    )
    monkeypatch.setattr(
        scheduled_run, "run", lambda *_: completed.append("run") or MagicMock()
    )
    trust.scheduled_run_saved_models(spark, lake.inputs.folder)
    assert completed[2:] == ["run"]
