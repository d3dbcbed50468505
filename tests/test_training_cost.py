"""Detectors saved for later inference can skip scoring their training data."""

import numpy as np

from airtrust.models.ensemble import Ensemble
from airtrust.models.lof import NEIGHBOURS
from airtrust.plans.training import fit_event_detectors
from airtrust.scale.scratch import materialize
from tests.builders import day, make_df, rows
from tests.shuffles import large_table_session, shuffles_of_writes

FEATURES_SCHEMA = (
    "scope string, scope_id bigint, parameter string, local_date date, level double, z double, rate double, "
    "agreement double, comovement boolean"
)


def test_fitting_without_scores_saves_identical_detectors(spark, folder):
    vectors = np.random.default_rng(0).normal(size=(3 * NEIGHBOURS, 4)).tolist()
    records = [
        ("station", location_id, "pm25", day(1), *vector, False)
        for location_id, vector in enumerate(vectors)
    ]
    features = materialize(
        make_df(large_table_session(spark), FEATURES_SCHEMA, records)
    )
    fit_event_detectors(features, folder / "scored")
    with shuffles_of_writes("lof") as shuffles:
        fit_event_detectors(features, folder / "plain", with_scores=False)
    scored, unscored = (Ensemble.load(folder / name) for name in ("scored", "plain"))
    assert shuffles == [] and rows(unscored.known) == rows(scored.known)
    assert (unscored.scaling, unscored.forests.thresholds) == (
        scored.scaling,
        scored.forests.thresholds,
    )
