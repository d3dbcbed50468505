"""Assign each alert a status and trust score based on the health of its source data.

An alert's contributors are the health rows for its pollutant and day: one row for a station alert, or one per
station in the region (including non-reporting stations) for a regional alert. An alert with an incident among its
contributors is quarantined for manual review. Alerts are never dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, when

from airtrust.functions.dates import streak_id
from airtrust.functions.expressions import alias_columns
from airtrust.operators.alerts import direction
from airtrust.operators.health import MODEL_REASON, matching_check_names
from airtrust.operators.levels import explode_scopes
from airtrust.schema import SCOPED_DAY_KEYS

ESCALATED = "escalated"
QUARANTINED = "quarantined"
TRUST_THRESHOLD = 0.5
TRUST_FUNCTION_DOC = """
The trust score puts the two statuses on either side of 0.5:

    escalated    0.5 + 0.5 * (summed coverage of the healthy contributors) / contributors
    quarantined  0.5 * (healthy contributors + product of the weights of its reasons) / contributors

Coverage is the share of a station-day's expected readings that arrived with a value. Every weight is below 1, so
a quarantined alert stays below 0.5, and one more incident or reason can only lower its score.
"""
OUTAGES_AND_DRIFT_DOC = """
A run with all signals has two more reasons. Either makes a station-day an incident like any other, so it can hold an
alert and lower its score, but never release one.

- `volume` (E6): at most half of the region's expected stations had a level that day. It marks all of the region's
  stations, since the mean then moves with who is missing and few peers are left to confirm the rest.
- `drift` (E8): the station was moved or a sensor replaced that day, and its values since differ from those before by
  both the stability index and the Kolmogorov-Smirnov test. The baseline then describes another place or instrument.
  Later days can still change this verdict.
"""

# Trust multiplier per incident reason; lower means a larger penalty. A late file says little about its values,
# whereas a stuck or invalid value is itself the most likely cause of the alert.
REASON_WEIGHTS = {
    MODEL_REASON: 0.7,
    "completeness": 0.5,
    "conformance": 0.5,
    "drift": 0.3,
    "freshness": 0.9,
    "stuck": 0.1,
    "validity": 0.2,
    "volume": 0.4,
}

VERDICT_COLUMNS = ["contributors", "incidents", "reasons", "status", "trust_score"]
_COUNT_COLUMNS = ("contributors", "incidents", "rule_flagged", "coverage")


def _health_aggregates() -> list[Column]:
    return alias_columns(
        **{name: f"sum({name})" for name in _COUNT_COLUMNS},
        **{name: f"bool_or({name})" for name in REASON_WEIGHTS},
    )


def join_contributor_health(
    alerts: DataFrame, incidents: DataFrame, stations: DataFrame
) -> DataFrame:
    """Join each alert to the aggregated health of its contributors. Regions are aggregated before the join."""
    contribution_columns = alias_columns(
        contributors="1",
        incidents="IF(is_incident, 1, 0)",
        rule_flagged=f"IF(size(array_remove(reasons, '{MODEL_REASON}')) > 0, 1, 0)",
        coverage="IF(is_incident, 0, (1 - greatest(missing_rate, 0)) * (1 - coalesce(null_rate, 0)))",
        **{reason: f"array_contains(reasons, '{reason}')" for reason in REASON_WEIGHTS},
    )
    contributions = explode_scopes(incidents, stations).select(
        *SCOPED_DAY_KEYS, *contribution_columns
    )
    health = contributions.groupBy(*SCOPED_DAY_KEYS).agg(*_health_aggregates())
    return alerts.join(health, SCOPED_DAY_KEYS, "left").fillna(0, list(_COUNT_COLUMNS))


def with_verdict(
    alerts_with_health: DataFrame, max_incident_share: float = 0.0
) -> DataFrame:
    """Derive ``reasons``, ``status`` and ``trust_score`` from aggregated contributor health.

    ``max_incident_share`` lets an alert for a large region escalate despite a few unhealthy stations. An alert with
    no health rows cannot be verified, so it is quarantined with a trust score of 0.
    """
    is_quarantined = (
        f"incidents > {max_incident_share} * contributors OR contributors = 0"
    )
    weight_product = " * ".join(
        f"IF({reason}, {weight}D, 1)" for reason, weight in REASON_WEIGHTS.items()
    )
    quarantined_score = f"{TRUST_THRESHOLD} * try_divide(contributors - incidents + {weight_product}, contributors)"
    escalated_score = f"{TRUST_THRESHOLD} + {1 - TRUST_THRESHOLD} * try_divide(coverage, contributors)"
    verdict_columns = {
        "reasons": matching_check_names({reason: reason for reason in REASON_WEIGHTS}),
        "status": expr(f"IF({is_quarantined}, '{QUARANTINED}', '{ESCALATED}')"),
        "trust_score": expr(
            f"round(coalesce(IF({is_quarantined}, {quarantined_score}, {escalated_score}), 0), 12)"
        ),
    }
    return alerts_with_health.withColumns(verdict_columns).drop(
        "coverage", *REASON_WEIGHTS
    )


def fuse(
    alerts: DataFrame,
    incidents: DataFrame,
    stations: DataFrame,
    max_incident_share: float = 0.0,
) -> DataFrame:
    """Return exactly one row per alert, with its trust score and status."""
    return with_verdict(
        join_contributor_health(alerts, incidents, stations), max_incident_share
    )


def fuse_episodes(
    alerts: DataFrame,
    incidents: DataFrame,
    stations: DataFrame,
    max_incident_share: float = 0.0,
) -> DataFrame:
    """Group same-direction alerts on consecutive days into episodes, and score each using all its contributors."""
    series_keys = ["scope", "scope_id", "parameter", "direction"]
    episodes = (
        join_contributor_health(
            alerts.select(*SCOPED_DAY_KEYS, "z", direction()), incidents, stations
        )
        .withColumn("episode", streak_id(series_keys))
        .groupBy(*series_keys, "episode")
        .agg(
            F.min("local_date").alias("start_date"),
            F.max("local_date").alias("end_date"),
            max_by("z", F.abs("z")).alias("peak_z"),
            *_health_aggregates(),
        )
    )
    return with_verdict(episodes, max_incident_share).select(
        "scope",
        "scope_id",
        "parameter",
        "start_date",
        "end_date",
        "direction",
        "peak_z",
        *VERDICT_COLUMNS,
    )


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two results and classify each alert as new, withdrawn, released, held or unchanged."""
    old = before.select(
        *SCOPED_DAY_KEYS, col("status").alias("old_status"), col("z").alias("old_z")
    )
    new = after.select(*SCOPED_DAY_KEYS, col("status").alias("new_status"), "z")
    outcome = (
        when(col("old_status").isNull(), "new")
        .when(col("new_status").isNull(), "withdrawn")
        .when(col("old_status") == col("new_status"), "unchanged")
        .when(col("new_status") == ESCALATED, "released")
        .otherwise("held")
    )
    return old.join(new, SCOPED_DAY_KEYS, "full").select(
        *SCOPED_DAY_KEYS,
        "old_status",
        "new_status",
        outcome.alias("outcome"),
        coalesce("z", "old_z").alias("z"),
    )
