"""Manual reviews of alerts. Reviews are not used for model training and never change a status or trust score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from airtrust.functions.expressions import alias_columns
from airtrust.operators.fusion import QUARANTINED
from airtrust.operators.levels import explode_scopes
from airtrust.schema import SCOPED_DAY_KEYS, STATION_DAY_KEYS

_REVIEW_STATE = """
CASE WHEN genuine_votes + false_votes = 0 THEN 'unreviewed'
     WHEN genuine_votes + false_votes = 1 THEN 'needs_second'
     WHEN false_votes = 0 THEN 'confirmed'
     WHEN genuine_votes = 0 THEN 'dismissed'
     ELSE 'disputed' END
"""


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewer's latest non-null ``genuine`` verdict per station-day, with its ``reviewed_at`` time."""
    latest = F.max(struct("reviewed_at", "review_id", "genuine")).alias("latest")
    latest_reviews = (
        reviews.filter(col("genuine").isNotNull())
        .groupBy(*STATION_DAY_KEYS, "reviewer")
        .agg(latest)
    )
    return latest_reviews.select(
        *STATION_DAY_KEYS, "reviewer", "latest.genuine", "latest.reviewed_at"
    )


def quarantine_review_status(
    fused_alerts: DataFrame, reviews: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the review state of every quarantined alert, including dismissed ones. A decision needs two or more reviewers.

    Reviews are recorded per station. For a regional alert, each reviewer gets one vote, which counts as genuine if
    they marked any station in the region as genuine.
    """
    votes = explode_scopes(latest_verdicts(reviews), stations).groupBy(
        *SCOPED_DAY_KEYS, "reviewer"
    )
    votes = votes.agg(
        *alias_columns(genuine="bool_or(genuine)", reviewed_at="max(reviewed_at)")
    )
    count_exprs = {
        "genuine_votes": "count_if(genuine)",
        "false_votes": "count_if(NOT genuine)",
    }
    vote_counts = votes.groupBy(*SCOPED_DAY_KEYS).agg(
        *alias_columns(**count_exprs, last_reviewed_at="max(reviewed_at)")
    )
    quarantined = (
        fused_alerts.filter(col("status") == QUARANTINED)
        .join(vote_counts, SCOPED_DAY_KEYS, "left")
        .fillna(0, list(count_exprs))
    )
    return quarantined.select(
        *SCOPED_DAY_KEYS,
        "reasons",
        *count_exprs,
        *alias_columns(review_state=_REVIEW_STATE),
        "last_reviewed_at"
    )
