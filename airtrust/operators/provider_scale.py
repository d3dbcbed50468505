"""Detect values reported on the wrong scale despite a correct unit label.

A provider that reports milligrams as micrograms does so at all its stations, so they cannot validate each other.
Each station is instead compared with the stations of *other* providers in its region.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, explode, floor, when

from airtrust.scale.ordering import add_running_totals
from airtrust.scale.scratch import materialize
from airtrust.scale.skew import salted_join
from airtrust.schema import REGION_DAY_KEYS, STATION_DAY_KEYS

MIN_PEERS = 3
MAX_RATIO = 100
_MIN_POSITIVE_LEVEL = 1e-9
_PROVIDER_DAY = [*REGION_DAY_KEYS, "provider"]


def cross_provider_scale_check(
    levels: DataFrame,
    stations: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Compare each materialized station level with the median positive level of its ``peers`` and add a ``verdict``."""
    enriched_levels = levels.join(
        stations.select("location_id", "region_id", "provider"), "location_id", "left"
    )
    enriched_levels = materialize(
        enriched_levels.withColumn(
            "n", (col("level") > _MIN_POSITIVE_LEVEL).cast("int")
        )
    )
    peer_medians = _peer_provider_medians(
        enriched_levels.dropna(subset=["region_id", "provider"])
    )
    levels_with_peers = salted_join(
        enriched_levels, peer_medians, _PROVIDER_DAY, ["location_id"], "left"
    ).fillna({"peers": 0})

    peer_level = when(col("peers") >= min_peers, col("median"))
    ratio = when(col("n") == 1, col("level") / peer_level)
    verdict = (
        when(ratio.isNull(), "unjudged")
        .when(ratio > max_ratio, "too_high")
        .when(ratio < 1 / max_ratio, "too_low")
        .otherwise("consistent")
    )
    result_columns = {"peer_level": peer_level, "ratio": ratio, "verdict": verdict}
    return levels_with_peers.withColumns(result_columns).select(
        *STATION_DAY_KEYS, "level", "peers", *result_columns
    )


def _peer_provider_medians(levels: DataFrame) -> DataFrame:
    """Compute the count and ``median`` of the other providers' positive levels per region, day and provider.

    To avoid a pairwise self-join, each region's levels are ranked once. The k-th peer level has rank k plus the
    number of the provider's own levels that have fewer than k peer levels below them.
    """
    order_by = ["level", "location_id"]
    ranked = add_running_totals(
        levels.withColumn("own", col("n")), REGION_DAY_KEYS, order_by, ["n"]
    )
    ranked = materialize(
        add_running_totals(ranked, _PROVIDER_DAY, order_by, ["own"], sized_by=levels)
    )

    peer_count = col("n_total") - col("own_total")
    peers_below = col("n_upto") - col("own_upto")
    median_positions = floor((peer_count + 1) / 2), floor(peer_count / 2) + 1
    ranks = array(
        *[
            F.max(k) + count_if((col("n") == 1) & (peers_below < k))
            for k in median_positions
        ]
    )
    median_ranks = (
        ranked.filter(peer_count > 0)
        .groupBy(*_PROVIDER_DAY)
        .agg(F.max(peer_count).alias("peers"), ranks.alias("ranks"))
    )
    levels_by_rank = ranked.filter(col("n") == 1).select(
        *REGION_DAY_KEYS, col("n_upto").alias("rank"), "level"
    )
    middle_levels = median_ranks.withColumn("rank", explode("ranks")).join(
        levels_by_rank, [*REGION_DAY_KEYS, "rank"]
    )
    return middle_levels.groupBy(*_PROVIDER_DAY, "peers").agg(
        avg("level").alias("median")
    )
