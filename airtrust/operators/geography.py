"""Spatial clustering of stations into neighbourhoods, and of alerts into pollution event footprints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    min_by,
    when,
)

from airtrust.functions.geo import chord_km, to_ecef
from airtrust.operators.features import NEIGHBOUR_RADIUS_KM
from airtrust.operators.fusion import ESCALATED
from airtrust.scale.components import radius_connected_components
from airtrust.scale.ordering import with_ordered_ids
from airtrust.scale.scratch import materialize


def _spatial_columns(*group_columns: Column) -> dict[str, Column]:
    """Build the ``space`` grouping key and ECEF ``coords``. Stations without coordinates each get their own key."""
    has_coordinates = col("lat").isNotNull() & col("lon").isNotNull()
    return {
        "space": concat_ws(
            "/", *group_columns, when(~has_coordinates, col("location_id"))
        ),
        "coords": when(has_coordinates, to_ecef("lat", "lon")).otherwise(
            lit([0.0, 0.0, 0.0])
        ),
    }


def station_neighbourhoods(
    stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group stations within ``radius_km`` into connected components, each identified by its lowest station ID."""
    points = stations.withColumns(
        {"id": col("location_id"), **_spatial_columns(lit("stations"))}
    )
    components = radius_connected_components(
        points, chord_km(radius_km), dimensions=3
    ).toDF("location_id", "neighbourhood_id")
    members = materialize(
        components.join(stations.select("location_id", "region_id"), "location_id")
    )
    sizes = members.groupBy("neighbourhood_id").agg(
        count("*").alias("station_count"),
        count_distinct("region_id").alias("region_count"),
    )
    return members.join(sizes, "neighbourhood_id").select("location_id", *sizes.columns)


def pollution_event_footprints(
    fused_alerts: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Cluster rising station alerts within ``radius_km`` and one day of each other into events."""
    rising_alerts = fused_alerts.filter((col("scope") == "station") & (col("z") > 0))
    rising_alerts = rising_alerts.select(
        col("scope_id").alias("location_id"), "parameter", "local_date", "z", "status"
    )
    alerts = with_ordered_ids(
        materialize(
            rising_alerts.join(
                stations.select("location_id", "lat", "lon"), "location_id", "left"
            )
        ),
        ["local_date", "location_id", "parameter"],
    )
    # Assign each alert to both two-day spans that contain its date. Two alerts share a span if and only if
    # they are at most one day apart, so only distance needs to be checked within a span.
    spans = alerts.withColumn(
        "span", explode(array("local_date", date_add("local_date", 1)))
    )
    points = spans.withColumns(_spatial_columns(col("parameter"), col("span")))
    return (
        alerts.join(
            radius_connected_components(
                points, chord_km(radius_km), dimensions=3, shared_ids=True
            ),
            "id",
        )
        .groupBy("parameter", "component")
        .agg(
            F.min("local_date").alias("start_date"),
            min_by("location_id", "id").alias("first_location_id"),
            F.max("local_date").alias("end_date"),
            count("*").alias("alert_count"),
            count_if(col("status") == ESCALATED).alias("escalated_alerts"),
            count_distinct("location_id").alias("station_count"),
            F.max("z").alias("peak_z"),
        )
        .drop("component")
    )
