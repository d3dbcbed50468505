"""Geospatial distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        cos(radians(lat_a)) * cos(radians(lat_b)) * sin(radians(lon_b - lon_a) / 2) ** 2
    )
    half_chord = sqrt(F.abs(lat_term + lon_term))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def to_ecef(lat: Column | str, lon: Column | str) -> Column:
    """Convert a point to ECEF (x, y, z) in km, which avoids special cases at the antimeridian and the poles."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    z = EARTH_RADIUS_KM * sin(radians(lat))
    return array(xy_radius * cos(radians(lon)), xy_radius * sin(radians(lon)), z)


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
