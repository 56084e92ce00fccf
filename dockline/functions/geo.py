"""Great-circle geometry as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres used for all distances.
EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2))
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """(x, y, z) of a point on the unit sphere."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for_metres(metres: float) -> float:
    """Straight-line distance on the unit sphere for an arc of ``metres``."""
    import math
    angle = min(metres / EARTH_RADIUS_M, math.pi)
    return 2 * math.sin(angle / 2)
