"""Great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import col

MEAN_EARTH_RADIUS_KM = 6371.0088   # used for pair features
ROUTE_EARTH_RADIUS_KM = 6371.0     # used for commute tables


def haversine_km(lat1, lon1, lat2, lon2, radius: float = MEAN_EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km; null when any coordinate is null."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = F.radians(col(lat2) - col(lat1))
    dlam = F.radians(col(lon2) - col(lon1))
    a = F.pow(F.sin(dphi / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2.0), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(radius) * 2.0 * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def whole_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance rounded half-to-even to whole km."""
    return F.bround(haversine_km(lat1, lon1, lat2, lon2), 0).cast("int")
