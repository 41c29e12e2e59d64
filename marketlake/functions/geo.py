"""Distances between points given as latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
ROAD_FACTOR = 1.3
# Coordinates used when a restaurant or diner is unknown (a city centre).
DEFAULT_LAT, DEFAULT_LNG = 37.77, -122.42


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_km * F.asin(F.sqrt(a))


def road_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
            factor: float = ROAD_FACTOR) -> Column:
    """Great-circle distance times a road factor, rounded to 2 places."""
    return F.round(haversine_km(lat1, lng1, lat2, lng2) * factor, 2)
