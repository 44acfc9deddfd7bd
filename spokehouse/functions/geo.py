"""Geospatial expressions for WKT points, distances and coordinate buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METERS = 6_371_000


def wkt_point(longitude: str, latitude: str, *, allow_missing: bool = False) -> Column:
    """Format coordinates as the WKT string ``POINT(longitude latitude)``.

    Returns null if either coordinate is null or empty. With ``allow_missing``, the missing
    coordinate is left blank instead.
    """
    template = "coalesce(string({}), '')" if allow_missing else "nullif(string({}), '')"
    x = template.format(longitude)
    y = template.format(latitude)
    return F.expr(f"concat('POINT(', {x}, ' ', {y}, ')')")


def great_circle_distance(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the distance in meters using the spherical law of cosines.

    Returns exactly 0 for identical points and null if any coordinate is null. The cosine is
    clamped, since floating-point error can push it past 1 for nearby points.
    """
    cosine = (
        f"cos(radians({lat1})) * cos(radians({lat2})) * cos(radians({lon2}) - radians({lon1}))"
        f" + sin(radians({lat1})) * sin(radians({lat2}))"
    )
    return F.expr(f"""
        CASE WHEN {lat1} IS NULL OR {lon1} IS NULL OR {lat2} IS NULL OR {lon2} IS NULL THEN NULL
             WHEN {lat1} = {lat2} AND {lon1} = {lon2} THEN 0D
             ELSE {EARTH_RADIUS_METERS} * acos(greatest(-1D, least(1D, {cosine})))
        END""")


def geo_bucket(degrees: str) -> Column:
    """Round to the nearest whole degree, with ties rounded away from zero."""
    return F.expr(f"CAST(round({degrees}, 0) AS INT)")
