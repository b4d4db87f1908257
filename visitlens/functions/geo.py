"""Great-circle distance as a Spark SQL expression (no Python UDF)."""

from __future__ import annotations

from visitlens.functions.rules import EARTH_RADIUS_MILES


def haversine_miles(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Fractional miles between two points; NULL if any coordinate is NULL."""
    a = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
         f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)")
    known = f"{lat1} IS NOT NULL AND {lng1} IS NOT NULL AND {lat2} IS NOT NULL AND {lng2} IS NOT NULL"
    return f"CASE WHEN {known} THEN {2 * EARTH_RADIUS_MILES!r}D * asin(sqrt({a})) END"
