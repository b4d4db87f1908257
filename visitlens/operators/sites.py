"""Site coordinates of appointments.

Sites are found by id in the site list, then geocoded by display name in the
configured source.  Both tables are fixed reference lists, so the resolved
(site id -> point) lookup is small and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.text import norm, select_exprs, text_eq


def site_points(clinic_site: DataFrame, site_coord: DataFrame, source: str) -> DataFrame:
    """(_site_id, appt_lat, appt_lng) for every geocoded row of a site.
    A site with two rows in the source yields two points."""
    coords = select_exprs(site_coord.filter(text_eq("source", source)),
                          {"_name_key": norm("name"), "appt_lat": "lat", "appt_lng": "long"})
    sites = select_exprs(clinic_site, {"_site_id": "location_id", "_name_key": norm("location_display_name")})
    return sites.join(F.broadcast(coords), "_name_key").drop("_name_key")


def locate_appointments(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Left join each row to its site's points; unmatched rows keep one row
    with NULL coordinates."""
    return (rows.join(F.broadcast(points), rows["appt_location_id"] == points["_site_id"], "left")
            .drop("_site_id"))
