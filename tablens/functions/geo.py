"""Map projection of nested coordinate arrays with built-in math.

Polygons are ``array<array<array<array<double>>>>``: a list of polygons, each a
list of rings, each a list of ``[x, y]`` points.  Nested ``transform`` keeps the
structure and the point order and stays inside Spark's expression engine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# World Mercator (EPSG:3395) on the WGS84 ellipsoid: semi-major axis in metres and eccentricity.
WGS84_A = 6378137.0
WGS84_E = 0.0818191908426215


def mercator_x(lon_degrees: Column) -> Column:
    return F.lit(WGS84_A) * F.radians(lon_degrees)


def mercator_y(lat_degrees: Column) -> Column:
    phi = F.radians(lat_degrees)
    return F.lit(WGS84_A) * (
        F.log(F.tan(F.lit(math.pi / 4) + phi / 2)) - F.lit(WGS84_E) * F.atanh(F.lit(WGS84_E) * F.sin(phi))
    )


def project_polygons(polygons: Column) -> Column:
    """Replace every ``[longitude, latitude]`` point in degrees by World Mercator ``[x, y]`` metres."""
    return F.transform(
        polygons,
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(ring, lambda pt: F.array(mercator_x(pt[0]), mercator_y(pt[1]))),
        ),
    )
