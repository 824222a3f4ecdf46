"""National-grid (SVY21) coordinates to latitude and longitude, as column expressions.

SVY21 is a transverse Mercator projection on the WGS84 ellipsoid; the
inverse uses the footpoint latitude series and runs entirely in native
trigonometric functions, so it stays inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SVY21 projection parameters: ellipsoid, origin, false northing and easting, scale.
A = 6378137.0
FLATTENING = 1 / 298.257223563
ORIGIN_LAT = 1.366666
ORIGIN_LON = 103.833333
FALSE_NORTHING = 38744.572
FALSE_EASTING = 28001.642
SCALE = 1.0

E2 = 2 * FLATTENING - FLATTENING ** 2
EP2 = E2 / (1 - E2)
_M1 = 1 - E2 / 4 - 3 * E2 ** 2 / 64 - 5 * E2 ** 3 / 256
_M2 = 3 * E2 / 8 + 3 * E2 ** 2 / 32 + 45 * E2 ** 3 / 1024
_M3 = 15 * E2 ** 2 / 256 + 45 * E2 ** 3 / 1024
_M4 = 35 * E2 ** 3 / 3072


def meridian_arc(phi: float) -> float:
    """Meridional arc length from the equator to latitude ``phi`` (radians), in metres."""
    return A * (_M1 * phi - _M2 * math.sin(2 * phi) + _M3 * math.sin(4 * phi) - _M4 * math.sin(6 * phi))


M0 = meridian_arc(math.radians(ORIGIN_LAT))


def svy21_to_wgs84(northing: Column, easting: Column) -> tuple[Column, Column]:
    """(latitude, longitude) in degrees of national-grid northing and easting in metres."""
    m = F.lit(M0) + (northing - F.lit(FALSE_NORTHING)) / SCALE
    mu = m / F.lit(A * _M1)
    e1 = (1 - math.sqrt(1 - E2)) / (1 + math.sqrt(1 - E2))
    phi1 = (mu + (3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(2 * mu) + (21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(4 * mu)
            + (151 * e1 ** 3 / 96) * F.sin(6 * mu) + (1097 * e1 ** 4 / 512) * F.sin(8 * mu))
    s, c = F.sin(phi1), F.cos(phi1)
    c1 = F.lit(EP2) * c * c
    t1 = F.tan(phi1) * F.tan(phi1)
    n1 = F.lit(A) / F.sqrt(1 - F.lit(E2) * s * s)
    r1 = F.lit(A * (1 - E2)) / F.pow(1 - F.lit(E2) * s * s, 1.5)
    d = (easting - F.lit(FALSE_EASTING)) / (n1 * SCALE)
    lat = phi1 - (n1 * F.tan(phi1) / r1) * (
        d * d / 2
        - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * EP2) * F.pow(d, 4) / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * EP2 - 3 * c1 * c1) * F.pow(d, 6) / 720
    )
    lon = F.lit(math.radians(ORIGIN_LON)) + (
        d - (1 + 2 * t1 + c1) * F.pow(d, 3) / 6 + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * EP2 + 24 * t1 * t1) * F.pow(d, 5) / 120
    ) / c
    return F.degrees(lat), F.degrees(lon)


def grid_to_degrees(points: DataFrame, northing: str = "northing", easting: str = "easting") -> DataFrame:
    """Add ``lat`` and ``lng`` (degrees) to a table of national-grid points."""
    lat, lng = svy21_to_wgs84(F.col(northing), F.col(easting))
    return points.select("*", lat.alias("lat_deg"), lng.alias("lng_deg"))
