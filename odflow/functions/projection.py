"""Closed-form map projections as Spark column expressions.

Zone boundaries arrive in NAD83 State Plane New York Long Island (a Lambert
conformal conic with two standard parallels, in US survey feet).  The inverse
conic and spherical Web Mercator follow Snyder, *Map Projections: A Working
Manual* (USGS 1987), equations 15-1 to 15-11, 7-1 to 7-5 and the latitude
iteration 7-9.  NAD83 is taken as WGS84, an error of a metre or two.

Everything is arithmetic on columns, so a vertex table of any size projects
inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS 1980 ellipsoid.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
# Spherical Web Mercator radius.
MERCATOR_R = 6378137.0
# US survey foot in metres.
US_SURVEY_FOOT = 0.3048006096012192
# Fixed-point steps for the inverse conic's latitude.
LATITUDE_STEPS = 8


@dataclass(frozen=True)
class LambertConic:
    """A Lambert conformal conic with two standard parallels (degrees, metres)."""

    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting_m: float
    false_northing_m: float
    unit_m: float = 1.0
    a: float = GRS80_A
    inv_f: float = GRS80_INV_F

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, a*F, rho0) of Snyder's equations 15-8 to 15-10."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1 ** n)
        return n, self.a * big_f, self.a * big_f * t0 ** n


# NAD83 / New York Long Island (ftUS): parallels 40°40' and 41°02' N, origin
# 40°10' N 74° W, false easting 984250 ft (300000 m), false northing 0.
NY_LONG_ISLAND_FTUS = LambertConic(
    lat1=40 + 40 / 60, lat2=41 + 2 / 60, lat0=40 + 10 / 60, lon0=-74.0,
    false_easting_m=984250.0 * US_SURVEY_FOOT, false_northing_m=0.0,
    unit_m=US_SURVEY_FOOT,
)


# Coordinate systems that boundaries may come in, by EPSG code; None for
# longitude and latitude in degrees.
DEGREES = "EPSG:4326"
COORDINATE_SYSTEMS: dict[str, LambertConic | None] = {DEGREES: None, "EPSG:4269": None, "EPSG:2263": NY_LONG_ISLAND_FTUS}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lambert_to_geographic(x: Column | str, y: Column | str,
                          conic: LambertConic = NY_LONG_ISLAND_FTUS) -> tuple[Column, Column]:
    """Inverse conic: projected (x, y) in the conic's unit -> (longitude, latitude) degrees."""
    n, a_f, rho0 = conic.constants
    xm = _col(x) * conic.unit_m - conic.false_easting_m
    ym = rho0 - (_col(y) * conic.unit_m - conic.false_northing_m)
    sign = 1.0 if n > 0 else -1.0
    rho = F.sqrt(xm * xm + ym * ym) * sign
    t = F.pow(rho / a_f, 1.0 / n)
    theta = F.atan2(xm * sign, ym * sign)
    lon = F.degrees(theta / n) + conic.lon0
    e = conic.e
    # Snyder 7-9: latitude by fixed-point iteration from the conformal
    # latitude.  Each step shrinks the error by about e^2 (0.007), so eight
    # steps reach double precision; ``aggregate`` runs them inside one
    # expression without copying it per step.
    chi = F.lit(math.pi / 2) - F.atan(t) * 2

    def step(phi, _):
        es = F.sin(phi) * e
        return F.lit(math.pi / 2) - F.atan(t * F.pow((1 - es) / (1 + es), e / 2)) * 2

    phi = F.aggregate(F.sequence(F.lit(1), F.lit(LATITUDE_STEPS)), chi, step)
    return lon, F.degrees(phi)


def geographic_to_mercator(lon: Column | str, lat: Column | str,
                           radius: float = MERCATOR_R) -> tuple[Column, Column]:
    """Degrees -> spherical Web Mercator metres."""
    x = F.radians(_col(lon)) * radius
    y = F.log(F.tan(F.radians(_col(lat)) / 2 + math.pi / 4)) * radius
    return x, y


def mercator_to_geographic(x: Column | str, y: Column | str,
                           radius: float = MERCATOR_R) -> tuple[Column, Column]:
    """Spherical Web Mercator metres -> degrees."""
    lon = F.degrees(_col(x) / radius)
    lat = F.degrees(F.atan(F.exp(_col(y) / radius)) * 2 - math.pi / 2)
    return lon, lat


def great_circle_km(lat: Column | str, lon: Column | str, to_lat: Column | str, to_lon: Column | str, radius: float = 6371.0) -> Column:
    """Distance between two places in degrees, on a sphere."""
    north, to_north = F.radians(_col(lat)), F.radians(_col(to_lat))
    half = (F.pow(F.sin((to_north - north) / 2), 2)
            + F.cos(north) * F.cos(to_north) * F.pow(F.sin(F.radians(_col(to_lon) - _col(lon)) / 2), 2))
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * radius)
