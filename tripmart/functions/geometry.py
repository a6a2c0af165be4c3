"""Planar polygon centroids, grid-to-geographic conversion and great-circle distance.

All three are Spark column expressions, so they run inside whole-stage code
generation on a polygon or point table of any size. A multipolygon column is
array<array<array<array<double>>>>: parts, rings, vertices, [x, y]; the first
ring of a part is its outer boundary and the others are holes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.config import LambertConformalConic


def _ring_sums_sql(ring: str, ox: str, oy: str) -> str:
    """SQL for named_struct(a, mx, my) of one ring, shifted by the origin (ox, oy).

    a is twice the signed area; mx, my are six times the signed area times the
    ring's centroid. The ring is treated as closed whether or not its last
    vertex repeats the first (a repeated vertex adds a zero term).
    """
    n = f"size({ring})"
    x0 = f"({ring}[i][0] - {ox})"
    y0 = f"({ring}[i][1] - {oy})"
    x1 = f"({ring}[(i + 1) % {n}][0] - {ox})"
    y1 = f"({ring}[(i + 1) % {n}][1] - {oy})"
    cross = f"({x0} * {y1} - {x1} * {y0})"
    return (
        f"aggregate(sequence(0, {n} - 1), named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
        f"(acc, i) -> named_struct('a', acc.a + {cross}, "
        f"'mx', acc.mx + ({x0} + {x1}) * {cross}, "
        f"'my', acc.my + ({y0} + {y1}) * {cross}))"
    )


def polygon_centroid(geometry: str) -> Column:
    """Area-weighted planar centroid of a multipolygon column as struct(x, y).

    Each part's first ring adds area and its other rings subtract, whatever
    their vertex order. Coordinates are shifted to the first vertex before
    summing, which keeps the cross products small. NULL for zero total area.
    """
    ox = f"{geometry}[0][0][0][0]"
    oy = f"{geometry}[0][0][0][1]"
    ring_sums = _ring_sums_sql("ring", ox, oy)
    # Per ring: orient so outer rings count positive and holes negative.
    oriented = (
        f"flatten(transform({geometry}, part -> transform(part, (ring, k) -> "
        f"struct({ring_sums} AS s, k AS k))))"
    )
    total = (
        f"aggregate({oriented}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), (acc, r) -> "
        f"named_struct('a', acc.a + abs(r.s.a) * IF(r.k = 0, 1D, -1D), "
        f"'mx', acc.mx + r.s.mx * signum(r.s.a) * IF(r.k = 0, 1D, -1D), "
        f"'my', acc.my + r.s.my * signum(r.s.a) * IF(r.k = 0, 1D, -1D)))"
    )
    t = F.expr(total)
    area2 = t["a"]
    # centroid = origin + (sum of 6*A*c) / (6 * A) where a holds 2*A.
    cx = F.when(area2 != 0, F.expr(ox) + t["mx"] / (area2 * F.lit(3.0)))
    cy = F.when(area2 != 0, F.expr(oy) + t["my"] / (area2 * F.lit(3.0)))
    return F.struct(cx.alias("x"), cy.alias("y"))


def _lcc_constants(g: LambertConformalConic) -> dict[str, float]:
    """Cone constant n, scale F and origin radius rho0 of the grid (Snyder, ch. 15)."""
    f = 1.0 / g.inverse_flattening
    e = math.sqrt(2 * f - f * f)

    def m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi: float) -> float:
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    p1 = math.radians(g.standard_parallel_1)
    p2 = math.radians(g.standard_parallel_2)
    p0 = math.radians(g.origin_latitude)
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = g.semi_major_m * big_f * t(p0) ** n
    return {"e": e, "n": n, "F": big_f, "rho0": rho0}


def lambert_to_geographic(x: Column, y: Column, grid: LambertConformalConic) -> Column:
    """Inverse Lambert conformal conic: grid x, y (grid units) to struct(lat, lon) in degrees.

    Latitude comes from the conformal latitude through the non-iterative
    series of Snyder's "Map Projections: A Working Manual" (eq. 3-5).
    """
    k = _lcc_constants(grid)
    e, n, big_f, rho0 = k["e"], k["n"], k["F"], k["rho0"]
    a = grid.semi_major_m
    sign_n = 1.0 if n > 0 else -1.0
    xm = x * F.lit(grid.unit_m) - F.lit(grid.false_easting_m)
    ym = F.lit(rho0) - (y * F.lit(grid.unit_m) - F.lit(grid.false_northing_m))
    rho = F.lit(sign_n) * F.sqrt(xm * xm + ym * ym)
    theta = F.atan2(F.lit(sign_n) * xm, F.lit(sign_n) * ym)
    t = F.pow(rho / F.lit(a * big_f), F.lit(1.0 / n))
    chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
    e2, e4, e6, e8 = e**2, e**4, e**6, e**8
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    phi = (
        chi
        + F.lit(c2) * F.sin(F.lit(2.0) * chi)
        + F.lit(c4) * F.sin(F.lit(4.0) * chi)
        + F.lit(c6) * F.sin(F.lit(6.0) * chi)
        + F.lit(c8) * F.sin(F.lit(8.0) * chi)
    )
    lam = theta / F.lit(n) + F.lit(math.radians(grid.central_meridian))
    return F.struct(F.degrees(phi).alias("lat"), F.degrees(lam).alias("lon"))


EARTH_RADIUS_MILES = 3958.8


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles on a sphere of radius 3958.8 miles."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
