"""Finding the zone that a point lies in.

Zones are entered under all squares of a grid that they reach into, and each point
looks up its own square. A square that no border touches lies in a zone as a whole,
so its points need no test. In other squares, the test counts how many edges a ray
from the point crosses, in Spark functions on the few edges at the square's height.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.plans.broadcast import bounded_broadcast

# Side of a grid square, in the units of the coordinates (feet here), and how close to it an edge counts as touching.
SQUARE, MARGIN = 1250.0, 1.0


def bounds(geometry: Column | str) -> Column:
    """Struct (x0, y0, x1, y1): the bounding box of a multipolygon given as parts, rings and vertices."""
    vertices = F.flatten(F.flatten(geometry))
    xs, ys = F.transform(vertices, lambda v: v[0]), F.transform(vertices, lambda v: v[1])
    return F.struct(F.array_min(xs).alias("x0"), F.array_min(ys).alias("y0"), F.array_max(xs).alias("x1"), F.array_max(ys).alias("y1"))


def ring_edges(ring: Column) -> Column:
    """The edges (x0, y0, x1, y1) of a closed ring of vertices."""
    ends = (F.slice(ring, start, F.size(ring) - 1) for start in (1, 2))
    return F.zip_with(*ends, lambda a, b: F.struct(a[0].alias("x0"), a[1].alias("y0"), b[0].alias("x1"), b[1].alias("y1")))


def in_ring(edges: Column, x: Column, y: Column) -> Column:
    """Whether a closed ring runs around the point: a ray to the right crosses it an odd number of times."""

    def crossed(e: Column) -> Column:
        above = (e["y0"] > y) != (e["y1"] > y)
        # The division happens only where the edge spans y, so its ends differ.
        return F.when(above, x < e["x0"] + (y - e["y0"]) * (e["x1"] - e["x0"]) / (e["y1"] - e["y0"])).otherwise(False)

    return F.size(F.filter(edges, crossed)) % 2 == 1


def in_zone(parts: Column, x: Column, y: Column) -> Column:
    """Whether the point is inside the first ring of a part and inside no other ring of it; rings are given by their edges."""
    return F.exists(parts, lambda part: in_ring(part[0], x, y) & ~F.exists(F.slice(part, 2, F.size(part)), lambda hole: in_ring(hole, x, y)))


def _squares(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / SQUARE), F.floor(high / SQUARE)))


def _reaches(a: Column, b: Column, square: str) -> Column:
    """Whether a stretch from a to b comes near the square in one direction."""
    low = F.col(square) * SQUARE
    return (F.least(a, b) <= low + SQUARE + MARGIN) & (F.greatest(a, b) >= low - MARGIN)


def zone_squares(shapes: DataFrame) -> DataFrame:
    """(_column, _row, _zones): the zones in each grid square by record_no, as structs (record_no, found_id, whole, parts).

    A zone that holds the whole square has no parts. Those of others have only the edges that a ray from the square can cross.
    """
    known = shapes.where((F.size("geometry") > 0) & F.col("record_no").isNotNull())
    boxed = known.select("record_no", F.col("location_id").alias("found_id"), "geometry", bounds("geometry").alias("b"))
    rows = boxed.select("*", _squares(F.col("b.x0"), F.col("b.x1")).alias("_column"))
    rows = rows.select("*", _squares(F.col("b.y0"), F.col("b.y1")).alias("_row"))
    level = F.transform(
        "geometry", lambda part: F.transform(part, lambda ring: F.filter(ring_edges(ring), lambda e: _reaches(e["y0"], e["y1"], "_row")))
    )
    rows = rows.select("_column", "_row", "record_no", "found_id", level.alias("parts"))
    whole = ~F.exists(F.flatten(F.flatten("parts")), lambda e: _reaches(e["x0"], e["x1"], "_column"))
    middle = [(F.col(c) + 0.5) * SQUARE for c in ("_column", "_row")]
    inside = rows.withColumn("whole", whole).where(~F.col("whole") | in_zone(F.col("parts"), *middle))
    zone = F.struct("record_no", "found_id", "whole", F.when(~F.col("whole"), F.col("parts")).alias("parts"))
    return inside.groupBy("_column", "_row").agg(F.sort_array(F.collect_list(zone)).alias("_zones"))


def locate(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """points (with columns x and y) plus found_id: the zone that holds the point, NULL if none does.

    Of several zones the one with the smallest record_no counts. Each point is
    located where it is, so the table of points is not shuffled.
    """
    x, y, zones = F.col("x"), F.col("y"), F.col("_zones")
    # NaN lies in no square, though F.floor makes it 0.
    column, row = (F.floor(F.nanvl(c, F.lit(None)) / SQUARE) for c in (x, y))
    near = points.join(bounded_broadcast(zone_squares(shapes)), (column == F.col("_column")) & (row == F.col("_row")), "left")
    holding = F.filter(zones, lambda z: z["whole"] | in_zone(z["parts"], x, y))
    found = F.when(zones[0]["whole"], zones[0]["found_id"]).otherwise(F.get(holding, F.lit(0))["found_id"])
    return near.select("x", "y", *(c for c in points.columns if c not in ("x", "y")), found.alias("found_id"))
