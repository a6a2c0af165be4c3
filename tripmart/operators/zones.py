"""Zone lookup and the borough's zone dimension.

The lookup maps numeric zone ids to borough and zone names; it arrives as
text, so ids are trimmed and parsed here. The zone dimension is built from
boundary polygons: a centroid per shape, converted to latitude and
longitude, banded into regions by latitude, with hand overrides, and one
row per zone name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_STUDY, StudyArea
from tripmart.functions.geometry import lambert_to_geographic, polygon_centroid

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def parse_zone_id(text_col: str = "LocationID") -> F.Column:
    """The lookup id as a bigint: blanks trimmed; anything but a whole number gives NULL."""
    t = F.trim(F.col(text_col))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def zone_lookup(lookup: DataFrame) -> DataFrame:
    """(location_id, Borough, Zone, service_zone) with one row per parsed id.

    Ids that are not whole numbers are dropped (they can match nothing). If
    two texts parse to the same id, the one with the smallest text wins, so
    joining on the id never multiplies trips.
    """
    cols = ["Borough", "Zone"] + (["service_zone"] if "service_zone" in lookup.columns else [])
    parsed = lookup.select(parse_zone_id().alias("location_id"), F.col("LocationID").alias("_raw"), *cols).where(
        F.col("location_id").isNotNull()
    )
    best = F.min_by(F.struct(*cols), F.col("_raw"))
    return parsed.groupBy("location_id").agg(best.alias("_z")).select("location_id", "_z.*")


def shape_points(shapes: DataFrame, study: StudyArea = DEFAULT_STUDY) -> DataFrame:
    """Per shape record: record_no, zone, borough and its centroid as lat, lon in degrees."""
    c = polygon_centroid("geometry")
    with_centroid = shapes.select("record_no", "zone", "borough", c.alias("_c"))
    geo = lambert_to_geographic(F.col("_c.x"), F.col("_c.y"), study.grid)
    return with_centroid.select("record_no", "zone", "borough", geo["lat"].alias("lat"), geo["lon"].alias("lon"))


def band_by_latitude(lat: F.Column, study: StudyArea = DEFAULT_STUDY) -> F.Column:
    """First band whose upper limit exceeds lat; the unknown region otherwise (or for NULL)."""
    expr = None
    for limit, name in study.bands:
        cond = lat < F.lit(limit)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(study.unknown_region)) if expr is not None else F.lit(study.unknown_region)


def override_region(zone: F.Column, region: F.Column, study: StudyArea = DEFAULT_STUDY) -> F.Column:
    """The fixed region of an overridden zone, else the banded region."""
    if not study.overrides:
        return region
    mapping = F.create_map(*[F.lit(x) for pair in study.overrides for x in pair])
    return F.coalesce(F.try_element_at(mapping, zone), region)


def zone_dimension(shapes: DataFrame, study: StudyArea = DEFAULT_STUDY) -> DataFrame:
    """(zone, region, lat, lon): one row per zone name of the study borough.

    When several shape records share a name, the one with the largest
    record_no (the last in file order) wins.
    """
    borough_shapes = shapes.where(F.col("borough") == F.lit(study.borough))
    pts = shape_points(borough_shapes, study)
    banded = pts.select(
        "record_no",
        "zone",
        override_region(F.col("zone"), band_by_latitude(F.col("lat"), study), study).alias("region"),
        "lat",
        "lon",
    )
    last = F.max_by(F.struct("region", "lat", "lon"), F.col("record_no"))
    return banded.groupBy("zone").agg(last.alias("_d")).select("zone", "_d.region", "_d.lat", "_d.lon")
