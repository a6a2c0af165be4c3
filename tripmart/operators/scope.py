"""Scope unified trips to the study: year, borough, known zones, with region and coordinates.

The zone dimension has one row per zone name, so an inner join per trip end
both keeps trips whose zones are known and attaches that end's region,
latitude and longitude, in one broadcast hash join each, with no shuffle of
trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_STUDY, StudyArea
from tripmart.functions.timecols import in_range

SCOPED_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "payment_type",
    "PUBorough",
    "PUZone",
    "DOBorough",
    "DOZone",
    "provider",
    "PURegion",
    "DORegion",
    "PULat",
    "PULon",
    "DOLat",
    "DOLon",
)


def in_study_year(pickup: str, dropoff: str, study: StudyArea = DEFAULT_STUDY) -> F.Column:
    """Both pickup and dropoff fall in [Jan 1 of the year, Jan 1 of the next)."""
    return in_range(pickup, study.year_start, study.year_end) & in_range(dropoff, study.year_start, study.year_end)


def in_study_borough(study: StudyArea = DEFAULT_STUDY) -> F.Column:
    """Both ends in the borough and neither in an excluded zone (NULL fails)."""
    cond = (F.col("PUBorough") == F.lit(study.borough)) & (F.col("DOBorough") == F.lit(study.borough))
    if study.excluded_zones:
        cond = cond & ~F.col("PUZone").isin(*study.excluded_zones) & ~F.col("DOZone").isin(*study.excluded_zones)
    return cond & F.col("PUZone").isNotNull() & F.col("DOZone").isNotNull()


def scope_trips(unified: DataFrame, zones: DataFrame, study: StudyArea = DEFAULT_STUDY) -> DataFrame:
    """Trips of the study year with both ends in the borough's known zones.

    `zones` is the zone dimension (zone, region, lat, lon), one row per zone,
    marked for broadcast by the caller when its size allows. Adds PURegion,
    DORegion, PULat, PULon, DOLat, DOLon; dropoff values come from the
    dropoff zone.
    """
    kept = unified.where(in_study_year("tpep_pickup_datetime", "tpep_dropoff_datetime", study) & in_study_borough(study))
    pu = zones.select(
        F.col("zone").alias("_pu_zone"),
        F.col("region").alias("PURegion"),
        F.col("lat").alias("PULat"),
        F.col("lon").alias("PULon"),
    )
    do = zones.select(
        F.col("zone").alias("_do_zone"),
        F.col("region").alias("DORegion"),
        F.col("lat").alias("DOLat"),
        F.col("lon").alias("DOLon"),
    )
    joined = kept.join(pu, kept["PUZone"] == pu["_pu_zone"], "inner").join(do, kept["DOZone"] == do["_do_zone"], "inner")
    return joined.select(*SCOPED_COLUMNS)
