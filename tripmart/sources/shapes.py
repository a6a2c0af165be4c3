"""Zone boundary readers.

Boundaries arrive as GeoJSON features (a FeatureCollection document or one
feature per line). Geometry coordinates are read as text and parsed with a
fixed schema, so Polygon and MultiPolygon features can share one column: a
Polygon becomes a one-part MultiPolygon. The result has the zone_shapes
layout, with record_no following the feature order of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


def _features(spark: SparkSession, path: str, collection: bool) -> DataFrame:
    fields = "properties map<string, string>, geometry struct<type: string, coordinates: string>"
    if collection:
        doc = spark.read.schema(f"features array<struct<{fields}>>").option("multiLine", True).json(path)
        return doc.select(F.posexplode("features").alias("record_no", "f"))
    lines = spark.read.schema(fields).json(path)
    return lines.select(F.monotonically_increasing_id().alias("record_no"), F.struct("properties", "geometry").alias("f"))


def read_geojson_zones(
    spark: SparkSession,
    path: str,
    collection: bool = True,
    id_key: str = "LocationID",
    zone_key: str = "zone",
    borough_key: str = "borough",
) -> DataFrame:
    """(record_no, location_id, zone, borough, geometry) from GeoJSON zone features.

    record_no increases with position in the file (consecutive for a
    FeatureCollection document, increasing for line-delimited features).
    """
    f = _features(spark, path, collection)
    coords = F.col("f.geometry.coordinates")
    geometry = F.when(
        F.col("f.geometry.type") == F.lit("Polygon"), F.array(F.from_json(coords, POLYGON))
    ).when(F.col("f.geometry.type") == F.lit("MultiPolygon"), F.from_json(coords, MULTIPOLYGON))
    props = F.col("f.properties")
    return f.select(
        F.col("record_no").cast("bigint"),
        props[id_key].try_cast("bigint").alias("location_id"),
        props[zone_key].alias("zone"),
        props[borough_key].alias("borough"),
        geometry.alias("geometry"),
    )
