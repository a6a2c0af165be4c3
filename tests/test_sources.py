"""Boundary reading, CSV round trips and publishing twice."""

from __future__ import annotations

import json
import os

from oracle import assert_same_rows
from tripmart.operators.zones import zone_dimension
from tripmart.plans import study_jobs as J
from tripmart.plans.publish import WarehouseTarget, publish_summaries
from tripmart.plans.study import Study
from tripmart.sources.files import new_run_folder, scan_csv_inferred, scan_csv_strings, write_csv
from tripmart.sources.shapes import read_geojson_zones
from tripmart.sources.tables import read_table


def _square(x0, y0, size):
    return [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]


def test_geojson_polygons_and_multipolygons_feed_the_zone_dimension(spark, tmp_path):
    # Made-up boundaries in grid feet near the borough's centre.
    features = [
        {"type": "Feature", "properties": {"LocationID": "1", "zone": "A", "borough": "Manhattan"},
         "geometry": {"type": "Polygon", "coordinates": [_square(985000.0, 200000.0, 2000.0)]}},
        {"type": "Feature", "properties": {"LocationID": "2", "zone": "B", "borough": "Manhattan"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[_square(990000.0, 230000.0, 1000.0)], [_square(992000.0, 230000.0, 1000.0)]]}},
        {"type": "Feature", "properties": {"LocationID": "3", "zone": "C", "borough": "Queens"},
         "geometry": {"type": "Polygon", "coordinates": [_square(1000000.0, 200000.0, 1000.0)]}},
    ]
    path = os.path.join(tmp_path, "zones.geojson")
    with open(path, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh)
    shapes = read_geojson_zones(spark, path)
    rows = shapes.orderBy("record_no").collect()
    assert [r["record_no"] for r in rows] == [0, 1, 2]
    assert len(rows[0]["geometry"]) == 1 and len(rows[1]["geometry"]) == 2
    dims = {r["zone"]: r for r in zone_dimension(shapes).collect()}
    assert set(dims) == {"A", "B"}
    assert dims["A"]["lat"] < dims["B"]["lat"]


def test_csv_round_trip(spark, sf001):
    census = J.region_census(spark, sf001)
    path = new_run_folder(spark, "csv")
    write_csv(census, path)
    assert_same_rows(scan_csv_inferred(spark, path).collect(), census.collect())
    assert all(isinstance(r["aprox_property_value"], str) or r["aprox_property_value"] is None for r in scan_csv_strings(spark, path).collect())


def test_publishing_twice_leaves_one_copy(spark, sf0001):
    study = Study.load(spark, sf0001)
    out = new_run_folder(spark, "publish_twice")
    target = WarehouseTarget(location=f"{out}/warehouse")
    first = {r["table_name"]: r["row_count"] for r in publish_summaries(spark, study, out, target).collect()}
    second = {r["table_name"]: r["row_count"] for r in publish_summaries(spark, study, out, target).collect()}
    assert first == second and len(first) == 9
    for table, n in second.items():
        assert spark.read.parquet(f"{out}/{table}").count() == n
        assert spark.table(table).count() == n
    assert "manhattan_payment_type_2023" in second
    scoped = spark.read.parquet(f"{out}/manhattan_taxi_uber_tripdata_2023").count()
    assert scoped == study.scoped.count()
    # Every summary but fare_per_mile counts each scoped trip once.
    assert spark.table("manhattan_zone_summary_2023").agg({"trip_count": "sum"}).collect()[0][0] == scoped
    assert read_table(spark, sf0001, "taxi_trips").count() > 0
