"""Hand-built cases for rounding, ratios, scoping, bands, census, geometry and projection."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripmart.config import LambertConformalConic, StudyArea
from tripmart.functions.geometry import lambert_to_geographic, polygon_centroid
from tripmart.operators import analytics, census, feeds, scope, summaries, zones

SCOPED_SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, "
    "fare_amount double, payment_type string, PUBorough string, PUZone string, DOBorough string, DOZone string, "
    "provider string, PURegion string, DORegion string, PULat double, PULon double, DOLat double, DOLon double"
)
T0 = dt.datetime(2023, 5, 1, 8, 0)


def _scoped(spark, rows):
    full = [
        (T0, T0 + dt.timedelta(minutes=10), d, f, "Cash", "Manhattan", "Z", "Manhattan", "Z", "taxi", "R", "R", 40.7, -74.0, 40.7, -74.0)
        for d, f in rows
    ]
    return spark.createDataFrame(full, SCOPED_SCHEMA)


def test_two_fare_per_mile_definitions(spark):
    m = summaries.trip_measures(_scoped(spark, [(1.00, 10.0), (1.00, 10.0), (1.01, 10.0)]))
    zone = summaries.zone_summary(m).collect()[0]
    prov = summaries.provider_summary(m).collect()[0]
    assert (zone["avg_trip_distance"], zone["avg_fare_amount"], zone["fare_per_mile"]) == (1.0, 10.0, 10.0)
    assert prov["fare_per_mile"] == 9.97


def test_zero_rounded_distance_gives_null_ratio(spark):
    m = summaries.trip_measures(_scoped(spark, [(0.004, 5.0)]))
    row = summaries.zone_summary(m).collect()[0]
    assert row["avg_trip_distance"] == 0.0 and row["fare_per_mile"] is None


def test_half_up_on_exact_ties(spark):
    # 1.005 is not exact in binary floating point; the decimal sum keeps the tie and rounds up.
    m = summaries.trip_measures(_scoped(spark, [(1.005, 2.675)]))
    row = summaries.zone_summary(m).collect()[0]
    assert row["avg_trip_distance"] == 1.01 and row["avg_fare_amount"] == 2.68


def test_new_year_trip_is_outside_the_year(spark):
    unified = spark.createDataFrame(
        [
            (dt.datetime(2023, 12, 31, 23, 55), dt.datetime(2024, 1, 1, 0, 5), 1.0, 5.0, None, "Manhattan", "Z", "Manhattan", "Z", "uber"),
            (dt.datetime(2023, 12, 31, 23, 0), dt.datetime(2023, 12, 31, 23, 5), 1.0, 5.0, None, "Manhattan", "Z", "Manhattan", "Y", "uber"),
        ],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double, "
        "payment_type string, PUBorough string, PUZone string, DOBorough string, DOZone string, provider string",
    )
    dims = spark.createDataFrame([("Z", "Lower Manhattan", 40.70, -74.01), ("Y", "Upper Manhattan", 40.85, -73.94)], "zone string, region string, lat double, lon double")
    rows = scope.scope_trips(unified, dims).collect()
    assert len(rows) == 1
    # Dropoff coordinates and region come from the dropoff zone.
    assert (rows[0]["DORegion"], rows[0]["DOLat"], rows[0]["DOLon"]) == ("Upper Manhattan", 40.85, -73.94)
    assert (rows[0]["PURegion"], rows[0]["PULat"]) == ("Lower Manhattan", 40.70)


def test_nan_fare_is_dropped_by_cleaning(spark):
    zoned = spark.createDataFrame(
        [
            ("HV0003", T0, T0, 1.0, float("nan"), "Manhattan", "Z", "Manhattan", "Z"),
            ("HV0003", T0, T0, 1.0, 9.0, "Manhattan", "Z", "Manhattan", "Z"),
            ("HV0003", T0, None, 1.0, 9.0, "Manhattan", "Z", "Manhattan", "Z"),
        ],
        "hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_miles double, "
        "base_passenger_fare double, PUBorough string, PUZone string, DOBorough string, DOZone string",
    )
    rows = feeds.clean_ridehail(zoned).collect()
    assert len(rows) == 1 and rows[0]["hvfhs_license_num"] == "Uber" and rows[0]["base_passenger_fare"] == 9.0


@pytest.mark.parametrize(
    "lat,region",
    [(40.736822, "Lower Manhattan"), (40.736823, "Midtown Manhattan"), (40.801169, "Upper Manhattan"), (40.876994, "Unknown"), (None, "Unknown")],
)
def test_band_edges(spark, lat, region):
    df = spark.createDataFrame([(lat,)], "lat double")
    assert df.select(zones.band_by_latitude(F.col("lat"))).collect()[0][0] == region


def test_overrides_win_over_bands(spark):
    df = spark.createDataFrame([("Manhattan Valley", "Midtown Manhattan"), ("Other", "Lower Manhattan")], "zone string, region string")
    got = [r[0] for r in df.select(zones.override_region(F.col("zone"), F.col("region"))).collect()]
    assert got == ["Upper Manhattan", "Lower Manhattan"]


def test_census_rounds_half_to_even_and_skips_incomplete_rows(spark):
    tracts = spark.createDataFrame(
        [
            ("A", "t1", 100, 5, 2.0),
            ("B", "t2", 100, 7, 2.0),
            ("C", "t3", None, 3, 1.0),  # no value: counts for density only
            ("C", "t4", 10, 1, 0.0),
            ("D", "t5", 10, 0, 0.0),  # divisors of 0 give NULL
        ],
        "region string, name string, median_property_value bigint, population bigint, area double",
    )
    got = {r["PURegion"]: (r["aprox_property_value"], r["population_density"]) for r in census.region_census(tracts).collect()}
    assert got["A"] == (100, 2) and got["B"] == (100, 4)
    assert got["C"] == (10, 4)
    assert got["D"] == (None, None)


def test_correlation_is_null_where_all_regions_are_alike(spark):
    census_columns = "aprox_property_value int, population_density int"
    fares = [("A", "taxi", 5.0, 10, 1), ("B", "taxi", 5.0, 20, 2), ("A", "app", 4.0, 10, 1), ("B", "app", 5.0, 20, 2), ("A", "one", 4.0, 10, 1)]
    trips = [(r, p, n, 10, 1) for (r, p, *_), n in zip(fares, (7, 3, 6, 6, 1))]
    got = analytics.region_wealth_correlation(
        spark.createDataFrame(fares, "PURegion string, provider string, fare_per_mile double, " + census_columns),
        spark.createDataFrame(trips, "PURegion string, provider string, trip_count long, " + census_columns),
    )
    found = {r.provider: (r.n_regions, r.corr_fare_value, r.corr_trips_density) for r in got.collect()}
    assert found == {"taxi": (2, None, pytest.approx(-1)), "app": (2, pytest.approx(1), None), "one": (1, None, None)}


def test_centroid_of_a_square_with_a_hole_and_any_winding(spark):
    outer = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    hole = [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]
    shapes = [([[outer, hole]],), ([[outer[::-1], hole[::-1]]],), ([[[[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [0.0, 0.0]]]],)]
    df = spark.createDataFrame(shapes, "geometry array<array<array<array<double>>>>")
    rows = df.select(polygon_centroid("geometry").alias("c")).collect()
    for r in rows[:2]:
        assert math.isclose(r["c"]["x"], 2.0333333, rel_tol=1e-6) and math.isclose(r["c"]["y"], 2.0333333, rel_tol=1e-6)
    assert rows[2]["c"]["x"] is None


def test_projection_origin_and_published_example(spark):
    pts = spark.createDataFrame([(984250.0, 0.0)], "x double, y double")
    g = pts.select(lambert_to_geographic(F.col("x"), F.col("y"), StudyArea().grid).alias("g")).collect()[0]["g"]
    assert abs(g["lat"] - 40.166667) < 1e-6 and abs(g["lon"] + 74.0) < 1e-6
    clarke = LambertConformalConic(
        semi_major_m=6378206.4, inverse_flattening=294.978698214, standard_parallel_1=33.0, standard_parallel_2=45.0,
        origin_latitude=23.0, central_meridian=-96.0, false_easting_m=0.0, unit_m=1.0,
    )
    pts = spark.createDataFrame([(1894410.9, 1564649.5)], "x double, y double")
    g = pts.select(lambert_to_geographic(F.col("x"), F.col("y"), clarke).alias("g")).collect()[0]["g"]
    assert abs(g["lat"] - 35.0) < 1e-6 and abs(g["lon"] + 75.0) < 1e-6


def test_zone_lookup_parses_padded_ids_and_drops_text(spark):
    lookup = spark.createDataFrame(
        [(" 57 ", "Manhattan", "A", "Yellow Zone"), ("x1", "Queens", "B", None), ("58", "Bronx", None, None)],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    got = {r["location_id"]: r["Zone"] for r in zones.zone_lookup(lookup).collect()}
    assert got == {57: "A", 58: None}


def test_new_files_are_seen_by_the_next_job(spark, sf0001, tmp_path):
    import shutil

    from tripmart.plans.study_jobs import provider_summary

    base = shutil.copytree(sf0001, tmp_path / "tables", copy_function=shutil.copyfile)
    base.chmod(0o755)
    trips = base / "taxi_trips.parquet"
    content = trips.read_bytes()
    trips.unlink()
    trips.mkdir()
    counts = []
    for name in ("first.parquet", "second.parquet"):
        (trips / name).write_bytes(content)
        counts.append({r["provider"]: r["trip_count"] for r in provider_summary(spark, str(base)).collect()})
    changed = [k for k in counts[0] if counts[1][k] != counts[0][k]]
    assert len(changed) == 1 and counts[1][changed[0]] == 2 * counts[0][changed[0]]


def test_loops_that_hit_their_limit_raise(spark):
    import pytest

    from tripmart.operators import graph

    chain = spark.createDataFrame([(i, i + 1) for i in range(6)], "src long, dst long")
    with pytest.raises(RuntimeError):
        graph.hop_distances(chain, 0, max_hops=3)
    with pytest.raises(RuntimeError):
        graph.connected_components(chain.toDF("a", "b"), max_iter=2)
    assert graph.hop_distances(chain, 0).count() == 7


def test_csv_keeps_blanks_around_text(spark, tmp_path):
    from tripmart.sources.files import scan_csv_strings, write_csv

    write_csv(spark.createDataFrame([(" Lower",), ("Lower",), ("Lower ",)], "region string"), str(tmp_path / "out"))
    assert {r[0] for r in scan_csv_strings(spark, str(tmp_path / "out")).collect()} == {" Lower", "Lower", "Lower "}


def test_line_delimited_boundaries(spark, tmp_path):
    from tripmart.sources.shapes import read_geojson_zones

    ring = "[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]"
    line = '{"type": "Feature", "properties": {"LocationID": "%d", "zone": "Z", "borough": "B"}, "geometry": {"type": "Polygon", "coordinates": ' + ring + "}}"
    (tmp_path / "zones.json").write_text("\n".join(line % i for i in (4, 5)))
    got = read_geojson_zones(spark, str(tmp_path / "zones.json"), collection=False).collect()
    assert [(r["location_id"], r["zone"], len(r["geometry"][0][0])) for r in got] == [(4, "Z", 4), (5, "Z", 4)]


def test_stream_takes_both_zeros_for_equal(spark, tmp_path):
    from tripmart.streaming.jobs import distinct_rows

    rows = spark.createDataFrame([(1, 0.0), (1, -0.0), (2, None), (2, None)], "a int, x double")
    rows.write.parquet(str(tmp_path / "in"))
    stream = distinct_rows(spark.readStream.schema(rows.schema).parquet(str(tmp_path / "in")))
    options = {"path": str(tmp_path / "out"), "checkpointLocation": str(tmp_path / "state")}
    stream.writeStream.format("parquet").options(**options).trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_ridehail_cleaning_can_keep_incomplete_rows(spark):
    zoned = spark.createDataFrame(
        [
            ("HV0003", T0, T0, 1.0, float("nan"), "Manhattan", "Z", "Manhattan", "Z"),
            ("HV0003", T0, None, 1.0, 9.0, "Manhattan", "Z", "Manhattan", "Z"),
            ("HV0003", T0, T0, 0.0, 9.0, "Manhattan", "Z", "Manhattan", "Z"),
        ],
        "hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_miles double, "
        "base_passenger_fare double, PUBorough string, PUZone string, DOBorough string, DOZone string",
    )
    assert feeds.clean_ridehail(zoned).count() == 0
    assert feeds.clean_ridehail(zoned, drop_incomplete=False).count() == 2
