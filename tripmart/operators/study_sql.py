"""Reference SQL (DuckDB dialect) for the study pipeline and its nine summaries.

Each constant is one self-contained statement over the input tables
registered as views under their own names (taxi_trips, ridehail_trips,
zone_lookup, zone_shapes, subregion_census). The tests run it in DuckDB and
compare the result with the Spark job, so it states what each job returns
independently of how the Spark plan computes it. Means and ratios use the
same exact rules: sums of six-place decimals and integer rounding.
"""

from __future__ import annotations

from tripmart.config import DEFAULT_STUDY, EXCLUDED_ZONES, LATITUDE_BANDS, PAYMENT_LABELS, REGION_OVERRIDES
from tripmart.functions.geometry import _lcc_constants


def _nan(col: str) -> str:
    """NaN test that does not trust Parquet statistics (DuckDB can prove isnan() false from them)."""
    return f"(CAST({col} AS VARCHAR) = 'nan')"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_EXCLUDED = ", ".join(_q(z) for z in EXCLUDED_ZONES)
_PAYMENT_CASE = (
    "CASE payment_type "
    + " ".join(f"WHEN {k} THEN {_q(v)}" for k, v in PAYMENT_LABELS.items())
    + " ELSE 'Other' END"
)
_BAND_CASE = (
    "CASE "
    + " ".join(f"WHEN lat < {limit!r} THEN {_q(name)}" for limit, name in LATITUDE_BANDS)
    + " ELSE 'Unknown' END"
)
_OVERRIDE_CASE = (
    "CASE zone "
    + " ".join(f"WHEN {_q(z)} THEN {_q(r)}" for z, r in REGION_OVERRIDES.items())
    + f" ELSE {_BAND_CASE} END"
)

_G = DEFAULT_STUDY.grid
_K = _lcc_constants(_G)
_E = _K["e"]
_C2 = _E**2 / 2 + 5 * _E**4 / 24 + _E**6 / 12 + 13 * _E**8 / 360
_C4 = 7 * _E**4 / 48 + 29 * _E**6 / 240 + 811 * _E**8 / 11520
_C6 = 7 * _E**6 / 120 + 81 * _E**8 / 1120
_C8 = 4279 * _E**8 / 161280

LOOKUP_CTE = """
lookup AS (
  SELECT location_id, Borough, Zone, service_zone FROM (
    SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS location_id, Borough, Zone, service_zone,
           row_number() OVER (PARTITION BY TRY_CAST(trim(LocationID) AS BIGINT) ORDER BY LocationID) AS rn
    FROM zone_lookup WHERE regexp_full_match(trim(LocationID), '[+-]?[0-9]+')) WHERE rn = 1
)"""

TAXI_ZONED_CTE = """
taxi_zoned AS (
  SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance, t.fare_amount,
         t.payment_type, pu.Borough AS PUBorough, pu.Zone AS PUZone, dz.Borough AS DOBorough, dz.Zone AS DOZone
  FROM taxi_trips t
  LEFT JOIN lookup pu ON t.PULocationID = pu.location_id
  LEFT JOIN lookup dz ON t.DOLocationID = dz.location_id
)"""

TAXI_CLEANED_CTE = f"""
taxi_cleaned AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount,
         {_PAYMENT_CASE} AS payment_type, PUBorough, PUZone, DOBorough, DOZone
  FROM taxi_zoned
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count IS NOT NULL AND NOT {_nan('passenger_count')}
    AND trip_distance IS NOT NULL AND NOT {_nan('trip_distance')}
    AND fare_amount IS NOT NULL AND NOT {_nan('fare_amount')}
    AND payment_type IS NOT NULL AND PUBorough IS NOT NULL AND PUZone IS NOT NULL
    AND DOBorough IS NOT NULL AND DOZone IS NOT NULL
    AND passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND payment_type BETWEEN 1 AND 6
)"""

RIDEHAIL_ZONED_CTE = """
ridehail_zoned AS (
  SELECT r.hvfhs_license_num, r.pickup_datetime, r.dropoff_datetime, r.trip_miles, r.base_passenger_fare,
         pu.Borough AS PUBorough, pu.Zone AS PUZone, dz.Borough AS DOBorough, dz.Zone AS DOZone
  FROM ridehail_trips r
  LEFT JOIN lookup pu ON r.PULocationID = pu.location_id
  LEFT JOIN lookup dz ON r.DOLocationID = dz.location_id
  WHERE r.hvfhs_license_num = 'HV0003'
)"""

RIDEHAIL_CLEANED_CTE = f"""
ridehail_cleaned AS (
  SELECT CASE WHEN hvfhs_license_num = 'HV0003' THEN 'Uber' END AS hvfhs_license_num,
         pickup_datetime, dropoff_datetime, trip_miles, base_passenger_fare, PUBorough, PUZone, DOBorough, DOZone
  FROM ridehail_zoned
  WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND trip_miles IS NOT NULL AND NOT {_nan('trip_miles')}
    AND base_passenger_fare IS NOT NULL AND NOT {_nan('base_passenger_fare')}
    AND PUBorough IS NOT NULL AND PUZone IS NOT NULL AND DOBorough IS NOT NULL AND DOZone IS NOT NULL
    AND trip_miles > 0 AND base_passenger_fare > 0
)"""

UNIFIED_CTE = """
unified AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, payment_type,
         PUBorough, PUZone, DOBorough, DOZone, 'taxi' AS provider FROM taxi_cleaned
  UNION ALL
  SELECT pickup_datetime, dropoff_datetime, trip_miles, base_passenger_fare, CAST(NULL AS VARCHAR),
         PUBorough, PUZone, DOBorough, DOZone, 'uber' FROM ridehail_cleaned
)"""

ZONE_DIMENSION_CTE = f"""
shape_parts AS (
  SELECT record_no, zone, geometry[1][1][1][1] AS ox, geometry[1][1][1][2] AS oy,
         unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pi
  FROM zone_shapes WHERE borough = 'Manhattan'
),
shape_rings AS (
  SELECT record_no, zone, ox, oy, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM shape_parts
),
shape_vertices AS (
  SELECT record_no, zone, ox, oy, pi, ri,
         ring[i][1] - ox AS x0, ring[i][2] - oy AS y0,
         ring[(i % len(ring)) + 1][1] - ox AS x1, ring[(i % len(ring)) + 1][2] - oy AS y1
  FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM shape_rings)
),
ring_sums AS (
  SELECT record_no, zone, ox, oy, pi, ri,
         sum(x0 * y1 - x1 * y0) AS a,
         sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS mx,
         sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS my
  FROM shape_vertices GROUP BY ALL
),
shape_sums AS (
  SELECT record_no, zone, ox, oy,
         sum(abs(a) * CASE WHEN ri = 1 THEN 1 ELSE -1 END) AS a,
         sum(mx * sign(a) * CASE WHEN ri = 1 THEN 1 ELSE -1 END) AS mx,
         sum(my * sign(a) * CASE WHEN ri = 1 THEN 1 ELSE -1 END) AS my
  FROM ring_sums GROUP BY ALL
),
shape_grid AS (
  SELECT record_no, zone,
         CASE WHEN a <> 0 THEN ox + mx / (3 * a) END * {_G.unit_m!r} - {_G.false_easting_m!r} AS xm,
         {_K["rho0"]!r} - (CASE WHEN a <> 0 THEN oy + my / (3 * a) END * {_G.unit_m!r} - {_G.false_northing_m!r}) AS ym
  FROM shape_sums
),
shape_chi AS (
  SELECT record_no, zone, xm, ym,
         pi() / 2 - 2 * atan(pow(sqrt(xm * xm + ym * ym) / {_G.semi_major_m * _K["F"]!r}, {1.0 / _K["n"]!r})) AS chi
  FROM shape_grid
),
shape_points AS (
  SELECT record_no, zone,
         degrees(chi + {_C2!r} * sin(2 * chi) + {_C4!r} * sin(4 * chi) + {_C6!r} * sin(6 * chi)
                 + {_C8!r} * sin(8 * chi)) AS lat,
         degrees(atan2(xm, ym) / {_K["n"]!r} + radians({_G.central_meridian!r})) AS lon
  FROM shape_chi
),
zone_dim AS (
  SELECT zone, region, lat, lon FROM (
    SELECT zone, {_OVERRIDE_CASE} AS region, lat, lon,
           row_number() OVER (PARTITION BY zone ORDER BY record_no DESC) AS rn
    FROM shape_points) WHERE rn = 1
)"""

SCOPED_CTE = f"""
scoped AS (
  SELECT u.*, pz.region AS PURegion, dz.region AS DORegion, pz.lat AS PULat, pz.lon AS PULon,
         dz.lat AS DOLat, dz.lon AS DOLon
  FROM unified u
  JOIN zone_dim pz ON u.PUZone = pz.zone
  JOIN zone_dim dz ON u.DOZone = dz.zone
  WHERE u.tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND u.tpep_pickup_datetime < TIMESTAMP '2024-01-01'
    AND u.tpep_dropoff_datetime >= TIMESTAMP '2023-01-01' AND u.tpep_dropoff_datetime < TIMESTAMP '2024-01-01'
    AND u.PUBorough = 'Manhattan' AND u.DOBorough = 'Manhattan'
    AND u.PUZone NOT IN ({_EXCLUDED}) AND u.DOZone NOT IN ({_EXCLUDED})
)"""

CENSUS_CTE = """
census AS (
  SELECT region AS PURegion,
         CASE WHEN pv <> 0 THEN CAST(vp // pv + CASE WHEN 2 * (vp - (vp // pv) * pv) > pv
              OR (2 * (vp - (vp // pv) * pv) = pv AND (vp // pv) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END
           AS aprox_property_value,
         CASE WHEN ar <> 0 THEN CAST(pa // ar + CASE WHEN 2 * (pa - (pa // ar) * ar) > ar
              OR (2 * (pa - (pa // ar) * ar) = ar AND (pa // ar) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END
           AS population_density
  FROM (
    SELECT region,
      sum(CASE WHEN median_property_value IS NOT NULL AND population IS NOT NULL
               THEN CAST(median_property_value AS HUGEINT) * population END) AS vp,
      sum(CASE WHEN median_property_value IS NOT NULL AND population IS NOT NULL
               THEN CAST(population AS HUGEINT) END) AS pv,
      sum(CASE WHEN population IS NOT NULL AND area IS NOT NULL
               THEN CAST(population AS HUGEINT) * 1000000 END) AS pa,
      sum(CASE WHEN population IS NOT NULL AND area IS NOT NULL
               THEN CAST(CAST(area AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END) AS ar
    FROM subregion_census GROUP BY region)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_TRIP_CHAIN = (LOOKUP_CTE, TAXI_ZONED_CTE, TAXI_CLEANED_CTE, RIDEHAIL_ZONED_CTE, RIDEHAIL_CLEANED_CTE, UNIFIED_CTE)
_SCOPED_CHAIN = _TRIP_CHAIN + (ZONE_DIMENSION_CTE, SCOPED_CTE)

# Measures per trip in integer millionths; rolled up and rounded by the summaries below.
_MEASURES = """
measures AS (
  SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(CAST(trip_distance AS DECIMAL(28,6)) * 1000000 AS HUGEINT) AS d6,
         CAST(CAST(fare_amount AS DECIMAL(28,6)) * 1000000 AS HUGEINT) AS f6
  FROM scoped
)"""


def _mean_h(col6: str) -> str:
    """Exact mean in hundredths rounded half away from zero, from a sum of millionths."""
    s = f"sum({col6})"
    return f"(sign({s}) * ((200 * abs({s}) + count(*) * 1000000) // (2 * count(*) * 1000000)))"


def _ratio_h(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN sign({num}) * sign({den}) * ((200 * abs({num}) + abs({den})) // (2 * abs({den}))) / 100.0 END"


_D = _mean_h("d6")
_F = _mean_h("f6")
_R1 = _ratio_h(_F, _D)
_R2 = _ratio_h("sum(f6)", "sum(d6)")


def _summary_sql(select: str, group: str, census: bool) -> str:
    chain = _SCOPED_CHAIN + ((CENSUS_CTE,) if census else ()) + (_MEASURES,)
    body = f"SELECT {select} FROM measures GROUP BY {group}"
    if census:
        body = f"SELECT s.*, c.aprox_property_value, c.population_density FROM ({body}) s LEFT JOIN census c USING (PURegion)"
    return _with(*chain) + body


PROJECT_TAXI_COLUMNS_SQL = (
    "SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, "
    "payment_type, PULocationID, DOLocationID FROM taxi_trips"
)
FILTER_RIDEHAIL_LICENSEE_SQL = (
    "SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, trip_miles, base_passenger_fare, "
    "PULocationID, DOLocationID FROM ridehail_trips WHERE hvfhs_license_num = 'HV0003'"
)
JOIN_TAXI_ZONES_SQL = _with(LOOKUP_CTE, TAXI_ZONED_CTE) + "SELECT * FROM taxi_zoned"
JOIN_RIDEHAIL_ZONES_SQL = _with(LOOKUP_CTE, RIDEHAIL_ZONED_CTE) + "SELECT * FROM ridehail_zoned"
CLEAN_TAXI_TRIPS_SQL = _with(LOOKUP_CTE, TAXI_ZONED_CTE, TAXI_CLEANED_CTE) + "SELECT * FROM taxi_cleaned"
CLEAN_RIDEHAIL_TRIPS_SQL = (
    _with(LOOKUP_CTE, RIDEHAIL_ZONED_CTE, RIDEHAIL_CLEANED_CTE) + "SELECT * FROM ridehail_cleaned"
)
UNIFY_FEEDS_SQL = _with(*_TRIP_CHAIN) + "SELECT * FROM unified"
ZONE_DIMENSION_SQL = _with(ZONE_DIMENSION_CTE) + "SELECT * FROM zone_dim"
SCOPE_MANHATTAN_TRIPS_SQL = _with(*_SCOPED_CHAIN) + "SELECT * FROM scoped"
REGION_CENSUS_SQL = _with(CENSUS_CTE) + "SELECT * FROM census"

ZONE_SUMMARY_SQL = _summary_sql(
    f"PURegion, PUZone, PULat, PULon, provider, count(*) AS trip_count, {_D} / 100.0 AS avg_trip_distance, "
    f"{_F} / 100.0 AS avg_fare_amount, {_R1} AS fare_per_mile",
    "PURegion, PUZone, PULat, PULon, provider",
    census=False,
)
REGION_SUMMARY_SQL = _summary_sql(
    f"PURegion, provider, count(*) AS trip_count, {_D} / 100.0 AS avg_trip_distance, "
    f"{_F} / 100.0 AS avg_fare_amount, {_R1} AS fare_per_mile",
    "PURegion, provider",
    census=True,
)
MONTHLY_REGION_TRENDS_SQL = _summary_sql(
    f"PURegion, year_month, provider, count(*) AS trip_count, {_D} / 100.0 AS avg_trip_distance, "
    f"{_F} / 100.0 AS avg_fare_amount, {_R1} AS fare_per_mile",
    "PURegion, year_month, provider",
    census=True,
)
HOURLY_TRENDS_SQL = _summary_sql(
    f"pickup_hour, provider, count(*) AS trip_count, {_F} / 100.0 AS avg_fare_amount",
    "pickup_hour, provider",
    census=False,
)
PROVIDER_SUMMARY_SQL = _summary_sql(
    f"provider, count(*) AS trip_count, {_D} / 100.0 AS avg_trip_distance, {_F} / 100.0 AS avg_fare_amount, "
    f"{_R2} AS fare_per_mile",
    "provider",
    census=False,
)
PROVIDER_PREFERENCE_BY_WEALTH_SQL = _summary_sql(
    "PURegion, provider, count(*) AS trip_count", "PURegion, provider", census=True
)
PAYMENT_TYPE_SUMMARY_SQL = _summary_sql(
    f"payment_type, count(*) AS trip_count, {_F} / 100.0 AS avg_fare_amount", "payment_type", census=False
)
FARE_PER_MILE_VS_PROPERTY_VALUE_SQL = _summary_sql(
    f"PURegion, provider, {_R2} AS fare_per_mile", "PURegion, provider", census=True
)
POPULATION_DENSITY_VS_TRIP_VOLUME_SQL = _summary_sql(
    "PURegion, count(*) AS trip_count", "PURegion", census=True
)
ZONE_DRILLDOWN_SQL = (
    "SELECT * FROM (" + ZONE_SUMMARY_SQL + ") WHERE PUZone = 'Upper West Side North' ORDER BY provider"
)
SUMMARY_SORTED_PREVIEW_SQL = (
    "SELECT * FROM (" + ZONE_SUMMARY_SQL + ") ORDER BY PURegion NULLS FIRST, PUZone NULLS FIRST, "
    "provider NULLS FIRST LIMIT 10"
)
STAGE_ROW_COUNTS_SQL = _with(*_SCOPED_CHAIN) + """
SELECT 'taxi_raw' AS stage, (SELECT count(*) FROM taxi_trips) AS row_count
UNION ALL SELECT 'taxi_projected', (SELECT count(*) FROM taxi_trips)
UNION ALL SELECT 'taxi_zoned', (SELECT count(*) FROM taxi_zoned)
UNION ALL SELECT 'taxi_cleaned', (SELECT count(*) FROM taxi_cleaned)
UNION ALL SELECT 'ridehail_raw', (SELECT count(*) FROM ridehail_trips)
UNION ALL SELECT 'ridehail_licensee', (SELECT count(*) FROM ridehail_trips WHERE hvfhs_license_num = 'HV0003')
UNION ALL SELECT 'ridehail_zoned', (SELECT count(*) FROM ridehail_zoned)
UNION ALL SELECT 'ridehail_cleaned', (SELECT count(*) FROM ridehail_cleaned)
UNION ALL SELECT 'unified', (SELECT count(*) FROM unified)
UNION ALL SELECT 'scoped', (SELECT count(*) FROM scoped)"""
