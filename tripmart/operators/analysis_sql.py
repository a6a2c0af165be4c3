"""Reference SQL (DuckDB dialect) for the analyses of scoped trips and raw feeds.

Each statement runs over the input tables registered as views under their
own names; the tests compare it with the Spark job's result.
"""

from __future__ import annotations

from tripmart.operators.study_sql import (
    CENSUS_CTE,
    LOOKUP_CTE,
    _SCOPED_CHAIN,
    _nan,
    _with,
)

_SCOPED = _with(*_SCOPED_CHAIN)
_SCOPED_CENSUS = _with(*_SCOPED_CHAIN, CENSUS_CTE)


def _half_up_mean(col: str) -> str:
    """Exact mean of a double column rounded half away from zero to cents (NULL/NaN excluded)."""
    v = f"CASE WHEN NOT {_nan(col)} THEN CAST(CAST({col} AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END"
    return (
        f"CASE WHEN count({v}) > 0 THEN sign(sum({v})) * ((200 * abs(sum({v})) + count({v}) * 1000000) "
        f"// (2 * count({v}) * 1000000)) / 100.0 END"
    )


def _half_up_sum(expr: str) -> str:
    return f"CAST(round(sum(CAST({expr} AS DECIMAL(28,6))), 2) AS DOUBLE)"


OD_FLOW_MATRIX_SQL = _SCOPED + f"""
SELECT PUZone, DOZone, provider, count(*) AS trip_count, {_half_up_sum('fare_amount')} AS total_fare_amount
FROM scoped GROUP BY ALL"""

TOP_ROUTES_PER_REGION_SQL = _SCOPED + """
SELECT PURegion, route_rank, PUZone, DOZone, trip_count FROM (
  SELECT PURegion, PUZone, DOZone, trip_count,
         CAST(row_number() OVER (PARTITION BY PURegion ORDER BY trip_count DESC, PUZone, DOZone) AS INTEGER) AS route_rank
  FROM (SELECT PURegion, PUZone, DOZone, count(*) AS trip_count FROM scoped GROUP BY ALL))
WHERE route_rank <= 5"""

ZONE_RANK_WITHIN_REGION_SQL = _SCOPED + """
SELECT PURegion, PUZone, trip_count,
       CAST(dense_rank() OVER (PARTITION BY PURegion ORDER BY trip_count DESC) AS INTEGER) AS zone_rank
FROM (SELECT PURegion, PUZone, count(*) AS trip_count FROM scoped GROUP BY ALL)"""

MONTHLY_PROVIDER_SHARE_SQL = _SCOPED + """
SELECT PURegion, year_month, provider, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY PURegion, year_month) AS trip_share
FROM (SELECT PURegion, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, provider, count(*) AS trip_count
      FROM scoped GROUP BY ALL)"""

MONTH_OVER_MONTH_GROWTH_SQL = _SCOPED + """,
c AS (SELECT PURegion, provider, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trip_count
      FROM scoped GROUP BY ALL)
SELECT c.PURegion, c.provider, c.year_month, c.trip_count, p.trip_count AS prev_trip_count,
       (c.trip_count - p.trip_count) / p.trip_count AS growth
FROM c LEFT JOIN c p ON c.PURegion = p.PURegion AND c.provider = p.provider
  AND p.year_month = strftime(CAST(c.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

ROLLING_7DAY_TRIPS_SQL = _SCOPED + """,
daily AS (SELECT PURegion, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count
          FROM scoped GROUP BY ALL),
grid AS (SELECT r.PURegion, CAST(d.d AS DATE) AS pickup_date
         FROM (SELECT DISTINCT PURegion FROM daily) r,
              generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS d(d))
SELECT g.PURegion, g.pickup_date, CAST(coalesce(daily.trip_count, 0) AS BIGINT) AS trip_count,
       CAST(sum(coalesce(daily.trip_count, 0)) OVER (PARTITION BY g.PURegion ORDER BY g.pickup_date
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM grid g LEFT JOIN daily ON g.PURegion = daily.PURegion AND g.pickup_date = daily.pickup_date"""

HOURLY_ZONE_DEMAND_GRID_SQL = _SCOPED + """,
c AS (SELECT PUZone, provider, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n FROM scoped GROUP BY ALL),
grid AS (SELECT z.zone AS PUZone, p.provider, CAST(h.h AS TIMESTAMP) AS h
         FROM zone_dim z, (VALUES ('taxi'), ('uber')) p(provider),
              generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR) h(h))
SELECT grid.PUZone, grid.provider, grid.h AS pickup_hour_start, CAST(coalesce(c.n, 0) AS BIGINT) AS pickups
FROM grid LEFT JOIN c ON c.PUZone = grid.PUZone AND c.provider = grid.provider AND c.h = grid.h"""

TRIP_COUNT_CUBE_SQL = _SCOPED + f"""
SELECT PURegion, provider, year_month, CAST(bit_count(GROUPING(PURegion, provider, year_month)) AS INTEGER) AS grouping_level,
       count(*) AS trip_count, {_half_up_mean('fare_amount')} AS avg_fare_amount
FROM (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month FROM scoped)
GROUP BY CUBE (PURegion, provider, year_month)"""

MONTHLY_PROVIDER_PIVOT_SQL = _SCOPED + """
SELECT PURegion, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
       count(*) FILTER (WHERE provider = 'taxi') AS taxi_trips,
       count(*) FILTER (WHERE provider = 'uber') AS uber_trips,
       count(*) FILTER (WHERE provider IN ('taxi', 'uber')) AS total_trips
FROM scoped GROUP BY ALL"""

TRIP_SPEED_BY_HOUR_SQL = _SCOPED + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, provider, count(*) AS trip_count,
       sum(trip_distance) / (sum(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0) AS avg_speed_mph
FROM scoped WHERE tpep_dropoff_datetime > tpep_pickup_datetime GROUP BY ALL"""

TRIP_DISTANCE_HISTOGRAM_SQL = _SCOPED + """
SELECT provider, bin_start, trip_count,
       sum(trip_count) OVER (PARTITION BY provider ORDER BY bin_start) / sum(trip_count) OVER (PARTITION BY provider)
         AS cumulative_share
FROM (SELECT provider, CAST(least(floor(trip_distance), 20) AS INTEGER) AS bin_start, count(*) AS trip_count
      FROM scoped GROUP BY ALL)"""

WEEKDAY_HOUR_PROFILE_SQL = _SCOPED + """,
days AS (SELECT CAST(isodow(d) AS INTEGER) AS day_of_week, count(*) AS n_days
         FROM generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY) g(d) GROUP BY 1),
c AS (SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
             CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, provider, count(*) AS trip_count
      FROM scoped GROUP BY ALL)
SELECT c.day_of_week, c.pickup_hour, c.provider, c.trip_count, c.trip_count / days.n_days AS avg_per_day
FROM c JOIN days ON c.day_of_week = days.day_of_week"""

ZONE_CIRCUITY_SQL = _SCOPED + """
SELECT PUZone, DOZone, count(*) AS trip_count,
       2 * 3958.8 * asin(least(1, sqrt(pow(sin(radians(any_value(DOLat) - any_value(PULat)) / 2), 2)
         + cos(radians(any_value(PULat))) * cos(radians(any_value(DOLat)))
           * pow(sin(radians(any_value(DOLon) - any_value(PULon)) / 2), 2)))) AS straight_miles,
       avg(trip_distance) AS avg_trip_distance,
       CASE WHEN straight_miles <> 0 THEN avg_trip_distance / straight_miles END AS circuity
FROM scoped WHERE PUZone <> DOZone GROUP BY PUZone, DOZone"""

REGION_WEALTH_CORRELATION_SQL = _SCOPED_CENSUS + """,
g AS (SELECT PURegion, provider, count(*) AS trip_count,
             sum(CAST(CAST(fare_amount AS DECIMAL(28,6)) * 1000000 AS HUGEINT)) AS f6,
             sum(CAST(CAST(trip_distance AS DECIMAL(28,6)) * 1000000 AS HUGEINT)) AS d6
      FROM scoped GROUP BY ALL),
r AS (SELECT g.provider, CASE WHEN d6 <> 0 THEN sign(f6) * ((200 * abs(f6) + d6) // (2 * d6)) / 100.0 END AS fpm,
             g.trip_count, c.aprox_property_value, c.population_density
      FROM g JOIN census c USING (PURegion)
      WHERE c.aprox_property_value IS NOT NULL AND c.population_density IS NOT NULL)
SELECT provider, count(*) AS n_regions,
       CASE WHEN count(*) >= 2 AND var_pop(fpm) > 0 AND var_pop(aprox_property_value) > 0
            THEN corr(fpm, aprox_property_value) END AS corr_fare_value,
       CASE WHEN count(*) >= 2 AND var_pop(trip_count) > 0 AND var_pop(population_density) > 0
            THEN corr(trip_count, population_density) END AS corr_trips_density
FROM r GROUP BY provider"""

RIDEHAIL_WAIT_TIMES_SQL = _with(LOOKUP_CTE) + """
SELECT r.hvfhs_license_num, l.Borough AS PUBorough, CAST(hour(r.pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trip_count, avg(epoch(r.pickup_datetime) - epoch(r.request_datetime)) AS avg_wait_seconds,
       CAST(max(epoch(r.pickup_datetime) - epoch(r.request_datetime)) AS BIGINT) AS max_wait_seconds
FROM ridehail_trips r LEFT JOIN lookup l ON r.PULocationID = l.location_id
WHERE r.request_datetime IS NOT NULL AND r.pickup_datetime >= TIMESTAMP '2023-01-01'
  AND r.pickup_datetime < TIMESTAMP '2024-01-01' AND r.pickup_datetime >= r.request_datetime
GROUP BY ALL"""

DRIVER_PAY_SHARE_SQL = f"""
SELECT hvfhs_license_num, source_month, count(*) AS trip_count,
       sum(driver_pay) / sum(base_passenger_fare) AS pay_share,
       count(*) FILTER (WHERE coalesce(tips > 0, false)) / count(*) AS tipped_share
FROM ridehail_trips
WHERE base_passenger_fare > 0 AND NOT {_nan('base_passenger_fare')} AND driver_pay IS NOT NULL
GROUP BY ALL"""

SHARED_RIDE_MATCH_RATE_SQL = """
SELECT hvfhs_license_num, strftime(request_datetime, '%Y-%m') AS year_month,
       count(*) FILTER (WHERE shared_request_flag = 'Y') AS shared_requests,
       count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS shared_matches,
       CASE WHEN shared_requests > 0 THEN shared_matches / shared_requests END AS match_rate
FROM ridehail_trips GROUP BY ALL"""

WAV_FULFILLMENT_RATE_SQL = _with(LOOKUP_CTE) + """
SELECT r.hvfhs_license_num, l.Borough AS PUBorough,
       count(*) FILTER (WHERE wav_request_flag = 'Y') AS wav_requests,
       count(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS wav_served,
       CASE WHEN wav_requests > 0 THEN wav_served / wav_requests END AS fulfillment_rate,
       count(*) FILTER (WHERE coalesce(wav_request_flag, '') <> 'Y' AND wav_match_flag = 'Y') AS unrequested_wav_trips
FROM ridehail_trips r LEFT JOIN lookup l ON r.PULocationID = l.location_id GROUP BY ALL"""

DISPATCHING_BASE_ACTIVITY_SQL = """
SELECT dispatching_base_num, count(*) AS trip_count, count(DISTINCT hvfhs_license_num) AS licence_count,
       count(DISTINCT PULocationID) AS pickup_zone_count, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup,
       count(*) FILTER (WHERE originating_base_num IS NOT NULL
                        AND originating_base_num IS DISTINCT FROM dispatching_base_num) AS other_origin_trips
FROM ridehail_trips GROUP BY ALL"""

TIP_RATE_BY_ZONE_SQL = _with(LOOKUP_CTE) + f"""
SELECT l.Borough AS PUBorough, l.Zone AS PUZone, count(*) AS card_trips,
       count(*) FILTER (WHERE t.tip_amount > 0) / count(*) AS tipped_share,
       sum(coalesce(t.tip_amount, 0)) / sum(t.fare_amount) AS tip_pct
FROM taxi_trips t JOIN lookup l ON t.PULocationID = l.location_id
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND t.tpep_pickup_datetime < TIMESTAMP '2024-01-01'
  AND t.tpep_dropoff_datetime >= TIMESTAMP '2023-01-01' AND t.tpep_dropoff_datetime < TIMESTAMP '2024-01-01'
  AND t.tpep_dropoff_datetime > t.tpep_pickup_datetime
  AND NOT {_nan('t.trip_distance')} AND NOT {_nan('t.fare_amount')}
  AND t.trip_distance > 0 AND t.fare_amount > 0 AND t.payment_type = 1
GROUP BY ALL"""

AIRPORT_TRIP_SUMMARY_SQL = _with(LOOKUP_CTE) + f""",
airports AS (SELECT location_id FROM lookup WHERE service_zone IN ('Airports', 'EWR')),
trips AS (
  SELECT 'taxi' AS feed, tpep_pickup_datetime AS pickup, PULocationID, DOLocationID, fare_amount AS fare, airport_fee
  FROM taxi_trips
  UNION ALL
  SELECT 'ridehail', pickup_datetime, PULocationID, DOLocationID, base_passenger_fare, airport_fee FROM ridehail_trips),
d AS (
  SELECT feed, strftime(pickup, '%Y-%m') AS year_month,
         CASE WHEN PULocationID IN (SELECT location_id FROM airports) THEN 'from_airport'
              WHEN DOLocationID IN (SELECT location_id FROM airports) THEN 'to_airport' END AS direction,
         fare, airport_fee
  FROM trips WHERE pickup >= TIMESTAMP '2023-01-01' AND pickup < TIMESTAMP '2024-01-01')
SELECT feed, year_month, direction, count(*) AS trip_count, {_half_up_mean('fare')} AS avg_fare,
       {_half_up_sum('coalesce(airport_fee, 0)')} AS airport_fee_total
FROM d WHERE direction IS NOT NULL GROUP BY ALL"""

CONGESTION_SURCHARGE_REVENUE_SQL = f"""
SELECT feed, source_month,
       count(*) FILTER (WHERE congestion_surcharge > 0 AND NOT {_nan('congestion_surcharge')}) AS trips_charged,
       {_half_up_sum('coalesce(congestion_surcharge, 0)')} AS surcharge_total
FROM (SELECT 'taxi' AS feed, source_month, congestion_surcharge FROM taxi_trips
      UNION ALL SELECT 'ridehail', source_month, congestion_surcharge FROM ridehail_trips)
GROUP BY ALL"""

MARKET_SHARE_BY_BOROUGH_SQL = _with(LOOKUP_CTE) + """,
trips AS (
  SELECT 'taxi' AS operator, tpep_pickup_datetime AS pickup, PULocationID FROM taxi_trips
  UNION ALL SELECT hvfhs_license_num, pickup_datetime, PULocationID FROM ridehail_trips),
c AS (
  SELECT l.Borough AS PUBorough, strftime(t.pickup, '%Y-%m') AS year_month, t.operator, count(*) AS trip_count
  FROM trips t JOIN lookup l ON t.PULocationID = l.location_id
  WHERE t.pickup >= TIMESTAMP '2023-01-01' AND t.pickup < TIMESTAMP '2024-01-01'
  GROUP BY ALL)
SELECT PUBorough, year_month, operator, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY PUBorough, year_month) AS share
FROM c"""

TRIP_DURATION_PERCENTILES_SQL = _SCOPED + """
SELECT PURegion, provider, count(*) AS trip_count,
       quantile_cont(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime), 0.5) AS p50_seconds,
       quantile_cont(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime), 0.9) AS p90_seconds
FROM scoped GROUP BY ALL"""

FARE_ANOMALY_FLAGS_SQL = _with(*_SCOPED_CHAIN[:3]) + """,
r AS (SELECT *, fare_amount / trip_distance AS ratio FROM taxi_cleaned),
m AS (SELECT PUBorough, median(ratio) AS m FROM r GROUP BY ALL),
d AS (SELECT r.PUBorough, median(abs(r.ratio - m.m)) AS d FROM r JOIN m USING (PUBorough) GROUP BY ALL)
SELECT r.*, CASE WHEN d.d <> 0 THEN abs(r.ratio - m.m) / d.d END AS score
FROM r JOIN m USING (PUBorough) JOIN d USING (PUBorough)
WHERE CASE WHEN d.d = 0 THEN abs(r.ratio - m.m) <> 0 ELSE abs(r.ratio - m.m) > 5 * d.d END"""

REGION_HOUR_PROVIDER_SHARE_SQL = _SCOPED + """
SELECT PURegion, pickup_hour, provider, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY PURegion, pickup_hour) AS trip_share
FROM (SELECT PURegion, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, provider, count(*) AS trip_count
      FROM scoped GROUP BY ALL)"""

LIKE_FOR_LIKE_FARE_GAP_SQL = _SCOPED + """,
cells AS (
  SELECT PURegion, count(*) FILTER (provider = 'uber') AS n, count(*) FILTER (provider = 'taxi') AS t,
         sum(fare_amount) FILTER (provider = 'uber') AS fares, avg(fare_amount) FILTER (provider = 'taxi') AS taxi_fare
  FROM scoped GROUP BY PURegion, PUZone, DOZone, hour(tpep_pickup_datetime)),
total AS (SELECT PURegion, sum(n) AS all_trips FROM cells GROUP BY ALL)
SELECT PURegion, CAST(sum(n) AS BIGINT) AS uber_trips, sum(n) / any_value(all_trips) AS matched_share,
       sum(fares) / sum(n) AS uber_avg_fare, sum(n * taxi_fare) / sum(n) AS taxi_avg_fare,
       sum(fares) / sum(n * taxi_fare) AS fare_ratio
FROM cells JOIN total USING (PURegion) WHERE n > 0 AND t > 0 GROUP BY PURegion"""

SURGE_TAXI_CHOICE_SQL = _SCOPED + """,
trips AS (SELECT *, date_trunc('hour', tpep_pickup_datetime) AS h FROM scoped),
slots AS (
  SELECT PURegion, dayofweek(h) AS dow, hour(h) AS hod, sum(fare_amount) / sum(trip_distance) AS usual
  FROM trips WHERE provider = 'uber' GROUP BY ALL),
hours AS (
  SELECT PURegion, h, count(*) FILTER (provider = 'taxi') AS taxi, count(*) FILTER (provider = 'uber') AS uber,
         sum(fare_amount) FILTER (provider = 'uber') / sum(trip_distance) FILTER (provider = 'uber') AS price
  FROM trips GROUP BY ALL)
SELECT x.PURegion, price >= 1.25 * usual AS surge, count(*) AS hour_count, CAST(sum(taxi) AS BIGINT) AS taxi_trips,
       CAST(sum(uber) AS BIGINT) AS uber_trips, sum(taxi) / (sum(taxi) + sum(uber)) AS taxi_share
FROM hours x JOIN slots s ON x.PURegion = s.PURegion AND dayofweek(h) = dow AND hour(h) = hod
WHERE uber > 0 GROUP BY ALL"""


def _cost(columns: str) -> str:
    return " + ".join(f"CASE WHEN {c} IS NULL OR {_nan(c)} THEN 0 ELSE {c} END" for c in columns.split())


RIDER_COST_BREAKDOWN_SQL = _with(LOOKUP_CTE) + f""",
trips AS (
  SELECT 'taxi' AS feed, PULocationID, fare_amount AS fare, trip_distance AS miles,
         {_cost('extra mta_tax improvement_surcharge congestion_surcharge airport_fee')} AS fees,
         {_cost('tolls_amount')} AS tolls, {_cost('tip_amount')} AS tips
  FROM taxi_trips
  UNION ALL
  SELECT 'ridehail', PULocationID, base_passenger_fare, trip_miles,
         {_cost('bcf sales_tax congestion_surcharge airport_fee')}, {_cost('tolls')}, {_cost('tips')}
  FROM ridehail_trips)
SELECT feed, Borough AS PUBorough, count(*) AS trip_count, avg(fare) AS avg_fare, avg(fees) AS avg_fees,
       avg(tolls) AS avg_tolls, avg(tips) AS avg_tips, avg(fare + fees + tolls + tips) AS avg_cost,
       sum(fare + fees + tolls + tips) / sum(miles) AS cost_per_mile
FROM trips JOIN lookup ON PULocationID = location_id
WHERE fare > 0 AND NOT {_nan('fare')} AND miles > 0 AND NOT {_nan('miles')} GROUP BY ALL"""

TRIPS_IN_PROGRESS_SQL = """
WITH trips AS (
  SELECT 'taxi' AS feed, tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM (SELECT DISTINCT * FROM taxi_trips)
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
  UNION ALL
  SELECT 'ridehail', pickup_datetime, dropoff_datetime FROM (SELECT DISTINCT * FROM ridehail_trips)
  WHERE dropoff_datetime > pickup_datetime
), hours AS (
  SELECT feed, unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR)) AS h
  FROM (SELECT DISTINCT feed FROM trips)
), busy AS (
  SELECT h.feed, h, s, e FROM hours h JOIN trips t ON h.feed = t.feed AND s < h + INTERVAL 1 HOUR AND e > h
), instants AS (SELECT DISTINCT feed, h, greatest(s, h) AS at FROM busy),
peaks AS (
  SELECT feed, h, max(n) AS peak FROM (
    SELECT i.feed, i.h, i.at, count(*) AS n FROM instants i JOIN busy b
    ON i.feed = b.feed AND i.h = b.h AND b.s <= i.at AND b.e > i.at GROUP BY ALL) GROUP BY ALL
)
SELECT feed, h AS hour_start, any_value(peak) AS peak_trips,
       sum(epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(s, h))) / 3600000000 AS mean_trips
FROM busy JOIN peaks USING (feed, h) GROUP BY ALL"""
