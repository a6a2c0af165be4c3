"""Reference SQL (DuckDB dialect) for the final sink content of the streaming jobs."""

from __future__ import annotations

from tripmart.operators.study_sql import SCOPE_MANHATTAN_TRIPS_SQL, _TRIP_CHAIN, _with

STREAM_ZONE_WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
       PULocationID, count(*) AS pickups
FROM ridehail_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""

STREAM_PROVIDER_HOURLY_FARES_SQL = _with(*_TRIP_CHAIN) + """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, provider, count(*) AS trip_count,
       CAST(round(sum(CAST(fare_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS fare_total
FROM unified GROUP BY ALL"""

STREAM_DEDUP_TRIPS_SQL = "SELECT DISTINCT * FROM taxi_trips"

STREAM_SCOPED_TRIP_SINK_SQL = SCOPE_MANHATTAN_TRIPS_SQL
