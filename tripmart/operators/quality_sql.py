"""Reference SQL (DuckDB dialect) for the data-quality reports.

Each statement runs over the input tables registered as views under their
own names; the tests compare it with the Spark job's result.
"""

from __future__ import annotations

from tripmart.operators.study_sql import LOOKUP_CTE, _nan

# Raw columns of the two feeds and whether each is floating point.
TAXI_COLUMNS = (
    ("VendorID", "int"), ("tpep_pickup_datetime", "time"), ("tpep_dropoff_datetime", "time"),
    ("passenger_count", "float"), ("trip_distance", "float"), ("RatecodeID", "float"),
    ("store_and_fwd_flag", "text"), ("PULocationID", "int"), ("DOLocationID", "int"), ("payment_type", "int"),
    ("fare_amount", "float"), ("extra", "float"), ("mta_tax", "float"), ("tip_amount", "float"),
    ("tolls_amount", "float"), ("improvement_surcharge", "float"), ("total_amount", "float"),
    ("congestion_surcharge", "float"), ("airport_fee", "float"), ("source_month", "text"),
)
RIDEHAIL_COLUMNS = (
    ("hvfhs_license_num", "text"), ("dispatching_base_num", "text"), ("originating_base_num", "text"),
    ("request_datetime", "time"), ("on_scene_datetime", "time"), ("pickup_datetime", "time"),
    ("dropoff_datetime", "time"), ("PULocationID", "int"), ("DOLocationID", "int"), ("trip_miles", "float"),
    ("trip_time", "int"), ("base_passenger_fare", "float"), ("tolls", "float"), ("bcf", "float"),
    ("sales_tax", "float"), ("congestion_surcharge", "float"), ("airport_fee", "float"), ("tips", "float"),
    ("driver_pay", "float"), ("shared_request_flag", "text"), ("shared_match_flag", "text"),
    ("access_a_ride_flag", "text"), ("wav_request_flag", "text"), ("wav_match_flag", "text"),
    ("source_month", "text"),
)

SCHEMA_DRIFT_REPORT_SQL = """
WITH fs AS (SELECT DISTINCT feed, source_month, column_name, type_name FROM file_schemas),
first_month AS (SELECT feed, min(source_month) AS ref_month FROM fs GROUP BY feed),
ref AS (SELECT fs.feed, fs.column_name AS ref_name, fs.type_name AS reference_type
        FROM fs JOIN first_month f ON fs.feed = f.feed AND fs.source_month = f.ref_month),
later AS (SELECT fs.* FROM fs JOIN first_month f ON fs.feed = f.feed WHERE fs.source_month > f.ref_month),
months AS (SELECT DISTINCT feed, source_month FROM later),
expected AS (SELECT m.feed, m.source_month, r.ref_name, r.reference_type FROM months m JOIN ref r ON m.feed = r.feed),
pairs AS (
  SELECT coalesce(e.feed, a.feed) AS feed, coalesce(e.source_month, a.source_month) AS source_month,
         e.ref_name, e.reference_type, a.column_name, a.type_name
  FROM expected e FULL JOIN later a
    ON e.feed = a.feed AND e.source_month = a.source_month AND lower(e.ref_name) = lower(a.column_name))
SELECT feed, source_month, column_name, 'extra' AS kind, reference_type, type_name AS month_type
  FROM pairs WHERE ref_name IS NULL
UNION ALL SELECT feed, source_month, ref_name, 'missing', reference_type, type_name FROM pairs WHERE column_name IS NULL
UNION ALL SELECT feed, source_month, column_name, 'name_case', reference_type, type_name FROM pairs
  WHERE ref_name IS NOT NULL AND column_name IS NOT NULL AND ref_name <> column_name
UNION ALL SELECT feed, source_month, column_name, 'type', reference_type, type_name FROM pairs
  WHERE ref_name IS NOT NULL AND column_name IS NOT NULL AND reference_type <> type_name
"""

_NAMED = "named AS (SELECT location_id FROM lookup WHERE Borough IS NOT NULL AND Zone IS NOT NULL)"
_ZONES_OK = (
    "coalesce(t.PULocationID IN (SELECT location_id FROM named), false) "
    "AND coalesce(t.DOLocationID IN (SELECT location_id FROM named), false)"
)


def _reasons(rules: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in rules)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


_TAXI_REASONS = _reasons(
    [
        (
            "missing",
            "NOT (t.tpep_pickup_datetime IS NOT NULL AND t.tpep_dropoff_datetime IS NOT NULL "
            f"AND t.passenger_count IS NOT NULL AND NOT {_nan('t.passenger_count')} "
            f"AND t.trip_distance IS NOT NULL AND NOT {_nan('t.trip_distance')} "
            f"AND t.fare_amount IS NOT NULL AND NOT {_nan('t.fare_amount')} AND t.payment_type IS NOT NULL)",
        ),
        ("unknown_zone", f"NOT ({_ZONES_OK})"),
        ("passengers", f"t.passenger_count <= 0 AND NOT {_nan('t.passenger_count')}"),
        ("distance", f"t.trip_distance <= 0 AND NOT {_nan('t.trip_distance')}"),
        ("fare", f"t.fare_amount <= 0 AND NOT {_nan('t.fare_amount')}"),
        ("payment_code", "t.payment_type NOT IN (1, 2, 3, 4, 5, 6)"),
    ]
)
TAXI_VALIDATION_QUARANTINE_SQL = (
    f"WITH {LOOKUP_CTE}, {_NAMED}, v AS (SELECT t.*, {_TAXI_REASONS} AS reasons FROM taxi_trips t) "
    "SELECT * FROM v WHERE len(reasons) > 0"
)

_RIDE_REASONS = _reasons(
    [
        ("license_code", "NOT coalesce(t.hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005'), false)"),
        (
            "missing",
            "NOT (t.pickup_datetime IS NOT NULL AND t.dropoff_datetime IS NOT NULL "
            f"AND t.trip_miles IS NOT NULL AND NOT {_nan('t.trip_miles')} "
            f"AND t.base_passenger_fare IS NOT NULL AND NOT {_nan('t.base_passenger_fare')})",
        ),
        ("unknown_zone", f"NOT ({_ZONES_OK})"),
        ("distance", f"t.trip_miles <= 0 AND NOT {_nan('t.trip_miles')}"),
        ("fare", f"t.base_passenger_fare <= 0 AND NOT {_nan('t.base_passenger_fare')}"),
    ]
)
RIDEHAIL_VALIDATION_QUARANTINE_SQL = (
    f"WITH {LOOKUP_CTE}, {_NAMED}, v AS (SELECT t.*, {_RIDE_REASONS} AS reasons FROM ridehail_trips t) "
    "SELECT * FROM v WHERE len(reasons) > 0"
)

DUPLICATE_TRIP_REPORT_SQL = """
SELECT feed, source_month, sum(c)::BIGINT AS row_count, count(*)::BIGINT AS distinct_count,
       (sum(c) - count(*))::BIGINT AS extra_copies
FROM (SELECT 'taxi' AS feed, source_month, c FROM (SELECT *, count(*) AS c FROM taxi_trips GROUP BY ALL)
      UNION ALL
      SELECT 'ridehail', source_month, c FROM (SELECT *, count(*) AS c FROM ridehail_trips GROUP BY ALL))
GROUP BY feed, source_month
"""

DEDUPLICATE_TAXI_TRIPS_SQL = "SELECT DISTINCT * FROM taxi_trips"

LATE_ROW_REPORT_SQL = """
SELECT feed, source_month, pickup_month, count(*) AS row_count FROM (
  SELECT 'taxi' AS feed, source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM taxi_trips
  UNION ALL
  SELECT 'ridehail', source_month, strftime(pickup_datetime, '%Y-%m') FROM ridehail_trips)
WHERE pickup_month IS NULL OR pickup_month <> source_month
GROUP BY ALL
"""


def _profile_select(feed: str, table: str, cols) -> str:
    parts = []
    for name, kind in cols:
        c = f'"{name}"'
        if kind == "float":
            nan = f"count(*) FILTER (WHERE {_nan(c)})"
            zero = f"count(*) FILTER (WHERE {c} = 0 AND NOT {_nan(c)})"
            neg = f"count(*) FILTER (WHERE {c} < 0 AND NOT {_nan(c)})"
        elif kind == "int":
            nan, zero, neg = "0", f"count(*) FILTER (WHERE {c} = 0)", f"count(*) FILTER (WHERE {c} < 0)"
        else:
            nan = zero = neg = "0"
        parts.append(
            f"SELECT '{feed}' AS feed, '{name}' AS column_name, count(*)::BIGINT AS row_count, "
            f"(count(*) - count({c}))::BIGINT AS null_count, ({nan})::BIGINT AS nan_count, "
            f"({zero})::BIGINT AS zero_count, ({neg})::BIGINT AS negative_count, "
            f"count(DISTINCT {c})::BIGINT AS distinct_count FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = (
    _profile_select("taxi", "taxi_trips", TAXI_COLUMNS)
    + "\nUNION ALL "
    + _profile_select("ridehail", "ridehail_trips", RIDEHAIL_COLUMNS)
)

UNKNOWN_ZONE_REPORT_SQL = f"""
WITH {LOOKUP_CTE},
ends AS (
  SELECT 'taxi' AS feed, 'pickup' AS trip_end, PULocationID AS location_id FROM taxi_trips
  UNION ALL SELECT 'taxi', 'dropoff', DOLocationID FROM taxi_trips
  UNION ALL SELECT 'ridehail', 'pickup', PULocationID FROM ridehail_trips
  UNION ALL SELECT 'ridehail', 'dropoff', DOLocationID FROM ridehail_trips)
SELECT e.feed, e.trip_end, e.location_id, l.location_id IS NOT NULL AS in_lookup, count(*)::BIGINT AS row_count
FROM ends e LEFT JOIN lookup l ON e.location_id = l.location_id
WHERE l.Zone IS NULL
GROUP BY ALL
"""
