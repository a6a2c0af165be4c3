"""Data-quality jobs against their reference SQL in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from oracle import check_against_sql
from tripmart.operators import quality_sql as S
from tripmart.plans import quality_jobs as J

CASES = [
    ("schema_drift_report", S.SCHEMA_DRIFT_REPORT_SQL),
    ("taxi_validation_quarantine", S.TAXI_VALIDATION_QUARANTINE_SQL),
    ("ridehail_validation_quarantine", S.RIDEHAIL_VALIDATION_QUARANTINE_SQL),
    ("duplicate_trip_report", S.DUPLICATE_TRIP_REPORT_SQL),
    ("deduplicate_taxi_trips", S.DEDUPLICATE_TAXI_TRIPS_SQL),
    ("late_row_report", S.LATE_ROW_REPORT_SQL),
    ("column_profile", S.COLUMN_PROFILE_SQL),
    ("unknown_zone_report", S.UNKNOWN_ZONE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, sql):
    check_against_sql(getattr(J, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, name, sql):
    check_against_sql(getattr(J, name)(spark, odd), sql, odd)


def test_quarantine_and_clean_rows_add_up(spark, sf001):
    from tripmart.plans import study_jobs as P
    from tripmart.sources.tables import read_table

    quarantined = J.taxi_validation_quarantine(spark, sf001).count()
    clean = P.clean_taxi_trips(spark, sf001).count()
    assert quarantined + clean == read_table(spark, sf001, "taxi_trips").count()
