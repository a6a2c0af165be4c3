"""Each pipeline job against its reference SQL run in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from oracle import check_against_sql
from tripmart.operators import study_sql as S
from tripmart.plans import study_jobs as J

CASES = [
    ("project_taxi_columns", S.PROJECT_TAXI_COLUMNS_SQL, 1e-9),
    ("filter_ridehail_licensee", S.FILTER_RIDEHAIL_LICENSEE_SQL, 1e-9),
    ("join_taxi_zones", S.JOIN_TAXI_ZONES_SQL, 1e-9),
    ("join_ridehail_zones", S.JOIN_RIDEHAIL_ZONES_SQL, 1e-9),
    ("clean_taxi_trips", S.CLEAN_TAXI_TRIPS_SQL, 1e-9),
    ("clean_ridehail_trips", S.CLEAN_RIDEHAIL_TRIPS_SQL, 1e-9),
    ("unify_feeds", S.UNIFY_FEEDS_SQL, 1e-9),
    ("zone_dimension", S.ZONE_DIMENSION_SQL, 1e-7),
    ("scope_manhattan_trips", S.SCOPE_MANHATTAN_TRIPS_SQL, 1e-7),
    ("region_census", S.REGION_CENSUS_SQL, 1e-9),
    ("zone_summary", S.ZONE_SUMMARY_SQL, 1e-7),
    ("region_summary", S.REGION_SUMMARY_SQL, 1e-9),
    ("monthly_region_trends", S.MONTHLY_REGION_TRENDS_SQL, 1e-9),
    ("hourly_trends", S.HOURLY_TRENDS_SQL, 1e-9),
    ("provider_summary", S.PROVIDER_SUMMARY_SQL, 1e-9),
    ("provider_preference_by_wealth", S.PROVIDER_PREFERENCE_BY_WEALTH_SQL, 1e-9),
    ("payment_type_summary", S.PAYMENT_TYPE_SUMMARY_SQL, 1e-9),
    ("fare_per_mile_vs_property_value", S.FARE_PER_MILE_VS_PROPERTY_VALUE_SQL, 1e-9),
    ("population_density_vs_trip_volume", S.POPULATION_DENSITY_VS_TRIP_VOLUME_SQL, 1e-9),
    ("stage_row_counts", S.STAGE_ROW_COUNTS_SQL, 1e-9),
    ("zone_drilldown", S.ZONE_DRILLDOWN_SQL, 1e-7),
    ("summary_sorted_preview", S.SUMMARY_SORTED_PREVIEW_SQL, 1e-7),
]


@pytest.mark.parametrize("name,sql,rel", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, sql, rel):
    check_against_sql(getattr(J, name)(spark, sf001), sql, sf001, rel=rel)


@pytest.mark.parametrize("name,sql,rel", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, name, sql, rel):
    check_against_sql(getattr(J, name)(spark, odd), sql, odd, rel=rel)
