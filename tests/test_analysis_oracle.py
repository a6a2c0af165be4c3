"""Analysis jobs against their reference SQL in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from oracle import check_against_sql
from tripmart.operators import analysis_sql as S
from tripmart.plans import analysis_jobs as J

NAMES = [
    "od_flow_matrix",
    "top_routes_per_region",
    "zone_rank_within_region",
    "monthly_provider_share",
    "month_over_month_growth",
    "rolling_7day_trips",
    "hourly_zone_demand_grid",
    "trip_count_cube",
    "monthly_provider_pivot",
    "trip_speed_by_hour",
    "trip_distance_histogram",
    "weekday_hour_profile",
    "zone_circuity",
    "region_wealth_correlation",
    "ridehail_wait_times",
    "driver_pay_share",
    "shared_ride_match_rate",
    "wav_fulfillment_rate",
    "dispatching_base_activity",
    "tip_rate_by_zone",
    "airport_trip_summary",
    "congestion_surcharge_revenue",
    "market_share_by_borough",
    "region_hour_provider_share",
    "like_for_like_fare_gap",
    "surge_taxi_choice",
    "rider_cost_breakdown",
    "trips_in_progress",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    check_against_sql(getattr(J, name)(spark, sf001), getattr(S, name.upper() + "_SQL"), sf001, rel=1e-7)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    check_against_sql(getattr(J, name)(spark, odd), getattr(S, name.upper() + "_SQL"), odd, rel=1e-7)


@pytest.mark.parametrize("name", ["trip_duration_percentiles", "fare_anomaly_flags"])
def test_order_statistics_match_sql(spark, sf001, name):
    check_against_sql(getattr(J, name)(spark, sf001), getattr(S, name.upper() + "_SQL"), sf001, rel=1e-9)
