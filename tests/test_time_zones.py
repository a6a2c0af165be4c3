"""Trip times are wall-clock values: results must not depend on the session time zone."""

from __future__ import annotations

import pytest

from oracle import check_against_sql
from tripmart.operators import analysis_sql as A
from tripmart.operators import study_sql as P
from tripmart.plans import analysis_jobs as AJ
from tripmart.plans import study_jobs as J


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "job,sql",
    [
        (J.hourly_trends, P.HOURLY_TRENDS_SQL),
        (J.monthly_region_trends, P.MONTHLY_REGION_TRENDS_SQL),
        (AJ.hourly_zone_demand_grid, A.HOURLY_ZONE_DEMAND_GRID_SQL),
        (AJ.rolling_7day_trips, A.ROLLING_7DAY_TRIPS_SQL),
        (AJ.ridehail_wait_times, A.RIDEHAIL_WAIT_TIMES_SQL),
    ],
)
def test_daylight_saving_zone_changes_nothing(new_york, sf001, job, sql):
    check_against_sql(job(new_york, sf001), sql, sf001, rel=1e-7)
