"""Analyses of scoped trips: flows, rankings, shares, trends, grids and profiles.

Each analysis first aggregates trips to a small table (zones, months, hours
or providers) with map-side partial aggregation; window functions then run
only over those aggregates, partitioned by region or provider, so no window
ever sorts the trips themselves.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_STUDY, StudyArea
from tripmart.functions.geometry import haversine_miles
from tripmart.functions.numeric import exact, half_up_quotient, round_half_up
from tripmart.functions.timecols import hour_start, seconds_between, year_month
from tripmart.sources.files import stored


def _count(name: str = "trip_count") -> Column:
    return F.count(F.lit(1)).alias(name)


def _mean_half_up(col: str) -> Column:
    s = F.sum(exact(col))
    n = F.count(exact(col))
    return F.when(n > 0, half_up_quotient(s, n.cast("decimal(20,0)"), 2))


def od_flow_matrix(scoped: DataFrame) -> DataFrame:
    """(PUZone, DOZone, provider, trip_count, total_fare_amount) over zone pairs with trips."""
    return scoped.groupBy("PUZone", "DOZone", "provider").agg(
        _count(), round_half_up(F.sum(exact("fare_amount")), 2).alias("total_fare_amount")
    )


def top_routes_per_region(scoped: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest (PUZone, DOZone) pairs of each pickup region, ties broken by zone names."""
    pairs = scoped.groupBy("PURegion", "PUZone", "DOZone").agg(_count())
    w = Window.partitionBy("PURegion").orderBy(F.desc("trip_count"), F.asc("PUZone"), F.asc("DOZone"))
    ranked = pairs.withColumn("route_rank", F.row_number().over(w))
    return ranked.where(F.col("route_rank") <= k).select(
        "PURegion", F.col("route_rank").cast("int"), "PUZone", "DOZone", "trip_count"
    )


def zone_rank_within_region(scoped: DataFrame) -> DataFrame:
    """Pickup zones by trip count, dense-ranked within their region (largest first)."""
    zones = scoped.groupBy("PURegion", "PUZone").agg(_count())
    w = Window.partitionBy("PURegion").orderBy(F.desc("trip_count"))
    return zones.select("PURegion", "PUZone", "trip_count", F.dense_rank().over(w).cast("int").alias("zone_rank"))


def _with_month(scoped: DataFrame) -> DataFrame:
    return scoped.withColumn("year_month", year_month("tpep_pickup_datetime"))


def monthly_provider_share(scoped: DataFrame) -> DataFrame:
    """Each provider's share of the trips of its pickup region and month."""
    counts = _with_month(scoped).groupBy("PURegion", "year_month", "provider").agg(_count())
    w = Window.partitionBy("PURegion", "year_month")
    return counts.withColumn("trip_share", F.col("trip_count") / F.sum("trip_count").over(w))


def month_over_month_growth(scoped: DataFrame) -> DataFrame:
    """Monthly trips per region and provider with the previous calendar month's count and growth."""
    counts = stored(_with_month(scoped).groupBy("PURegion", "provider", "year_month").agg(_count()), "monthly-trips")
    prev_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), 1), "yyyy-MM")
    prev = counts.select(
        "PURegion", "provider", prev_month.alias("year_month"), F.col("trip_count").alias("prev_trip_count")
    )
    joined = counts.join(prev, ["PURegion", "provider", "year_month"], "left")
    growth = (F.col("trip_count") - F.col("prev_trip_count")) / F.col("prev_trip_count")
    return joined.select("PURegion", "provider", "year_month", "trip_count", "prev_trip_count", growth.alias("growth"))


def rolling_7day_trips(scoped: DataFrame, study: StudyArea = DEFAULT_STUDY) -> DataFrame:
    """Daily trips per pickup region for every date of the year (0 when none) and a trailing 7-day sum."""
    daily = stored(scoped.groupBy("PURegion", F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(_count()), "daily-trips")
    first = F.to_date(F.lit(f"{study.year:04d}-01-01"))
    last = F.to_date(F.lit(f"{study.year:04d}-12-31"))
    grid = (
        daily.select("PURegion")
        .distinct()
        .select("PURegion", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("pickup_date"))
    )
    filled = grid.join(daily, ["PURegion", "pickup_date"], "left").select(
        "PURegion", "pickup_date", F.coalesce(F.col("trip_count"), F.lit(0)).cast("bigint").alias("trip_count")
    )
    w = Window.partitionBy("PURegion").orderBy("pickup_date").rowsBetween(-6, 0)
    return filled.withColumn("trips_7d", F.sum("trip_count").over(w).cast("bigint"))


def hourly_zone_demand_grid(
    scoped: DataFrame, zones: DataFrame, providers: tuple[str, ...] = ("taxi", "uber"), study: StudyArea = DEFAULT_STUDY
) -> DataFrame:
    """Pickups for every (zone, provider, hour of the year), zero-filled."""
    hour = hour_start("tpep_pickup_datetime")
    counts = scoped.groupBy("PUZone", "provider", hour.alias("pickup_hour_start")).agg(_count("pickups"))
    start = F.lit(study.year_start).cast("timestamp_ntz")
    end = F.lit(f"{study.year:04d}-12-31 23:00:00").cast("timestamp_ntz")
    grid = zones.select(
        F.col("zone").alias("PUZone"),
        F.explode(F.array(*[F.lit(p) for p in providers])).alias("provider"),
    ).select("PUZone", "provider", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("pickup_hour_start"))
    return grid.join(counts, ["PUZone", "provider", "pickup_hour_start"], "left").select(
        "PUZone", "provider", "pickup_hour_start", F.coalesce(F.col("pickups"), F.lit(0)).cast("bigint").alias("pickups")
    )


def trip_count_cube(scoped: DataFrame) -> DataFrame:
    """Trips and mean fare for every subset of (PURegion, provider, year_month), with subtotals.

    Trips are first summed to the finest grain (one row per region, provider
    and month, with exact fare sums), and the cube's eight groupings expand
    only that small table rather than every trip.
    """
    fine = _with_month(scoped).groupBy("PURegion", "provider", "year_month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(exact("fare_amount")).alias("_fare"), F.count(exact("fare_amount")).alias("_fare_n")
    )
    cube = fine.cube("PURegion", "provider", "year_month").agg(
        F.sum("_n").alias("trip_count"),
        F.sum("_fare").alias("_fare"),
        F.sum("_fare_n").alias("_fare_n"),
        F.grouping_id().alias("_gid"),
    )
    mean = F.when(F.col("_fare_n") > 0, half_up_quotient(F.col("_fare"), F.col("_fare_n").cast("decimal(20,0)"), 2))
    return cube.select(
        "PURegion",
        "provider",
        "year_month",
        F.bit_count("_gid").cast("int").alias("grouping_level"),
        F.col("trip_count").cast("bigint"),
        mean.alias("avg_fare_amount"),
    )


def monthly_provider_pivot(scoped: DataFrame, providers: tuple[str, ...] = ("taxi", "uber")) -> DataFrame:
    """Region by month, one trip-count column per provider, and their total."""
    pivoted = _with_month(scoped).groupBy("PURegion", "year_month").pivot("provider", list(providers)).count()
    cols = [F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias(f"{p}_trips") for p in providers]
    out = pivoted.select("PURegion", "year_month", *cols)
    total = sum((F.col(f"{p}_trips") for p in providers), F.lit(0)).cast("bigint")
    return out.withColumn("total_trips", total)


def trip_speed_by_hour(scoped: DataFrame) -> DataFrame:
    """Distance over elapsed time per pickup hour and provider, for trips that end after they start."""
    secs = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    moving = scoped.where(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
    agg = moving.groupBy(F.hour("tpep_pickup_datetime").alias("pickup_hour"), "provider").agg(
        _count(), F.sum(exact("trip_distance")).alias("_miles"), F.sum(secs).alias("_secs")
    )
    speed = F.col("_miles").cast("double") * F.lit(3600.0) / F.col("_secs").cast("double")
    return agg.select(F.col("pickup_hour").cast("int"), "provider", "trip_count", speed.alias("avg_speed_mph"))


def trip_distance_histogram(scoped: DataFrame, last_bin: int = 20) -> DataFrame:
    """One-mile distance bins per provider (the last bin open-ended) with the cumulative share."""
    b = F.least(F.floor("trip_distance"), F.lit(last_bin)).cast("int")
    bins = scoped.groupBy("provider", b.alias("bin_start")).agg(_count())
    upto = Window.partitionBy("provider").orderBy("bin_start").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("provider")
    return bins.withColumn("cumulative_share", F.sum("trip_count").over(upto) / F.sum("trip_count").over(whole))


def weekdays_in_year(year: int) -> dict[int, int]:
    """Number of dates of each ISO weekday (1 Monday .. 7 Sunday) in the year."""
    counts = {d: 0 for d in range(1, 8)}
    for month in range(1, 13):
        for day in range(1, calendar.monthrange(year, month)[1] + 1):
            counts[dt.date(year, month, day).isoweekday()] += 1
    return counts


def weekday_hour_profile(scoped: DataFrame, study: StudyArea = DEFAULT_STUDY) -> DataFrame:
    """Trips per ISO weekday, pickup hour and provider, and their mean per date of that weekday."""
    dow = (F.weekday("tpep_pickup_datetime") + 1).cast("int")
    counts = scoped.groupBy(dow.alias("day_of_week"), F.hour("tpep_pickup_datetime").alias("pickup_hour"), "provider").agg(
        _count()
    )
    days = weekdays_in_year(study.year)
    per_day = F.create_map(*[F.lit(x) for d, n in days.items() for x in (d, n)])
    return counts.select(
        "day_of_week",
        F.col("pickup_hour").cast("int"),
        "provider",
        "trip_count",
        (F.col("trip_count") / per_day[F.col("day_of_week")]).alias("avg_per_day"),
    )


def zone_circuity(scoped: DataFrame) -> DataFrame:
    """Mean reported distance against the centroid-to-centroid great-circle distance per zone pair."""
    # A zone's coordinates are fixed by the zone dimension, so grouping by them adds no groups.
    pairs = (
        scoped.where(F.col("PUZone") != F.col("DOZone"))
        .groupBy("PUZone", "DOZone", F.col("PULat").alias("_plat"), F.col("PULon").alias("_plon"),
                 F.col("DOLat").alias("_dlat"), F.col("DOLon").alias("_dlon"))
        .agg(_count(), F.sum(exact("trip_distance")).alias("_dist"))
    )
    straight = haversine_miles(F.col("_plat"), F.col("_plon"), F.col("_dlat"), F.col("_dlon"))
    avg = F.col("_dist").cast("double") / F.col("trip_count")
    out = pairs.select("PUZone", "DOZone", "trip_count", straight.alias("straight_miles"), avg.alias("avg_trip_distance"))
    return out.withColumn(
        "circuity", F.when(F.col("straight_miles") != 0, F.col("avg_trip_distance") / F.col("straight_miles"))
    )


def _pearson(x: str, y: str) -> Column:
    """Pearson correlation; NULL for fewer than two rows or if x or y is the same in all of them."""
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
    # Spark works out F.corr before any condition on it, and stops at a variance of 0.
    return F.when(ok, F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y)))


def region_wealth_correlation(fare_vs_value: DataFrame, preference: DataFrame) -> DataFrame:
    """Per provider: Pearson correlations of fare per mile with property value and of trips with density.

    Both inputs are per (PURegion, provider) with census columns; only
    regions with both census values take part.
    """
    pref = preference.select("PURegion", "provider", "trip_count")
    both = fare_vs_value.join(pref, ["PURegion", "provider"]).where(
        F.col("aprox_property_value").isNotNull() & F.col("population_density").isNotNull()
    )
    both = both.select(
        "provider",
        F.col("fare_per_mile").cast("double").alias("x1"),
        F.col("aprox_property_value").cast("double").alias("y1"),
        F.col("trip_count").cast("double").alias("x2"),
        F.col("population_density").cast("double").alias("y2"),
    )
    return both.groupBy("provider").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_regions"),
        _pearson("x1", "y1").alias("corr_fare_value"),
        _pearson("x2", "y2").alias("corr_trips_density"),
    )


def region_hour_provider_share(scoped: DataFrame) -> DataFrame:
    """Each provider's share of the pickups of its pickup region at each hour of the day.

    Shows whether the split between taxis and ride-hail in a region (and so
    its link to regional wealth) holds around the clock or only at some hours.
    """
    counts = scoped.groupBy("PURegion", F.hour("tpep_pickup_datetime").cast("int").alias("pickup_hour"), "provider").agg(
        _count()
    )
    w = Window.partitionBy("PURegion", "pickup_hour")
    return counts.withColumn("trip_share", F.col("trip_count") / F.sum("trip_count").over(w))
