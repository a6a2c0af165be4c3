"""Analyses of the raw feeds: service levels, pay, shared and accessible rides, tips, airports, shares.

These read the raw trip tables directly, keep every licence as stored, and
join the zone lookup (broadcast when small) only where a borough or zone
name is needed, after filtering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import AIRPORT_SERVICE_ZONES, DEFAULT_STUDY, StudyArea
from tripmart.functions.numeric import exact, half_up_quotient, present, round_half_up
from tripmart.functions.timecols import in_range, seconds_between, year_month


def _count(name: str = "trip_count") -> Column:
    return F.count(F.lit(1)).alias(name)


def _count_if(cond: Column, name: str) -> Column:
    return F.count(F.when(cond, F.lit(1))).alias(name)


def _is_y(col: str) -> Column:
    return F.coalesce(F.col(col) == F.lit("Y"), F.lit(False))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _pickup_borough(df: DataFrame, lookup: DataFrame, zone: bool = False) -> DataFrame:
    """Left join of the pickup id's borough (and zone) name from the parsed lookup."""
    cols = [F.col("location_id").alias("_pu_id"), F.col("Borough").alias("PUBorough")]
    if zone:
        cols.append(F.col("Zone").alias("PUZone"))
    names = lookup.select(*cols)
    return df.join(names, df["PULocationID"] == names["_pu_id"], "left")


def ridehail_wait_times(ridehail: DataFrame, lookup: DataFrame, study: StudyArea = DEFAULT_STUDY) -> DataFrame:
    """Wait from request to pickup per licence, pickup borough and pickup hour."""
    kept = ridehail.where(
        F.col("request_datetime").isNotNull()
        & in_range("pickup_datetime", study.year_start, study.year_end)
        & (F.col("pickup_datetime") >= F.col("request_datetime"))
    ).select(
        "hvfhs_license_num",
        "PULocationID",
        F.hour("pickup_datetime").alias("pickup_hour"),
        seconds_between("request_datetime", "pickup_datetime").alias("_wait"),
    )
    named = _pickup_borough(kept, lookup)
    return named.groupBy("hvfhs_license_num", "PUBorough", "pickup_hour").agg(
        _count(), F.sum("_wait").alias("_sum"), F.max("_wait").cast("bigint").alias("max_wait_seconds")
    ).select(
        "hvfhs_license_num",
        "PUBorough",
        F.col("pickup_hour").cast("int"),
        "trip_count",
        (F.col("_sum").cast("double") / F.col("trip_count")).alias("avg_wait_seconds"),
        "max_wait_seconds",
    )


def driver_pay_share(ridehail: DataFrame) -> DataFrame:
    """Driver pay over passenger fare, and the share of tipped trips, per licence and file month."""
    kept = ridehail.where(present("base_passenger_fare") & (F.col("base_passenger_fare") > 0) & F.col("driver_pay").isNotNull())
    agg = kept.groupBy("hvfhs_license_num", "source_month").agg(
        _count(),
        F.sum(exact("driver_pay")).alias("_pay"),
        F.sum(exact("base_passenger_fare")).alias("_fare"),
        _count_if(F.coalesce(F.col("tips") > 0, F.lit(False)), "_tipped"),
    )
    return agg.select(
        "hvfhs_license_num",
        "source_month",
        "trip_count",
        _ratio(F.col("_pay"), F.col("_fare")).alias("pay_share"),
        (F.col("_tipped") / F.col("trip_count")).alias("tipped_share"),
    )


def shared_ride_match_rate(ridehail: DataFrame) -> DataFrame:
    """Shared-ride requests, matches and match rate per licence and request month."""
    agg = ridehail.groupBy("hvfhs_license_num", year_month("request_datetime").alias("year_month")).agg(
        _count_if(_is_y("shared_request_flag"), "shared_requests"),
        _count_if(_is_y("shared_request_flag") & _is_y("shared_match_flag"), "shared_matches"),
    )
    return agg.withColumn("match_rate", _ratio(F.col("shared_matches"), F.col("shared_requests")))


def wav_fulfillment_rate(ridehail: DataFrame, lookup: DataFrame) -> DataFrame:
    """Wheelchair-accessible requests, how many were served by one, per licence and pickup borough."""
    per_zone = ridehail.groupBy("hvfhs_license_num", "PULocationID").agg(
        _count_if(_is_y("wav_request_flag"), "wav_requests"),
        _count_if(_is_y("wav_request_flag") & _is_y("wav_match_flag"), "wav_served"),
        _count_if(~_is_y("wav_request_flag") & _is_y("wav_match_flag"), "unrequested_wav_trips"),
    )
    named = _pickup_borough(per_zone, lookup)
    agg = named.groupBy("hvfhs_license_num", "PUBorough").agg(
        F.sum("wav_requests").alias("wav_requests"),
        F.sum("wav_served").alias("wav_served"),
        F.sum("unrequested_wav_trips").alias("unrequested_wav_trips"),
    )
    return agg.select(
        "hvfhs_license_num",
        "PUBorough",
        F.col("wav_requests").cast("bigint"),
        F.col("wav_served").cast("bigint"),
        _ratio(F.col("wav_served"), F.col("wav_requests")).alias("fulfillment_rate"),
        F.col("unrequested_wav_trips").cast("bigint"),
    )


def dispatching_base_activity(ridehail: DataFrame) -> DataFrame:
    """Trips, licences, pickup zones, active period and trips from other bases per dispatching base."""
    other = F.col("originating_base_num").isNotNull() & ~F.col("originating_base_num").eqNullSafe(
        F.col("dispatching_base_num")
    )
    return ridehail.groupBy("dispatching_base_num").agg(
        _count(),
        F.countDistinct("hvfhs_license_num").alias("licence_count"),
        F.countDistinct("PULocationID").alias("pickup_zone_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        _count_if(other, "other_origin_trips"),
    )


def tip_rate_by_zone(taxi: DataFrame, lookup: DataFrame, study: StudyArea = DEFAULT_STUDY) -> DataFrame:
    """Share of valid card trips with a tip, and tips over fares, per pickup borough and zone."""
    valid = (
        in_range("tpep_pickup_datetime", study.year_start, study.year_end)
        & in_range("tpep_dropoff_datetime", study.year_start, study.year_end)
        & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
        & present("trip_distance")
        & present("fare_amount")
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
        & (F.col("payment_type") == 1)
    )
    tip = F.coalesce(exact("tip_amount"), F.lit(0).cast("decimal(28,6)"))
    per_zone = taxi.where(valid).groupBy("PULocationID").agg(
        _count("card_trips"),
        _count_if(F.coalesce(F.col("tip_amount") > 0, F.lit(False)), "_tipped"),
        F.sum(tip).alias("_tips"),
        F.sum(exact("fare_amount")).alias("_fares"),
    )
    names = lookup.select(F.col("location_id").alias("_pu_id"), F.col("Borough").alias("PUBorough"), F.col("Zone").alias("PUZone"))
    found = per_zone.join(names, per_zone["PULocationID"] == names["_pu_id"], "inner")
    agg = found.groupBy("PUBorough", "PUZone").agg(
        F.sum("card_trips").alias("card_trips"),
        F.sum("_tipped").alias("_tipped"),
        F.sum("_tips").alias("_tips"),
        F.sum("_fares").alias("_fares"),
    )
    return agg.select(
        "PUBorough",
        "PUZone",
        F.col("card_trips").cast("bigint"),
        (F.col("_tipped") / F.col("card_trips")).alias("tipped_share"),
        _ratio(F.col("_tips"), F.col("_fares")).alias("tip_pct"),
    )


def airport_trip_summary(
    feeds: dict[str, tuple[DataFrame, str, str]], lookup: DataFrame, study: StudyArea = DEFAULT_STUDY
) -> DataFrame:
    """Monthly trips from or to an airport zone per feed, with mean fare and airport fee total.

    feeds maps the feed name to (table, pickup column, fare column).
    """
    airports = lookup.where(F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES)).select(F.col("location_id"))
    parts = []
    for feed, (df, pickup, fare) in feeds.items():
        parts.append(
            df.where(in_range(pickup, study.year_start, study.year_end)).select(
                F.lit(feed).alias("feed"),
                year_month(pickup).alias("year_month"),
                "PULocationID",
                "DOLocationID",
                exact(fare).alias("_fare"),
                F.coalesce(exact("airport_fee"), F.lit(0).cast("decimal(28,6)")).alias("_fee"),
            )
        )
    trips = parts[0]
    for p in parts[1:]:
        trips = trips.unionByName(p)
    pu = airports.select(F.col("location_id").alias("_pu_air"))
    do = airports.select(F.col("location_id").alias("_do_air"))
    flagged = trips.join(pu, trips["PULocationID"] == pu["_pu_air"], "left").join(
        do, trips["DOLocationID"] == do["_do_air"], "left"
    )
    direction = F.when(F.col("_pu_air").isNotNull(), F.lit("from_airport")).when(
        F.col("_do_air").isNotNull(), F.lit("to_airport")
    )
    agg = (
        flagged.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .groupBy("feed", "year_month", "direction")
        .agg(_count(), F.sum("_fare").alias("_fare_sum"), F.count("_fare").alias("_fare_n"), F.sum("_fee").alias("_fee"))
    )
    return agg.select(
        "feed",
        "year_month",
        "direction",
        "trip_count",
        F.when(F.col("_fare_n") > 0, half_up_quotient(F.col("_fare_sum"), F.col("_fare_n").cast("decimal(20,0)"), 2)).alias(
            "avg_fare"
        ),
        round_half_up(F.col("_fee"), 2).alias("airport_fee_total"),
    )


def congestion_surcharge_revenue(feeds: dict[str, DataFrame]) -> DataFrame:
    """Trips charged and surcharge collected per feed and file month (refunds included)."""
    parts = []
    for feed, df in feeds.items():
        parts.append(
            df.groupBy("source_month")
            .agg(
                _count_if(F.coalesce(F.col("congestion_surcharge") > 0, F.lit(False)) & ~F.isnan("congestion_surcharge"), "trips_charged"),
                F.sum(F.coalesce(exact("congestion_surcharge"), F.lit(0).cast("decimal(28,6)"))).alias("_s"),
            )
            .select(F.lit(feed).alias("feed"), "source_month", "trips_charged", round_half_up(F.col("_s"), 2).alias("surcharge_total"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def market_share_by_borough(
    taxi: DataFrame, ridehail: DataFrame, lookup: DataFrame, study: StudyArea = DEFAULT_STUDY
) -> DataFrame:
    """Monthly share of pickups per operator (taxi or each ride-hail licence) in every borough."""
    t = taxi.where(in_range("tpep_pickup_datetime", study.year_start, study.year_end)).groupBy(
        "PULocationID", year_month("tpep_pickup_datetime").alias("year_month")
    ).agg(_count()).withColumn("operator", F.lit("taxi"))
    r = ridehail.where(in_range("pickup_datetime", study.year_start, study.year_end)).groupBy(
        "PULocationID", year_month("pickup_datetime").alias("year_month"), F.col("hvfhs_license_num").alias("operator")
    ).agg(_count())
    per_zone = t.unionByName(r)
    names = lookup.select(F.col("location_id").alias("_pu_id"), F.col("Borough").alias("PUBorough"))
    found = per_zone.join(names, per_zone["PULocationID"] == names["_pu_id"], "inner")
    counts = found.groupBy("PUBorough", "year_month", "operator").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
    w = Window.partitionBy("PUBorough", "year_month")
    return counts.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(w))
