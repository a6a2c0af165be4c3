"""What riders pay: like-for-like fares of both providers, choices when prices surge, and full trip cost.

Trips are summed once to small tables (zone pairs and hours, regions and
hours, zones), and everything else is worked out on those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numeric import exact
from tripmart.functions.timecols import hour_start

# An hour whose price is at least so many times its usual price is a surge.
SURGE = 1.25


def _per_provider(*sums: str) -> list[Column]:
    """Trips of both providers, and exact sums of the given columns, as <provider>_trips and <provider>_<column>."""
    out = []
    for provider in ("taxi", "uber"):
        mine = F.col("provider") == provider
        out.append(F.count_if(mine).alias(f"{provider}_trips"))
        out += [F.coalesce(F.sum(F.when(mine, exact(c))), F.lit(0)).cast("double").alias(f"{provider}_{c}") for c in sums]
    return out


def like_for_like_fare_gap(scoped: DataFrame) -> DataFrame:
    """Per pickup region, what ride-hail trips cost and what the same trips would have cost by taxi.

    Trips are the same if they share pickup zone, dropoff zone and hour of day.
    Only such cells with trips of both providers count; each cell's mean taxi
    fare weighs as much as its ride-hail trips.
    """
    hour = F.hour("tpep_pickup_datetime").alias("hour")
    cells = scoped.groupBy("PURegion", "PUZone", "DOZone", hour).agg(*_per_provider("fare_amount"))
    matched = (F.col("taxi_trips") > 0) & (F.col("uber_trips") > 0)
    by_taxi = F.col("uber_trips") * F.col("taxi_fare_amount") / F.col("taxi_trips")
    regions = cells.groupBy("PURegion").agg(
        F.sum("uber_trips").alias("all_trips"),
        *(F.sum(F.when(matched, c)).alias(n) for n, c in (("trips", F.col("uber_trips")), ("fares", F.col("uber_fare_amount")), ("by_taxi", by_taxi))),
    )
    return regions.where("trips > 0").select(
        "PURegion",
        F.col("trips").alias("uber_trips"),
        (F.col("trips") / F.col("all_trips")).alias("matched_share"),
        (F.col("fares") / F.col("trips")).alias("uber_avg_fare"),
        (F.col("by_taxi") / F.col("trips")).alias("taxi_avg_fare"),
        (F.col("fares") / F.col("by_taxi")).alias("fare_ratio"),
    )


def surge_taxi_choice(scoped: DataFrame, surge: float = SURGE) -> DataFrame:
    """Per pickup region, taxi and ride-hail trips in hours with high ride-hail prices and in all others.

    An hour's price per mile is compared with that of all hours of the same
    weekday and time of day in the region. Hours without a ride-hail trip have no price and are left out.
    """
    hours = scoped.groupBy("PURegion", hour_start("tpep_pickup_datetime").alias("hour_start")).agg(*_per_provider("fare_amount", "trip_distance"))
    same_slot = Window.partitionBy("PURegion", F.weekday("hour_start"), F.hour("hour_start"))
    price = F.try_divide("uber_fare_amount", "uber_trip_distance")
    usual = F.try_divide(F.sum("uber_fare_amount").over(same_slot), F.sum("uber_trip_distance").over(same_slot))
    priced = hours.withColumn("surge", price >= usual * surge).where("uber_trips > 0")
    sums = priced.groupBy("PURegion", "surge").agg(F.count("*").alias("hour_count"), F.sum("taxi_trips").alias("taxi_trips"), F.sum("uber_trips").alias("uber_trips"))
    return sums.withColumn("taxi_share", F.col("taxi_trips") / (F.col("taxi_trips") + F.col("uber_trips")))


# The columns that make up each part of a trip's cost, per feed.
COST_PARTS = {
    "taxi": {
        "distance": ("trip_distance",),
        "fare": ("fare_amount",),
        "fees": ("extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee"),
        "tolls": ("tolls_amount",),
        "tips": ("tip_amount",),
    },
    "ridehail": {
        "distance": ("trip_miles",),
        "fare": ("base_passenger_fare",),
        "fees": ("bcf", "sales_tax", "congestion_surcharge", "airport_fee"),
        "tolls": ("tolls",),
        "tips": ("tips",),
    },
}


def _total(columns: Sequence[str]) -> Column:
    """Sum of some columns, exact; NULL and NaN count as 0."""
    total = F.lit(0).cast("decimal(28,6)")
    for c in columns:
        total = total + F.coalesce(exact(c), F.lit(0))
    return total


def rider_cost_breakdown(feeds: dict[str, DataFrame], lookup: DataFrame) -> DataFrame:
    """Per feed and pickup borough, the mean fare, fees, tolls and tips of a trip, their sum, and the cost per mile.

    Trips need a fare and a distance above 0 and a pickup zone in the lookup.
    """
    sums = None
    for feed, rows in feeds.items():
        parts = COST_PARTS[feed]
        (fare,), (distance,) = parts["fare"], parts["distance"]
        valid = (exact(fare) > 0) & (exact(distance) > 0)
        per_zone = rows.where(valid).groupBy(F.lit(feed).alias("feed"), "PULocationID").agg(
            F.count("*").alias("n"), *(F.sum(_total(columns)).cast("double").alias(part) for part, columns in parts.items())
        )
        sums = per_zone if sums is None else sums.unionByName(per_zone)
    zones = lookup.select(F.col("location_id").alias("PULocationID"), F.col("Borough").alias("PUBorough"))
    boroughs = sums.join(zones, "PULocationID").groupBy("feed", "PUBorough").agg(*(F.sum(c).alias(c) for c in ("n", *COST_PARTS["taxi"])))
    cost = F.col("fare") + F.col("fees") + F.col("tolls") + F.col("tips")
    return boroughs.select(
        "feed",
        "PUBorough",
        F.col("n").alias("trip_count"),
        *((F.col(c) / F.col("n")).alias(f"avg_{c}") for c in ("fare", "fees", "tolls", "tips")),
        (cost / F.col("n")).alias("avg_cost"),
        (cost / F.col("distance")).alias("cost_per_mile"),
    )
