"""Runnable analysis jobs: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import analytics, approx, graph, market, occupancy, outliers, pricing, returns
from tripmart.operators.quality import deduplicate
from tripmart.operators.summaries import roll_up
from tripmart.plans.study import Study
from tripmart.sources.files import stored


def _study(spark: SparkSession, base_dir: str) -> Study:
    return Study.load(spark, base_dir)


# Over scoped trips -------------------------------------------------------------


def od_flow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and total fare between pickup and dropoff zones, per provider."""
    return analytics.od_flow_matrix(_study(spark, base_dir).scoped)


def top_routes_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five busiest zone pairs of each pickup region."""
    return analytics.top_routes_per_region(_study(spark, base_dir).scoped, 5)


def zone_rank_within_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup zones dense-ranked by trips within their region."""
    return analytics.zone_rank_within_region(_study(spark, base_dir).scoped)


def monthly_provider_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each provider's share of trips per pickup region and month."""
    return analytics.monthly_provider_share(_study(spark, base_dir).scoped)


def month_over_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly trips per region and provider against the previous month."""
    return analytics.month_over_month_growth(_study(spark, base_dir).scoped)


def rolling_7day_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trips per region with a trailing seven-day total."""
    s = _study(spark, base_dir)
    return analytics.rolling_7day_trips(s.scoped, s.study)


def hourly_zone_demand_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled pickups for every zone, provider and hour of the year."""
    s = _study(spark, base_dir)
    return analytics.hourly_zone_demand_grid(s.scoped, s.zone_dimension_for_join, study=s.study)


def trip_count_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and mean fare over every combination of region, provider and month."""
    return analytics.trip_count_cube(_study(spark, base_dir).scoped)


def monthly_provider_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region by month with one trip-count column per provider."""
    return analytics.monthly_provider_pivot(_study(spark, base_dir).scoped)


def trip_speed_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average travel speed by pickup hour and provider."""
    return analytics.trip_speed_by_hour(_study(spark, base_dir).scoped)


def trip_distance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-mile distance bins per provider with cumulative shares."""
    return analytics.trip_distance_histogram(_study(spark, base_dir).scoped)


def weekday_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average pickups per weekday and hour, per provider."""
    s = _study(spark, base_dir)
    return analytics.weekday_hour_profile(s.scoped, s.study)


def zone_circuity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported distance against straight-line centroid distance per zone pair."""
    return analytics.zone_circuity(_study(spark, base_dir).scoped)


def region_wealth_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per provider, correlation of fare per mile with property value and of trips with density."""
    s = _study(spark, base_dir)
    # Both summaries roll up the same small table.
    regions = stored(roll_up(s.trip_measures, ["PURegion", "provider"]), "region-measures")
    return analytics.region_wealth_correlation(
        s.summary("fare_per_mile_vs_property_value", regions), s.summary("provider_preference_by_wealth", regions)
    )


# Over raw feeds -----------------------------------------------------------------


def ridehail_wait_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride-hail waits from request to pickup by licence, pickup borough and hour."""
    s = _study(spark, base_dir)
    return market.ridehail_wait_times(s.tables.ridehail, s.zone_lookup, s.study)


def driver_pay_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of passenger fare paid to drivers, and tipped share, per licence and file month."""
    return market.driver_pay_share(_study(spark, base_dir).tables.ridehail)


def shared_ride_match_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared-ride requests and matches per licence and request month."""
    return market.shared_ride_match_rate(_study(spark, base_dir).tables.ridehail)


def wav_fulfillment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wheelchair-accessible requests and fulfilment per licence and pickup borough."""
    s = _study(spark, base_dir)
    return market.wav_fulfillment_rate(s.tables.ridehail, s.zone_lookup)


def dispatching_base_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, licences, zones and active period per dispatching base."""
    return market.dispatching_base_activity(_study(spark, base_dir).tables.ridehail)


def tip_rate_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tipped share and tip percentage of card-paid taxi trips per pickup zone."""
    s = _study(spark, base_dir)
    return market.tip_rate_by_zone(s.tables.taxi, s.zone_lookup, s.study)


def airport_trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly airport trips by feed and direction with mean fare and fee revenue."""
    s = _study(spark, base_dir)
    feeds = {
        "taxi": (s.tables.taxi, "tpep_pickup_datetime", "fare_amount"),
        "ridehail": (s.tables.ridehail, "pickup_datetime", "base_passenger_fare"),
    }
    return market.airport_trip_summary(feeds, s.zone_lookup, s.study)


def congestion_surcharge_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Congestion surcharge collected per feed and file month."""
    s = _study(spark, base_dir)
    return market.congestion_surcharge_revenue({"taxi": s.tables.taxi, "ridehail": s.tables.ridehail})


def market_share_by_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly pickup share per operator in every borough."""
    s = _study(spark, base_dir)
    return market.market_share_by_borough(s.tables.taxi, s.tables.ridehail, s.zone_lookup, s.study)


# Order statistics ---------------------------------------------------------------


def trip_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile of trip duration by pickup region and provider."""
    return outliers.trip_duration_percentiles(_study(spark, base_dir).scoped)


def fare_anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned taxi trips whose fare per mile is far from their borough's median (median absolute deviation)."""
    return outliers.fare_anomaly_flags(_study(spark, base_dir).taxi_cleaned)


# Approximate aggregates -------------------------------------------------------------


def approx_distinct_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct dropoff zones per pickup zone in the ride-hail feed."""
    return approx.approx_distinct_routes(_study(spark, base_dir).tables.ridehail)


def heavy_hitter_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ride-hail zone pairs holding at least half a percent of all trips."""
    return approx.heavy_hitter_routes(_study(spark, base_dir).tables.ridehail)


def approx_fare_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate fare quartiles and 95th percentile by pickup region and provider."""
    return approx.approx_fare_quantiles(_study(spark, base_dir).scoped)


def sampled_provider_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider trip counts and mean fares estimated from a ten percent sample of scoped trips."""
    return approx.sampled_provider_summary(_study(spark, base_dir).scoped, 0.1)


def approx_distinct_bases_per_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct dispatching bases per pickup zone and file month."""
    return approx.approx_distinct_bases_per_zone(_study(spark, base_dir).tables.ridehail)


# Graphs of trip flows -----------------------------------------------------------------


def zone_flow_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted PageRank of zones over scoped trip flows."""
    return graph.zone_flow_pagerank(_study(spark, base_dir).scoped)


def strong_route_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the ride-hail strong-route graph, labelled by their smallest zone id."""
    return graph.strong_route_components(_study(spark, base_dir).tables.ridehail)


def zone_hop_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest ride-hail trip legs from zone 137 to every reachable zone id."""
    return graph.zone_hop_distance(_study(spark, base_dir).tables.ridehail, 137)


def region_hour_provider_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each provider's share of pickups per pickup region and hour of the day."""
    return analytics.region_hour_provider_share(_study(spark, base_dir).scoped)


# Prices and use of both feeds ----------------------------------------------------------


def like_for_like_fare_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """What ride-hail trips cost against the same trips by taxi, per pickup region."""
    return pricing.like_for_like_fare_gap(_study(spark, base_dir).scoped)


def surge_taxi_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxi and ride-hail trips in hours of high ride-hail prices and in all others, per pickup region."""
    return pricing.surge_taxi_choice(_study(spark, base_dir).scoped)


def rider_cost_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fare, fees, tolls and tips of a trip, per feed and pickup borough."""
    s = _study(spark, base_dir)
    return pricing.rider_cost_breakdown({"taxi": s.tables.taxi, "ridehail": s.tables.ridehail}, s.zone_lookup)


def trips_in_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most and mean trips under way in each hour of the year, per feed; repeated rows are one trip."""
    s = _study(spark, base_dir)
    taxi = occupancy.trip_changes(deduplicate(s.tables.taxi), "tpep_pickup_datetime", "tpep_dropoff_datetime")
    ridehail = occupancy.trip_changes(deduplicate(s.tables.ridehail), "pickup_datetime", "dropoff_datetime")
    changes = taxi.withColumn("feed", F.lit("taxi")).unionByName(ridehail.withColumn("feed", F.lit("ridehail")))
    return occupancy.hourly_occupancy(changes, "feed", s.study.year)


def empty_return_miles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The least distance that cars drive empty each day to be back where riders board, per provider."""
    return returns.empty_return_miles(_study(spark, base_dir).scoped)
