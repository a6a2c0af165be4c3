"""The nine study summaries of scoped trips.

Every summary is a roll-up of additive measures: a trip count, and exact
decimal sums and value counts of distance and fare. Rolling up scoped rows
or an already aggregated table gives identical results, so the publishing
job aggregates the trips once at the finest grain any summary needs and
derives all nine from that small table. Means and ratios are rounded only at
the end, half up, from exact sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numeric import exact, half_up_quotient, int_div
from tripmart.functions.timecols import year_month

# The finest grain any summary groups by.
BASE_GRAIN = ("PURegion", "PUZone", "PULat", "PULon", "provider", "year_month", "pickup_hour", "payment_type")
MEASURES = ("n", "dist_sum", "dist_n", "fare_sum", "fare_n")


def trip_measures(scoped: DataFrame) -> DataFrame:
    """Scoped trips as measure rows at the base grain (one row per trip)."""
    return scoped.select(
        "PURegion",
        "PUZone",
        "PULat",
        "PULon",
        "provider",
        year_month("tpep_pickup_datetime").alias("year_month"),
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        "payment_type",
        F.lit(1).cast("bigint").alias("n"),
        exact("trip_distance").alias("dist_sum"),
        exact("trip_distance").isNotNull().cast("bigint").alias("dist_n"),
        exact("fare_amount").alias("fare_sum"),
        exact("fare_amount").isNotNull().cast("bigint").alias("fare_n"),
    )


def roll_up(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the measures to the given keys (a partial aggregate runs before the shuffle)."""
    return measures.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])


def base_aggregate(scoped: DataFrame) -> DataFrame:
    """Measures summed to the base grain: small (zones x providers x months x hours x payments)."""
    return roll_up(trip_measures(scoped), BASE_GRAIN)


def _hundredths(sum_col: Column, count_col: Column) -> Column:
    """Exact mean in hundredths, rounded half away from zero, as a bigint."""
    cnt = count_col.cast("decimal(20,0)")
    mag = int_div(F.abs(sum_col) * F.lit(200) + cnt, cnt * F.lit(2))
    return F.when(count_col > 0, F.when(sum_col < 0, -mag).otherwise(mag).cast("bigint"))


def _avg(name: str) -> Column:
    return (_hundredths(F.col(f"{name}_sum"), F.col(f"{name}_n")) / F.lit(100.0)).cast("double")


def _fare_per_mile_rounded_means() -> Column:
    """Ratio of the two means after each is rounded to cents; NULL when the distance mean rounds to 0."""
    fare_h = _hundredths(F.col("fare_sum"), F.col("fare_n"))
    dist_h = _hundredths(F.col("dist_sum"), F.col("dist_n"))
    return half_up_quotient(fare_h, dist_h, 2)


def _fare_per_mile_exact_means() -> Column:
    """Ratio of the exact means, rounded half up to cents; NULL when total distance is 0."""
    num = F.col("fare_sum") * F.col("dist_n").cast("decimal(20,0)")
    den = F.col("dist_sum") * F.col("fare_n").cast("decimal(20,0)")
    return half_up_quotient(num, den, 2)


def _count() -> Column:
    return F.col("n").cast("bigint").alias("trip_count")


def with_census(summary: DataFrame, census: DataFrame) -> DataFrame:
    """Left join of region census figures on PURegion; the key becomes the first column."""
    return summary.join(census, "PURegion", "left")


def trip_figures(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trip count, mean distance, mean fare and fare per mile of each group."""
    return roll_up(measures, keys).select(
        *keys,
        _count(),
        _avg("dist").alias("avg_trip_distance"),
        _avg("fare").alias("avg_fare_amount"),
        _fare_per_mile_rounded_means().alias("fare_per_mile"),
    )


def zone_summary(measures: DataFrame) -> DataFrame:
    return trip_figures(measures, ["PURegion", "PUZone", "PULat", "PULon", "provider"])


def region_summary(measures: DataFrame, census: DataFrame) -> DataFrame:
    return with_census(trip_figures(measures, ["PURegion", "provider"]), census)


def monthly_region_trends(measures: DataFrame, census: DataFrame) -> DataFrame:
    return with_census(trip_figures(measures, ["PURegion", "year_month", "provider"]), census)


def hourly_trends(measures: DataFrame) -> DataFrame:
    keys = ["pickup_hour", "provider"]
    r = roll_up(measures, keys)
    return r.select(F.col("pickup_hour").cast("int").alias("pickup_hour"), "provider", _count(), _avg("fare").alias("avg_fare_amount"))


def provider_summary(measures: DataFrame) -> DataFrame:
    r = roll_up(measures, ["provider"])
    return r.select(
        "provider",
        _count(),
        _avg("dist").alias("avg_trip_distance"),
        _avg("fare").alias("avg_fare_amount"),
        _fare_per_mile_exact_means().alias("fare_per_mile"),
    )


def provider_preference_by_wealth(measures: DataFrame, census: DataFrame) -> DataFrame:
    r = roll_up(measures, ["PURegion", "provider"]).select("PURegion", "provider", _count())
    return with_census(r, census)


def payment_type_summary(measures: DataFrame) -> DataFrame:
    r = roll_up(measures, ["payment_type"])
    return r.select("payment_type", _count(), _avg("fare").alias("avg_fare_amount"))


def fare_per_mile_vs_property_value(measures: DataFrame, census: DataFrame) -> DataFrame:
    r = roll_up(measures, ["PURegion", "provider"]).select(
        "PURegion", "provider", _fare_per_mile_exact_means().alias("fare_per_mile")
    )
    return with_census(r, census)


def population_density_vs_trip_volume(measures: DataFrame, census: DataFrame) -> DataFrame:
    r = roll_up(measures, ["PURegion"]).select("PURegion", _count())
    return with_census(r, census)


# Output names used when the summaries are published, in publishing order.
SUMMARY_OUTPUT_NAMES = (
    ("zone_summary", "zone_summary"),
    ("region_summary", "region_summary"),
    ("monthly_region_trends", "monthly_region_trends"),
    ("hourly_trends", "hourly_trends"),
    ("provider_summary", "provider_summary"),
    ("provider_preference_by_wealth", "provider_preference_by_wealth"),
    ("payment_type_summary", "payment_type"),
    ("fare_per_mile_vs_property_value", "fare_per_mile_vs_property_value"),
    ("population_density_vs_trip_volume", "population_density_vs_trip_volume"),
)
SUMMARIES_WITHOUT_CENSUS = {
    "zone_summary": zone_summary,
    "hourly_trends": hourly_trends,
    "provider_summary": provider_summary,
    "payment_type_summary": payment_type_summary,
}
SUMMARIES_WITH_CENSUS = {
    "region_summary": region_summary,
    "monthly_region_trends": monthly_region_trends,
    "provider_preference_by_wealth": provider_preference_by_wealth,
    "fare_per_mile_vs_property_value": fare_per_mile_vs_property_value,
    "population_density_vs_trip_volume": population_density_vs_trip_volume,
}


def summary(name: str, measures: DataFrame, census: DataFrame) -> DataFrame:
    """One summary by name, from a measures table at any grain that contains its keys."""
    if name in SUMMARIES_WITH_CENSUS:
        return SUMMARIES_WITH_CENSUS[name](measures, census)
    return SUMMARIES_WITHOUT_CENSUS[name](measures)
