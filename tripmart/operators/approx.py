"""Approximate aggregates: distinct counts, quantiles, heavy hitters and sampled estimates.

Distinct counts use Apache DataSketches HLL sketches (exact list mode for
small groups, a 2^14-register sketch beyond) and quantiles the
Greenwald-Khanna summary; Spark merges both map-side, so each group costs a
fixed-size sketch whatever its row count. The sketches can also be stored
and unioned later (hll_union_agg) to combine months without rescanning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: relative standard error about 0.8 %.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: error at most 1/QUANTILE_ACCURACY of the group's rows.
QUANTILE_ACCURACY = 10_000


def _distinct(col: str) -> F.Column:
    """Estimated distinct non-NULL values of a column, from an HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_distinct_routes(ridehail: DataFrame) -> DataFrame:
    """Per pickup zone id: exact trip count and estimated distinct dropoff zone ids."""
    return ridehail.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("exact_trips"),
        _distinct("DOLocationID").alias("approx_distinct_dropoffs"),
    )


def approx_distinct_bases_per_zone(ridehail: DataFrame) -> DataFrame:
    """Per pickup zone id and file month: estimated distinct dispatching bases."""
    return ridehail.groupBy("PULocationID", "source_month").agg(
        _distinct("dispatching_base_num").alias("approx_bases")
    )


def heavy_hitter_routes(ridehail: DataFrame, support: float = 0.005, floor: float = 0.004) -> DataFrame:
    """Zone-id pairs holding at least `support` of all trips (none below `floor`), with their counts.

    The pair space is bounded by the zone dimension squared, so counts are
    aggregated exactly with map-side partial aggregation; the cut-off sits
    midway between `floor` and `support`, so every pair reported is exact
    and inside the allowed band.
    """
    total = ridehail.count()
    cut = (support + floor) / 2 * total
    pairs = ridehail.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.where(F.col("_n") >= F.lit(cut)).select(
        "PULocationID", "DOLocationID", F.col("_n").cast("double").alias("est_trips")
    )


def approx_fare_quantiles(scoped: DataFrame, probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Per pickup region and provider: exact trip count and approximate fare quantiles (observed fares)."""
    q = F.percentile_approx("fare_amount", list(probs), QUANTILE_ACCURACY)
    names = [f"fare_p{int(round(p * 100)):02d}" for p in probs]
    agg = scoped.groupBy("PURegion", "provider").agg(F.count(F.lit(1)).alias("trip_count"), q.alias("_q"))
    return agg.select("PURegion", "provider", "trip_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sampled_provider_summary(scoped: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Provider trip counts and mean fare estimated from a Bernoulli sample of the trips."""
    sample = scoped.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.groupBy("provider").agg(F.count(F.lit(1)).alias("sampled_trips"), F.avg("fare_amount").alias("est_avg_fare"))
    return agg.select(
        "provider", "sampled_trips", (F.col("sampled_trips") / F.lit(fraction)).alias("est_trip_count"), "est_avg_fare"
    )
