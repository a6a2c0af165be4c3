"""Trip durations and fare outliers from exact, distributed order statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.timecols import seconds_between
from tripmart.operators.quantiles import counted_percentiles, median
from tripmart.plans.broadcast import bounded_broadcast
from tripmart.sources.files import stored


def trip_duration_percentiles(scoped: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of trip duration (seconds) per pickup region and provider."""
    duration = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("duration")
    counts = scoped.groupBy("PURegion", "provider", duration).agg(F.count(F.lit(1)).alias("trips"))
    p = counted_percentiles(counts, ["PURegion", "provider"], "duration", "trips", [0.5, 0.9])
    return p.select(
        "PURegion",
        "provider",
        F.col("n").cast("bigint").alias("trip_count"),
        F.col("p_0").alias("p50_seconds"),
        F.col("p_1").alias("p90_seconds"),
    )


def fare_anomaly_flags(cleaned: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Cleaned taxi trips whose fare per mile lies far from their pickup borough's median.

    Per borough m is the median ratio and d the median absolute deviation
    from m; a trip is flagged when |ratio - m| > threshold * d (any
    difference when d is 0). score = |ratio - m| / d, NULL when d is 0.
    """
    rows = cleaned.withColumn("ratio", F.col("fare_amount") / F.col("trip_distance"))
    # Medians take several passes, so those run over two stored columns.
    ratios = stored(rows.select("PUBorough", "ratio"), "fare-ratios")
    m = bounded_broadcast(median(ratios, ["PUBorough"], "ratio").select("PUBorough", F.col("median").alias("_m")))
    deviation = F.abs(F.col("ratio") - F.col("_m")).alias("_dev")
    d = median(ratios.join(m, "PUBorough").select("PUBorough", deviation), ["PUBorough"], "_dev")
    d = bounded_broadcast(d.select("PUBorough", F.col("median").alias("_d")))
    scored = rows.join(m, "PUBorough").join(d, "PUBorough").withColumn("_dev", deviation)
    flagged = F.when(F.col("_d") == 0, F.col("_dev") != 0).otherwise(F.col("_dev") > F.lit(threshold) * F.col("_d"))
    score = F.when(F.col("_d") != 0, F.col("_dev") / F.col("_d"))
    return scored.where(flagged).select(*cleaned.columns, "ratio", score.alias("score"))
