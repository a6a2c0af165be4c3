"""How many trips are under way at any time, from their starts and ends alone.

Each trip adds one at its pickup and takes one away at its dropoff. Changes are
summed per instant, then swept hour by hour: an hour starts with the trips that
earlier hours left under way, and its own changes are added up in order. So a
trip costs two rows however long it lasts, hours are swept side by side, and only the
net change of each hour is carried through the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.timecols import hour_start, ts_literal
from tripmart.sources.files import stored

HOUR_MICROSECONDS = 3600 * 10**6
HOUR = "INTERVAL 1 HOUR"


def trip_changes(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """(at, change): trips under way gained or lost at each instant. Trips that don't end after they start count nothing."""
    ends = F.array(F.struct(F.col(pickup).alias("at"), F.lit(1).alias("change")), F.struct(F.col(dropoff).alias("at"), F.lit(-1).alias("change")))
    changes = trips.where(F.col(dropoff) > F.col(pickup)).select(F.explode(ends).alias("e")).select("e.*")
    return changes.groupBy("at").agg(F.sum("change").alias("change"))


def hourly_occupancy(changes: DataFrame, by: str, year: int) -> DataFrame:
    """(by, hour_start, peak_trips, mean_trips) for each hour of the year with a trip under way.

    `changes` has the columns of trip_changes and `by`, which tells feeds apart.
    Trips that began before the year count from its first instant.
    """
    first, last = (ts_literal(f"{year}-{t}") for t in ("01-01 00:00:00", "12-31 23:00:00"))
    # Everything before the year is one change at its start.
    at = F.greatest(F.col("at"), first)
    changes = changes.where(F.col("at") < last + F.expr(HOUR)).withColumn("at", at).groupBy(by, "at").agg(F.sum("change").alias("change"))
    changes = stored(changes.withColumn("hour", hour_start("at")), "trip-changes")

    within = Window.partitionBy(by, "hour").orderBy("at")
    swept = changes.withColumn("gained", F.sum("change").over(within))
    per_hour = swept.groupBy(by, "hour").agg(
        F.sum("change").alias("net"),
        F.max("gained").alias("most_gained"),
        F.sum(F.col("change") * (F.lit(HOUR_MICROSECONDS) - F.timestamp_diff("MICROSECOND", "hour", "at"))).alias("microseconds"),
        (F.min("at") == F.col("hour")).alias("from_start"),
    )
    hours = changes.select(by).distinct().select(by, F.explode(F.sequence(first, last, F.expr(HOUR))).alias("hour"))
    # 8,760 rows per feed, so one feed's hours fit in a task.
    earlier = Window.partitionBy(by).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    grid = hours.join(per_hour, [by, "hour"], "left").withColumn("before", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
    # A change in the first instant of an hour leaves no moment with the number of the hour before.
    at_start = F.when(F.col("from_start"), F.lit(None)).otherwise(F.col("before"))
    peak = F.greatest(at_start, F.col("before") + F.col("most_gained"))
    mean = F.col("before") + F.coalesce("microseconds", F.lit(0)) / HOUR_MICROSECONDS
    return grid.select(by, F.col("hour").alias("hour_start"), peak.cast("bigint").alias("peak_trips"), mean.alias("mean_trips")).where("peak_trips > 0")
