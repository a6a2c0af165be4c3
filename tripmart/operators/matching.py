"""Finding trips that another feed reports as well.

Two records are taken for one trip if their zones are equal and their times
are close. Times are never compared pairwise over a whole feed: reports are
entered under the minute of their pickup and its neighbours, so records meet only
in one zone pair and minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.timecols import ts_literal
from tripmart.sources.files import stored

TOLERANCE_SECONDS = 60
RECORD = ("PULocationID", "DOLocationID", "pickup", "dropoff")
# Intervals are numbered from a day before any trip.
ORIGIN = "1900-01-01 00:00:00"


def agreeing(trips: DataFrame, reports: DataFrame, seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """The trips (with the columns of RECORD) that agree with at least one report, each once.

    A trip and a report agree if both zones are equal and both times lie at most so many seconds apart.
    """
    interval = F.floor(F.timestamp_diff("SECOND", ts_literal(ORIGIN), F.col("pickup")) / F.lit(seconds))
    near = reports.select(
        *(F.col(c).alias(f"_{c}") for c in RECORD), F.explode(F.array(interval - 1, interval, interval + 1)).alias("_interval")
    )
    most = seconds * 10**6
    close = (F.abs(F.timestamp_diff("MICROSECOND", t, f"_{t}")) <= most for t in ("pickup", "dropoff"))
    same = (F.col(c) == F.col(f"_{c}") for c in RECORD[:2])
    conditions = [*same, F.col("interval") == F.col("_interval"), *close]
    return trips.withColumn("interval", interval).join(near, conditions, "left_semi").drop("interval")


def double_reports(trips: DataFrame, reports: DataFrame, by: str, shift_days: int = 7) -> DataFrame:
    """(by, taxi_trips, double_reported, by_chance) per value of `by`, repeated trips counted each time.

    by_chance counts the trips that agree with a report once all reports are
    moved by some days: so many agree by accident.
    """
    counted = stored(trips.groupBy(by, *RECORD).agg(F.count("*").alias("n")), "trips-to-match")
    reports = stored(reports.select(*RECORD).where("pickup is not null and dropoff is not null").distinct(), "trip-reports")
    shift = F.make_dt_interval(F.lit(shift_days))
    moved = reports.withColumns({t: F.col(t) + shift for t in ("pickup", "dropoff")})
    sides = {"taxi_trips": counted, "double_reported": agreeing(counted, reports), "by_chance": agreeing(counted, moved)}
    found = None
    for name, rows in sides.items():
        part = rows.select(by, *(F.when(F.lit(name == side), F.col("n")).otherwise(0).alias(side) for side in sides))
        found = part if found is None else found.unionByName(part)
    return found.groupBy(by).agg(*(F.sum(side).cast("bigint").alias(side) for side in sides))
