"""Summaries that are brought up to date month by month, from running totals.

The totals of a region and provider (trips, exact sums of distance and fare)
are all that its figures need. Each month's trips are read once, summed and added
to the totals so far. The new totals become current together with the
note that the month is in them, so a run that stops at any point neither loses
nor repeats a month. The totals after each month stay readable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.summaries import roll_up, trip_figures
from tripmart.plans.study import Study
from tripmart.sources.files import write_parquet
from tripmart.sources.months import align_schema, month_path, read_month
from tripmart.sources.versions import history, publish

KEYS = ("PURegion", "provider")


def loaded_months(spark: SparkSession, store: str) -> dict[str, str]:
    """The months in the running totals, each with the folder of the totals after it."""
    return {v.part: v.folder for v in history(spark, store)}


def add_month(spark: SparkSession, store: str, month: str, study: Study) -> None:
    """Add a month's scoped trips to the running totals and publish them; `study` holds only that month's trips."""
    totals = roll_up(study.trip_measures, KEYS)
    earlier = list(loaded_months(spark, store).values())
    if earlier:
        before = spark.read.parquet(earlier[-1]).select(totals.columns)
        totals = roll_up(before.unionByName(totals), KEYS)
    # Totals are a few rows, whatever the size of the feeds.
    publish(spark, store, month, lambda folder: write_parquet(totals.withColumn("loaded_month", F.lit(month)).coalesce(1), folder))


def add_new_months(
    spark: SparkSession,
    store: str,
    study: Study,
    taxi_pattern: str,
    ridehail_pattern: str,
    months: Iterable[str],
    stop: Callable[[str], bool] | None = None,
) -> list[str]:
    """Take in all months ('yyyy-MM') with a file in either feed that the totals lack, in order; returns them.

    `study` gives the dimensions and the columns of both feeds. stop(month),
    when given, ends the run before that month (a planned stop).
    """
    done, added = loaded_months(spark, store), []
    for month in sorted(set(months) - set(done)):
        year, mm = month.split("-")
        feeds = []
        for pattern, feed in ((taxi_pattern, study.tables.taxi), (ridehail_pattern, study.tables.ridehail)):
            rows = read_month(spark, month_path(pattern, int(year), mm))
            feeds.append(None if rows is None else align_schema(rows, feed.schema))
        if feeds == [None, None]:
            continue
        if stop is not None and stop(month):
            break
        taxi, ridehail = (rows if rows is not None else feed.limit(0) for rows, feed in zip(feeds, (study.tables.taxi, study.tables.ridehail)))
        add_month(spark, store, month, study.with_trips(taxi, ridehail))
        added.append(month)
    return added


def published_states(spark: SparkSession, store: str) -> DataFrame:
    """The region summary as it stood after each loaded month."""
    totals = spark.read.parquet(*loaded_months(spark, store).values())
    return trip_figures(totals, ["loaded_month", *KEYS])
