"""Physical plans: filters reach the scans, dimensions are broadcast, trips shuffle only to aggregate."""

from __future__ import annotations

import re

from tripmart.plans.publish import publish_summaries
from tripmart.plans.study import Study


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_scoped_trips_plan(spark, sf001):
    plan = _plan(Study.load(spark, sf001).scoped)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # The year range and the validity rules reach the Parquet scans of both feeds.
    assert plan.count("PushedFilters: [") >= 2
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "GreaterThanOrEqual(pickup_datetime" in plan
    # The taxi scan reads only the columns it needs.
    taxi_schema = re.search(r"ReadSchema: (struct<tpep_pickup_datetime[^ ]*)", plan).group(1)
    assert "tip_amount" not in taxi_schema and "VendorID" not in taxi_schema


def test_summary_shuffles_trips_once(spark, sf001):
    plan = _plan(Study.load(spark, sf001).summary("region_summary"))
    assert "SortMergeJoin" not in plan
    # One exchange for the aggregate; the census join is a broadcast of the small result side.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_summaries_read_as_many_partitions_as_their_base_needs(spark, sf001, tmp_path):
    read = []

    class Watched(Study):
        def summary(self, name, measures=None):
            read.append(measures.rdd.getNumPartitions())
            return super().summary(name, measures)

    publish_summaries(spark, Watched.load(spark, sf001), str(tmp_path))
    # The shuffle has eight partitions; a few thousand rows fit into one.
    assert read == [1] * 9
