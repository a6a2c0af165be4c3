"""The staging data source, written to as a warehouse connector."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart.sources.files import write_warehouse
from tripmart.sources.staged import StagedTables, read_staged


@pytest.fixture
def stage(spark, tmp_path):
    spark.dataSource.register(StagedTables)
    return str(tmp_path / "stage")


def ids(spark, stage):
    return sorted(r.id for r in read_staged(spark, stage, "trips").collect())


def test_overwriting_leaves_one_copy(spark, stage):
    for _ in range(2):
        write_warehouse(spark.range(100).repartition(5), "trips", "staged_tables", {"stage": stage, "password": "made up"})
    assert ids(spark, stage) == list(range(100))
    listed = [f for f in os.listdir(stage) if f.endswith(".json")]
    assert listed == ["trips.json"] and "made up" not in open(os.path.join(stage, listed[0])).read()


def test_appending_adds_to_the_table(spark, stage):
    for start in (0, 5):
        spark.range(start, start + 5).write.format("staged_tables").mode("append").option("stage", stage).option("dbtable", "trips").save()
    assert ids(spark, stage) == list(range(10))


def test_a_failed_task_leaves_the_old_table(spark, stage):
    write_warehouse(spark.range(10), "trips", "staged_tables", {"stage": stage})
    broken = spark.range(0, 1000, 1, 4).withColumn("id", F.when(F.col("id") == 900, F.raise_error(F.lit("lost"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="lost"):
        write_warehouse(broken, "trips", "staged_tables", {"stage": stage})
    assert ids(spark, stage) == list(range(10))


def test_missing_options_are_named(spark, stage):
    with pytest.raises(Exception, match="stage"):
        write_warehouse(spark.range(1), "trips", "staged_tables", {})
