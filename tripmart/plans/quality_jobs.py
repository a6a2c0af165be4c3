"""Runnable data-quality jobs: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import quality
from tripmart.operators.zones import zone_lookup
from tripmart.plans.broadcast import bounded_broadcast
from tripmart.sources.files import new_run_folder, write_parquet
from tripmart.sources.tables import (
    FILE_SCHEMAS,
    RIDEHAIL_TRIPS,
    TAXI_TRIPS,
    ZONE_LOOKUP,
    read_table,
)


def _lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounded_broadcast(zone_lookup(read_table(spark, base_dir, ZONE_LOOKUP)))


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each monthly file's declared columns differ from the first month of its feed."""
    return quality.schema_drift_report(read_table(spark, base_dir, FILE_SCHEMAS))


def _quarantine(spark: SparkSession, job: str, validated: DataFrame) -> DataFrame:
    """Write clean and quarantined rows in one pass, split into status= folders; return the quarantine."""
    path = new_run_folder(spark, job)
    write_parquet_partitioned(quality.split_by_reasons(validated), path, "status")
    stored = spark.read.parquet(path)
    return stored.where(stored["status"] == "quarantined").drop("status")


def write_parquet_partitioned(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").partitionBy(column).parquet(path)


def taxi_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw taxi rows breaking at least one rule, with the sorted names of the rules broken."""
    validated = quality.taxi_validation(read_table(spark, base_dir, TAXI_TRIPS), _lookup(spark, base_dir))
    return _quarantine(spark, "taxi_quarantine", validated)


def ridehail_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ride-hail rows breaking at least one rule, with the sorted names of the rules broken."""
    validated = quality.ridehail_validation(read_table(spark, base_dir, RIDEHAIL_TRIPS), _lookup(spark, base_dir))
    return _quarantine(spark, "ridehail_quarantine", validated)


def duplicate_trip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus copies per feed and file month."""
    return quality.duplicate_report(
        {"taxi": read_table(spark, base_dir, TAXI_TRIPS), "ridehail": read_table(spark, base_dir, RIDEHAIL_TRIPS)}
    )


def deduplicate_taxi_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxi trips with exact duplicate rows removed, written as Parquet."""
    path = new_run_folder(spark, "taxi_deduplicated")
    write_parquet(quality.deduplicate(read_table(spark, base_dir, TAXI_TRIPS)), path)
    return spark.read.parquet(path)


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows filed in a month other than their pickup month, per feed and file month."""
    return quality.late_row_report(
        {
            "taxi": (read_table(spark, base_dir, TAXI_TRIPS), "tpep_pickup_datetime"),
            "ridehail": (read_table(spark, base_dir, RIDEHAIL_TRIPS), "pickup_datetime"),
        }
    )


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs, NaNs, zeros, negatives and distinct values of every raw column."""
    return quality.column_profile(
        {"taxi": read_table(spark, base_dir, TAXI_TRIPS), "ridehail": read_table(spark, base_dir, RIDEHAIL_TRIPS)}
    )


def unknown_zone_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per feed, end and zone id whose id has no named zone in the lookup."""
    return quality.unknown_zone_report(
        {"taxi": read_table(spark, base_dir, TAXI_TRIPS), "ridehail": read_table(spark, base_dir, RIDEHAIL_TRIPS)},
        _lookup(spark, base_dir),
    )

