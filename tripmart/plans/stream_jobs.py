"""Runnable streaming jobs: each takes (spark, base_dir), streams the trip tables and returns the sink.

Each trip table is read as a file stream (every Parquet file matching the
table's name, in arrival order), processed with available-now triggers and
checkpointed in a fresh run folder of the shared folder; the returned
DataFrame is the sink table after the stream has been consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.files import new_run_folder
from tripmart.sources.tables import (
    RIDEHAIL_TRIPS,
    SUBREGION_CENSUS,
    TAXI_TRIPS,
    ZONE_LOOKUP,
    ZONE_SHAPES,
    read_table,
    table_path,
)
from tripmart.streaming import jobs as S


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table's Parquet file(s) as a stream with the table's schema."""
    schema = read_table(spark, base_dir, name).schema
    # A glob that matches the table whether it is one file or a folder of files.
    source = table_path(base_dir, name)[:-1] + "[t]"
    return S.read_stream(spark, source, schema, files_per_batch)


def _paths(spark: SparkSession, job: str) -> S.StreamPaths:
    root = new_run_folder(spark, job)
    return S.StreamPaths(sink=f"{root}/sink", checkpoint=f"{root}/checkpoint")


def _study(spark: SparkSession, base_dir: str):
    return S.streaming_study(
        spark,
        table_stream(spark, base_dir, TAXI_TRIPS),
        table_stream(spark, base_dir, RIDEHAIL_TRIPS),
        read_table(spark, base_dir, ZONE_LOOKUP),
        read_table(spark, base_dir, ZONE_SHAPES),
        read_table(spark, base_dir, SUBREGION_CENSUS),
    )


def stream_zone_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride-hail pickups per zone in 15-minute event-time windows, from a stream of the table."""
    paths = _paths(spark, "stream_zone_windows")
    agg = S.zone_window_counts(table_stream(spark, base_dir, RIDEHAIL_TRIPS))
    S.run_available(S.write_snapshot(agg, paths, "zone_window_counts"))
    return S.read_snapshot(spark, paths)


def stream_provider_hourly_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly trips and fare totals per provider over both feeds, cleaned and unified as they stream."""
    paths = _paths(spark, "stream_hourly_fares")
    agg = S.provider_hourly_fares(_study(spark, base_dir).unified)
    S.run_available(S.write_snapshot(agg, paths, "provider_hourly_fares"))
    return S.finish_provider_hourly_fares(S.read_snapshot(spark, paths))


def stream_dedup_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct taxi row once, emitted the first time it arrives."""
    paths = _paths(spark, "stream_dedup")
    rows = S.distinct_rows(table_stream(spark, base_dir, TAXI_TRIPS))
    S.run_available(S.write_append(rows, paths, "dedup_trips"))
    return spark.read.parquet(paths.sink)


def stream_scoped_trip_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving trips of both feeds cleaned, unified and scoped into the scoped trip table."""
    paths = _paths(spark, "stream_scoped")
    S.run_available(S.write_append(_study(spark, base_dir).scoped, paths, "scoped_trips"))
    return spark.read.parquet(paths.sink)
