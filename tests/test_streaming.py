"""Streaming jobs: final sink content against reference SQL, multi-batch input and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import check_against_sql
from tripmart.plans import stream_jobs as J
from tripmart.sources.files import new_run_folder
from tripmart.sources.tables import read_table
from tripmart.streaming import jobs as S
from tripmart.streaming import stream_sql as Q

NAMES = ["stream_zone_window_counts", "stream_provider_hourly_fares", "stream_dedup_trips", "stream_scoped_trip_sink"]


@pytest.mark.parametrize("name", NAMES)
def test_sink_matches_sql(spark, sf001, name):
    check_against_sql(getattr(J, name)(spark, sf001), getattr(Q, name.upper() + "_SQL"), sf001, rel=1e-7)


def _split_into_files(spark, base_dir, table, folder, months):
    """Write the table's rows as one file per file month, in month order (the stream's arrival order)."""
    df = read_table(spark, base_dir, table)
    for m in months:
        df.where(F.col("source_month") == m).write.parquet(f"{folder}/{m}.parquet")


def test_dedup_survives_a_restart_across_batches(spark, odd):
    months = [f"2023-{m:02d}" for m in range(1, 13)]
    folder = new_run_folder(spark, "arrivals")
    root = new_run_folder(spark, "dedup")
    paths = S.StreamPaths(f"{root}/sink", f"{root}/checkpoint")
    schema = read_table(spark, odd, "taxi_trips").schema
    _split_into_files(spark, odd, "taxi_trips", folder, months[:6])
    S.run_available(S.write_append(S.distinct_rows(S.read_stream(spark, folder, schema, 1)), paths, "dedup_a"))
    # The query stops; more files arrive (with copies of rows already emitted); a new run resumes.
    _split_into_files(spark, odd, "taxi_trips", folder, months[6:])
    df = read_table(spark, odd, "taxi_trips")
    df.where(F.col("source_month") == "2023-01").write.parquet(f"{folder}/repeat.parquet")
    S.run_available(S.write_append(S.distinct_rows(S.read_stream(spark, folder, schema, 1)), paths, "dedup_b"))
    check_against_sql(spark.read.parquet(paths.sink), Q.STREAM_DEDUP_TRIPS_SQL, odd)


def test_window_counts_survive_a_restart(spark, odd):
    months = [f"2023-{m:02d}" for m in range(1, 13)]
    folder = new_run_folder(spark, "arrivals")
    root = new_run_folder(spark, "windows")
    paths = S.StreamPaths(f"{root}/sink", f"{root}/checkpoint")
    schema = read_table(spark, odd, "ridehail_trips").schema
    _split_into_files(spark, odd, "ridehail_trips", folder, months[:5])
    S.run_available(S.write_snapshot(S.zone_window_counts(S.read_stream(spark, folder, schema, 2)), paths, "w_a"))
    _split_into_files(spark, odd, "ridehail_trips", folder, months[5:])
    S.run_available(S.write_snapshot(S.zone_window_counts(S.read_stream(spark, folder, schema, 2)), paths, "w_b"))
    check_against_sql(S.read_snapshot(spark, paths), Q.STREAM_ZONE_WINDOW_COUNTS_SQL, odd)


def test_scoped_sink_is_exactly_once_across_a_restart(spark, sf0001):
    months = [f"2023-{m:02d}" for m in range(1, 13)]
    taxi_dir = new_run_folder(spark, "taxi_arrivals")
    ride_dir = new_run_folder(spark, "ride_arrivals")
    root = new_run_folder(spark, "scoped_sink")
    paths = S.StreamPaths(f"{root}/sink", f"{root}/checkpoint")
    taxi_schema = read_table(spark, sf0001, "taxi_trips").schema
    ride_schema = read_table(spark, sf0001, "ridehail_trips").schema

    def run(name):
        study = S.streaming_study(
            spark,
            S.read_stream(spark, taxi_dir, taxi_schema, 2),
            S.read_stream(spark, ride_dir, ride_schema, 2),
            read_table(spark, sf0001, "zone_lookup"),
            read_table(spark, sf0001, "zone_shapes"),
            read_table(spark, sf0001, "subregion_census"),
        )
        S.run_available(S.write_append(study.scoped, paths, name))

    _split_into_files(spark, sf0001, "taxi_trips", taxi_dir, months[:7])
    _split_into_files(spark, sf0001, "ridehail_trips", ride_dir, months[:3])
    run("scoped_a")
    _split_into_files(spark, sf0001, "taxi_trips", taxi_dir, months[7:])
    _split_into_files(spark, sf0001, "ridehail_trips", ride_dir, months[3:])
    run("scoped_b")
    check_against_sql(spark.read.parquet(paths.sink), Q.STREAM_SCOPED_TRIP_SINK_SQL, sf0001, rel=1e-7)
