"""Structured Streaming versions of the study's jobs.

Sources are Parquet folders (or globs) read as file streams; every query
keeps its progress in a checkpoint folder on shared storage, so a restarted
query resumes after the last committed micro-batch. Aggregations without a
watermark (no row may be dropped as late) run in complete mode and publish
a new snapshot each batch, to which readers switch as a whole; a replayed batch is harmless. Row
outputs use the file sink, whose commit log makes appends exactly once.
The batch operators of the study are reused unchanged on streaming
DataFrames: the zone lookup and zone dimension are static tables joined to
the stream. No batch reads more than a set amount, however many files wait.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmart.functions.timecols import hour_start
from tripmart.functions.numeric import exact, round_half_up
from tripmart.plans.study import Study
from tripmart.sources.tables import TripTables
from tripmart.sources.versions import publish, read_current


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output table and its checkpoint."""

    sink: str
    checkpoint: str


# What one batch reads at most, unless a number of files is given.
BYTES_PER_BATCH = 200 * 10**9


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over `source` (a folder or glob) with a fixed schema."""
    # Month files written by Spark are folders of part files, so look inside folders.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return reader.option(*limit).parquet(source)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until an available-now query has processed everything it found, then stop it."""
    query.awaitTermination()
    ex = query.exception()
    if ex is not None:
        raise ex
    return query


def write_snapshot(agg: DataFrame, paths: StreamPaths, name: str) -> StreamingQuery:
    """Run a complete-mode aggregation, publishing the full result of each batch as the sink's new snapshot."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, paths.sink, "snapshot", batch.write.parquet)

    return (
        agg.writeStream.outputMode("complete")
        .queryName(name)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_snapshot(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest whole snapshot of a complete-mode aggregation."""
    snapshot = read_current(spark, paths.sink)
    if snapshot is None:
        raise FileNotFoundError(f"no batch has been published to {paths.sink} yet")
    return snapshot


def write_append(rows: DataFrame, paths: StreamPaths, name: str) -> StreamingQuery:
    """Append rows to a Parquet table through the file sink (exactly once with the checkpoint)."""
    return (
        rows.writeStream.outputMode("append")
        .queryName(name)
        .format("parquet")
        .option("path", paths.sink)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Queries -------------------------------------------------------------------------


def zone_window_counts(ridehail: DataFrame, minutes: int = 15) -> DataFrame:
    """Pickups per pickup zone id in fixed event-time windows; no row is dropped as late."""
    w = F.window("pickup_datetime", f"{minutes} minutes")
    agg = ridehail.where(F.col("pickup_datetime").isNotNull()).groupBy(w.alias("w"), "PULocationID").agg(
        F.count(F.lit(1)).alias("pickups")
    )
    return agg.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "PULocationID",
        "pickups",
    )


def provider_hourly_fares(unified: DataFrame) -> DataFrame:
    """Trips and exact fare totals per pickup hour and provider over cleaned, unified trips."""
    hour = hour_start("tpep_pickup_datetime")
    return unified.groupBy(hour.alias("hour_start"), "provider").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(exact("fare_amount")).alias("_fare")
    )


def finish_provider_hourly_fares(snapshot: DataFrame) -> DataFrame:
    """The stored snapshot with fare totals rounded half up to cents."""
    return snapshot.select("hour_start", "provider", "trip_count", round_half_up(F.col("_fare"), 2).alias("fare_total"))


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Each distinct row once, the first time it arrives (state keeps every row seen).

    No watermark bounds the state, since a copy may arrive any time later;
    on a cluster the state store should be the RocksDB provider so state
    lives on local disk and in checkpoints rather than in executor memory.
    Zeros that differ only in their sign are equal, as in a batch job.
    """
    numbers = [f.name for f in stream.schema if f.dataType.typeName() in ("double", "float")]
    unsigned = {f"_unsigned_{c}": F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in numbers}
    keys = [c for c in stream.columns if c not in numbers] + list(unsigned)
    return stream.withColumns(unsigned).dropDuplicates(keys).drop(*unsigned)


def streaming_study(
    spark: SparkSession, taxi: DataFrame, ridehail: DataFrame, zone_lookup: DataFrame, zone_shapes: DataFrame, census: DataFrame
) -> Study:
    """A Study whose trip feeds are streams and whose dimensions are static tables."""
    return Study(TripTables(taxi=taxi, ridehail=ridehail, zone_lookup=zone_lookup, zone_shapes=zone_shapes, subregion_census=census))
