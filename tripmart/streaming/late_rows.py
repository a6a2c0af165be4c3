"""Split a stream into on-time rows and rows arriving behind the event-time watermark.

Spark drops late rows silently inside stateful operators; here they are
kept and routed to a quarantine table instead. Rows arrive by period (such
as the month of the file they were delivered in), periods in ascending
order. The watermark of a period is the largest event time in all earlier
periods, less an allowed delay, so it doesn't matter into how many files or
micro-batches a period falls. A small ledger table records each batch's
largest event time per period. Both outputs and the ledger are written into
a batch_id partition with dynamic overwrite, so a replayed batch replaces
its rows rather than repeating them.

Rows without an event time or period, and rows of the first period, are on time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

LEDGER_SCHEMA = "period string, max_event timestamp_ntz, batch_id long"


@dataclass(frozen=True)
class LateRowPaths:
    on_time: str
    quarantine: str
    ledger: str
    checkpoint: str


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """Largest event times of the batches so far; none before the first batch."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    tagged = df.withColumn("batch_id", F.lit(batch_id))
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


class LateRowSplitter:
    """foreachBatch handler that splits each micro-batch by the watermarks of its periods."""

    def __init__(
        self, paths: LateRowPaths, event_col: str, period_col: str, delay_seconds: int, plausible: Column | None = None
    ) -> None:
        self.paths = paths
        self.event_col = event_col
        self.period_col = period_col
        self.delay = timedelta(seconds=delay_seconds)
        self.plausible = F.lit(True) if plausible is None else plausible

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            event = F.when(self.plausible, F.col(self.event_col))
            own = batch.groupBy(F.col(self.period_col).alias("period")).agg(F.max(event).alias("max_event"))
            own = own.where("period is not null").collect()
            earlier = _ledger(spark, self.paths.ledger).where(F.col("batch_id") < batch_id)
            seen = [*earlier.groupBy("period").agg(F.max("max_event").alias("max_event")).collect(), *own]
            watermarks = []
            for period, _ in own:
                before = [latest for p, latest in seen if p < period and latest is not None]
                watermarks.append((period, max(before) - self.delay if before else None))
            # One row per period in the batch.
            known = F.broadcast(spark.createDataFrame(watermarks, "_period string, watermark timestamp_ntz"))
            tagged = batch.join(known, F.col(self.period_col) == F.col("_period"), "left").drop("_period")
            late = F.coalesce(F.col(self.event_col) < F.col("watermark"), F.lit(False))
            _write_partition(tagged.where(~late).drop("watermark"), self.paths.on_time, batch_id)
            _write_partition(tagged.where(late), self.paths.quarantine, batch_id)
            _write_partition(spark.createDataFrame(own, "period string, max_event timestamp_ntz"), self.paths.ledger, batch_id)
        finally:
            batch.unpersist()


def split_late_rows(
    stream: DataFrame,
    paths: LateRowPaths,
    event_col: str,
    period_col: str,
    delay_seconds: int,
    plausible: Column | None = None,
) -> StreamingQuery:
    """Start the split over every available micro-batch; late rows go to the quarantine table.

    `plausible`, when given, limits which rows may advance the watermark
    (for example, excluding clocks set far into the future).
    """
    handler = LateRowSplitter(paths, event_col, period_col, delay_seconds, plausible)
    return (
        stream.writeStream.queryName("late_row_split")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


def read_on_time(spark: SparkSession, paths: LateRowPaths, schema: StructType) -> DataFrame:
    """The on-time rows of a stream with this schema."""
    return spark.read.schema(schema).parquet(paths.on_time).select(*schema.names)


def read_quarantine(spark: SparkSession, paths: LateRowPaths, schema: StructType) -> DataFrame:
    """The late rows of a stream with this schema, each with the watermark it missed."""
    late = StructType([*schema.fields]).add("watermark", "timestamp_ntz")
    return spark.read.schema(late).parquet(paths.quarantine).select(*late.names)
