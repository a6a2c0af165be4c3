"""Publish the study: scoped trips, region census and the nine summaries.

The scoped trips are written once and read back, which cuts the lineage of
the long feed-cleaning plan at a stored table. They are then aggregated a
single time to the base grain; that small table is stored and cached, and every
summary is rolled up from it, so the fact table is scanned once rather than once
per summary. Each summary is written as Parquet and, optionally, to a
warehouse table; rewriting replaces the previous copy. The nine small
writes are submitted concurrently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.summaries import SUMMARY_OUTPUT_NAMES, base_aggregate
from tripmart.plans.counted import CountedStudy
from tripmart.plans.study import Study
from tripmart.sources.files import stored, write_csv, write_parquet, write_warehouse
from tripmart.sources.versions import publish


PARALLEL_TABLES = 4


@dataclass(frozen=True)
class WarehouseTarget:
    """Where summary tables are loaded.

    format=None saves them as tables of the session catalog (stored under
    `location` when given); otherwise they go through that data source
    (a JDBC or connector format) with `options`, which carry the
    credentials and are never printed.
    """

    format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    location: str | None = None


def table_name(output: str, year: int) -> str:
    return f"manhattan_{output}_{year}"


def publish_summaries(
    spark: SparkSession,
    study: Study,
    out_root: str,
    warehouse: WarehouseTarget | None = None,
) -> DataFrame:
    """Write every study output under out_root (and the warehouse); return (table_name, row_count)."""
    year = study.study.year
    scoped_path = f"{out_root}/manhattan_taxi_uber_tripdata_{year}"
    write_parquet(study.scoped, scoped_path)
    write_csv(study.region_census, f"{out_root}/manhattan_region_census_{year}", single_file=True)

    scoped = spark.read.parquet(scoped_path)
    # A cached aggregate keeps every partition of its shuffle, most of them nearly empty, for all
    # nine summaries to go through. Storing it first leaves as many as its size calls for.
    base = stored(base_aggregate(scoped), "summary_base").cache()
    study.region_census_for_join  # checked once here, before the concurrent writes share it

    def load(table: str, written: DataFrame) -> None:
        location = f"{warehouse.location}/{table}" if warehouse.location else None
        write_warehouse(written, table, warehouse.format, warehouse.options, location)

    def publish_one(name: str, output: str) -> tuple[str, int]:
        table = table_name(output, year)
        path = f"{out_root}/{table}"
        write_parquet(study.summary(name, base), path)
        written = spark.read.parquet(path)
        if warehouse is not None and warehouse.format is None:
            load(table, written)
        return table, written.count()

    try:
        # The nine tables are independent small jobs over the cached base, so they are
        # submitted together and Spark schedules their tasks side by side.
        with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
            counts = list(pool.map(lambda pair: publish_one(*pair), SUMMARY_OUTPUT_NAMES))
    finally:
        base.unpersist()
    if warehouse is not None and warehouse.format is not None:
        # Connectors that are registered with the session are only found from its own thread.
        for table, _ in counts:
            load(table, spark.read.parquet(f"{out_root}/{table}"))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Versions -----------------------------------------------------------------------

STUDY_PART = "study"
STAGE_COUNTS = "stage_row_counts"
REVISED = ("trip_count", "avg_trip_distance", "avg_fare_amount", "fare_per_mile")


def publish_version(spark: SparkSession, study: CountedStudy, store: str) -> str:
    """Publish the study as a new version of a store and return its folder.

    Readers who look up the store's current folder switch from one complete
    version to the next. The folder also holds how many rows each stage kept, counted
    while the version was written.
    """

    def write(folder: str) -> None:
        publish_summaries(spark, study, folder)
        counts = list(study.stage_counts().items())
        write_parquet(spark.createDataFrame(counts, "stage string, row_count bigint").coalesce(1), f"{folder}/{STAGE_COUNTS}")

    return publish(spark, store, STUDY_PART, write)


def read_summary(spark: SparkSession, folder: str, output: str, year: int) -> DataFrame:
    """One summary of a published version."""
    return spark.read.parquet(f"{folder}/{table_name(output, year)}")


def revised_figures(old: DataFrame, new: DataFrame, keys: Sequence[str], figures: Sequence[str] = REVISED) -> DataFrame:
    """Groups of a summary with a figure that differs between two versions, with both values of every figure.

    A group that only one version has appears with NULLs for the other.
    """
    before, after = (
        df.select(*keys, *(F.col(c).alias(f"{side}_{c}") for c in figures)) for side, df in (("old", old), ("new", new))
    )
    changed = reduce(Column.__or__, (~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in figures))
    pairs = [f"{side}_{c}" for c in figures for side in ("old", "new")]
    return before.join(after, list(keys), "full").where(changed).select(*keys, *pairs)
