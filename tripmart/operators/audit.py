"""Audits of the pipeline: rows surviving each stage, stage schemas, previews.

Row counts for all ten stages come from one pass over each raw feed: every
raw row is tagged with the furthest stage it survives (the zone joins keep
one row per trip), and the tags are summed. Counting each stage separately
would rescan the feeds ten times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_TAXI, RidehailFeed, StudyArea, TaxiFeed
from tripmart.operators.feeds import attach_zone_names, project_taxi, valid_ridehail, valid_taxi
from tripmart.operators.scope import in_study_borough, in_study_year

STAGE_ORDER = (
    "taxi_raw",
    "taxi_projected",
    "taxi_zoned",
    "taxi_cleaned",
    "ridehail_raw",
    "ridehail_licensee",
    "ridehail_zoned",
    "ridehail_cleaned",
    "unified",
    "scoped",
)


def _known_zone_flags(df: DataFrame, zones: DataFrame, pu: str, do: str) -> DataFrame:
    """Adds _pu_known/_do_known: whether the zone name is a row of the zone dimension."""
    z = zones.select("zone")
    pu_z = z.select(F.col("zone").alias("_pu_known"))
    do_z = z.select(F.col("zone").alias("_do_known"))
    return df.join(pu_z, df[pu] == pu_z["_pu_known"], "left").join(do_z, df[do] == do_z["_do_known"], "left")


def stage_row_counts(
    spark: SparkSession,
    taxi: DataFrame,
    ridehail: DataFrame,
    lookup: DataFrame,
    zones: DataFrame,
    study: StudyArea,
    ridehail_feed: RidehailFeed,
    taxi_feed: TaxiFeed = DEFAULT_TAXI,
) -> DataFrame:
    """(stage, row_count) for the ten stages from raw feeds to scoped trips.

    `lookup` is the parsed zone lookup and `zones` the zone dimension, both
    marked for broadcast by the caller when small.
    """
    t = attach_zone_names(project_taxi(taxi, taxi_feed), lookup)
    t = _known_zone_flags(t.withColumn("_clean", valid_taxi(t)), zones, "PUZone", "DOZone")
    t_scoped = (
        F.col("_clean")
        & in_study_year("tpep_pickup_datetime", "tpep_dropoff_datetime", study)
        & in_study_borough(study)
        & F.col("_pu_known").isNotNull()
        & F.col("_do_known").isNotNull()
    )
    taxi_counts = t.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_clean"), 1)).alias("cleaned"),
        F.count(F.when(t_scoped, 1)).alias("scoped"),
    )

    lic = F.col(ridehail_feed.license_column) == F.lit(ridehail_feed.license_code)
    r = attach_zone_names(
        ridehail.select(*ridehail_feed.analysis_columns).withColumn("_licensee", F.coalesce(lic, F.lit(False))),
        lookup,
    )
    r = _known_zone_flags(r.withColumn("_clean", F.col("_licensee") & valid_ridehail(r)), zones, "PUZone", "DOZone")
    r_scoped = (
        F.col("_clean")
        & in_study_year("pickup_datetime", "dropoff_datetime", study)
        & in_study_borough(study)
        & F.col("_pu_known").isNotNull()
        & F.col("_do_known").isNotNull()
    )
    ride_counts = r.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_licensee"), 1)).alias("licensee"),
        F.count(F.when(F.col("_clean"), 1)).alias("cleaned"),
        F.count(F.when(r_scoped, 1)).alias("scoped"),
    )
    taxi_rows = taxi_counts.select(
        F.expr(
            "stack(6, 'taxi_raw', rows, 'taxi_projected', rows, 'taxi_zoned', rows, "
            "'taxi_cleaned', cleaned, 'unified', cleaned, 'scoped', scoped) AS (stage, row_count)"
        )
    )
    ride_rows = ride_counts.select(
        F.expr(
            "stack(6, 'ridehail_raw', rows, 'ridehail_licensee', licensee, 'ridehail_zoned', licensee, "
            "'ridehail_cleaned', cleaned, 'unified', cleaned, 'scoped', scoped) AS (stage, row_count)"
        )
    )
    return (
        taxi_rows.unionByName(ride_rows)
        .groupBy("stage")
        .agg(F.sum("row_count").cast("bigint").alias("row_count"))
    )


def stage_schemas(spark: SparkSession, stages: dict[str, DataFrame]) -> DataFrame:
    """(stage, position, column_name, data_type) of each stage, read from its plan's schema."""
    rows = [
        (stage, i + 1, f.name, f.dataType.simpleString())
        for stage, df in stages.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "stage string, position int, column_name string, data_type string")


def sorted_preview(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """First n rows ascending by keys, NULLs first (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any n rows."""
    return df.limit(n)


def zone_drilldown(zone_summary: DataFrame, zone: str) -> DataFrame:
    """The zone summary rows of one pickup zone, ordered by provider."""
    return zone_summary.where(F.col("PUZone") == F.lit(zone)).orderBy("provider")
