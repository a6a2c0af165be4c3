"""Runnable jobs of the study pipeline: each takes (spark, base_dir) and returns a DataFrame.

`base_dir` holds the input tables as `<name>.parquet`. Jobs whose stage is
a stored table write it as Parquet (overwriting) into a fresh run folder in
the cluster's shared folder and return the table as written, so a caller
sees exactly what a downstream job would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import audit
from tripmart.plans import publish
from tripmart.plans.publish import WarehouseTarget
from tripmart.plans.study import Study
from tripmart.sources.files import new_run_folder, write_csv, write_parquet

DRILLDOWN_ZONE = "Upper West Side North"


def materialize(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Write df as a Parquet stage output in a fresh run folder and read it back."""
    path = new_run_folder(spark, job)
    write_parquet(df, path)
    return spark.read.parquet(path)


def _study(spark: SparkSession, base_dir: str) -> Study:
    return Study.load(spark, base_dir)


# Feed stages ------------------------------------------------------------------


def project_taxi_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight analysis columns of the taxi feed, every row kept."""
    return materialize(spark, "taxi_projected", _study(spark, base_dir).taxi_projected)


def filter_ridehail_licensee(spark: SparkSession, base_dir: str) -> DataFrame:
    """The study licensee's ride-hail trips and the seven analysis columns."""
    return materialize(spark, "ridehail_licensee", _study(spark, base_dir).ridehail_licensee)


def join_taxi_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxi trips with zone ids replaced by borough and zone names."""
    return materialize(spark, "taxi_zoned", _study(spark, base_dir).taxi_zoned)


def join_ridehail_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licensee ride-hail trips with zone ids replaced by borough and zone names."""
    return materialize(spark, "ridehail_zoned", _study(spark, base_dir).ridehail_zoned)


def clean_taxi_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete, valid taxi trips with the payment type decoded."""
    return materialize(spark, "taxi_cleaned", _study(spark, base_dir).taxi_cleaned)


def clean_ridehail_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete, valid licensee trips with the licensee named."""
    return materialize(spark, "ridehail_cleaned", _study(spark, base_dir).ridehail_cleaned)


def unify_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both cleaned feeds under one schema with a provider column."""
    return materialize(spark, "unified", _study(spark, base_dir).unified)


# Study area -------------------------------------------------------------------


def zone_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The borough's zones with centroid latitude, longitude and region."""
    return _study(spark, base_dir).zone_dimension


def scope_manhattan_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unified trips of the study year inside the borough's known zones, with region and coordinates."""
    return materialize(spark, "scoped", _study(spark, base_dir).scoped)


def region_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region census figures, written as a CSV file with a header and read back with inferred types."""
    study = _study(spark, base_dir)
    path = new_run_folder(spark, "region_census")
    write_csv(study.region_census, path, single_file=True)
    back = spark.read.option("header", True).schema(
        "PURegion string, aprox_property_value int, population_density int"
    ).csv(path)
    return back


# Summaries --------------------------------------------------------------------


def _summary_job(name: str, output: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        study = _study(spark, base_dir)
        return materialize(spark, f"manhattan_{output}_{study.study.year}", study.summary(name))

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} of scoped trips, written as manhattan_{output}_<year>."
    return job


zone_summary = _summary_job("zone_summary", "zone_summary")
region_summary = _summary_job("region_summary", "region_summary")
monthly_region_trends = _summary_job("monthly_region_trends", "monthly_region_trends")
hourly_trends = _summary_job("hourly_trends", "hourly_trends")
provider_summary = _summary_job("provider_summary", "provider_summary")
provider_preference_by_wealth = _summary_job("provider_preference_by_wealth", "provider_preference_by_wealth")
payment_type_summary = _summary_job("payment_type_summary", "payment_type")
fare_per_mile_vs_property_value = _summary_job("fare_per_mile_vs_property_value", "fare_per_mile_vs_property_value")
population_density_vs_trip_volume = _summary_job(
    "population_density_vs_trip_volume", "population_density_vs_trip_volume"
)


# Audits and previews ----------------------------------------------------------


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows surviving each stage from raw feeds to scoped trips, in one pass per feed."""
    s = _study(spark, base_dir)
    return audit.stage_row_counts(
        spark,
        s.tables.taxi,
        s.tables.ridehail,
        s.zone_lookup,
        s.zone_dimension_for_join,
        s.study,
        s.ridehail_feed,
    )


def stage_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names and types of every stage from raw feeds to scoped trips."""
    return audit.stage_schemas(spark, _study(spark, base_dir).stages())


def zone_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone summary rows of one pickup zone, ordered by provider."""
    return audit.zone_drilldown(_study(spark, base_dir).summary("zone_summary"), DRILLDOWN_ZONE)


def summary_sorted_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten zone summary rows by region, zone and provider."""
    zs = _study(spark, base_dir).summary("zone_summary")
    return audit.sorted_preview(zs, ["PURegion", "PUZone", "provider"], 10)


def trip_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any twenty scoped trips."""
    return audit.preview(_study(spark, base_dir).scoped, 20)


def publish_summaries(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the study from raw feeds and publish scoped trips, census and the nine summaries.

    Output goes to out_root, replacing what an earlier run left there, or to a
    fresh run folder. Summary tables are also saved in the session catalog,
    stored inside that folder.
    """
    out_root = out_root or new_run_folder(spark, "publish")
    target = WarehouseTarget(location=f"{out_root}/warehouse")
    return publish.publish_summaries(spark, _study(spark, base_dir), out_root, target)
