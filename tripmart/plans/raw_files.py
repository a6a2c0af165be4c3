"""The study of any year, straight from the files that its publishers provide.

Monthly trip files of both feeds, the zone lookup as CSV, zone boundaries as
GeoJSON and census figures as CSV go in; the yearly trip tables, scoped trips,
region census, nine summaries and the report of the provider choice model come
out in one folder. Running it again replaces them, and takes in any file that
has been added since.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import DEFAULT_STUDY, StudyArea
from tripmart.operators import models
from tripmart.plans.counted import CountedStudy
from tripmart.plans.publish import WarehouseTarget, publish_summaries
from tripmart.sources.files import scan_csv_inferred, scan_csv_strings, write_parquet
from tripmart.sources.months import compact, consolidate_year
from tripmart.sources.shapes import read_geojson_zones
from tripmart.sources.tables import TripTables


@dataclass(frozen=True)
class RawFiles:
    """Where the source files are.

    The monthly files are given as patterns with {year} and {month}, such as
    "/data/taxi/yellow_tripdata_{year}-{month}.parquet".
    """

    taxi_months: str
    ridehail_months: str
    zone_lookup: str
    zone_boundaries: str
    census: str


def yearly_table(spark: SparkSession, pattern: str, year: int, path: str) -> DataFrame:
    """The months of a year as one stored table, replacing what an earlier run left there."""
    months, _ = consolidate_year(spark, pattern, year)
    write_parquet(compact(months), path)
    return spark.read.parquet(path)


def read_raw_files(spark: SparkSession, files: RawFiles, year: int, out_root: str) -> TripTables:
    """The study's input tables; both yearly trip tables are stored under out_root first."""
    return TripTables(
        taxi=yearly_table(spark, files.taxi_months, year, f"{out_root}/taxi_trips_{year}"),
        ridehail=yearly_table(spark, files.ridehail_months, year, f"{out_root}/ridehail_trips_{year}"),
        zone_lookup=scan_csv_strings(spark, files.zone_lookup),
        zone_shapes=read_geojson_zones(spark, files.zone_boundaries),
        subregion_census=scan_csv_inferred(spark, files.census),
    )


def study_raw_files(
    spark: SparkSession,
    files: RawFiles,
    year: int,
    out_root: str,
    warehouse: WarehouseTarget | None = None,
    area: StudyArea = DEFAULT_STUDY,
) -> CountedStudy:
    """Run the whole study of a year and store everything it yields under out_root.

    The summaries also go to the warehouse, if one is given. Returns the study,
    whose stage_counts() tells how many rows each stage kept.
    """
    study = CountedStudy(read_raw_files(spark, files, year, out_root), replace(area, year=year))
    publish_summaries(spark, study, out_root, warehouse)
    scoped = spark.read.parquet(f"{out_root}/manhattan_taxi_uber_tripdata_{year}")
    report = models.provider_choice_model(scoped, study.region_census_for_join, year)
    write_parquet(report, f"{out_root}/manhattan_provider_choice_model_{year}")
    return study
