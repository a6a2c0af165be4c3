"""Readers for the study's input tables.

Every reader is lazy: it returns a DataFrame over a Parquet file or folder,
so later column selections and filters reach the scan as pruned columns and
pushed predicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TAXI_TRIPS = "taxi_trips"
RIDEHAIL_TRIPS = "ridehail_trips"
ZONE_LOOKUP = "zone_lookup"
ZONE_SHAPES = "zone_shapes"
SUBREGION_CENSUS = "subregion_census"
FILE_SCHEMAS = "file_schemas"


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as `<base_dir>/<name>.parquet`."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with the schema stored in its Parquet footer."""
    return spark.read.parquet(table_path(base_dir, name))


class TripTables:
    """The study's inputs as lazy DataFrames; each table's footer is read on first use."""

    def __init__(
        self,
        taxi: DataFrame | None = None,
        ridehail: DataFrame | None = None,
        zone_lookup: DataFrame | None = None,
        zone_shapes: DataFrame | None = None,
        subregion_census: DataFrame | None = None,
        spark: SparkSession | None = None,
        base_dir: str | None = None,
    ) -> None:
        self._given = {
            TAXI_TRIPS: taxi,
            RIDEHAIL_TRIPS: ridehail,
            ZONE_LOOKUP: zone_lookup,
            ZONE_SHAPES: zone_shapes,
            SUBREGION_CENSUS: subregion_census,
        }
        self._spark = spark
        self._base_dir = base_dir

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "TripTables":
        return cls(spark=spark, base_dir=base_dir)

    def _table(self, name: str) -> DataFrame:
        df = self._given.get(name)
        if df is None:
            if self._spark is None or self._base_dir is None:
                raise ValueError(f"table {name} was not given")
            df = read_table(self._spark, self._base_dir, name)
            self._given[name] = df
        return df

    @property
    def taxi(self) -> DataFrame:
        return self._table(TAXI_TRIPS)

    @property
    def ridehail(self) -> DataFrame:
        return self._table(RIDEHAIL_TRIPS)

    @property
    def zone_lookup(self) -> DataFrame:
        return self._table(ZONE_LOOKUP)

    @property
    def zone_shapes(self) -> DataFrame:
        return self._table(ZONE_SHAPES)

    @property
    def subregion_census(self) -> DataFrame:
        return self._table(SUBREGION_CENSUS)
