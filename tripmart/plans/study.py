"""The study as one lazy plan: raw feeds to scoped trips, census and summaries.

A Study holds the input tables and the settings, and exposes each stage as a
DataFrame. Stages are built once per Study and share their subplans, so
asking for scoped trips and then a summary does not rebuild the chain.
Nothing here triggers an action except the size checks on dimensions that
decide whether they are broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import (
    DEFAULT_RIDEHAIL,
    DEFAULT_STUDY,
    DEFAULT_TAXI,
    RidehailFeed,
    StudyArea,
    TaxiFeed,
)
from tripmart.operators import census as census_ops
from tripmart.operators import feeds, scope, summaries, zones
from tripmart.plans.broadcast import bounded_broadcast
from tripmart.sources.tables import TripTables


class Study:
    """Stages of the taxi-versus-ride-hail study over one set of input tables."""

    def __init__(
        self,
        tables: TripTables,
        study: StudyArea = DEFAULT_STUDY,
        taxi_feed: TaxiFeed = DEFAULT_TAXI,
        ridehail_feed: RidehailFeed = DEFAULT_RIDEHAIL,
    ) -> None:
        self.tables = tables
        self.study = study
        self.taxi_feed = taxi_feed
        self.ridehail_feed = ridehail_feed

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, **kwargs) -> "Study":
        """The study over the tables in base_dir.

        Each call reads the folder afresh. Keep one study to share its stages
        and dimensions among several jobs.
        """
        return cls(TripTables.load(spark, base_dir), **kwargs)

    def with_trips(self, taxi: DataFrame, ridehail: DataFrame) -> "Study":
        """The same study over other trips; its dimensions are shared, not built again."""
        t = self.tables
        other = Study(TripTables(taxi, ridehail, t.zone_lookup, t.zone_shapes), self.study, self.taxi_feed, self.ridehail_feed)
        other.__dict__.update(zone_lookup=self.zone_lookup, zone_dimension_for_join=self.zone_dimension_for_join)
        return other

    # Dimensions -----------------------------------------------------------------

    @cached_property
    def zone_lookup(self) -> DataFrame:
        """Parsed zone lookup, broadcast when its size is proven small."""
        return bounded_broadcast(zones.zone_lookup(self.tables.zone_lookup))

    @cached_property
    def zone_dimension(self) -> DataFrame:
        """(zone, region, lat, lon) of the study borough, one row per zone name."""
        return zones.zone_dimension(self.tables.zone_shapes, self.study)

    @cached_property
    def zone_dimension_for_join(self) -> DataFrame:
        return bounded_broadcast(self.zone_dimension)

    @cached_property
    def region_census(self) -> DataFrame:
        return census_ops.region_census(self.tables.subregion_census)

    @cached_property
    def region_census_for_join(self) -> DataFrame:
        return bounded_broadcast(self.region_census)

    # Taxi feed ------------------------------------------------------------------

    @cached_property
    def taxi_projected(self) -> DataFrame:
        return feeds.project_taxi(self.tables.taxi, self.taxi_feed)

    @cached_property
    def taxi_zoned(self) -> DataFrame:
        return feeds.attach_zone_names(self.taxi_projected, self.zone_lookup)

    @cached_property
    def taxi_cleaned(self) -> DataFrame:
        return feeds.clean_taxi(self.taxi_zoned)

    # Ride-hail feed -------------------------------------------------------------

    @cached_property
    def ridehail_licensee(self) -> DataFrame:
        return feeds.filter_licensee(self.tables.ridehail, self.ridehail_feed)

    @cached_property
    def ridehail_zoned(self) -> DataFrame:
        return feeds.attach_zone_names(self.ridehail_licensee, self.zone_lookup)

    @cached_property
    def ridehail_cleaned(self) -> DataFrame:
        return feeds.clean_ridehail(self.ridehail_zoned, self.ridehail_feed)

    # Both feeds -----------------------------------------------------------------

    @cached_property
    def unified(self) -> DataFrame:
        return feeds.unify(self.taxi_cleaned, self.ridehail_cleaned)

    @cached_property
    def scoped(self) -> DataFrame:
        return scope.scope_trips(self.unified, self.zone_dimension_for_join, self.study)

    def stages(self) -> dict[str, DataFrame]:
        """Every stage from raw feeds to scoped trips, in pipeline order."""
        return {
            "taxi_raw": self.tables.taxi,
            "taxi_projected": self.taxi_projected,
            "taxi_zoned": self.taxi_zoned,
            "taxi_cleaned": self.taxi_cleaned,
            "ridehail_raw": self.tables.ridehail,
            "ridehail_licensee": self.ridehail_licensee,
            "ridehail_zoned": self.ridehail_zoned,
            "ridehail_cleaned": self.ridehail_cleaned,
            "unified": self.unified,
            "scoped": self.scoped,
        }

    # Summaries ------------------------------------------------------------------

    @cached_property
    def trip_measures(self) -> DataFrame:
        """Scoped trips as one measure row each; any summary rolls up from it."""
        return summaries.trip_measures(self.scoped)

    def summary(self, name: str, measures: DataFrame | None = None) -> DataFrame:
        """A summary by name, rolled up from `measures` (scoped trips by default)."""
        m = self.trip_measures if measures is None else measures
        census = self.region_census_for_join if name in summaries.SUMMARIES_WITH_CENSUS else None
        return summaries.summary(name, m, census)
