"""Counting the rows of each stage while the study is being published.

The counts are Spark's observed metrics: they are summed up by the same tasks
that write the scoped trips, so no stage is computed again just to be counted.
"""

from __future__ import annotations

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.operators import feeds
from tripmart.plans.study import Study


def _row_count(seen: Observation) -> int | None:
    """What an observation has counted; None if Spark skipped the stage, for which it has no result at all."""
    try:
        return seen.get["row_count"]
    except Py4JJavaError:
        return None


class CountedStudy(Study):
    """A study whose stages count their rows in the first action that reads the scoped trips."""

    def _counted(self, stage: str, df: DataFrame) -> DataFrame:
        seen = Observation(stage)
        self.__dict__.setdefault("_observed", {})[stage] = seen
        return df.observe(seen, F.count(F.lit(1)).alias("row_count"))

    @cached_property
    def taxi_projected(self) -> DataFrame:
        return self._counted("taxi_raw", super().taxi_projected)

    @cached_property
    def taxi_cleaned(self) -> DataFrame:
        return self._counted("taxi_cleaned", super().taxi_cleaned)

    @cached_property
    def ridehail_licensee(self) -> DataFrame:
        # The columns are chosen first, so that counting all licences doesn't read all columns.
        rows = self._counted("ridehail_raw", self.tables.ridehail.select(*self.ridehail_feed.analysis_columns))
        return self._counted("ridehail_licensee", feeds.filter_licensee(rows, self.ridehail_feed))

    @cached_property
    def ridehail_cleaned(self) -> DataFrame:
        return self._counted("ridehail_cleaned", super().ridehail_cleaned)

    @cached_property
    def scoped(self) -> DataFrame:
        return self._counted("scoped", super().scoped)

    def stage_counts(self) -> dict[str, int | None]:
        """Rows of each stage, once the scoped trips have been written.

        None for a stage that Spark had no need to read, as when no zone is known.
        """
        n = {stage: _row_count(seen) for stage, seen in self.__dict__.get("_observed", {}).items()}
        parts = (n["taxi_cleaned"], n["ridehail_cleaned"])
        # Projecting a feed and naming its zones keep every row.
        return {
            "taxi_raw": n["taxi_raw"],
            "taxi_projected": n["taxi_raw"],
            "taxi_zoned": n["taxi_raw"],
            "taxi_cleaned": n["taxi_cleaned"],
            "ridehail_raw": n["ridehail_raw"],
            "ridehail_licensee": n["ridehail_licensee"],
            "ridehail_zoned": n["ridehail_licensee"],
            "ridehail_cleaned": n["ridehail_cleaned"],
            "unified": None if None in parts else sum(parts),
            "scoped": n["scoped"],
        }
