"""Numbering the rows of groups in order, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.storage import stored
from tripmart.plans.broadcast import row_count_at_most

# Group-and-range rows (some 50 bytes each) that are sent to every task; more are joined by a shuffle.
MAX_STARTS = 100_000


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """rows with `place`, their number within their group from 0, and `n`, the number of rows of the group.

    Rows are dealt out by ranges of (group, order), so a group that holds most
    rows is spread over many tasks. A row's place is its number in the range
    plus the rows of earlier ranges, which one small table holds. The group
    column must not be null.
    """
    placed = stored(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_row", F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftright("_row", 33)
    ranges = placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy("_group")
    earlier = F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(
        ranges.select("_group", "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("n")),
        "numbered-ranges",
    )
    near = F.broadcast(starts) if row_count_at_most(starts, MAX_STARTS) else starts
    joined = placed.join(near, (F.col(group) == F.col("_group")) & (part == F.col("_part")))
    return joined.withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_group", "_part", "_shift")
