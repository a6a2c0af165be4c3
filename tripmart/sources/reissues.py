"""A yearly table kept by month, whose publisher now and then reissues months.

An issue is compared with the stored months first. Only months that differ are
written, and all of them become current at once. Rows have no key, so
the comparison pairs equal rows: each row of one issue with at most one equal
row of the other. What finds no partner was removed or added.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.files import stored
from tripmart.sources.versions import current, enter, new_folder

REPORT = ("rows_before", "rows_after", "rows_removed", "rows_added")


def stored_months(spark: SparkSession, store: str, like: DataFrame, month: str) -> DataFrame:
    """The yearly table as it is now, with its month column; `like` gives the columns of a new table."""
    folders = current(spark, store)
    if not folders:
        return like.limit(0)
    # Each folder holds the files of one month, whose name is only in the log.
    parts = [spark.read.schema(like.drop(month).schema).parquet(f).withColumn(month, F.lit(m)) for m, f in sorted(folders.items())]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table.select(*like.columns)


def month_checksums(rows: DataFrame, month: str) -> DataFrame:
    """(month, n, checksum): equal tables have equal checksums, in whatever order their rows come."""
    columns = [F.col(c) for c in rows.columns if c != month]
    # A hash skips NULLs, so it also takes in which columns are NULL.
    row = F.xxhash64(*columns, *(c.isNull() for c in columns)).cast("decimal(38,0)")
    return rows.groupBy(month).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("checksum"))


def changed_months(before: DataFrame, after: DataFrame, month: str) -> list[str]:
    """Months whose rows differ between two issues. Needs no shuffle of rows."""
    a, b = (month_checksums(x, month).select(month, F.struct("n", "checksum").alias(name)) for x, name in ((before, "_a"), (after, "_b")))
    different = a.join(b, month, "full").where(~F.col("_a").eqNullSafe(F.col("_b")))
    return sorted(r[0] for r in different.select(month).collect())


def issue_differences(before: DataFrame, after: DataFrame, month: str) -> DataFrame:
    """(month, rows_before, rows_after, rows_removed, rows_added) per month with rows in either issue.

    Rows are equal when all columns are: NULL equals NULL, NaN equals NaN and 0.0 equals -0.0.
    """
    sides = before.withColumns({"_a": F.lit(1), "_b": F.lit(0)}).unionByName(after.withColumns({"_a": F.lit(0), "_b": F.lit(1)}))
    rows = sides.groupBy(*before.columns).agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    gone, new = (F.greatest(x - y, F.lit(0)) for x, y in ((F.col("a"), F.col("b")), (F.col("b"), F.col("a"))))
    sums = (F.sum(c).cast("bigint").alias(name) for c, name in zip((F.col("a"), F.col("b"), gone, new), REPORT))
    return rows.groupBy(month).agg(*sums)


def load_issue(spark: SparkSession, store: str, issue: DataFrame, month: str, covers: Iterable[str] | None = None) -> DataFrame:
    """Replace the months that `issue` covers by its rows, where they differ; report every month compared.

    `issue` has a text column naming the month of each row. It covers the months
    it has rows for, or those listed in `covers`; listed months without rows are emptied.
    """
    before = stored_months(spark, store, issue, month)
    months = sorted(covers) if covers is not None else [r[0] for r in issue.select(month).distinct().collect()]
    before, after = (x.where(F.col(month).isin(months)) for x in (before, issue))
    changed = changed_months(before, after, month)
    # Months that stay as they are need no comparison row by row.
    is_changed = F.col(month).isin(changed)
    same = after.where(~is_changed).groupBy(month).agg(F.count(F.lit(1)).alias("n"))
    same = same.select(month, F.col("n").alias(REPORT[0]), F.col("n").alias(REPORT[1]), *(F.lit(0).cast("bigint").alias(c) for c in REPORT[2:]))
    report = stored(issue_differences(before.where(is_changed), after.where(is_changed), month).unionByName(same), "reissue-report")
    if changed:
        folder = new_folder(store)
        after.where(is_changed).hint("rebalance", month).write.partitionBy(month).parquet(folder)
        filled = {r[0] for r in report.where("rows_after > 0").select(month).collect()}
        enter(spark, store, {m: f"{folder}/{month}={m}" if m in filled else None for m in changed})
    return report
