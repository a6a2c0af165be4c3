"""Monthly source files: discover, align to one schema, consolidate and ingest.

Monthly trip files drift: a later month may spell a column in another
letter case, store it with another type, or carry extra columns. The first
month present fixes the yearly schema; every later month is matched to it
by name ignoring case, cast to its types (a value the type cannot hold
becomes NULL), and stripped of extra columns. A month lacking a column is
an error. Months are combined lazily with unionByName, so one job reads all
of them in parallel; nothing is staged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

MONTHS = tuple(f"{m:02d}" for m in range(1, 13))


class MissingColumnError(ValueError):
    """A monthly file lacks a column of the yearly schema."""


class NoMonthsError(FileNotFoundError):
    """No monthly file of the year exists."""


def month_path(pattern: str, year: int, month: str) -> str:
    """The path of one month's file: pattern with {year} and {month} (two digits) filled in."""
    return pattern.format(year=year, month=month)


def align_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """df with exactly the schema's columns, names, order and types.

    Columns are found by name ignoring letter case; values are cast with
    try_cast, so one that the target type cannot represent becomes NULL.
    Extra columns are dropped; a missing one raises MissingColumnError.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            raise MissingColumnError(f"column {f.name!r} is missing")
        cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_month(spark: SparkSession, path: str) -> DataFrame | None:
    """The month's file as a DataFrame, or None when it does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


@dataclass
class MonthScan:
    """Months found for a year, in month order, and the months reported missing."""

    frames: list[tuple[str, DataFrame]] = field(default_factory=list)
    missing: list[str] = field(default_factory=list)


def scan_months(spark: SparkSession, pattern: str, year: int, months: Iterable[str] = MONTHS) -> MonthScan:
    """Visit months in order; a missing month is logged and skipped."""
    scan = MonthScan()
    for month in months:
        df = read_month(spark, month_path(pattern, year, month))
        if df is None:
            log.warning("monthly file for %s-%s not found; skipped", year, month)
            scan.missing.append(month)
        else:
            scan.frames.append((month, df))
    return scan


def consolidate_year(
    spark: SparkSession, pattern: str, year: int, schema: StructType | None = None
) -> tuple[DataFrame, MonthScan]:
    """All months of a year under one schema (the first month's unless given), duplicates kept.

    Returns the lazy yearly DataFrame and the scan, whose `missing` lists
    the months reported absent. Raises NoMonthsError when no month exists
    and MissingColumnError when a month lacks a column.
    """
    scan = scan_months(spark, pattern, year)
    if not scan.frames:
        raise NoMonthsError(f"no monthly file of {year} matches {pattern}")
    target = schema if schema is not None else scan.frames[0][1].schema
    aligned = [align_schema(df, target) for _, df in scan.frames]
    return reduce(DataFrame.unionByName, aligned), scan


def compact(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rebalance before writing: into `partitions` partitions, or by adaptive execution when None."""
    if partitions is None:
        return df.hint("rebalance")
    return df.repartition(partitions)


# ---------------------------------------------------------------------------
# Incremental ingest

INGEST_MONTH = "ingest_month"


@dataclass(frozen=True)
class IngestTarget:
    """The yearly table and its ledger of loaded months (both folders on shared storage)."""

    table_path: str
    ledger_path: str


def loaded_months(spark: SparkSession, target: IngestTarget) -> set[str]:
    """Months recorded as loaded in the ledger (empty before the first load)."""
    ledger = read_month(spark, target.ledger_path)
    if ledger is None:
        return set()
    return {r[0] for r in ledger.select("month").distinct().collect()}


def ingest_new_months(
    spark: SparkSession,
    pattern: str,
    year: int,
    target: IngestTarget,
    stop: Callable[[str], bool] | None = None,
) -> list[str]:
    """Append every month file not yet loaded, in month order; return the months loaded now.

    Each month is written into its own partition of the yearly table with
    dynamic partition overwrite and only then recorded in the ledger. A run
    that stops between the two steps leaves the month unrecorded, and the
    next run rewrites that partition instead of adding it twice, so every
    month ends up loaded exactly once. The yearly schema is the schema
    already stored, or the first month loaded. `stop(month)`, when given,
    ends the run before that month (a planned stop).
    """
    done = loaded_months(spark, target)
    stored = read_month(spark, target.table_path)
    schema = StructType([f for f in stored.schema.fields if f.name != INGEST_MONTH]) if stored is not None else None
    loaded_now: list[str] = []
    for month in MONTHS:
        key = f"{year:04d}-{month}"
        if key in done:
            continue
        df = read_month(spark, month_path(pattern, year, month))
        if df is None:
            continue
        if stop is not None and stop(key):
            break
        if schema is None:
            schema = df.schema
        aligned = align_schema(df, schema).withColumn(INGEST_MONTH, F.lit(key))
        (
            aligned.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(INGEST_MONTH)
            .parquet(target.table_path)
        )
        spark.createDataFrame([(key,)], "month string").write.mode("append").parquet(target.ledger_path)
        loaded_now.append(key)
    return loaded_now


def read_ingested(spark: SparkSession, target: IngestTarget) -> DataFrame:
    """The yearly table as loaded so far, without the ingest partition column."""
    return spark.read.parquet(target.table_path).drop(INGEST_MONTH)
