"""Stored data that is replaced as a whole while others read it.

A store is a folder on shared storage. New data goes into a fresh subfolder
and becomes current with one more entry in the store's log. An entry is a
single small file, so it is there or not: readers that look up the current
folders meet the old data or the new, never a mix or half a table. A run that
stops before its entry leaves everything as it was. Earlier versions stay
readable; whoever keeps the store decides when to delete them.

A store can hold several parts, such as the months of a year. Parts named in
one entry change together. One writer at a time may publish to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "version bigint, part string, folder string"


@dataclass(frozen=True)
class Version:
    """One part as published by one entry; folder is None where the part was emptied."""

    number: int
    part: str
    folder: str | None


def path_missing(e: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)


def history(spark: SparkSession, store: str) -> list[Version]:
    """Everything published to a store, oldest first; empty for a new store."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(f"{store}/log").collect()
    except AnalysisException as e:
        if path_missing(e):
            return []
        raise
    return sorted((Version(*r) for r in rows), key=lambda v: (v.number, v.part))


def current(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder of each part that holds data now."""
    latest = {v.part: v.folder for v in history(spark, store)}
    return {part: folder for part, folder in latest.items() if folder is not None}


def new_folder(store: str) -> str:
    """A fresh folder of the store, unseen by readers until it is entered in the log."""
    return f"{store}/data/{uuid.uuid4().hex}"


def enter(spark: SparkSession, store: str, folders: Mapping[str, str | None]) -> int:
    """Make these folders the current ones of their parts, all at once; returns the new version number."""
    number = max((v.number for v in history(spark, store)), default=0) + 1
    rows = [(number, part, folder) for part, folder in folders.items()]
    # One partition gives one file, which appears in the log as a whole.
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/log")
    return number


def publish(spark: SparkSession, store: str, part: str, write: Callable[[str], object]) -> str:
    """Have write(folder) store a new version of a part, then switch readers to it; returns the folder."""
    folder = new_folder(store)
    write(folder)
    enter(spark, store, {part: folder})
    return folder


def read_current(spark: SparkSession, store: str) -> DataFrame | None:
    """All current parts of a store that holds one table, or None if it holds no data."""
    folders = current(spark, store)
    return spark.read.parquet(*folders.values()) if folders else None
