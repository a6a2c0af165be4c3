"""Sinks and file readers: Parquet, CSV and warehouse tables.

Writers take the target path or table name from the caller. Output written
for a job run goes under a fresh folder inside the cluster's shared
checkpoint folder (`spark.checkpoint.dir`), never a machine-local one.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder with its own schema."""
    return spark.read.parquet(path)


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header row, every column read as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header row and inferred column types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace whatever the stage output at `path` held with df."""
    df.write.mode("overwrite").parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Add df's rows to the Parquet dataset at `path`."""
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the CSV output at `path` with df, with a header row.

    Text keeps its leading and trailing blanks. single_file gathers the rows
    into one file, which suits only small outputs such as the region census.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def write_warehouse(
    df: DataFrame,
    table: str,
    format: str | None = None,
    options: Mapping[str, str] | None = None,
    path: str | None = None,
) -> None:
    """Overwrite a warehouse table.

    With `format` (a JDBC or connector data source) the rows go through that
    source with the caller's options, which carry the credentials; they are
    passed straight to the writer and never logged. Without it the table is
    saved in the session catalog, stored at `path` when given.
    """
    if format is not None:
        writer = df.write.format(format).mode("overwrite")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.option("dbtable", table).save()
        return
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output (`spark.checkpoint.dir`)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of a job inside the shared folder."""
    return f"{shared_folder(spark)}/tripmart-runs/{job}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make Dataset.checkpoint() use the shared folder; returns it."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to a fresh run folder and read back, so that later steps don't compute it again."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
