"""Storing intermediate tables in the cluster's shared folder, and naming their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.sources.files import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet to a fresh folder of the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs read the written rows, and a lost
    executor costs only the tasks it was running.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """name, lengthened until df has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
