"""A Spark data source that stages tables for a warehouse to load.

Warehouses take in large tables by loading files from a stage, a folder they
can reach. `staged_tables` writes a DataFrame there as Parquet files and then,
when all tasks have succeeded, a manifest `<dbtable>.json` that lists them.
The warehouse loads what the manifest names. A failed write removes the
files of its finished tasks and leaves the old manifest, so the old table
stays; overwriting replaces the manifest as a whole.

    spark.dataSource.register(StagedTables)
    df.write.format("staged_tables").mode("overwrite").option("stage", folder).option("dbtable", name).save()

The stage can be a path or URI that pyarrow can open (file, s3, gs, hdfs).
Further options, such as credentials for the warehouse, are ignored and never written.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


@dataclass
class StagedFile(WriterCommitMessage):
    path: str
    rows: int


class StagedTables(DataSource):
    """The data source's entry point; needs the options `stage` and `dbtable`."""

    @classmethod
    def name(cls) -> str:
        return "staged_tables"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        missing = {"stage", "dbtable"} - {k.lower() for k in self.options}
        if missing:
            raise ValueError(f"staged_tables needs the options {', '.join(sorted(missing))}")
        return StageWriter(self.options["stage"], self.options["dbtable"], overwrite)


class StageWriter(DataSourceArrowWriter):
    """Writes one table: a file per task, then the manifest."""

    def __init__(self, stage: str, table: str, overwrite: bool) -> None:
        self.stage, self.table, self.overwrite = stage, table, overwrite
        self.run = f"{table}-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFile:
        first = next(iterator, None)
        if first is None:
            return StagedFile("", 0)
        store, root = fs.FileSystem.from_uri(self.stage)
        store.create_dir(posixpath.join(root, self.run))
        # A repeated task writes a file of its own; only the one that reports back is listed.
        name, rows = f"{self.run}/{uuid.uuid4().hex}.parquet", 0
        with store.open_output_stream(posixpath.join(root, name)) as out, pq.ParquetWriter(out, first.schema) as parquet:
            for batch in chain([first], iterator):
                parquet.write_batch(batch)
                rows += batch.num_rows
        return StagedFile(name, rows)

    def commit(self, messages: list[StagedFile | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.stage)
        written = [{"path": m.path, "rows": m.rows} for m in messages if m and m.path]
        files = written if self.overwrite else _manifest(self.stage, self.table) + written
        store.create_dir(root)
        draft = posixpath.join(root, f"{self.run}.json")
        with store.open_output_stream(draft) as out:
            out.write(json.dumps({"table": self.table, "files": files}).encode())
        store.move(draft, posixpath.join(root, f"{self.table}.json"))

    def abort(self, messages: list[StagedFile | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.stage)
        folder = posixpath.join(root, self.run)
        if store.get_file_info(folder).type == fs.FileType.Directory:
            store.delete_dir(folder)


def _manifest(stage: str, table: str) -> list[dict]:
    store, root = fs.FileSystem.from_uri(stage)
    path = posixpath.join(root, f"{table}.json")
    if store.get_file_info(path).type != fs.FileType.File:
        return []
    with store.open_input_stream(path) as f:
        return json.loads(f.read())["files"]


def read_staged(spark: SparkSession, stage: str, table: str) -> DataFrame:
    """A staged table as its manifest lists it, which is what a warehouse would load."""
    files = [f"{stage}/{f['path']}" for f in _manifest(stage, table)]
    if not files:
        raise FileNotFoundError(f"no rows of {table} are staged in {stage}")
    return spark.read.parquet(*files)
