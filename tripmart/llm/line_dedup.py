"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

A line's key is the line without ASCII white space at either end and with A-Z
lower-cased. `LineRuns` counts in how many documents each key occurs. It holds
runs: tables of (key hash, documents), sorted by hash. Each batch of documents
adds one run; when a level holds `fan_in` runs they are compacted into one of
the next level. Keys that have reached the threshold move to a run of settled
keys, and later batches are anti-joined with it, so a very common line is not
counted again and again.

Defined results: a null or empty text is one empty line, and an empty key is
never dropped; repeated rows are separate documents; an empty table gives an
empty table. Added columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tripmart.llm.batches import small_parts
from tripmart.llm.storage import free_name, stored
from tripmart.plans.broadcast import row_count_at_most

MIN_DOCS = 10
MIN_CHARS = 1
BATCHES = 4
FAN_IN = 2
# Frequent keys (some 100 bytes each) that every task may hold; more are sent to their documents by a shuffle.
MAX_KEYS = 1_000_000


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> int | None:
    """Signed 64-bit hash of a line's key, or None if the key is shorter than min_chars."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(key) - (1 << 63)


def document_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, key): each document's distinct line keys."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            found = [list({line_key(x, min_chars) for x in (t or "").encode().split(b"\n")} - {None}) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "keys"])

    schema = StructType([docs.schema["doc_id"]]).add("keys", ArrayType(LongType()))
    return docs.select("doc_id", "text").mapInArrow(keys, schema).select("doc_id", F.explode("keys").alias("key"))


def _summed(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, runs).groupBy("key").agg(F.sum("docs").alias("docs"))


class LineRuns:
    """How many documents hold each line key, built batch by batch."""

    def __init__(self, min_docs: int = MIN_DOCS, fan_in: int = FAN_IN) -> None:
        self.min_docs, self.fan_in = min_docs, fan_in
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: DataFrame | None = None

    def add(self, counts: DataFrame) -> None:
        """Take in one batch: its keys with the number of the batch's documents that hold them."""
        if self.settled is not None:
            counts = counts.join(self.settled, "key", "left_anti")
        self.levels[0].append(stored(counts.sortWithinPartitions("key"), "line-run"))
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            self._compact([self.levels[level]], level + 1)
            level += 1

    def _compact(self, levels: list[list[DataFrame]], to: int) -> None:
        """Merge all runs of some levels into one of level `to`, moving out keys that are now settled."""
        merged = stored(_summed([run for level in levels for run in level]).sortWithinPartitions("key"), "line-run")
        for level in levels:
            level.clear()
        frequent = merged.where(F.col("docs") >= self.min_docs).select("key")
        frequent = frequent if self.settled is None else frequent.unionAll(self.settled).distinct()
        self.settled = stored(frequent, "line-settled")
        while len(self.levels) <= to:
            self.levels.append([])
        self.levels[to].append(merged.where(F.col("docs") < self.min_docs))

    def frequent(self) -> DataFrame:
        """Every key held by at least min_docs documents of all batches so far."""
        self._compact(self.levels, len(self.levels))
        return self.settled


def without_frequent_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, batches: int = BATCHES, keep_first: bool = False) -> DataFrame:
    """docs with the lines dropped whose key occurs in at least min_docs documents.

    Adds n_lines (before dropping) and n_dropped. The table is taken in as
    `batches` batches by a hash of doc_id, all hashed in one pass over the texts.
    With keep_first, the document of the least doc_id that holds such a line keeps it.
    """
    keys = stored(document_keys(docs, min_chars), "line-keys")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    counts = stored(keys.groupBy("key", batch.alias("batch")).agg(F.count("*").alias("docs")), "line-counts")
    runs = LineRuns(min_docs)
    for b in range(batches):
        runs.add(counts.where(F.col("batch") == b).select("key", "docs"))
    frequent = runs.frequent()
    if keep_first:
        frequent = stored(keys.join(frequent, "key").groupBy("key").agg(F.min("doc_id").alias("first")), "line-first")
    if row_count_at_most(frequent, MAX_KEYS):
        return drop_lines(docs, frequent, min_chars)
    return drop_listed_lines(docs, keys.join(frequent, "key"), min_chars)


def drop_lines(docs: DataFrame, frequent: DataFrame, min_chars: int) -> DataFrame:
    """docs without the lines whose keys are in `frequent` (key), in one pass over the texts.

    Where it has a column `first`, the document with that doc_id keeps the line.
    Every task holds all keys, so their number must be bounded.
    """
    docs = docs.drop("n_lines", "n_dropped")
    rows = frequent.toArrow()
    first = rows["first"].to_pylist() if "first" in rows.column_names else None
    known = docs.sparkSession.sparkContext.broadcast((rows["key"].to_numpy(), first))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, keepers = known.value
        keeper = dict.fromkeys(keys.tolist()) if keepers is None else dict(zip(keys.tolist(), keepers))
        loses = (lambda i, doc_id: keeper.__contains__) if keepers is None else (lambda i, doc_id: lambda k: k in keeper and keeper[k] != doc_id)
        for b in small_parts(batches):
            yield _without(b, names, loses, min_chars)

    return docs.mapInArrow(cut, _cut_schema(docs))


def drop_listed_lines(docs: DataFrame, shared: DataFrame, min_chars: int) -> DataFrame:
    """As drop_lines, for any number of keys: each document meets a list of its own lines to drop.

    `shared` has a row (doc_id, key) for each, and may have the column `first`.
    """
    docs = docs.drop("n_lines", "n_dropped")
    if "first" in shared.columns:
        shared = shared.where(~F.col("doc_id").eqNullSafe(F.col("first")))
    of, gone = (free_name(docs, name) for name in ("_of", "_dropped"))
    dropped = stored(shared.groupBy(F.col("doc_id").alias(of)).agg(F.collect_set("key").alias(gone)), "line-dropped")
    joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col(of)), "left").drop(of)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_parts(batches):
            lists = [set(keys or ()) for keys in b[gone].to_pylist()]
            yield _without(b, names, lambda i, doc_id: lists[i].__contains__, min_chars)

    return joined.mapInArrow(cut, _cut_schema(docs))


def _cut_schema(docs: DataFrame) -> StructType:
    return StructType(list(docs.schema.fields)).add("n_lines", "long").add("n_dropped", "long")


def _without(b: pa.RecordBatch, names: list[str], dropper: Callable[[int, object], Callable[[int | None], bool]], min_chars: int) -> pa.RecordBatch:
    """A batch without dropped lines; dropper(row, doc_id) tells for a line's key whether that document loses it."""
    texts, totals, gone = [], [], []
    for i, (text, doc_id) in enumerate(zip(b["text"].to_pylist(), b["doc_id"].to_pylist())):
        lines, drops = (text or "").encode().split(b"\n"), dropper(i, doc_id)
        kept = [x for x in lines if not drops(line_key(x, min_chars))]
        texts.append(b"\n".join(kept).decode() if text is not None else None)
        totals.append(len(lines))
        gone.append(len(lines) - len(kept))
    text_column = pa.array(texts, b.schema.field("text").type)
    columns = [text_column if c == "text" else b[c] for c in names]
    return pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64()), pa.array(gone, pa.int64())], [*names, "n_lines", "n_dropped"])
