"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are scaled into the unit ball and given one more coordinate that puts
them on its surface, so that the largest inner product is the least distance.
Each of several tables hashes them with Gaussian projections cut into
intervals; one interval per projection names a bucket. A query visits the
buckets of each table in the order of their estimated success, by how far the
query's projections lie from the bucket's intervals. Candidates of all tables
are merged and ranked by their exact inner products.

How many buckets a query must visit is measured, not guessed: for a sample of
queries the true neighbours are found by brute force, and the number is set so
that the wanted share of them lies in a visited bucket.

Defined results: vectors that can't be compared (see `vectors.usable`) take no
part; fewer candidates than asked for are all returned; ties go to the smaller
vec_id; an empty table gives an empty table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import stored
from tripmart.llm.vectors import matrix, usable

TABLES, PROJECTIONS, WIDTH = 2, 4, 1.2
RECALL = 0.96
AUDITED = 100
# Vectors compared at a time; buckets are packed into bins of about this size, and larger ones split.
BIN_ROWS = 8192
QUERY_ROWS = 256


class Buckets:
    """The hash functions of all tables."""

    def __init__(self, dimension: int, longest: float, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.longest = longest
        self.axes = random.standard_normal((TABLES * PROJECTIONS, dimension + 1))
        self.shifts = random.uniform(0, WIDTH, TABLES * PROJECTIONS)

    def _places(self, x: np.ndarray) -> np.ndarray:
        return ((x @ self.axes.T + self.shifts) / WIDTH).reshape(len(x), TABLES, PROJECTIONS)

    def codes(self, x: np.ndarray) -> np.ndarray:
        """(vectors, tables, projections): the interval of each indexed vector."""
        x = x / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
        return np.floor(self._places(np.column_stack([x, rest]))).astype(np.int64)

    def order(self, queries: np.ndarray, table: int, codes: np.ndarray) -> np.ndarray:
        """For each query, the place of every bucket of a table in the order of visits."""
        q = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        place = self._places(np.column_stack([q, np.zeros(len(q))]))[:, table, None, :]
        away = np.maximum(0, np.maximum(codes - place, place - codes - 1))
        return (away**2).sum(axis=2).argsort(axis=1, kind="stable").argsort(axis=1)


def best(scores: np.ndarray, ids: np.ndarray, queries: np.ndarray, x: np.ndarray, k: int) -> Iterator[list[tuple[float, int]]]:
    """For each query the k best as (-score, id), by exact inner products; scores may be off by rounding."""
    for row, q in zip(scores, queries):
        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        found = np.flatnonzero((row >= least - 1e-9 * max(1.0, abs(least) if np.isfinite(least) else 1.0)) & (row > -np.inf))
        exact = np.einsum("ij,ij->i", x[found], np.broadcast_to(q, (len(found), len(q))))
        yield [(-float(exact[i]), int(ids[found[i]])) for i in np.lexsort((ids[found], -exact))[:k]]


def merged(found: DataFrame, k: int) -> DataFrame:
    """(query_id, nearest): the k best of all partial lists `found` (query_id, nearest)."""
    every = F.array_distinct(F.flatten(F.collect_list("nearest")))
    return found.groupBy("query_id").agg(F.slice(F.array_sort(every), 1, k).alias("nearest"))


NEAREST = "query_id long, nearest array<struct<order: double, vec_id: long>>"
_ARROW = pa.schema([("query_id", pa.int64()), ("nearest", pa.list_(pa.struct([("order", pa.float64()), ("vec_id", pa.int64())])))])


def _rows(ids: list[int], lists: list[list[tuple[float, int]]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"query_id": i, "nearest": [{"order": a, "vec_id": b} for a, b in found]} for i, found in zip(ids, lists)], _ARROW)


def brute_force(vectors: DataFrame, queries: np.ndarray, ids: np.ndarray, k: int) -> DataFrame:
    """The true k nearest of a few queries."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, own = matrix(batch["vector"]), batch["vec_id"].to_numpy()
            scores = np.where(own == ids[:, None], -np.inf, queries @ x.T)
            yield _rows(ids.tolist(), list(best(scores, own, queries, x, k)))

    return merged(vectors.mapInArrow(scan, NEAREST), k)


def nearest(vectors: DataFrame, every: int, k: int, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found of each vector whose vec_id is divisible by `every`."""
    vectors = stored(usable(vectors), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest, dimension = vectors.agg(F.max(norm), F.max(F.size("vector"))).first()
    buckets = Buckets(dimension or 1, (longest or 1.0) * (1 + 1e-9))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = buckets.codes(matrix(batch["vector"]))
            for t in range(TABLES):
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array([t] * len(codes), pa.int32()), pa.array(codes[:, t].tolist(), pa.list_(pa.int64()))], ["vec_id", "vector", "table", "code"])

    kind = vectors.schema["vector"].dataType.simpleString()
    indexed = stored(vectors.mapInArrow(index, f"vec_id long, vector {kind}, table int, code array<long>"), "indexed")
    # The directory: every bucket that exists. Its length depends on the hash functions, not on the table.
    directory = sorted(indexed.groupBy("table", "code").count().collect())
    codes = [np.array([r["code"] for r in directory if r["table"] == t], np.int64).reshape(-1, PROJECTIONS) for t in range(TABLES)]
    counts = [np.array([r["count"] for r in directory if r["table"] == t], np.int64) for t in range(TABLES)]
    bins, size, of_bucket, last = 0, 0, {}, 0
    for r in directory:
        # A bin never mixes tables, so it holds each vector once.
        if size and (size + r["count"] > BIN_ROWS or r["table"] != last):
            bins, size = bins + 1, 0
        last, shares = r["table"], -(-r["count"] // BIN_ROWS)
        of_bucket[r["table"], tuple(r["code"])] = (bins, shares)
        bins, size = bins + shares - 1, size + r["count"] if shares == 1 else BIN_ROWS

    asked = vectors.where(F.col("vec_id") % every == 0)
    sample = asked.orderBy(F.xxhash64("vec_id")).limit(AUDITED).toPandas()
    visits = 1
    if len(sample):
        queries, ids = np.array(sample["vector"].tolist(), "f8"), sample["vec_id"].to_numpy()
        truth = brute_force(vectors, queries, ids, k).select("query_id", F.explode("nearest.vec_id").alias("vec_id")).join(indexed.select("vec_id", "table", "code"), "vec_id")
        orders = [buckets.order(queries, t, codes[t]) for t in range(TABLES)]
        number = [{tuple(c): i for i, c in enumerate(codes[t].tolist())} for t in range(TABLES)]
        row, needed = {q: i for i, q in enumerate(ids.tolist())}, defaultdict(lambda: 1 << 40)
        for r in truth.collect():
            pair = r["query_id"], r["vec_id"]
            needed[pair] = min(needed[pair], int(orders[r["table"]][row[r["query_id"]], number[r["table"]][tuple(r["code"])]]) + 1)
        visits = int(np.quantile(list(needed.values()) or [1], recall, method="higher"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q, chosen = matrix(batch["vector"]), defaultdict(list)
            for t in range(TABLES):
                order = buckets.order(q, t, codes[t])
                # Buckets are visited until enough of them are, and they hold k vectors besides the query.
                held = np.take_along_axis(np.broadcast_to(counts[t], order.shape), order.argsort(axis=1), axis=1).cumsum(axis=1)
                order = order < np.maximum(visits, (held < k + 1).sum(axis=1) + 1)[:, None]
                for b, code in enumerate(codes[t].tolist()):
                    first, shares = of_bucket[t, tuple(code)]
                    for i in np.flatnonzero(order[:, b]).tolist():
                        for share in range(shares):
                            chosen[i, first + share].append(t << 32 | b)
            rows = list(chosen)
            taken = pa.array([i for i, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(taken), batch["vector"].take(taken), pa.array([b for _, b in rows], pa.int32()), pa.array(list(chosen.values()), pa.list_(pa.int64()))], ["query_id", "query", "bin", "visited"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {(t, tuple(c)): t << 32 | b for t in range(TABLES) for b, c in enumerate(codes[t].tolist())}
        for batch in batches:
            keys = list(zip(batch["table"].to_pylist(), map(tuple, batch["code"].to_pylist())))
            where = [of_bucket[key][0] + hash(i) % of_bucket[key][1] for i, key in zip(batch["vec_id"].to_pylist(), keys)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(where, pa.int32()), pa.array([number[key] for key in keys], pa.int64())], ["vec_id", "vector", "bin", "bucket"])

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        x, own, bucket = matrix(right["vector"]), right["vec_id"].to_numpy(), right["bucket"].to_numpy()
        out = []
        for i in range(0, left.num_rows if len(own) else 0, QUERY_ROWS):
            part = left.slice(i, QUERY_ROWS)
            q, ids = matrix(part["query"]), part["query_id"].to_numpy()
            open_to = np.array([np.isin(bucket, v) for v in part["visited"].to_pylist()])
            scores = np.where(open_to & (own != ids[:, None]), q @ x.T, -np.inf)
            out.append(_rows(ids.tolist(), list(best(scores, own, q, x, k))))
        return pa.Table.from_batches(out, _ARROW)

    probes = asked.mapInArrow(probe, f"query_id long, query {kind}, bin int, visited array<long>")
    placed = indexed.mapInArrow(place, f"vec_id long, vector {kind}, bin int, bucket long")
    found = merged(probes.groupBy("bin").cogroup(placed.groupBy("bin")).applyInArrow(rank, NEAREST), k)
    ranked = found.select("query_id", F.posexplode("nearest").alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.order")).alias("score"))
