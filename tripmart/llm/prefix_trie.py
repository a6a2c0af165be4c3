"""The trie of all conversations by their first turns: where they run together, and what sharing them saves.

Every node is a different sequence of first turns (role and text); the root is
the empty sequence. A conversation is a member of all nodes that it starts
with. Its path is a row of fixed-size steps, one digest and word count per turn, so
conversations sort like the nodes of a trie walked in depth.

The paths are cut into shards by splitters, a few paths picked from a sample.
All nodes on the way to a splitter make up the skeleton, which every task knows.
Any other node lies within one shard and is finished there while the sorted paths go
by. Skeleton nodes may span many shards: each shard gives partial sums, which are
added up. So a first turn that a third of all conversations share is no hot spot.

Defined results: null roles and texts count as empty; turns come in order of
their number, null first, and those with the same number by role, then by digest; a conversation
without turns belongs to the root only; turns without conv_id are left out; an
empty table gives an empty trie; further columns don't matter. Texts of any length
are read whole. A conversation's digests, 20 bytes a turn, must fit into a task.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.mixing import word_count
from tripmart.llm.storage import stored

# Bytes of a step: 16 of the turn's digest and 4 of its word count.
STEP = 20
# A shard holds about so many conversations; more shards are made where Spark has more partitions.
SHARD_ROWS = 200_000
# Sampled paths per shard, and the steps that a splitter may have. They bound what the driver and each task hold.
SAMPLES = 20
MAX_STEPS = 100
# Conversation ids in one row of the table of ends.
ENDS_PER_ROW = 1000

NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
SHARD_SCHEMA = ", ".join(f"{c} long" for c in ("skeleton", "under", *NODE)) + ", ends array<long>"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of all conversations in turns (conv_id, turn, role, text).

    `conversations` may list ids of conversations that have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    step = F.concat(F.substring(digest, 1, 2 * STEP - 8), F.lpad(F.hex(word_count(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), step.alias("step")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    steps = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["step"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(steps, "")).alias("path"))


class Node:
    """Running sums of a node: members, children, childless nodes below it and words that sharing saves."""

    __slots__ = ("children", "depth", "ends", "leaves", "low", "n", "saved", "waiting", "words")

    def __init__(self, path: bytes) -> None:
        self.depth, self.words = len(path) // STEP, int.from_bytes(path[-4:], "big")
        self.n = self.children = self.leaves = self.saved = 0
        self.low: int | None = None
        self.ends = array("q")
        self.waiting: list[tuple] = []

    def add(self, low: int, n: int, children: int, leaves: int, saved: int) -> None:
        self.low = low if self.low is None else min(low, self.low)
        self.n += n
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def finish(self) -> None:
        """Count the node itself, once everything below it has been added."""
        self.leaves += not self.children
        self.saved += (self.n - 1) * self.words


class Skeleton:
    """Splitters (path, conv_id) in order, and all nodes on the way to them, numbered as a walk in depth meets them."""

    def __init__(self, sample: Iterable[tuple[bytes, int]], shards: int) -> None:
        keys = sorted((bytes(path), conv_id) for path, conv_id in sample)
        self.splitters = sorted({keys[i * len(keys) // shards] for i in range(1, shards)}) if keys else []
        self.paths = sorted({b""}.union(*([p[:i] for i in range(0, len(p), STEP)] + [p] for p, _ in self.splitters)))
        self.numbers = {path: i for i, path in enumerate(self.paths)}

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))


def _pieces(node: Node, number: int | None) -> Iterator[tuple]:
    for i in range(0, len(node.ends), ENDS_PER_ROW):
        yield (number, None, node.low, node.depth, *[None] * 5, node.ends[i : i + ENDS_PER_ROW].tolist())


def shard_nodes(rows: Iterable[tuple[bytes, int]], skeleton: Skeleton) -> Iterator[tuple]:
    """The finished nodes, partial skeleton nodes and ends of a shard, from its sorted (path, conv_id).

    A node waits for its parent's smallest member, so memory holds at most the
    nodes of one shard.
    """
    last, stack = b"", [Node(b"")]

    def close(path: bytes) -> Iterator[tuple]:
        node, number = stack.pop(), skeleton.numbers.get(path)
        for row in node.waiting:
            yield (None, None, *row[:2], node.low, *row[3:], None)
        yield from _pieces(node, number)
        if number is not None:
            if node.n:
                yield (number, None, node.low, node.depth, None, node.n, node.children, node.leaves, node.saved, None)
            return
        node.finish()
        stack[-1].add(node.low, node.n, 1, node.leaves, node.saved)
        row = (node.low, node.depth, None, node.n, node.children, node.leaves, node.saved)
        under = skeleton.numbers.get(path[:-STEP])
        if under is None:
            stack[-1].waiting.append(row)
        else:
            yield (None, under, *row, None)

    for path, conv_id in rows:
        shared = 0
        while shared < len(last) and path[shared : shared + STEP] == last[shared : shared + STEP]:
            shared += STEP
        for end in range(len(last), shared, -STEP):
            yield from close(last[:end])
        stack.extend(Node(path[:end]) for end in range(shared + STEP, len(path) + 1, STEP))
        stack[-1].add(conv_id, 1, 0, 0, 0)
        stack[-1].ends.append(conv_id)
        last = path
    for end in range(len(last), -1, -STEP):
        yield from close(last[:end])


def skeleton_nodes(partial: Iterable[tuple], skeleton: Skeleton) -> list[tuple]:
    """(skeleton, *NODE) of all skeleton nodes, from the sums of their shards (skeleton, low, n, children, leaves, saved)."""
    nodes = [Node(path) for path in skeleton.paths]
    for number, *sums in partial:
        nodes[number].add(*sums)
    parents = [skeleton.numbers.get(path[:-STEP]) if path else None for path in skeleton.paths]
    # Children have higher numbers than their parents, so each node is whole when its turn comes.
    for node, parent in zip(reversed(nodes), reversed(parents)):
        if node.n:
            node.finish()
            if parent is not None:
                nodes[parent].add(node.low, node.n, 1, node.leaves, node.saved)
    low = [None if p is None else nodes[p].low for p in parents]
    return [(i, x.low, x.depth, low[i], x.n, x.children, x.leaves, x.saved) for i, x in enumerate(nodes) if x.n]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and which conversations end where.

    The first table has a row per node: conv_id (its smallest member) and depth,
    which together name the node; parent_conv_id; n_convs, its members;
    n_children; n_leaves, the childless nodes in its subtree; saved_tokens, the
    words that needn't be read again if members share their turns, summed over
    the subtree. The second, (conv_id, depth, ends), lists the members that have
    no further turn, in ascending order over one or more rows.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "trie-paths")
    total = paths.count()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_ROWS))
    picked = F.pmod(F.xxhash64("conv_id"), F.lit(max(total, 1))) < SAMPLES * shards
    sample = paths.where(picked).select(F.substring("path", 1, STEP * MAX_STEPS), "conv_id").collect()
    skeleton = Skeleton(map(tuple, sample), shards)
    known = spark.sparkContext.broadcast(skeleton)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            shard = [known.value.shard(*row) for row in zip(b["path"].to_pylist(), b["conv_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays([b["conv_id"], b["path"], pa.array(shard, pa.int32())], ["conv_id", "path", "shard"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(b["path"].to_pylist(), b["conv_id"].to_pylist()) for b in batches)
        yield from _batches(shard_nodes(rows, known.value))

    dealt = paths.select("conv_id", "path").mapInArrow(deal, "conv_id long, path binary, shard int")
    ordered = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("path", "conv_id")
    found = stored(ordered.select("conv_id", "path").mapInArrow(walk, SHARD_SCHEMA), "trie-shards")

    whole, ends = found.where("ends is null"), found.where("ends is not null")
    sums = whole.where("skeleton is not null").groupBy("skeleton").agg(F.min("conv_id"), *(F.sum(c) for c in NODE[3:]))
    schema = ", ".join(f"{c} long" for c in ("skeleton", *NODE))
    # The skeleton has at most MAX_STEPS nodes per shard, so every task can hold it.
    top = F.broadcast(spark.createDataFrame(skeleton_nodes(map(tuple, sums.collect()), skeleton), schema))
    over = top.select(F.col("skeleton").alias("under"), F.col("conv_id").alias("_over"))
    below = whole.where("skeleton is null").join(over, "under", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_over"))
    named = top.select("skeleton", F.col("conv_id").alias("_first"))
    ends = ends.join(named, "skeleton", "left").select(F.coalesce("_first", "conv_id").alias("conv_id"), "depth", "ends")
    return below.select(*NODE).unionByName(top.select(*NODE)), ends


def _batches(rows: Iterator[tuple], size: int = 5000) -> Iterator[pa.RecordBatch]:
    names = ["skeleton", "under", *NODE, "ends"]
    types = [pa.int64()] * (len(names) - 1) + [pa.list_(pa.int64())]
    block: list[tuple] = []
    for row in chain(rows, [None]):
        if row is not None:
            block.append(row)
        if block and (row is None or len(block) == size):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names)
            block = []


def ends_hashes(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): the SHA-256 of each node's ends, as decimals joined by commas.

    A hash runs over its text in order, so one task reads a node's ends, but a
    few thousand at a time.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, sha256()
        for b in batches:
            done = []
            for conv_id, depth, ids in zip(*(b[c].to_pylist() for c in ("conv_id", "depth", "ends"))):
                if (conv_id, depth) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv_id, depth), sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids)).encode())
            yield hashed(done)
        yield hashed([(*node, digest.hexdigest())] if node else [])

    def hashed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["conv_id", "depth", "ends_sha256"])

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "ends")
    return ordered.mapInArrow(hashes, "conv_id long, depth long, ends_sha256 string")
