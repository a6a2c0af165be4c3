"""Joining documents whose word-shingle sets are similar, with a token-group matrix.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold. The join is exact, and it never lists all pairs of a
large group of similar documents:

1. Documents with the same set form one node.
2. Nodes that agree on their least shingles under two hash orders are compared
   with one leader each, for several pairs of orders. What links up this way
   becomes a group.
3. The token-group matrix holds (shingle, group) for a short part of every set,
   rare shingles first. Sets that are similar must share a known number of
   these, so groups that share fewer are ruled out.
4. For the groups left, queries are first held against the union of a group's
   shingles, which bounds their overlap with any member: in outline (a bitmap)
   before whole sets are shuffled, then exactly. Only groups that qualify are
   opened, and members compared one by one.

Defined results: texts that are null or have no words link with nothing; fewer
words than a shingle has are one shingle; repeated rows are separate documents
with the same set; an empty table gives an empty table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import small_parts
from tripmart.llm.components import components
from tripmart.llm.shingles import block_words, blocks, mixed, shingle_hashes, text_buffer, text_words
from tripmart.llm.storage import stored
from tripmart.plans.broadcast import row_count_at_most

# Shingles are counted in one place for every PLACE_BYTES bytes of text, to tell common ones from rare ones. Half a byte
# of each place is sent to every task, so from a gigabyte of text on their number stays at 2 ** MOST_BITS.
PLACE_BYTES, SLICE_BITS, MOST_BITS = 32, 16, 25
# Text whose shingles are counted at a time.
COUNTED_BYTES = 1 << 22
LEADER_ORDERS = 3
# How many shingles above the least possible number similar sets must share in their matrix part: 1 in EXTRA.
EXTRA = 20
GROUP_CHUNK = 256
# A set's outline is a bitmap of so many 64-bit words, with one bit for each shingle.
OUTLINE_WORDS = 16
QUERIES_PER_BIN = 2000
# Node ids (16 bytes each) sent to every task to pick texts; more are joined by a shuffle.
MAX_IDS = 1_000_000


class Frequencies:
    """How frequent shingles are, roughly, in 16 levels; each level from the second on stands for twice the copies.

    Shingles are counted in places given by their leading bits, so some share a place with others. Any fixed levels
    give right results; good ones keep passages that many documents share out of the matrix.
    """

    def __init__(self, bits: int, packed: np.ndarray) -> None:
        self.shift, self.packed = np.uint64(64 - bits), packed

    def levels(self, shingles: np.ndarray) -> np.ndarray:
        place = (shingles >> self.shift).astype(np.int64)
        return self.packed[place >> 1] >> ((place & 1) << 2).astype(np.uint8) & 15


def shingle_frequencies(docs: DataFrame, size: int) -> Frequencies:
    """Count the shingles of all documents, in a number of places that grows with the length of all texts."""
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((length // PLACE_BYTES).bit_length(), SLICE_BITS), MOST_BITS)
    slices = 1 << (bits - SLICE_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for first, last in blocks(offsets, COUNTED_BYTES):
                parts = [shingle_hashes(block_words(data, offsets[first + i : first + j + 1])[0], size) for i, j in blocks(offsets[first : last + 1])]
                places = np.sort((np.concatenate(parts) >> np.uint64(64 - bits)).astype(np.uint32))
                ends = np.searchsorted(places, np.arange(slices + 1, dtype=np.int64) << SLICE_BITS)
                some = np.flatnonzero(np.diff(ends))
                inside = places.astype(np.uint16)
                yield rows(some, (inside[ends[i] : ends[i + 1]] for i in some))

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = defaultdict(lambda: np.zeros(1 << SLICE_BITS, np.int64))
        for batch in batches:
            for i, places in zip(batch["slice"].to_pylist(), batch["places"]):
                total[i] += np.bincount(np.frombuffer(places.as_buffer(), np.uint16), minlength=1 << SLICE_BITS)
        yield rows(total, map(packed_levels, total.values()))

    def packed_levels(counts: np.ndarray) -> np.ndarray:
        # What most places hold comes from rare shingles that share them.
        usual = np.median(counts)
        levels = np.log2(np.maximum(counts - usual - 2 * np.sqrt(usual), 1)).astype(np.uint8).clip(0, 15)
        return levels[::2] | levels[1::2] << 4

    def rows(numbers, arrays) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.int32()), pa.array([x.tobytes() for x in arrays], pa.binary())], ["slice", "places"])

    schema = "slice int, places binary"
    packed = np.zeros((slices, 1 << (SLICE_BITS - 1)), np.uint8)
    for i, levels in docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(level, schema).collect():
        packed[i] = np.frombuffer(levels, np.uint8)
    return Frequencies(bits, packed.ravel())


def least_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest shingles that a set of n shares with any similar set."""
    return (percent * n + 99) // 100


def document_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, n (distinct shingles), node (hash of the set), leaders' keys and its matrix part."""
    frequencies = shingle_frequencies(docs, size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = mixed(np.arange(1, 2 * LEADER_ORDERS + 1, dtype=np.uint64))[:, None]
        for batch in small_parts(batches):
            ns, nodes, rare, keys, parts = [], [], [], [], []
            for words in text_words(batch["text"]):
                s = np.unique(shingle_hashes(words, size))
                ns.append(n := len(s))
                nodes.append(int(mixed(s.sum(keepdims=True) * np.uint64(31) + np.uint64(n)).view(np.int64)[0]) if n else 0)
                levels = frequencies.levels(s)
                least = mixed(s ^ turns).min(axis=1).reshape(-1, 2) if n else np.zeros((0, 2), np.uint64)
                keys.append(mixed(least[:, 0] * np.uint64(3) + least[:, 1]).view(np.int64))
                rare.append(n - np.count_nonzero(levels))
                length = n - least_overlap(n, percent) + 1 + n // EXTRA
                parts.append(s[np.argsort(levels, kind="stable")[:length]].view(np.int64))
            sizes = np.cumsum([0, *map(len, parts)])
            part = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ns, pa.int64()), pa.array(nodes, pa.int64()), pa.array(rare, pa.int64()), pa.array(keys, pa.list_(pa.int64())), part],
                ["doc_id", "n", "node", "rare", "keys", "part"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, node long, rare long, keys array<long>, part array<long>"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def full_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, n, outline, shingles): the whole sets of the given nodes (node, doc_id), from their texts."""

    def outline(s: np.ndarray) -> list[int]:
        bits = np.zeros(64 * OUTLINE_WORDS, np.uint8)
        bits[s.view(np.uint64) % np.uint64(len(bits))] = 1
        return np.packbits(bits).view(np.int64).tolist()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            sets = [np.unique(shingle_hashes(w, size)).view(np.int64) for w in text_words(batch["text"])]
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            values = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64)))
            outlines = pa.array(map(outline, sets), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(map(len, sets), pa.int64()), outlines, values], names)

    names = ["node", "n", "outline", "shingles"]

    nodes = nodes.withColumnRenamed("doc_id", "_of")
    picked = docs.select("doc_id", "text").join(F.broadcast(nodes) if row_count_at_most(nodes, MAX_IDS) else nodes, F.col("doc_id").eqNullSafe(F.col("_of")))
    return stored(picked.select("node", "text").mapInArrow(shingles, "node long, n long, outline array<long>, shingles array<long>"), "shingle-sets")


def qualifying(queries: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The queries (node, group) whose outline lets them share enough shingles with the union of the group's sets.

    Every bit that only the query has stands for a shingle, at least, that no member has.
    """
    words = range(OUTLINE_WORDS)
    union = members.join(sets.select("node", "outline"), "node").groupBy(F.col("group").alias("of"))
    union = union.agg(F.array(*(F.bit_or(F.col("outline")[i]) for i in words)).alias("union"))
    asked = queries.join(sets.select("node", "n", "outline"), "node").join(union, F.col("group") == F.col("of"))
    own = sum(F.bit_count(F.col("outline")[i].bitwiseAND(F.bitwise_not(F.col("union")[i]))) for i in words)
    return stored(asked.where(100 * (F.col("n") - own) >= percent * F.col("n")).select("node", "group"), "qualifying")


def group_links(queries: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, other): for each query (node, group) one member of the group that it links with, if any.

    members has (group, chunk, node); chunks bound what is held in memory, and
    groups with many queries are compared in several tasks.
    """
    queries = qualifying(queries, members, sets, percent)
    per_group = queries.groupBy(F.col("group").alias("of")).agg((F.floor(F.count("*") / QUERIES_PER_BIN) + 1).cast("int").alias("shares"))
    per_group = stored(per_group, "group-shares")
    members = members.join(per_group, F.col("group") == F.col("of")).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    chunks = members.select("group", "chunk", "share").distinct()
    asked = (
        queries.join(per_group, F.col("group") == F.col("of"))
        .withColumn("share", F.pmod(F.xxhash64("node"), F.col("shares")).cast("int"))
        .join(chunks, ["group", "share"])
        .select("group", "chunk", "share", "node")
    )
    asked, members = stored(asked, "group-queries"), stored(members.select("group", "chunk", "share", "node"), "group-members")
    bins = (asked.count() + members.count()) // QUERIES_PER_BIN + 1
    place = F.pmod(F.xxhash64("group", "chunk", "share"), F.lit(bins)).alias("bin")

    def by_group(t: pa.Table) -> dict[tuple, list[tuple[int, np.ndarray]]]:
        t, found = t.combine_chunks(), defaultdict(list)
        if t.num_rows:
            lists = t["shingles"].chunk(0)
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            for i, row in enumerate(zip(*(t[c].to_pylist() for c in ("group", "chunk", "share", "node")))):
                found[row[:3]].append((row[3], values[ends[i] : ends[i + 1]]))
        return found

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs, groups = [], by_group(right)
        for key, asking in by_group(left).items():
            inside = groups[key]
            union = np.unique(np.concatenate([s for _, s in inside]))
            for node, s in asking:
                at = np.minimum(np.searchsorted(union, s), len(union) - 1)
                if np.count_nonzero(union[at] == s) < least_overlap(len(s), percent):
                    continue
                for other, o in inside:
                    if other != node and 100 * min(len(s), len(o)) >= percent * max(len(s), len(o)):
                        both = len(np.intersect1d(s, o, assume_unique=True))
                        if 100 * both >= percent * (len(s) + len(o) - both):
                            pairs.append((node, other))
                            break
        return pa.table([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["node", "other"])

    sides = (x.join(sets, "node").select(place, "group", "chunk", "share", "node", F.col("shingles").alias("shingles")).groupBy("bin") for x in (asked, members))
    return stored(next(sides).cogroup(next(sides)).applyInArrow(compare, "node long, other long"), "group-links")


def sent(df: DataFrame) -> DataFrame:
    """df marked for broadcast if it has at most MAX_IDS rows of a few whole numbers; else df, to be joined by a shuffle."""
    return F.broadcast(df) if row_count_at_most(df, MAX_IDS) else df


def leader_links(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, other): links of nodes with the leader of those that share a key with them.

    The leader is the node with the fewest rare shingles: of many edited copies, the one closest to them all.
    """
    keyed = nodes.select("node", "n", "rare", F.posexplode("keys").alias("order", "key"))
    lead = F.min_by(F.struct(F.col("node").alias("group"), F.col("n").alias("size")), F.struct("rare", F.xxhash64("node", "order")))
    leaders = keyed.groupBy("order", "key").agg(lead.alias("lead"), F.count("*").alias("nodes")).where("nodes > 1").select("order", "key", "lead.*")
    near = 100 * F.least("n", "size") >= percent * F.greatest("n", "size")
    stars = stored(keyed.join(leaders, ["order", "key"]).where((F.col("node") != F.col("group")) & near).select("node", "group").distinct(), "stars")
    leads = stars.select("group", F.lit(0).alias("chunk"), F.col("group").alias("node")).distinct()
    return group_links(stars, leads, wanted_sets(docs, nodes, [stars, leads], size), percent)


def wanted_sets(docs: DataFrame, nodes: DataFrame, tables: list[DataFrame], size: int) -> DataFrame:
    """Whole sets of all nodes in the given tables."""
    ids = tables[0].select("node").union(tables[1].select("node")).distinct()
    return full_sets(docs, stored(nodes.select("node", "doc_id").join(ids, "node"), "wanted"), size)


def matrix_links(docs: DataFrame, found: DataFrame, nodes: DataFrame, roots: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, other): links between different groups, one for each query and part of a group at most."""
    inside = roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
    inside = stored(nodes.select("node", "n", "doc_id", "copies").join(inside, "node", "left").where("copies > 1 or root is not null"), "grouped")
    groups = inside.where("root is not null").groupBy("root").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.count("*").alias("sets"))
    known = inside.select(F.col("node").alias("_node"), F.col("doc_id").alias("_first"), F.col("root").alias("_root"))
    rows = (
        found.where("n > 0")
        .join(sent(stored(known, "known")), F.col("node") == F.col("_node"), "left")
        .where(F.col("_node").isNull() | F.col("doc_id").eqNullSafe(F.col("_first")))
    )
    # Most shingles are in one group only. To sort them out, rows are kept narrow: `room` is the number of the
    # set's shingles from this one on, with the size of a set that is no part of a larger group above it.
    rows = rows.select("_root", F.coalesce("_root", "node").alias("group"), "n", F.posexplode("part").alias("at", "shingle"))
    alone = rows.where("_root is null").select("shingle", "group", (F.shiftleft("n", 32) + F.col("n") - F.col("at")).alias("room"))
    together = rows.where("_root is not null").groupBy("shingle", "group").agg(F.max(F.col("n") - F.col("at")).alias("room"))
    of, within = Window.partitionBy("shingle"), Window.partitionBy("group")
    matrix = alone.unionAll(together).withColumn("least", F.min("group").over(of)).withColumn("most", F.max("group").over(of))
    matrix = matrix.where("least < most").withColumn("often", F.count("*").over(of))
    matrix = stored(matrix.select("shingle", "group", "room", "often"), "matrix")
    # A single set that shares too few shingles with all others together links with none of them.
    # Similar sets share more shingles than `spare`, so each can do without that many: its most frequent ones.
    n = F.shiftright("room", 32)
    spare = f"floor(ceil({{}} * {percent} / 100) / {EXTRA})"
    single = matrix.where(n > 0).withColumn("shared", F.count("*").over(within)).where(F.col("shared") > F.floor(n / EXTRA))
    single = single.withColumn("rank", F.row_number().over(within.orderBy(F.desc("often"), "shingle"))).where(f"rank > {spare.format('shiftright(room, 32)')}")
    room = F.col("room").bitwiseAND(0xFFFFFFFF)
    single = single.select("shingle", "group", n.alias("low"), n.alias("high"), F.lit(1).cast("long").alias("sets"), room.alias("room"))
    sizes = sent(stored(groups.withColumnRenamed("root", "group"), "group-sizes"))
    matrix = single.unionAll(matrix.where(n == 0).join(sizes, "group").select("shingle", "group", "low", "high", "sets", "room"))
    matrix = stored(matrix, "matrix")
    # What comes before the first shared shingle is not shared, so `room` there bounds the overlap of two sets.
    # Some shared shingles may come before it: up to `extra` in the matrix, and up to `left_out` that were left out above.
    x, y = matrix.alias("x"), matrix.alias("y")
    extra = f"floor(least(x.low, y.low) / {EXTRA})"
    left_out = f"greatest(if(x.sets = 1, {spare.format('x.low')}, 0), if(y.sets = 1, {spare.format('y.low')}, 0))"
    fits = f"{100 + percent} * (least(x.room, y.room) + greatest({extra}, {left_out})) >= {percent} * (x.low + y.low)"
    similar = f"100 * x.high >= {percent} * y.low and 100 * y.high >= {percent} * x.low and x.group < y.group"
    shared = x.join(y, F.expr(f"x.shingle = y.shingle and {similar} and {fits}"))
    pairs = shared.selectExpr("x.group as a", "y.group as b", "x.sets as m", "y.sets as n", f"cast({extra} - {left_out} as int) as fewer")
    pairs = pairs.groupBy(pairs.columns).count().where("count > fewer")
    pairs = stored(pairs.selectExpr("if(m > n, b, a) as query", "if(m > n, a, b) as group"), "group-pairs")
    inside = inside.where("root is not null").select("root", "node")
    queries = pairs.join(inside, F.col("query") == F.col("root"), "left").select(F.coalesce("node", "query").alias("node"), "group")
    opened = pairs.select("group").distinct().join(groups.join(inside, "root"), F.col("group") == F.col("root"), "left")
    chunk = F.pmod(F.xxhash64("node"), F.floor(F.col("sets") / GROUP_CHUNK) + 1)
    members = opened.select("group", F.coalesce(chunk, F.lit(0)).cast("int").alias("chunk"), F.coalesce("node", "group").alias("node"))
    queries, members = stored(queries, "queries"), stored(members, "members")
    return group_links(queries, members, wanted_sets(docs, nodes, [queries, members], size), percent)


def similar_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least doc_id that links reach.

    size is the number of words of a shingle, percent the least Jaccard similarity in hundredths.
    """
    found = stored(document_sets(docs, size, percent), "shingles")
    one = (F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("rare").alias("rare"), F.first("keys").alias("keys"), F.count("*").alias("copies"))
    nodes = stored(found.where("n > 0").groupBy("node").agg(*one), "nodes")
    links = leader_links(docs, nodes, size, percent)
    more = matrix_links(docs, found, nodes, stored(components(links), "roots"), size, percent)
    roots = components(links.unionAll(more))
    linked = stored(roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct()), "linked")
    grouped = nodes.select("node", "doc_id", "copies").join(linked, "node", "left").where("copies > 1 or root is not null")
    grouped = stored(grouped.select("node", "doc_id", F.coalesce("root", "node").alias("root")), "grouped")
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component"))
    answer = stored(grouped.join(least, "root").select(F.col("node").alias("_node"), "component"), "answer")
    ids = found.join(sent(answer), (F.col("node") == F.col("_node")) & (F.col("n") > 0), "left")
    return ids.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """docs without those that are similar to a document of lower doc_id, directly or through others.

    Of rows that repeat both doc_id and text one stays. Rows without a doc_id or without words all stay.
    """
    found = stored(similar_groups(docs, size, percent), "similar")
    named = found.where("n_shingles > 0 and doc_id is not null")
    later = stored(named.where("doc_id != component_id").select("doc_id").distinct(), "later")
    again = stored(named.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    first = docs.join(sent(later), "doc_id", "left_anti")
    once = first.join(sent(again), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return first.join(sent(again), "doc_id", "left_anti").unionByName(once).select(*docs.columns)
