"""A manifest of a table as a hash tree, and versions of it for rows that have changed since.

Every row is a leaf. The leaves of one source, in order of doc_id, form a tree
in which 16 neighbours make one node; the tops of all sources, in order of
their names, form one more tree, whose top is the root of the table. A changed
row makes a new version of the tree. A version shares all nodes that the change
doesn't touch and copies only those between the leaf and the root.

Nodes are worked out in aligned blocks of 4,096 leaves, one task per block. The
tops of the blocks are the leaves of the next tables, until one node is left.
On the way back each block learns the siblings above it, so that a version that
leaves its block goes on to the root without another shuffle.

Defined results: a null field counts as "-", so null and empty differ; null
sources come first; repeated rows are leaves of their own; an empty table gives
an empty table. Texts of any length are hashed whole. Only the named fields
count, and only the documented columns are returned, whatever else docs holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tripmart.llm.numbering import numbered
from tripmart.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK = FAN_OUT**BLOCK_LEVELS


def leaf_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its value, or "-" if null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def joined_hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def block_levels(leaves: list[str], n: int) -> list[list[str]]:
    """The nodes of a block, level by level from its leaves to its top; n leaves are in the whole tree."""
    levels = [leaves]
    while n > 1 and len(levels) <= BLOCK_LEVELS:
        below = levels[-1]
        levels.append([joined_hash(*below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
        n = -(-n // FAN_OUT)
    return levels


def sibling_paths(levels: list[list[str]], above: list[str]) -> list[list[str]]:
    """For each leaf of a block the siblings on its way to the root.

    Each level gives two texts: the digests before and after the node in its
    run of 16. `above` holds those of the levels above the block.
    """
    paths = [above]
    for nodes in levels[-2::-1]:
        runs = [nodes[i : i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT)]
        paths = [["".join(run[:i]), "".join(run[i + 1 :]), *paths[r]] for r, run in enumerate(runs) for i in range(len(run))]
    return paths


def copied_path(leaf: str, siblings: list[str]) -> list[str]:
    """The nodes that a new version copies when a leaf changes: the leaf, then its ancestors up to the root."""
    copied = [leaf]
    for before, after in zip(siblings[::2], siblings[1::2]):
        copied.append(joined_hash(before, copied[-1], after))
    return copied


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of every block of nodes (tree, place, n, digest), as nodes of the next table."""

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, place, n = (table[c][0].as_py() for c in ("tree", "place", "n"))
        digest = block_levels(table["digest"].to_pylist(), n)[-1][0]
        return pa.table({"tree": [tree], "place": [place // BLOCK], "n": [-(-n // BLOCK)], "digest": [digest]})

    block = F.floor(F.col("place") / BLOCK)
    schema = "tree string, place long, n long, digest string"
    return stored(nodes.select("tree", "place", "n", "digest").groupBy("tree", block.alias("block")).applyInArrow(top, schema), "hash-tree")


def _tables(nodes: DataFrame) -> list[DataFrame]:
    """nodes and all tables of block tops above them; the last holds one node per tree."""
    tables = [nodes]
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        tables.append(_tops(tables[-1]))
        largest = -(-largest // BLOCK)
    return tables


def _by_block(nodes: DataFrame, above: DataFrame):
    """Blocks of nodes, each with the row of `above` that describes the node over it."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", F.col("place").alias("block")))


def _siblings(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, place, siblings, subroot, root) of all nodes, from those of the nodes above them."""

    def down(table: pa.Table, over: pa.Table) -> pa.Table:
        table, top = table.sort_by("place"), over.to_pylist()[0]
        paths = sibling_paths(block_levels(table["digest"].to_pylist(), table["n"][0].as_py()), top["siblings"])
        tops = {c: pa.array([top[c]] * len(table), pa.string()) for c in ("subroot", "root")}
        return pa.table({"tree": table["tree"], "place": table["place"], "siblings": pa.array(paths, pa.list_(pa.string())), **tops})

    return stored(_by_block(nodes.select("tree", "place", "n", "digest"), above).applyInArrow(down, above.schema), "hash-tree-siblings")


def versions(docs: DataFrame, now: Mapping[str, Column], fields: Sequence[str] = FIELDS) -> DataFrame:
    """The manifest of docs, with a version of its tree for each row that reads otherwise now.

    `now` maps fields to what they read now. Returns per row: doc_id; leaf,
    subroot and root, the digests of the row, its source and the table;
    proof_sha256, the hash of all siblings between leaf and root; copied, the
    nodes that the row's version copies, from its new leaf to its new root
    (none if the row is unchanged).
    """
    leaf, leaf_now = (leaf_hash([new.get(f, F.col(f)) for f in fields]) for new in ({}, now))
    touched = F.lit(False)
    for f, value in now.items():
        touched = touched | ~F.col(f).eqNullSafe(value)
    # Null sources sort before all others, the empty name included.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf.alias("digest"), F.when(touched, leaf_now).alias("changed"))
    leaves = numbered(stored(leaves, "hash-tree-leaves"), "tree", ["doc_id", "digest"])
    blocks = _tables(_tops(leaves))

    tops = blocks[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    sources = numbered(tops, "tree", ["source_tree"])
    upper = _tables(sources)
    nothing = F.array().cast("array<string>")
    above = upper[-1].select("tree", "place", nothing.alias("siblings"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in upper[-2::-1]:
        above = _siblings(nodes, above)
    above = sources.select("source_tree", "place", "digest").join(above.drop("tree", "subroot"), "place")
    above = above.select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings", F.col("digest").alias("subroot"), "root")
    for nodes in blocks[-2::-1]:
        above = _siblings(nodes, above)
    return _leaf_versions(leaves, above)


def _leaf_versions(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """What versions() returns, from the leaves and the siblings, subroot and root of their blocks."""

    def finish(table: pa.Table, over: pa.Table) -> pa.Table:
        table, top = table.sort_by("place"), over.to_pylist()[0]
        digests, changed = table["digest"].to_pylist(), table["changed"].to_pylist()
        paths = sibling_paths(block_levels(digests, table["n"][0].as_py()), top["siblings"])
        return pa.table({
            "doc_id": table["doc_id"],
            "leaf": table["digest"],
            "subroot": pa.array([top["subroot"]] * len(table), pa.string()),
            "root": pa.array([top["root"]] * len(table), pa.string()),
            "proof_sha256": pa.array([joined_hash(*p) for p in paths], pa.string()),
            "copied": pa.array([copied_path(new, p) if new else [] for new, p in zip(changed, paths)], pa.list_(pa.string())),
        })

    schema = StructType([leaves.schema["doc_id"]])
    for name in ("leaf", "subroot", "root", "proof_sha256"):
        schema.add(name, "string")
    return _by_block(leaves, above).applyInArrow(finish, schema.add("copied", ArrayType(StringType())))
