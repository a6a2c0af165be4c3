"""Near-duplicate vectors by cosine, found by comparing all vectors.

1. Equal vectors form one node. Nodes are dealt to blocks by a hash, so blocks
   are alike in size, however the vectors lie.
2. Every pair of blocks is compared in a task of its own, so no link is missed.
   Products in single precision tell most pairs apart; those too close to the
   threshold for that are computed again in double precision.
3. A task returns no pairs: only how many links each node has there, and the
   least node that it reaches. So a large group of near copies stays small.

The number of comparisons grows with the square of the number of different
vectors. No index is used: where vectors spread over many dimensions, bounds on
angles rule out next to nothing, and a search of near neighbours misses links.

Defined results: vectors that can't be compared (see `vectors.usable`) link with
nothing; repeated vec_ids give one row; an empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.storage import stored
from tripmart.llm.vectors import matrix, usable

# Small tables are cut into BLOCKS blocks to share out the work, larger ones into as many as BLOCK_NODES asks for.
BLOCKS, BLOCK_NODES = 8, 1 << 16
# Comparisons held in memory at a time, and pairs computed again at a time.
TILE_ROWS, TILE_COLUMNS, AGAIN = 512, 4096, 1 << 16


def directions(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """root, the least member of each node's group, after the groups of i and j have been united pair by pair."""
    while len(apart := np.flatnonzero(root[i] != root[j])):
        i, j = i[apart], j[apart]
        parent = np.arange(len(root))
        np.minimum.at(parent, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]
    return root


def linked(x: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each of the unit vectors x, the copies it links with and the least place it reaches.

    Places in left are compared with those in right; if both are the same, each pair counts once.
    """
    links, root, single = np.zeros(len(x)), np.arange(len(x)), x.astype("f4")
    # More than rounding can change a product of unit vectors in single precision.
    doubt = (x.shape[1] + 8) * float(np.finfo("f4").eps)
    for top in range(0, len(left), TILE_ROWS):
        rows = left[top : top + TILE_ROWS]
        for start in range(top if left is right else 0, len(right), TILE_COLUMNS):
            columns = right[start : start + TILE_COLUMNS]
            near = single[rows] @ single[columns].T
            i, j = np.nonzero(near >= least - doubt)
            unsure = near[i, j] < least + doubt
            i, j = rows[i], columns[j]
            fine = ~unsure
            for some in np.split(found := np.flatnonzero(unsure), range(AGAIN, len(found), AGAIN)):
                fine[some] = np.einsum("ij,ij->i", x[i[some]], x[j[some]]) >= least
            if left is right:
                fine &= i < j
            i, j = i[fine], j[fine]
            if len(i):
                links += np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
                root = joined(root, i, j)
    return links, root


def duplicate_groups(vectors: DataFrame, least: float) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vec_id; vectors link from a cosine of `least` on."""
    known = stored(usable(vectors), "vectors")
    nodes = stored(known.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).select("node", "copies", "vector"), "vector-nodes")
    blocks = max(BLOCKS, -(-nodes.count() // BLOCK_NODES))
    rows = nodes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = rows.select(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "node", "copies", "vector")

    def compare(table: pa.Table) -> pa.Table:
        # In the order of their ids, the least place in a group is that of its least node.
        table = table.sort_by("node")
        ids, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        left, right = (np.flatnonzero(block == table[c][0].as_py()) for c in ("a", "b"))
        right = left if table["a"][0] == table["b"][0] else right
        links, root = linked(directions(matrix(table["vector"])), copies, left, right, least)
        some = links > 0
        return pa.table({"node": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})

    found = stored(rows.groupBy("a", "b").applyInArrow(compare, "node long, links long, root long"), "vector-links")
    roots = components(found.select("node", "root").where("node != root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    answer = nodes.select("node", "copies", "vector").join(links, "node", "left").join(roots, "node", "left")
    answer = answer.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    told = known.join(answer, "vector").select(F.col("vec_id").alias("_of"), "n_links", "component_id")
    everything = vectors.select("vec_id").distinct().join(told, F.col("vec_id") == F.col("_of"), "left")
    component = F.coalesce("component_id", "vec_id")
    return everything.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
