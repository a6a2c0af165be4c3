"""Graph analyses of trip flows between zones, as iterative DataFrame jobs.

Trips are first aggregated into an edge table (one row per zone pair, so
its size is bounded by the zone dimension squared however many trips there
are); the iterations then run over that small table. Each iteration is a
join and an aggregation; the state is checkpointed every few iterations to
the shared checkpoint folder so lineage stays short and a lost executor
recomputes at most a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans.broadcast import DIMENSION_MAX_ROWS
from tripmart.sources.files import ensure_checkpoint_dir

CHECKPOINT_EVERY = 10


def _small(df: DataFrame, n: int) -> DataFrame:
    return F.broadcast(df) if n <= DIMENSION_MAX_ROWS else df


def weighted_pagerank(
    edges: DataFrame, nodes: DataFrame | None = None, damping: float = 0.85, tol: float = 1e-8, max_iter: int = 2000
) -> DataFrame:
    """(node, rank) of a weighted directed graph; ranks sum to 1.

    `edges` holds (src, dst, weight) with src != dst; `nodes` (column node)
    may add nodes without edges. Rank mass of nodes without out-edges is
    spread evenly over all nodes. That fixed point equals the normalised
    solution of x = 1/N + damping * P'x, where the mass of nodes without
    out-edges simply leaks; iterating that form needs no global sum per
    step, only one at the end. It starts with the mass that a graph without
    such nodes ends up with. Values are compared every CHECKPOINT_EVERY steps;
    the job stops when none has changed by more than tol of itself.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    ends = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    if nodes is not None:
        ends = ends.union(nodes.select("node"))
    nodes = ends.distinct().checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")).checkpoint()
    links = _small(links, links.count())
    # Every node starts each step with its teleport share; inflow along the links is added to it
    # in one aggregation, so a step costs a single shuffle.
    teleport = nodes.select("node", F.lit(1.0 / max(n, 1)).alias("_c"))
    x = nodes.select("node", F.lit(1.0 / max(n, 1) / (1 - damping)).alias("x"))
    for _ in range(0, max_iter, CHECKPOINT_EVERY):
        old = x.select("node", F.col("x").alias("_old"))
        for _ in range(CHECKPOINT_EVERY):
            inflow = links.join(x.select(F.col("node").alias("src"), "x"), "src").select(
                F.col("dst").alias("node"), (F.lit(damping) * F.col("p") * F.col("x")).alias("_c")
            )
            x = teleport.unionByName(inflow).groupBy("node").agg(F.sum("_c").alias("x"))
        x = x.checkpoint()
        sums = x.join(old, "node").agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x")), F.sum("x")).first()
        if sums[0] is None or sums[0] < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iter} steps")
    return x.select("node", (F.col("x") / F.lit(sums[1])).alias("rank"))


def connected_components(edges: DataFrame, max_iter: int = 10_000) -> DataFrame:
    """(node, component): the smallest node id reachable from each node over undirected edges (a, b)."""
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")).checkpoint()
    for _ in range(max_iter):
        offered = both.join(labels.select(F.col("node").alias("a"), "component"), "a").groupBy(
            F.col("b").alias("node")
        ).agg(F.min("component").alias("_offer"))
        new = (
            labels.join(offered, "node", "left")
            .select("node", F.least("component", F.coalesce("_offer", "component")).alias("component"))
            .checkpoint()
        )
        changed = new.join(labels.select("node", F.col("component").alias("_old")), "node").where(
            F.col("component") != F.col("_old")
        ).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} steps")
    return labels


def hop_distances(edges: DataFrame, source: int, max_hops: int = 10_000) -> DataFrame:
    """(node, hops): fewest directed edges (src, dst) from `source` to every reachable node."""
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").distinct().checkpoint()
    spark = edges.sparkSession
    visited = spark.createDataFrame([(source, 0)], "node long, hops int")
    frontier = visited
    for hop in range(1, max_hops + 1):
        reached = (
            links.join(frontier.select(F.col("node").alias("src")), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
            .select("node", F.lit(hop).alias("hops"))
            .checkpoint()
        )
        if reached.count() == 0:
            break
        visited = visited.unionByName(reached).checkpoint()
        frontier = reached
    else:
        raise RuntimeError(f"there are nodes more than {max_hops - 1} edges away")
    return visited


# Edge tables from trips -------------------------------------------------------------


def zone_flow_pagerank(scoped: DataFrame) -> DataFrame:
    """(zone, rank): weighted PageRank of zones over scoped trips between different zones.

    Every zone that is a pickup or dropoff zone of some trip is a node, even
    when all its trips stay inside it.
    """
    ensure_checkpoint_dir(scoped.sparkSession)
    pairs = scoped.groupBy(F.col("PUZone").alias("src"), F.col("DOZone").alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    pairs = pairs.checkpoint()
    zones = pairs.select(F.explode(F.array("src", "dst")).alias("node"))
    ranks = weighted_pagerank(pairs.where("src <> dst"), zones)
    return ranks.select(F.col("node").alias("zone"), "rank")


def strong_route_edges(ridehail: DataFrame, share: float = 0.01) -> DataFrame:
    """(a, b): unordered zone-id pairs whose trips in both directions reach `share` of the busiest pair."""
    pairs = (
        ridehail.where(F.col("PULocationID") != F.col("DOLocationID"))
        .groupBy(
            F.least("PULocationID", "DOLocationID").alias("a"), F.greatest("PULocationID", "DOLocationID").alias("b")
        )
        .agg(F.count(F.lit(1)).alias("w"))
        .checkpoint()
    )
    m = pairs.agg(F.max("w")).collect()[0][0] or 0
    return pairs.where(F.col("w") >= F.lit(share * m)).select("a", "b")


def strong_route_components(ridehail: DataFrame) -> DataFrame:
    """(location_id, component_id) over the strong-route graph of the ride-hail feed."""
    comp = connected_components(strong_route_edges(ridehail))
    return comp.select(F.col("node").cast("bigint").alias("location_id"), F.col("component").cast("bigint").alias("component_id"))


def zone_hop_distance(ridehail: DataFrame, source: int = 137) -> DataFrame:
    """(location_id, hops) from `source` over directed ride-hail trip legs between different zones."""
    edges = ridehail.where(F.col("PULocationID") != F.col("DOLocationID")).select(
        F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")
    )
    return hop_distances(edges, source).select(F.col("node").cast("bigint").alias("location_id"), F.col("hops").cast("int"))
