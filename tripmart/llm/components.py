"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import stored


def _toward_least(links: DataFrame) -> DataFrame:
    """Every node of links (a > b) points to the least node that it or a common neighbour knows."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("at")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
    # Large star: larger neighbours of a node move to its least neighbour.
    large = both.where("b > a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
    # Small star: a node and its smaller neighbours move to the least of them.
    low = large.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
    small = large.join(low, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
    return small.unionAll(low.select(F.col("at").alias("a"), F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node other than the roots; root is the least node that links reach.

    links has two columns of whole numbers. Stars are contracted until nothing
    changes, in a number of rounds that grows with the logarithm of the table.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, edges = now, stored(_toward_least(edges), "links")
