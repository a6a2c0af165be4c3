"""Exact order statistics per group without gathering a group in one task.

`kth_values` finds, for each group and each requested 0-based rank k, the
k-th smallest value. It narrows an interval known to hold that value: each
pass counts the group's values inside the interval in `buckets` equal-width
buckets (a map-side partially aggregated histogram, so a group holding a
third of all rows still spreads over every task), then keeps the bucket
that holds rank k. When an interval holds at most `small` values they are
sorted directly; when it holds one distinct value, that is the answer. The
per-round state is a small table (groups x ranks), checkpointed to cut
lineage. Bucketing is monotonic in the value, so counts below an interval
stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.plans.broadcast import DIMENSION_MAX_ROWS
from tripmart.sources.files import ensure_checkpoint_dir


def _join_state(data: DataFrame, state: DataFrame, keys: Sequence[str], n_state: int) -> DataFrame:
    side = F.broadcast(state) if n_state <= DIMENSION_MAX_ROWS else state
    return data.join(side, list(keys)).where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))


def kth_values(
    data: DataFrame,
    keys: Sequence[str],
    value: str,
    targets: DataFrame,
    buckets: int = 1024,
    small: int = 50_000,
    max_rounds: int = 200,
) -> DataFrame:
    """(keys..., rank, value): the exact rank-th smallest (0-based) non-NULL, non-NaN value per group.

    `targets` holds (keys..., rank) with 0 <= rank < the group's value count.
    """
    keys = list(keys)
    ensure_checkpoint_dir(data.sparkSession)
    # Every pass reads this narrow projection, so it is kept (spilling to disk when large)
    # instead of recomputing the input's plan once per pass; a lost block is recomputed.
    vals = (
        data.select(*keys, F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return _kth_values(vals, keys, targets, buckets, small, max_rounds)
    finally:
        vals.unpersist()


def _kth_values(
    vals: DataFrame, keys: list[str], targets: DataFrame, buckets: int, small: int, max_rounds: int
) -> DataFrame:
    stats = vals.groupBy(*keys).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.count(F.lit(1)).alias("inside"))
    state = targets.select(*keys, F.col("rank").cast("bigint")).join(stats, keys).withColumn("below", F.lit(0).cast("bigint"))
    state = state.checkpoint()
    for _ in range(max_rounds):
        open_ = (F.col("lo") < F.col("hi")) & (F.col("inside") > small)
        pending = state.where(open_)
        n_pending = pending.count()
        if n_pending == 0:
            break
        inside = _join_state(vals, pending, keys, n_pending)
        width = F.col("hi") - F.col("lo")
        bucket = F.least(F.lit(buckets - 1), F.floor((F.col("_v") - F.col("lo")) / width * F.lit(buckets))).cast("int")
        hist = inside.groupBy(*keys, "rank", "below", bucket.alias("b")).agg(
            F.count(F.lit(1)).alias("c"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax")
        )
        w = Window.partitionBy(*keys, "rank").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
        cum = hist.withColumn("_upto", F.col("below") + F.sum("c").over(w))
        chosen = cum.where((F.col("_upto") - F.col("c") <= F.col("rank")) & (F.col("rank") < F.col("_upto"))).select(
            *keys,
            "rank",
            F.col("bmin").alias("lo"),
            F.col("bmax").alias("hi"),
            F.col("c").alias("inside"),
            (F.col("_upto") - F.col("c")).alias("below"),
        )
        state = state.where(~open_).unionByName(chosen).checkpoint()
    else:
        raise RuntimeError(f"ranks are not narrowed down after {max_rounds} rounds")
    single = state.where(F.col("lo") >= F.col("hi")).select(*keys, "rank", F.col("lo").alias("value"))
    few = state.where(F.col("lo") < F.col("hi"))
    n_few = few.count()
    if n_few == 0:
        return single.checkpoint()
    picked = (
        _join_state(vals, few, keys, n_few)
        .groupBy(*keys, "rank", "below")
        .agg(F.array_sort(F.collect_list("_v")).alias("_sorted"))
        .select(*keys, "rank", F.element_at("_sorted", (F.col("rank") - F.col("below") + 1).cast("int")).alias("value"))
    )
    # Stored before the projection is released, since the result is read after this returns.
    return single.unionByName(picked).checkpoint()


def exact_percentiles(data: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """(keys..., n, p_<i>...) percentiles with linear interpolation between closest ranks.

    For sorted values v[0..n-1] and probability p the position is p*(n-1);
    the result interpolates between v[floor] and v[ceil]. Columns p_0, p_1,
    ... follow the order of `probs`.
    """
    keys = list(keys)
    counts = (
        data.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pos = [F.lit(p) * (F.col("n") - 1) for p in probs]
    ranks = counts.select(
        *keys,
        F.explode(
            F.array_distinct(
                F.array(*[F.floor(x).cast("bigint") for x in pos] + [F.ceil(x).cast("bigint") for x in pos])
            )
        ).alias("rank"),
    )
    found = kth_values(data, keys, value, ranks)
    by_rank = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("_m"))
    joined = counts.join(by_rank, keys)
    cols = []
    for i, x in enumerate(pos):
        lo = F.element_at("_m", F.floor(x).cast("bigint"))
        hi = F.element_at("_m", F.ceil(x).cast("bigint"))
        cols.append((lo + (x - F.floor(x)) * (hi - lo)).alias(f"p_{i}"))
    return joined.select(*keys, "n", *cols)


def median(data: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys..., n, median): the middle value, or the mean of the two middle values."""
    return exact_percentiles(data, keys, value, [0.5]).withColumnRenamed("p_0", "median")


def counted_percentiles(counts: DataFrame, keys: Sequence[str], value: str, n: str, probs: Sequence[float]) -> DataFrame:
    """Exact percentiles of values that `counts` lists once per group with their number n.

    Columns as in exact_percentiles. One pass: suited to values that repeat
    a lot, such as whole seconds, since a group's different values are ranked in one task.
    """
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"_upto": F.sum(n).over(upto), "_all": F.sum(n).over(Window.partitionBy(*keys))})

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_upto") > place, F.col(value)))

    out = []
    for i, p in enumerate(probs):
        place = (F.col("_all") - 1) * F.lit(p)
        low, high, part = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        out.append((low + (high - low) * part).alias(f"p_{i}"))
    return ranked.groupBy(*keys).agg(F.max("_all").alias("n"), *out)
