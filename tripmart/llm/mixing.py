"""Mixing documents of several sources to target weights by systematic sampling.

Every source gets a target amount of content. Each of its documents then has
the same expected number of copies, target / size of the source. The expected
copies are summed along the source's documents, ordered by size, starting from
one pseudo-random offset; a document is emitted once for every whole number
that its step crosses. Since neighbours are of like size, a source misses its target by about
one large document at most, and reruns agree.

Defined results: documents without text have size 0 and are sampled like any
other; a null source is a source of its own; repeated rows are separate
documents; an empty table gives an empty mix. Columns that an operator adds
replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.storage import stored
from tripmart.plans.broadcast import row_count_at_most

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Source-and-range rows (some 50 bytes each) that are sent to every task; more are joined by a shuffle.
MAX_STARTS = 100_000


def word_count(text: Column) -> Column:
    """Number of words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The target of every source, from one row (source, source_size) per source.

    Sources in code-point order, null last, take the weights in turn. Together
    the targets equal all content. None exceeds max_copies times its source's
    size; what is cut off goes to the others by weight. That is the same as
    raising a common level until all content is given out, each source taking
    level * weight up to its cap.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    upto, onward = (by_cap.rowsBetween(*w) for w in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(max_copies))
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def with_copies(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """docs with size, source_size, target and copies: how often the mix takes each document.

    docs needs doc_id and source. Documents are dealt out by ranges of (source,
    size), so a source that holds most rows is spread over many tasks. A
    document's place within its source is its row number in the range plus
    the rows of earlier ranges, which one small table holds.
    """
    order = [F.col("source"), F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    others = F.struct(*(c for c in docs.columns if c not in ("source", "size", "source_size", "target", "copies")))
    placed = stored(
        docs.select("source", size.alias("size"), "doc_id", others.alias("_others"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id()),
        "mixing",
    )
    part = F.shiftright("_row", 33)
    ranges = placed.groupBy("source", part.alias("part")).agg(
        F.count("*").alias("n"), F.min("_row").alias("first"), F.sum("size").alias("size")
    )
    ranges = stored(ranges, "mixing-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        ranges.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("_source"), F.col("part").alias("_part"), (F.col("before") - F.col("first")).alias("_shift"), "source_size", "target"),
        "mixing-starts",
    )
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.col("_row") + F.col("_shift")

    def copies(rate: Column) -> Column:
        step = rate - F.floor(rate)
        return (F.floor(rate) + F.floor((place + 1) * step + offset) - F.floor(place * step + offset)).cast("int")

    even = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    near = F.broadcast(starts) if row_count_at_most(starts, MAX_STARTS) else starts
    joined = placed.join(near, F.col("source").eqNullSafe(F.col("_source")) & (part == F.col("_part")))
    return joined.select("_others.*", "source", "size", "source_size", "target", copies(even).alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of docs."""
    whole = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"), F.struct("*").alias("document"))
    taken = with_copies(whole, F.col("words"), weights, max_copies).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
