"""Mix sources to target weights by whole documents, without sorting them.

Every document has a fixed 64-bit hash.  A source's share is taken by a hash
threshold: sizes are summed per source and hash bucket, the running sum shows
the bucket in which the budget runs out, and only that bucket is cut into finer
ones.  Budgets above the source's own size take every document once, twice or
three times first, so a larger budget always contains a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvlake.llm.storage import saved

BUCKET_BITS = 12
LEVELS = 3
"""Three levels of 4,096 buckets tell apart about 10^11 documents of a source."""

TOP_UPS = 12
CLOSE = 0.002
"""A source is topped up, document by document, until it is this close to its target."""


def word_count(text: Column) -> Column:
    """Words of a text: runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_hash(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, text)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """Words to take from each source: its weighted share of all words, within its means.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources
    take ``weights`` in turn, in code point order, null last.  A target stops
    at ``most_repeats`` times the source's size, and what is left over is
    shared among the others by weight until none is above that.  The windows
    run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    sources = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats))
    # Sources reach their limit in the order of limit over weight.  "level" is the
    # share per weight if this source and all after it in that order stay below theirs.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    sources = sources.withColumn("place", F.row_number().over(by_limit))
    below = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))
    share = F.coalesce(F.min(below).over(everything)["level"], F.lit(float("inf")))  # else all are at their limit
    return sources.select("source", "source_size", F.least("most", share * F.col("weight")).alias("target"))


def _bucket(level: int) -> Column:
    shift = 64 - BUCKET_BITS * (level + 1)
    return F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def _prefix(levels: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * levels)


def mix_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """One row per source that says which documents to take, and how often.

    ``sized`` has ``source``, ``size`` and ``hash`` of every document.  The
    plan has ``source_size``, ``target``, ``repeats`` (every document is taken
    so often), ``threshold`` (documents with a smaller hash prefix once more)
    and ``extra`` (hashes of the few documents that fill the rest of the
    budget best).
    """
    sizes = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sizes")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(sizes, weights, most_repeats).withColumn("repeats", repeats.cast("int"))
    plan = plan.withColumn("gap", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn("threshold", F.lit(0).cast("long"))
    plan = saved(plan, "mix-targets")
    for level in range(LEVELS):
        open_rows = sized.where("size > 0")
        if level:
            edge = plan.select(F.col("source").alias("edge_source"), F.col("threshold").alias("edge"))
            inside = F.col("source").eqNullSafe(F.col("edge_source")) & (_prefix(level) == F.col("edge"))
            open_rows = open_rows.join(edge, inside)
        sums = open_rows.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        so_far = Window.partitionBy("source").orderBy("bucket")
        sums = sums.select(F.col("source").alias("sum_source"), "bucket", "words", F.sum("words").over(so_far).alias("total"))
        fits = F.col("total") <= F.col("gap")
        plan = plan.join(sums, F.col("source").eqNullSafe(F.col("sum_source")), "left").groupBy(
            "source", "source_size", "target", "repeats", "gap", "threshold"
        )
        plan = plan.agg(
            F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.lit((1 << BUCKET_BITS) - 1)).alias("edge"),
            F.coalesce(F.max(F.when(fits, F.col("total"))), F.lit(0)).alias("taken"),
        )
        plan = plan.withColumn("gap", F.col("gap") - F.col("taken"))
        plan = plan.withColumn("threshold", F.shiftleft("threshold", BUCKET_BITS) + F.col("edge")).drop("edge", "taken")
        plan = saved(plan, "mix-threshold")
    plan = plan.withColumn("extra", F.array().cast("array<long>"))
    for _ in range(TOP_UPS):  # a large corpus needs none of this
        short = plan.where(F.col("gap") > CLOSE * F.col("target"))
        if short.isEmpty():
            break
        left = short.select(F.col("source").alias("left_source"), "gap", "threshold", "extra")
        free = (_prefix(LEVELS) >= F.col("threshold")) & (F.col("size") <= F.col("gap")) & ~F.array_contains("extra", F.col("hash"))
        best = sized.where("size > 0").join(left, F.col("source").eqNullSafe(F.col("left_source")) & free)
        best = best.groupBy(F.col("source").alias("best_source")).agg(F.max(F.struct("size", "hash")).alias("best"))
        plan = plan.join(best, F.col("source").eqNullSafe(F.col("best_source")), "left").drop("best_source")
        plan = plan.withColumn("gap", F.col("gap") - F.coalesce(F.col("best.size"), F.lit(0)))
        plan = plan.withColumn("extra", F.when(F.col("best").isNull(), F.col("extra")).otherwise(F.array_append("extra", F.col("best.hash"))))
        plan = saved(plan.drop("best"), "mix-extra")
    return plan.withColumnRenamed("source", "plan_source").drop("gap")


def copies(most_repeats: int) -> Column:
    """How often the mix takes a document, given its ``hash`` and its source's plan.

    A source that is taken as often as allowed has no words left to take once
    more, but a document without words may lie below its threshold.
    """
    once_more = (_prefix(LEVELS) < F.col("threshold")) | F.array_contains("extra", F.col("hash"))
    return F.least(F.col("repeats") + once_more.cast("int"), F.lit(most_repeats))


def _sized(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(
        "doc_id", F.col("source").cast("string"), word_count(text).alias("size"), document_hash(F.col("doc_id"), text).alias("hash")
    )


def mixed_sizes(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """Per document its ``size`` in words, its source's ``source_size`` and ``target``, and the words ``taken``.

    Documents are taken whole, at most ``most_repeats`` times.  Null sources
    form a source of their own, a null text has size 0, rows equal in id and
    text are taken alike, and an empty table gives an empty result.  The same
    input always gives the same mix.
    """
    sized = saved(_sized(docs), "mix-documents")
    plan = mix_plan(sized, weights, most_repeats)
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * copies(most_repeats)).alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """The documents of the mix with all their columns, repeated as often as they are taken."""
    plan = mix_plan(saved(_sized(docs), "mix-documents"), weights, most_repeats)
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").cast("string").alias("source"),
        document_hash(F.col("doc_id"), F.col("text").cast("string")).alias("hash"),
    )
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).where(copies(most_repeats) > 0)
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), copies(most_repeats)))).select("doc.*")
