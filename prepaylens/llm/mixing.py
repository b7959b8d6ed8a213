"""Mix sources to target weights: decide how often each document is taken.

Documents are taken by systematic sampling.  The expected copies of a source's
documents are summed up one after the other, one random offset is added, and a
document is taken once for each whole number that the sum passes at it.  Within a
group of documents the sum runs by size, so the words taken stay within about one
document of what is expected.

Everything is a DataFrame expression.  Documents are dealt to groups of bounded
size by a hash, so a source that holds most of the corpus is summed in many tasks;
one row per group carries the sums from one group to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.llm.common import stored

#: Mean number of documents in a group.
GROUP_ROWS = 50_000


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) with the size that each shall have in the mix.

    Weights go to the sources in order of their names, over and over, null last.
    The mix has ``share`` times the size of all sources.  A source gets its part by
    weight, but no more than ``most`` times its size; what is cut off goes to the
    others by weight, until none has too much.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(name) - 1) % len(weights) + 1).cast("int"))
    # Sources reach their limits in order of limit / weight.  With the first k at their limits,
    # the others get (total - those limits) / (their weights) per weight; the right k gives the most.
    limits = sources.select("*", weight.alias("weight"), (F.col("source_size") * float(most)).alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * float(min(share, most))
    level = (total - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = limits.select("*", level.alias("level"))
    target = F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of each document of the mix.

    ``copies`` is how often the mix takes the document: its source's target over
    its source's size, rounded down or up.  See ``source_targets`` for the targets.
    The same rows and seed give the same copies, in whatever order they come.

    A null size counts as 0, a null source is a source of its own.  A source without
    any size has target 0 and isn't taken.  Rows may repeat or lack an id; each is
    taken by itself.  An empty table gives no rows.  Other columns are left out: join
    them by id, or use ``repeat_documents``.
    """
    size = F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0))
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")), "mix-sizes")
    groups = -(-sized.count() // GROUP_ROWS) or 1
    dealt = sized.withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups)))

    sums = dealt.groupBy("source", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("group_size"))
    sums = stored(sums, "mix-groups")
    targets = source_targets(sums.groupBy("source").agg(F.sum("group_size").alias("source_size")), weights, share, most)
    targets = targets.withColumnRenamed("source", "named")
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    sums = sums.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sums = sums.select(F.col("source").alias("named"), F.col("group").alias("numbered"), "before", "source_size", "target")

    rank = F.col("before") + F.row_number().over(Window.partitionBy("source", "group").orderBy("size", "doc_id"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    passed = dealt.join(sums, F.col("source").eqNullSafe(F.col("named")) & (F.col("group") == F.col("numbered")))
    passed = passed.select("doc_id", "source", "size", "source_size", "target", rank.alias("rank"), expected.alias("expected"), offset.alias("offset"))
    copies = F.floor(F.col("offset") + F.col("rank") * F.col("expected")) - F.floor(F.col("offset") + (F.col("rank") - 1) * F.col("expected"))
    return passed.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix`` takes it, found by an id that only one row has."""
    taken = mix.where("copies > 0").select(F.col("doc_id").alias("_taken_id"), "copies")
    kept = docs.select(F.struct("*").alias("row")).join(taken, F.col(f"row.{id_col}") == F.col("_taken_id"))
    return kept.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


__all__ = ["mix_sources", "repeat_documents", "source_targets", "word_count"]
