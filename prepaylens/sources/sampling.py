"""Exact, seeded per-group row samples without replacement.

Each group (a delivered quarter) gets exactly ``round(f * n)`` of its n rows,
halves to even.  Rows are ranked by a seeded 64-bit hash of their content and
the lowest ranks are taken, which is deterministic for a seed and input and
needs no ordering of a whole group in one task:

1. rows are counted per (group, hash bucket) with partial aggregation - a
   small table, however many copies a row has;
2. running totals over each group's buckets locate the one bucket where its
   quota runs out; a one-row-per-group table of that bucket and the remainder
   is checkpointed and broadcast (its size, the number of groups, is checked);
3. a second scan keeps every row below the boundary bucket as it is; rows of
   the boundary bucket are collapsed to (row, copies), ordered by hash and
   content within that bucket only, and the remainder is taken from them,
   copies replicated back in bounded chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.session import broadcast_if_small, cut_lineage

BUCKET_BITS = 16
COPY_CHUNK = 4096


def _replicate(df: DataFrame, count: str, key: str) -> DataFrame:
    """Repeat each row ``count`` times without building one huge array per row."""
    chunks = F.sequence(F.lit(0), F.ceil(F.col(count) / COPY_CHUNK).cast("int") - 1)
    df = df.where(F.col(count) > 0).withColumn("_chunk", F.explode(chunks))
    df = df.repartition(key, "_chunk")
    size = F.least(F.lit(COPY_CHUNK), F.col(count) - F.col("_chunk") * COPY_CHUNK).cast("int")
    return df.withColumn("_i", F.explode(F.sequence(F.lit(1), size))).drop("_chunk", "_i")


def boundary_buckets(df: DataFrame, group: str, fraction: float, seed: int) -> DataFrame:
    """Per group: the bucket where the quota runs out and how many rows it gives."""
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    buckets = df.groupBy(group, F.shiftright(h, 64 - BUCKET_BITS).alias("_b")).agg(F.count(F.lit(1)).alias("_bc"))
    per_group = Window.partitionBy(group)
    upto = per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quota = F.bround(F.lit(float(fraction)) * F.sum("_bc").over(per_group), 0).cast("long")
    marks = buckets.select(
        group,
        "_b",
        quota.alias("_quota"),
        (F.sum("_bc").over(upto) - F.col("_bc")).alias("_before"),
        F.sum("_bc").over(upto).alias("_through"),
    )
    edge = (F.col("_before") < F.col("_quota")) & (F.col("_through") >= F.col("_quota"))
    return marks.where(edge).select(
        group, F.col("_b").alias("_edge_b"), (F.col("_quota") - F.col("_before")).alias("_left")
    )


def sample_per_group(df: DataFrame, group: str, fraction: float = 0.03, seed: int = 42) -> DataFrame:
    """Exactly ``round_half_even(fraction * n_g)`` rows of each group g, seeded."""
    if fraction >= 1:
        return df
    cols = df.columns
    edges = broadcast_if_small(cut_lineage(boundary_buckets(df, group, fraction, seed)))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    keyed = df.withColumns({"_h": h, "_b": F.shiftright(h, 64 - BUCKET_BITS)}).join(edges, group)
    below = keyed.where(F.col("_b") < F.col("_edge_b")).select(*cols)
    at_edge = keyed.where(F.col("_b") == F.col("_edge_b")).groupBy(*cols, "_h", "_b", "_left").agg(
        F.count(F.lit(1)).alias("_c")
    )
    order = Window.partitionBy(group, "_b").orderBy("_h", *cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior = F.sum("_c").over(order) - F.col("_c")
    taken = at_edge.withColumn("_take", F.least(F.col("_c"), F.greatest(F.lit(0), F.col("_left") - prior)))
    return below.unionByName(_replicate(taken, "_take", "_h").select(*cols))


def sample_loans(df: DataFrame, group: str, loan: str = "LOAN_ID", fraction: float = 0.03, seed: int = 42) -> DataFrame:
    """All rows of a seeded sample of loans: exactly ``round(fraction * loans_g)`` per group.

    A loan belongs to the first group it appears in (its rows can straddle
    quarters).  Sampling whole loans keeps each sampled loan's monthly history
    intact, so next-month labels, age and burnout stay what they are on the
    full tape.
    """
    if fraction >= 1:
        return df
    loans = df.groupBy(loan).agg(F.min(group).alias(group))
    picked = sample_per_group(loans, group, fraction, seed).select(loan)
    return df.join(picked, loan, "left_semi")
