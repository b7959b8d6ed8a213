"""Deal documents to a fixed number of shards of near-equal size, keeping equal texts together.

The shards' common capacity is the smallest with which best-fit decreasing needs
no further shard: items, the largest first, go to the fullest shard that still
has room, which a sorted list of free room finds by bisection.

Texts are too many to be packed one by one.  Small groups of equal texts are
first gathered in crates by their hash; only groups that hold a notable share of
a shard are items of their own.  Both numbers have a fixed bound per shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.llm.common import id_and_text, stored

#: Crates per shard, and the part of a shard from which a group of equal texts is packed by itself.
CRATES = 256

#: Documents per slice in which places within a shard are counted.
SLICE_ROWS = 250_000


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; as many bins as it takes.  An item over the capacity gets a bin of its own."""
    free: list[tuple[int, int]] = []  # (room, bin), sorted
    bins, out = 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        k = bisect_left(free, (sizes[i], -1))
        if k < len(free):
            room, to = free.pop(k)
        else:
            room, to, bins = max(capacity, sizes[i]), bins, bins + 1
        out[i] = to
        insort(free, (room - sizes[i], to))
    return out


def near_equal(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, so that shards are as equal as best-fit decreasing makes them.

    An item of more than an even share gets a shard for itself, and the others
    share what is left.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    out, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > left:
        out[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    if not rest:
        return out
    items, bins = [sizes[i] for i in rest], shards - alone
    low, high = max(items[0], -(-left // bins)), max(items[0], left)  # high holds everything
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(items, middle)) < bins:
            high = middle
        else:
            low = middle + 1
    for i, shard in zip(rest, best_fit_decreasing(items, low)):
        out[i] = alone + shard
    return out


def shard_documents(docs: DataFrame, shards: int = 24, overhead: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row; ``slot`` counts from 0 without gaps in each shard.

    A row's size is its text's UTF-8 bytes plus ``overhead``; a null text counts
    as an empty one.  Equal texts share a shard, even if they outweigh the other
    shards.  Rows without id and repeated rows get places like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = stored(
        id_and_text(docs, id_col, text_col).select(
            "doc_id", (F.octet_length("text") + overhead).cast("long").alias("size"), F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("group")
        ),
        "shard-sizes",
    )
    total = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    crates = shards * CRATES
    crate = F.pmod("group", F.lit(crates))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    # At most `crates` groups can each hold this part of the total.
    large = groups.where(F.col("size") * crates >= (total[0] or 0)).withColumn("large", F.lit(True))
    items = groups.join(large.select("group", "large"), "group", "left").groupBy(
        F.when(F.col("large"), F.col("group")).alias("group"), F.when(F.col("large").isNull(), crate).alias("crate")
    ).agg(F.sum("size").alias("size")).collect()  # at most 2 * crates rows
    items.sort(key=lambda r: (r["size"], r["crate"] or 0, r["group"] or 0))
    placed = near_equal([r["size"] for r in items], shards)
    spark = docs.sparkSession
    alone = spark.createDataFrame([(r["group"], s) for r, s in zip(items, placed) if r["group"] is not None], "group long, own_shard int")
    mixed = spark.createDataFrame([(r["crate"], s) for r, s in zip(items, placed) if r["crate"] is not None], "crate long, crate_shard int")
    dealt = (
        rows.join(F.broadcast(alone), "group", "left")
        .withColumn("crate", crate)
        .join(F.broadcast(mixed), "crate", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "crate_shard").alias("shard"))
    )
    return with_slots(dealt, shards, -(-total[1] // SLICE_ROWS) or 1)


def with_slots(rows: DataFrame, shards: int, slices: int) -> DataFrame:
    """Number the rows of each shard from 0, each slice by itself from where the slices before it end."""
    cut = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slices)))
    counts = cut.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begins"))
    inside = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    placed = cut.withColumn("place", F.row_number().over(inside) - 1)
    return placed.join(starts, ["shard", "slice"]).select("doc_id", "size", "text_crc32", "shard", (F.col("begins") + F.col("place")).alias("slot"))
