"""Connected components of a large graph, by alternating star operations.

Each round every node first links its larger neighbours to the smallest node it
knows, then its smaller ones.  Both keep components as they are and shorten
paths, until every component is a star around its smallest node; the number of
rounds grows with the logarithm of the longest path.  A node's many neighbours
are never gathered in one place: minima are aggregated, and joins may split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaylens.session import cut_lineage


def _star(links: DataFrame) -> DataFrame:
    """Link each node's neighbours in (node, other) to the smallest of them and itself."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def _rooted(links: DataFrame) -> DataFrame:
    """(high, low) once each, without loops."""
    return links.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b) that isn't its component's smallest.

    Null ends and loops link nothing.
    """
    edges = links.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, before = cut_lineage(_rooted(edges)), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        larger = _rooted(_star(both).where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")))
        smaller = _star(larger.select(F.col("high").alias("node"), F.col("low").alias("other")))
        smaller = smaller.select(F.col("other").alias("high"), F.col("least").alias("low")).union(smaller.select("node", "least"))
        edges = cut_lineage(_rooted(smaller))
