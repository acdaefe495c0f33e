"""Connected components of links between numbers, as a few joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.shared import kept


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, component)`` per linked node; ``component`` is the smallest node it can reach.

    Each round hangs every node's larger neighbours under its smallest one, and then its
    smaller neighbours likewise, so that paths shorten quickly.  Only minima are gathered for
    a node, never its neighbours.  Each round is written to the shared folder.
    """
    edges = kept(_directed(links.select(F.col(a).alias("node"), F.col(b).alias("near"))), "links")
    before = None
    while True:
        edges = _hang(edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near"))), larger=True)
        edges = kept(_hang(edges, larger=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("near").alias("node"), F.col("near").alias("component"))
    return edges.select("node", F.col("near").alias("component")).union(roots).distinct()


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    pairs = edges.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    return pairs.where("node <> near").distinct()


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or else the smaller ones and itself) to the least of them all."""
    least = edges.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    joined = edges.join(least, "node")
    if larger:
        hung = joined.where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    else:
        hung = joined.select(F.col("near").alias("node"), F.col("least").alias("near")).union(least.select("node", F.col("least").alias("near")))
    return _directed(hung)
