"""Connected components of an edge table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.operators.joins import join_totals
from rentgrid.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges`` (columns ``a`` and ``b``, whole numbers).

    Each step links the larger neighbours of a node, then the smaller ones, to the smallest node
    around it. Edges only ever get fewer or lead to smaller nodes, and a chain shrinks by a constant
    factor a step. A node with very many edges is aggregated map-side, and its join can be split.
    Returns ``node`` and ``component``; nodes with null ends or only loops are left out.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = join_totals(both, around, ["a"]).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        around = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = join_totals(larger, around, ["a"]).select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        )
        edges = cut_lineage(smaller.select("e.*").filter("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
