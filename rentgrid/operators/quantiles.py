"""Exact quantiles of groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.session import cut_lineage


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """``keys`` and one column per entry of ``shares``: the quantile, interpolated between neighbours.

    Equal values are counted first. The distinct ones are range-sorted, so each partition numbers its
    own part of a group after the counts of the parts before it. Null values are skipped, and null
    keys form a group like any other.
    """
    group = F.struct(*keys).alias("group")
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    ordered = cut_lineage(counts.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("group", "part").agg(F.sum("n").alias("size"))
    earlier = Window.partitionBy("group").orderBy("part")
    parts = parts.select("group", "part", (F.sum("size").over(earlier) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy("group")).alias("all"))
    inside = Window.partitionBy("group", "part").orderBy("value")
    placed = ordered.join(parts, ["group", "part"]).withColumn("end", F.col("before") + F.sum("n").over(inside))
    found = {}
    for name, share in shares.items():
        place = (F.col("all") - 1) * F.lit(float(share))
        for side, at in (("low", F.floor(place)), ("high", F.ceil(place))):
            found[f"{name}_{side}"] = F.max(F.when((at < F.col("end")) & (at >= F.col("end") - F.col("n")), F.col("value")))
    sides = placed.groupBy("group").agg(F.max("all").alias("all"), *[c.alias(n) for n, c in found.items()])

    def between(name: str, share: float):
        place = (F.col("all") - 1) * F.lit(float(share))
        return F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * (place - F.floor(place))

    return sides.select("group.*", *[between(n, s).alias(n) for n, s in shares.items()])
