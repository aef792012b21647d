"""Values placed among the points of a ladder by one ordered merge of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.session import cut_lineage


def place_among(values: DataFrame, points: DataFrame) -> DataFrame:
    """Where each distinct value, and each point itself, lies among the points.

    ``values`` and ``points`` have one column each, of one type. The result has a row for each distinct
    number of either: ``at``, ``is_point``, ``below`` and ``above`` (the nearest point at or below, at or
    above; null beyond the ends) and ``place`` (how many points lie at or below). Nulls are left out.

    Both are range-sorted together, so a partition carries its own points along; the last and next points
    of the partitions around it come from a table with one row for each partition.
    """
    both = values.toDF("at").withColumn("is_point", F.lit(False)).unionByName(points.toDF("at").withColumn("is_point", F.lit(True)))
    rows = both.where(F.col("at").isNotNull()).groupBy("at").agg(F.bool_or("is_point").alias("is_point"))
    rows = rows.withColumn("point", F.when(F.col("is_point"), F.col("at")))
    ordered = cut_lineage(rows.repartitionByRange("at").withColumn("part", F.spark_partition_id()))

    parts = ordered.groupBy("part").agg(F.min("point").alias("low"), F.max("point").alias("high"), F.count("point").alias("n"))
    order = Window.orderBy("part")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    parts = parts.select(
        "part", F.max("high").over(earlier).alias("last"), F.min("low").over(later).alias("next"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    inside = Window.partitionBy("part").orderBy("at")
    so_far, to_come = inside.rowsBetween(Window.unboundedPreceding, 0), inside.rowsBetween(0, Window.unboundedFollowing)
    return ordered.join(F.broadcast(parts), "part").select(
        "at", "is_point",
        F.coalesce(F.max("point").over(so_far), F.col("last")).alias("below"),
        F.coalesce(F.min("point").over(to_come), F.col("next")).alias("above"),
        (F.col("before") + F.count("point").over(so_far)).alias("place"))
