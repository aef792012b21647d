"""Joins that check their keys, or stay spread out when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_totals(rows: DataFrame, totals: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``totals``, which has one row for each combination of ``keys``.

    Adaptive execution splits the rows of a frequent key among tasks only if both sides come
    straight from a shuffle. Totals grouped by the keys already lie in place and would be joined
    without one, so both sides are joined on a struct of the keys instead. Null keys match each other.
    """
    others = [c for c in totals.columns if c not in keys]
    totals = totals.select(F.struct(*keys).alias("_totals_key"), *others)
    return rows.join(totals, F.struct(*keys) == F.col("_totals_key"), how).drop("_totals_key")


def join_one_to_one(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two tables that may hold each key once; the job stops and names a key that a side repeats.

    Rows are numbered within their key where the join has already brought and sorted them together, so
    the test needs no scan, count or shuffle of its own. Rows with a null in their key match nothing.
    """
    named = F.concat(*[F.concat(F.lit(f"{', ' if k != keys[0] else ''}{k}="), F.col(k).cast("string")) for k in keys])

    def checked(rows: DataFrame, side: str) -> DataFrame:
        again = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)) > 1
        stop = F.raise_error(F.concat(F.lit(f"the {side} side of a one-to-one join repeats "), named)).cast("boolean")
        return rows.withColumn("_again", again & named.isNotNull()).where(F.when(F.col("_again"), stop).otherwise(True)).drop("_again")

    return checked(left, "left").join(checked(right, "right"), keys, how)
