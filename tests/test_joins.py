"""Joins of rows with totals of their keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentgrid.operators.joins import join_one_to_one, join_totals

#: Makes the sizes of a small test count as large.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_every_row_gets_the_totals_of_its_key(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "a", 6), (1, None, 7), (2, "a", 8)], "k int, name string, v int")
    totals = rows.filter("k = 1").groupBy("k", "name").agg(F.sum("v").alias("total"))
    inner = join_totals(rows, totals, ["k", "name"])
    assert inner.columns == ["k", "name", "v", "total"]
    assert sorted((r.v, r.total) for r in inner.collect()) == [(5, 11), (6, 11), (7, 7)]
    assert {r.v: r.total for r in join_totals(rows, totals, ["k", "name"], "left").collect()} == {5: 11, 6: 11, 7: 7, 8: None}
    assert join_totals(rows.limit(0), totals, ["k", "name"]).count() == 0


def test_rows_of_a_frequent_key_are_split(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    try:
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 20_000)
        rows = spark.range(0, 300_000, 1, 8).select(key.alias("k"), F.xxhash64("id").alias("v"))
        counted = join_totals(rows, rows.groupBy("k").agg(F.min("v").alias("least")), ["k"]).groupBy().agg(F.count("least").alias("n"))
        assert counted.collect()[0].n == 300_000
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_a_repeated_key_stops_a_one_to_one_join(spark):
    left = spark.createDataFrame([("EU", "a", 1), ("EU", "b", 2), (None, "a", 3), (None, "a", 4)], "market string, sku string, v int")
    right = spark.createDataFrame([("EU", "a", 5), ("US", "a", 6)], "market string, sku string, w int")
    keys = ["market", "sku"]
    joined = join_one_to_one(left, right, keys, "full")
    assert sorted((r.v or 0, r.w or 0) for r in joined.collect()) == [(0, 6), (1, 5), (2, 0), (3, 0), (4, 0)]
    for sides in ((left.union(left), right), (left, right.union(right))):
        with pytest.raises(Exception, match="repeats market=EU, sku=a"):
            join_one_to_one(*sides, keys).collect()


def test_the_key_test_has_no_scan_or_shuffle_of_its_own(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left, right = (spark.range(100).select(F.col("id").alias("k"), F.rand(1).alias(c)) for c in "ab")
        joined = join_one_to_one(left, right, ["k"])
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("Exchange") == 2 and plan.count("Range (") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
