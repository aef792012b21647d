"""Stock review: segment variants by stock and demand and cluster them.

Variants are grouped into review segments (market, category, subcategory).
Features are z-scored within a segment, then clustered by clustering-feature
trees with a distance threshold and no final grouping, so the data decides the
number of clusters.

Large segments are summed up by one tree for each part, and these trees are
merged in steps. Every variant is then labelled with its nearest cluster centre,
on the JVM.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.config import BIRCH_THRESHOLD, NO_DEMAND_MONTHS, REPORT_END, STOCK_DEMAND_DAYS, STOCK_FEATURES
from rentgrid.operators import kpi
from rentgrid.operators.cf_tree import FeatureTree
from rentgrid.operators.history import as_date
from rentgrid.operators.joins import join_one_to_one
from rentgrid.operators.quantiles import exact_quantiles
from rentgrid.session import cut_lineage

SEGMENT = ("market", "category_name", "subcategory_name")


def _market() -> Column:
    upcs = F.trim("upcs")
    return F.when(upcs.isNull() | (upcs == ""), "EU").otherwise("US")


def months_of_stock(inventory: DataFrame) -> DataFrame:
    """Months of stock per variant with its review segment.

    Market is EU when ``upcs`` is blank, else US; variants without a category
    are left out. Stock with no demand counts as ``NO_DEMAND_MONTHS``; no stock
    and no demand as 0.
    """
    cat = F.trim("category_name")
    stock = F.coalesce(F.col("stock_on_hand"), F.lit(0.0))
    subs = F.coalesce(F.col("created_subs_last_4weeks"), F.lit(0.0))
    mos = F.when(subs != 0, stock / subs).when(stock > 0, F.lit(NO_DEMAND_MONTHS)).otherwise(F.lit(0.0))
    return inventory.where(cat.isNotNull() & (cat != "")).select(
        "*",
        _market().alias("market"),
        mos.alias("months_of_stock"),
    )


def product_stock_cover(inventory: DataFrame, subscriptions: DataFrame, end=REPORT_END) -> DataFrame:
    """Months of stock per market and product from the orders of the last four weeks before ``end``.

    The stock list names sold quantities of its own; ``order_gap`` tells how far they are from actual
    orders. Products found on one side only have zeros for the other. Stock without orders counts as
    ``NO_DEMAND_MONTHS``.
    """
    def total(column: str) -> Column:
        return F.sum(F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0)))

    stock = inventory.groupBy(_market().alias("market"), "product_sku").agg(
        F.count(F.lit(1)).alias("variants"), total("stock_on_hand").alias("stock"), total("incoming_qty").alias("incoming"),
        total("created_subs_last_4weeks").alias("sheet_orders"))
    until = as_date(end)
    recent = kpi.active_orders(kpi.created_between(subscriptions, until - dt.timedelta(days=STOCK_DEMAND_DAYS), until))
    in_us = F.coalesce(F.col("store_code").isin("us", "business_us"), F.lit(False))
    demand = recent.groupBy(F.when(in_us, "US").otherwise("EU").alias("market"), "product_sku").agg(F.count(F.lit(1)).alias("orders"))
    both = join_one_to_one(stock, demand, ["market", "product_sku"], "full").fillna(0)
    cover = F.when(F.col("orders") > 0, F.col("stock") / F.col("orders")).when(F.col("stock") > 0, F.lit(float(NO_DEMAND_MONTHS))).otherwise(0.0)
    return both.select(
        "market", "product_sku", "variants", "stock", "incoming", "sheet_orders", "orders", cover.alias("months_of_stock"),
        (F.col("orders") - F.col("sheet_orders")).alias("order_gap"))


def feature_frame(mos: DataFrame) -> DataFrame:
    """The five clustering features with missing numbers as 0."""
    return mos.withColumns({
        f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in STOCK_FEATURES
    })


def standardize_features(mos: DataFrame) -> DataFrame:
    """Z-scores of the features within each segment (population deviation; 0 when it is 0).

    Segment statistics come from one aggregation, which combines map-side, and
    are joined back from a broadcast table, so a dominant segment never lands
    on one task.
    """
    feats = feature_frame(mos)
    stats = feats.groupBy(*SEGMENT).agg(*[
        x for f in STOCK_FEATURES for x in (F.avg(f).alias(f"_mean_{f}"), F.stddev_pop(f).alias(f"_sd_{f}"))
    ])
    j = join_null_safe(feats, stats, SEGMENT)
    z = {
        f"z_{f}": F.when(F.col(f"_sd_{f}") != 0, (F.col(f) - F.col(f"_mean_{f}")) / F.col(f"_sd_{f}")).otherwise(F.lit(0.0))
        for f in STOCK_FEATURES
    }
    return j.withColumns(z).drop(*[c for c in j.columns if c.startswith("_mean_") or c.startswith("_sd_")])


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null (a null subcategory is a segment too)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def low_stock_split(mos: DataFrame) -> DataFrame:
    """Variants under one month of stock, set aside with label -1."""
    return mos.where(F.col("months_of_stock") < 1).select(
        "variant_sku", "months_of_stock", F.lit(-1).alias("cluster_label")
    )


Z = tuple(f"z_{f}" for f in STOCK_FEATURES)
_SUMS = tuple(f"ls_{i}" for i in range(len(Z)))
SUMMARY_SCHEMA = (
    "market string, category_name string, subcategory_name string, part long, first_variant string, "
    "n double, ss double, " + ", ".join(f"{c} double" for c in _SUMS)
)
#: Variants summed up by one tree, and trees merged into one in each later step.
PART_ROWS = 20_000
MERGED_PARTS = 16


def _one_tree(pdf: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The leaf entries of a tree over one part's features, inserted in order of their first variant."""
    pdf = pdf.sort_values("first_variant", kind="mergesort")
    tree = FeatureTree(len(Z), threshold)
    for n, sums, squares, first in zip(pdf["n"], pdf[list(_SUMS)].to_numpy(dtype=float), pdf["ss"], pdf["first_variant"]):
        tree.insert(n, sums, squares, first)
    n, sums, squares, first = zip(*tree.clusters())
    out = pd.DataFrame(np.array(sums), columns=list(_SUMS)).assign(first_variant=first, n=n, ss=squares)
    return out.assign(**{c: pdf[c].iloc[0] for c in (*SEGMENT, "part")})[[*SEGMENT, "part", "first_variant", "n", "ss", *_SUMS]]


def cluster_centres(z: DataFrame, threshold: float = BIRCH_THRESHOLD) -> DataFrame:
    """Cluster centres per segment, numbered from 0 by their smallest variant.

    A segment is dealt by SKU to parts of about ``PART_ROWS`` variants with a tree of their own. Trees
    are then merged, ``MERGED_PARTS`` at a time, until each segment has one; from the second step on,
    a task holds clusters and no variants.
    """
    sizes = cut_lineage(z.groupBy(*SEGMENT).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts")))
    square = sum((F.col(c) * F.col(c) for c in Z[1:]), F.col(Z[0]) * F.col(Z[0]))
    trees = join_null_safe(z, sizes, SEGMENT).select(
        *SEGMENT, F.pmod(F.xxhash64("variant_sku"), F.col("parts")).alias("part"), F.col("variant_sku").alias("first_variant"),
        F.lit(1.0).alias("n"), square.alias("ss"), *[F.col(c).alias(s) for c, s in zip(Z, _SUMS)])
    parts = sizes.agg(F.max("parts")).first()[0] or 1
    while True:
        trees = trees.groupBy(*SEGMENT, "part").applyInPandas(lambda pdf: _one_tree(pdf, threshold), schema=SUMMARY_SCHEMA)
        if parts <= 1:
            break
        trees = trees.withColumn("part", F.floor(F.col("part") / MERGED_PARTS))
        parts = -(-parts // MERGED_PARTS)
    w = Window.partitionBy(*SEGMENT).orderBy("first_variant")
    numbered = trees.withColumn("cluster_label", (F.row_number().over(w) - 1).cast("int"))
    return numbered.select(*SEGMENT, "cluster_label", "n", F.array(*[F.col(c) / F.col("n") for c in _SUMS]).alias("centre"))


def label_nearest(z: DataFrame, centres: DataFrame) -> DataFrame:
    """Label each variant with its segment's nearest centre (ties to the lower label)."""
    per_segment = centres.groupBy(*SEGMENT).agg(
        F.collect_list(F.struct("cluster_label", "centre")).alias("_centres")
    )
    j = join_null_safe(z, per_segment, SEGMENT)
    x = F.array(*[F.col(c) for c in Z])

    def dist(c: Column) -> Column:
        diffs = F.zip_with(c["centre"], x, lambda a, b: (a - b) * (a - b))
        return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)

    nearest = F.array_min(F.transform("_centres", lambda c: F.struct(dist(c).alias("d"), c["cluster_label"].alias("label"))))
    return j.withColumn("cluster_label", nearest["label"]).drop("_centres")


def cluster_stock(z: DataFrame, threshold: float = BIRCH_THRESHOLD) -> DataFrame:
    """Standardised variants with their cluster label within the segment.

    The centres (a few rows per segment) are written once to the checkpoint
    folder, so the clustering does not run again for the labels.
    """
    return label_nearest(z, cut_lineage(cluster_centres(z, threshold)))


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Size of each cluster and per feature its count, mean, deviation, minimum, median and maximum."""
    keys = [*SEGMENT, "cluster_label"]
    feats = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in STOCK_FEATURES])
    long = clustered.select(*keys, F.inline(feats))
    size = clustered.groupBy(*keys).agg(F.count(F.lit(1)).alias("cluster_size"))
    prof = long.groupBy(*keys, "feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    prof = join_null_safe(prof, exact_quantiles(long, [*keys, "feature"], "value", {"median": 0.5}), [*keys, "feature"])
    return join_null_safe(prof, size, keys).select(
        *keys, "cluster_size", "feature", "count", "mean", "sd", "min", "median", "max"
    )
