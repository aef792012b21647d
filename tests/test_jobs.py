"""Batching, sinks, streaming and intake jobs: no row lost or repeated, reruns
replace instead of append, and small hand-made inputs give the expected rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from rentgrid.plans.kpi_report import run_daily_orders
from rentgrid.plans.market_prices import run_flatten_offers
from rentgrid.sources.tables import Tables


def test_reprice_holds_back_experiment_and_campaign_skus(spark, sf0001):
    from rentgrid.plans.repricing import reprice
    t = Tables(spark, sf0001)
    skus = [r.sku for r in t.price_requests.where(F.col("partner_name").isNull() & F.col("sku").isNotNull())
            .select(F.trim("sku").alias("sku")).distinct().orderBy("sku").limit(2).collect()]
    groups = spark.createDataFrame([(skus[0], "target")], "sku string, group string")
    live = spark.createDataFrame([(skus[1],)], "sku string")
    res = reprice(spark, t.price_requests, t.plan_rules, t.price_snapshots, t.product_catalog,
                  ab_groups=groups, campaigns=live)
    uploaded = {r.sku for r in res.upload.collect()}
    assert not uploaded & set(skus)
    info = {(r.sku, r.rule) for r in res.findings.where(F.col("severity") == "info").collect()}
    assert (skus[0], "ab_test_target") in info and (skus[1], "campaign_remove") in info


def _clean_requests(spark, rules_row, n):
    cols = ["row_id", "sku", "category", "subcategory", "bulky", "store_code", "partner_name", "new", "months_old", "rrp"]
    prices = {1: "99.9", 3: "79.9", 6: "59.9", 12: "39.9", 18: "29.9", 24: "19.9"}
    rows = []
    for i in range(n):
        rows.append((i + 1, f"GRB01P{i:07d}", rules_row.category, rules_row.subcategory, str(rules_row.bulky), "de",
                     None, None, None, "1000", *[prices[p] for p in (1, 3, 6, 12, 18, 24)], "weekly"))
    schema = ", ".join(f"{c} {'long' if c == 'row_id' else 'string'}" for c in cols)
    schema += ", " + ", ".join(f"plan{p} string" for p in (1, 3, 6, 12, 18, 24)) + ", price_change_tag string"
    return spark.createDataFrame(rows, schema)


def test_trailing_anchors_equal_lowest_prices_and_median_high(spark, odd_dir):
    from rentgrid.operators import history
    snaps = Tables(spark, odd_dir).price_snapshots
    as_of = snaps.agg(F.max("snapshot_date")).first()[0]
    keys = ["store_parent", "product_sku", "plan"]
    both = history.lowest_prices(snaps, as_of).join(history.median_high(snaps, as_of), keys, "full")
    one = history.trailing_anchors(snaps, as_of)
    cols = [*keys, "min_active", "min_high", "median_high"]
    assert sorted(tuple(r) for r in both.select(*cols).collect()) == sorted(tuple(r) for r in one.select(*cols).collect())
