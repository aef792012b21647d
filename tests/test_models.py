"""Model and optimisation steps that have no SQL statement of their result:
outlier flags, stock clusters and the price-ladder search, each checked against
planted structure or a brute-force search on small inputs built here."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rentgrid.config import LADDER_SHARES, LADDER_WEIGHTS, PLANS, STOCK_FEATURES
from rentgrid.operators import ladder as ld
from rentgrid.operators import stock
from rentgrid.operators.cf_tree import FeatureTree


def _offers(spark, rows):
    return spark.createDataFrame(rows, "crawl_date date, product_code string, site string, price double, trust int")


def _z_frame(spark, points):
    cols = ["market", "category_name", "subcategory_name", "variant_sku", *stock.Z]
    pdf = pd.DataFrame(points, columns=cols)
    return spark.createDataFrame(pdf)


def test_stock_clusters_separate_blobs_and_survive_repartitioning(spark):
    rng = np.random.default_rng(5)
    points = []
    for blob, centre in enumerate((0.0, 12.0, -12.0)):
        for i in range(30):
            z = (centre + rng.normal(0, 0.2, len(stock.Z))).tolist()
            points.append(("EU", "phones", "tablets", f"v{blob}{i:03d}", *z))
    points.append(("US", "phones", None, "u000", *([0.0] * len(stock.Z))))
    z = _z_frame(spark, points)
    labels = {r.variant_sku: r.cluster_label for r in stock.cluster_stock(z).collect()}
    again = {r.variant_sku: r.cluster_label for r in stock.cluster_stock(z.repartition(7)).collect()}
    assert labels == again
    assert len(labels) == len(points)
    for blob in range(3):
        assert len({labels[f"v{blob}{i:03d}"] for i in range(30)}) == 1
    assert len({labels[f"v{blob}000"] for blob in range(3)}) == 3
    assert labels["u000"] == 0


def _grown(points, branching=4, threshold=1.0):
    tree = FeatureTree(points.shape[1], threshold, branching)
    for k, x in enumerate(points):
        tree.insert(1.0, x, float(x @ x), k)
    return tree


def test_feature_tree_keeps_its_sums_and_limits():
    points = np.random.default_rng(6).normal(0, 6, (800, 3))
    tree = _grown(points)
    clusters = tree.clusters()
    assert tree.height() > 3 and sum(n for n, *_ in clusters) == len(points)
    assert np.allclose(sum(sums for _, sums, _, _ in clusters), points.sum(axis=0))
    assert all(squares / n - (sums / n) @ (sums / n) <= 1.0 + 1e-9 for n, sums, squares, _ in clusters)
    depths, nodes = set(), [(tree.root, 1)]
    while nodes:
        node, depth = nodes.pop()
        assert 0 < node.count <= 4
        for k, child in enumerate(node.children or []):
            assert np.isclose(node.n[k], child.total()[0]) and np.allclose(node.sums[k], child.total()[1])
            nodes.append((child, depth + 1))
        if node.children is None:
            depths.add(depth)
    assert depths == {tree.height()}


def test_merged_trees_find_the_same_clusters(spark, monkeypatch):
    rng = np.random.default_rng(7)
    points = [("EU", "phones", None, f"v{k:04d}", *(rng.normal(0, 0.1, len(stock.Z)) + 9 * (k % 6)).tolist()) for k in range(600)]
    z = _z_frame(spark, points)
    whole = {r.variant_sku: r.cluster_label for r in stock.cluster_stock(z).collect()}
    monkeypatch.setattr(stock, "PART_ROWS", 20)
    monkeypatch.setattr(stock, "MERGED_PARTS", 4)
    assert {r.variant_sku: r.cluster_label for r in stock.cluster_stock(z.repartition(5)).collect()} == whole
    assert set(whole.values()) == set(range(6)) and all(whole[f"v{k:04d}"] == k % 6 for k in range(600))


def test_cluster_profile_of_worked_out_values(spark):
    rows = [("EU", "c", None, 0, f"v{k}", *[float(k)] * 5) for k in (1, 2, 6)] + [("EU", "c", None, 1, "w", *[None] * 5)]
    schema = "market string, category_name string, subcategory_name string, cluster_label int, variant_sku string, " + ", ".join(f"{f} double" for f in STOCK_FEATURES)
    found = {(r.cluster_label, r.feature): tuple(r)[4:5] + tuple(r)[6:] for r in stock.cluster_profile(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 10
    size, count, mean, sd, low, median, high = found[0, "stock_on_hand"]
    assert (size, count, mean, low, median, high) == (3, 3, 3.0, 1.0, 2.0, 6.0) and np.isclose(sd, np.std([1, 2, 6], ddof=1))
    assert found[1, "stock_on_hand"] == (1, 0, None, None, None, None, None)


def test_stock_clusters_do_not_depend_on_the_size_of_the_table(spark):
    rng = np.random.default_rng(9)
    points = [("EU", "audio", "headphones", f"v{i:04d}", *(rng.normal(0, 0.1, len(stock.Z)) + (i % 2) * 20).tolist())
              for i in range(120)]
    more = [("EU", f"other{i % 7}", "headphones", f"w{i:05d}", *rng.normal(0, 3, len(stock.Z)).tolist()) for i in range(5000)]
    alone = {r.variant_sku: r.cluster_label for r in stock.cluster_stock(_z_frame(spark, points)).collect()}
    among = {r.variant_sku: r.cluster_label for r in stock.cluster_stock(_z_frame(spark, points + more)).collect()}
    assert alone == {k: among[k] for k in alone}
    assert set(alone.values()) == {0, 1}


def _brute_force(cands: dict[int, list[Decimal]], mkt: Decimal):
    def dist(p, price):
        return Decimal(LADDER_WEIGHTS[p]) * abs(price - mkt * Decimal(LADDER_SHARES["ideal"][p]))
    best = None
    for combo in itertools.product(*[cands[p] for p in PLANS]):
        p1, p3, p6, p12, p18, p24 = combo
        if not (p1 > p3 > p6 > p12 and p12 > p18 and p12 > p24):
            continue
        cost = sum(dist(p, v) for p, v in zip(PLANS, combo))
        key = (cost, p24, p18, p12, p6, p3, p1)
        if best is None or key < best:
            best = key
    return best


def test_best_ladder_equals_brute_force(spark):
    rnd = random.Random(17)
    points = [Decimal(f"{n}.90") for n in range(3, 90)]
    rows, expected = [], {}
    for s in range(12):
        mkt = Decimal(rnd.choice([300, 450, 700, 1200]))
        cands = {p: sorted(rnd.sample(points, rnd.randint(1, 5))) for p in PLANS}
        key = ("seg%d" % s, "cat", "sub", "brand", int(mkt))
        for p in PLANS:
            rows += [(*key, p, v) for v in cands[p]]
        expected[key] = _brute_force(cands, mkt)
    schema = "cat_brand string, category string, sub_category string, brand string, mkt_price int, plan int, price decimal(12,2)"
    got = {
        (r.cat_brand, r.category, r.sub_category, r.brand, r.mkt_price): r
        for r in ld.best_ladder(spark.createDataFrame(rows, schema)).collect()
    }
    for key, best in expected.items():
        if best is None:
            assert key not in got
            continue
        r = got[key]
        prices = (r.price_24m, r.price_18m, r.price_12m, r.price_6m, r.price_3m, r.price_1m)
        assert prices == best[1:], key
        assert Decimal(r.objective) == best[0]
