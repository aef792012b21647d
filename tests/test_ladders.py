"""Prices snapped to a ladder of permitted points, and the points that reach a margin."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from rentgrid.operators import ladder as ld
from rentgrid.operators.nearest import place_among


def test_values_are_placed_among_points_across_partitions(spark):
    rnd = random.Random(4)
    points = sorted(rnd.sample(range(100, 900), 40))
    values = [rnd.randrange(0, 1000) for _ in range(300)] + [None, points[0], points[-1]]
    found = place_among(spark.createDataFrame([(v,) for v in values], "v int"), spark.createDataFrame([(p,) for p in [*points, points[3], None]], "p int"))
    rows = {r["at"]: r for r in found.collect()}
    assert set(rows) == {v for v in values if v is not None} | set(points)
    for at, r in rows.items():
        below, above = [p for p in points if p <= at], [p for p in points if p >= at]
        assert (r.below, r.above, r.place, r.is_point) == (max(below, default=None), min(above, default=None), len(below), at in points)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        # Market price 100: lower 10.70, ideal 10.80, upper 13.50, maximum 30.00 for one month; all 4.05 and less for 24.
        (["10.80", "12.00", "31.00"], {1: ("10.80", "10.80", "12.00", "12.00"), 24: ("3.90", "3.90", "3.90", "3.90")}),
        (["3.80", "3.90", "4.05", "30.00"], {1: ("30.00", "30.00", "30.00", "30.00"), 24: ("3.80", "3.90", "4.05", "4.05")}),
        (["5.00"], {1: ("5.00", "5.00", "5.00", "5.00"), 24: ("3.90", "3.90", "3.90", "3.90")}),
        ([], {1: ("3.90", "3.90", "3.90", "3.90"), 24: ("3.90", "3.90", "3.90", "3.90")}),
    ],
)
def test_bounds_on_between_and_beyond_points(spark, points, expected):
    costs = spark.createDataFrame([("a", 100, 1), ("b", 100, 1), ("a", 100, 24)], "cat_brand string, mkt_price int, plan int")
    ladder = spark.createDataFrame([(Decimal(p),) for p in points], "price decimal(12,2)")
    found = ld.snap_bounds(costs, ladder).collect()
    assert len(found) == 3
    for r in found:
        assert tuple(str(r[c]) for c in ("p_lower", "p_ideal", "p_upper", "p_max")) == expected[r.plan]


def test_candidates_reach_the_best_margin_tier(spark):
    def bound(name, market, plan, cost, low, high, status="ok"):
        return (name, "c", "s", "b", market, plan, cost, status, Decimal(low), Decimal(high))

    schema = ("cat_brand string, category string, sub_category string, brand string, mkt_price int, plan int,"
              " total_cost double, status string, p_lower decimal(12,2), p_max decimal(12,2)")
    rows = [
        bound("tier", 100, 1, 9.0, "10.00", "14.00"),  # margins 0.057, 0.207 and 0.314: two reach 20 %
        bound("low", 100, 1, 13.3, "10.00", "14.00"),  # 0.007 at best: no tier, so the highest point alone
        bound("gap", 200, 1, 9.0, "10.50", "14.50"),  # bounds between points
        bound("loss", 100, 1, 20.0, "10.00", "14.00"),  # loses money at its maximum
        bound("none", 300, 1, 1.0, "3.90", "3.90"),  # no point in range
        bound("bad", 100, 1, None, "10.00", "14.00", "invalid_input"),
    ]
    ladder = spark.createDataFrame([(Decimal(p),) for p in (9, 10, 12, 14, 15)], "price decimal(12,2)")
    found = ld.margin_candidates(spark.createDataFrame(rows, schema), ladder).collect()
    assert sorted((r.cat_brand, int(r.price), r.tier) for r in found if r.cat_brand != "low") == [
        ("gap", 12, 0.2), ("gap", 14, 0.2), ("tier", 12, 0.2), ("tier", 14, 0.2)]
    assert [(int(r.price), r.tier) for r in found if r.cat_brand == "low"] == [(14, None)]
