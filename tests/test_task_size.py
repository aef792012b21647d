"""Sorting steps keep to a bounded number of rows a task, however well the rows compress."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from rentgrid import session
from rentgrid.config import PLANS
from rentgrid.operators import history, kpi

DAY = dt.date(2026, 11, 30)


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1200, raising=False)


@pytest.fixture()
def snapshots(spark):
    """Ten days of 400 products; the price falls by half after the first five."""
    day = F.date_sub(F.lit(DAY), (F.col("id") % 10).cast("int"))
    cell = F.when(F.col("id") % 10 < 5, "10,20").otherwise("20")
    return spark.range(4000).select(
        day.alias("snapshot_date"), F.lit("de").alias("store_parent"), F.floor(F.col("id") / 10).cast("string").alias("product_sku"),
        *[cell.alias(f"m{p}_price") for p in PLANS])


def tasks_and_sorts(result):
    """How many tasks share the result, the rows of the largest one, and how often the plan sorts."""
    plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    sizes = [r["count"] for r in result.groupBy(F.spark_partition_id()).count().collect()]
    return len(sizes), max(sizes), sum(line.lstrip(" :+-").startswith("Sort [") for line in plan.splitlines())


def sessions(spark, snapshots):
    end = DAY + dt.timedelta(days=1)
    return kpi.price_sessions(kpi.tag_periods(kpi.price_input(snapshots, snapshots.select("product_sku").distinct(), end), end))


def test_discount_audit_sorts_once_in_small_tasks(snapshots, small_tasks):
    tasks, largest, sorts = tasks_and_sorts(history.discount_history_audit(snapshots))
    assert tasks > 30 and largest < 200 and sorts == 1


def test_average_price_sorts_once_in_small_tasks(spark, snapshots, small_tasks):
    found = kpi.time_weighted_price(sessions(spark, snapshots))
    tasks, largest, sorts = tasks_and_sorts(found)
    assert tasks > 30 and largest < 600 and sorts == 1
    assert {r.avg_price_over_days for r in found.where("period = 'cur28'").collect()} == {15.0}


def test_price_variation_sorts_once_in_small_tasks(spark, snapshots, small_tasks):
    found = kpi.price_variation(sessions(spark, snapshots))
    tasks, largest, sorts = tasks_and_sorts(found)
    assert tasks > 30 and largest < 600 and sorts == 1
    assert {round(r.coeff, 9) for r in found.where("period = 'cur28'").collect()} == {round(1 / 3, 9)}


def test_no_reader_gathers_its_snapshots_to_spread_them(spark, snapshots, monkeypatch):
    """For more than 200 tasks, Spark would hold all rows of a file in memory; so a first step has no more."""
    monkeypatch.setattr(session, "TASK_ROWS", 200)
    found = kpi.price_variation(sessions(spark, snapshots.union(snapshots)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(product_sku#\d+, (\d+)\), REPARTITION_BY_NUM", plan) == ["480", "200"]
    assert {(r.period, round(r.coeff, 9), r["count"]) for r in found.where("plan = 12").groupBy("period", "coeff").count().collect()} == {
        ("cur7", round(1 / 3, 9), 400), ("prev7", 0.0, 400), ("cur28", round(1 / 3, 9), 400)}


def test_price_deltas_are_compared_in_small_tasks(spark, snapshots, small_tasks):
    found = kpi.price_period_deltas(session.cut_lineage(sessions(spark, snapshots)))
    tasks, largest, _ = tasks_and_sorts(found)
    assert found.count() == 400 * 2 * len(PLANS) and tasks > 8 and largest < 1200
