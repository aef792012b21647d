"""Readers of exported files and the small column functions: schedules,
periods, SKU lists, warning lines and held-back requests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rentgrid.functions.schedule import period_bounds, schedule_text, schedule_time, sku_tokens
from rentgrid.sources.files import EmptySheetError, read_csv_table, read_sheet_export, read_warehouse
from rentgrid.sources.tables import table_path


def test_sheet_export_with_header_below_first_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sheet.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("title line,,\nnotes,,\n SKU , Category ,Plan1\nGRB1,phones,9.9\nGRB2,, \nGRB3\n")
    df = read_sheet_export(spark, path, header_row=3)
    assert df.columns == ["row_id", "sku", "category", "plan1"]
    rows = [tuple(r) for r in df.orderBy("row_id").collect()]
    assert rows == [(1, "GRB1", "phones", "9.9"), (2, "GRB2", None, None), (3, "GRB3", None, None)]


def test_sheet_export_without_rows_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("sku,category\n")
    with pytest.raises(EmptySheetError):
        read_sheet_export(spark, path)


def test_csv_table_and_warehouse_extract(spark, scratch_dir, sf0001):
    path = os.path.join(scratch_dir, "points.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("step,price\n1,3.90\n2,4.90\n")
    table = read_csv_table(spark, path, "step int, price decimal(12,2)")
    assert [(r.step, str(r.price)) for r in table.collect()] == [(1, "3.90"), (2, "4.90")]
    snaps = read_warehouse(spark, table_path(sf0001, "price_snapshots"), "snapshot_date",
                           since="2026-11-01", until="2026-11-30")
    dates = snaps.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    assert dates[0] >= dt.date(2026, 11, 1) and dates[1] < dt.date(2026, 11, 30)
    one = snaps.select("product_sku").first()[0]
    skus = spark.createDataFrame([(one,)], "sku string")
    picked = read_warehouse(spark, table_path(sf0001, "price_snapshots"), "snapshot_date", skus=skus)
    assert {r[0] for r in picked.select("product_sku").distinct().collect()} == {one}


def test_schedule_time_rejects_skipped_and_repeated_local_times(spark):
    df = spark.createDataFrame([("26-12-01:08.30",), ("27-03-28:02.30",), ("26-10-25:02.30",), ("junk",)], "t string")
    got = [r[0] for r in df.select(schedule_text(schedule_time(F.col("t")))).collect()]
    assert got == ["2026-12-01T07:30:00.000Z", None, None, None]


def test_period_bounds_and_sku_tokens(spark):
    b = period_bounds(dt.date(2026, 12, 1), 7, back=7)
    assert (b["start"], b["end"], b["start_label"]) == (dt.date(2026, 11, 17), dt.date(2026, 11, 24), "2026-November-17")
    df = spark.createDataFrame([(" GRB1, GRB2\nGRB3 ,, ",)], "t string")
    assert df.select(sku_tokens(F.col("t"))).first()[0] == ["GRB1", "GRB2", "GRB3"]
