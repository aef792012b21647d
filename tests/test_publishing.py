"""Releases of several tables, reports that replace themselves, and rules that may be switched on."""

from __future__ import annotations

import glob
import os

import pytest

from rentgrid.plans import kpi_report
from rentgrid.sources import tables
from rentgrid.sources.tables import Tables

ROW = "k long, run_id string"


def test_history_jobs_run_without_snapshots(spark, sf0001, monkeypatch):
    empty = Tables(spark, sf0001).price_snapshots.limit(0)
    stored = tables.read_table
    monkeypatch.setattr(tables, "read_table", lambda session, folder, name: empty if name == "price_snapshots" else stored(session, folder, name))
    for job in (kpi_report.run_lowest_prices, kpi_report.run_median_high, kpi_report.run_price_sessions, kpi_report.run_dominant_plan, kpi_report.run_dataset_profile):
        assert job(spark, sf0001).count() == 0
