"""Price history and the period-over-period KPI report over the stored tables.

History checks look back from ``PRICE_HISTORY_DAY`` and report periods end at
``REPORT_END`` (exclusive) unless a job is given other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgrid.config import PRICE_HISTORY_DAY, REPORT_END
from rentgrid.operators import history, kpi
from rentgrid.session import cut_lineage
from rentgrid.sources.tables import Tables


def run_snapshot_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_price_lines(Tables(spark, data_dir).price_snapshots)


def run_lowest_prices(spark, data_dir, as_of=PRICE_HISTORY_DAY):
    return history.lowest_prices(Tables(spark, data_dir).price_snapshots, as_of)


def run_price_history_extremes(spark, data_dir, as_of=PRICE_HISTORY_DAY):
    return history.price_history_extremes(Tables(spark, data_dir).price_snapshots, as_of)


def run_median_high(spark, data_dir, as_of=PRICE_HISTORY_DAY):
    return history.median_high(Tables(spark, data_dir).price_snapshots, as_of)


def run_daily_orders(spark, data_dir):
    return kpi.daily_orders(Tables(spark, data_dir).subscriptions)


def run_daily_prices_orders(spark, data_dir):
    t = Tables(spark, data_dir)
    return kpi.daily_prices_orders(t.price_snapshots, t.subscriptions, t.product_catalog)


def tagged_input(spark: SparkSession, data_dir: str, end=REPORT_END) -> DataFrame:
    """The report input tagged with its periods (cur7, prev7, cur28, prev28)."""
    t = Tables(spark, data_dir)
    return kpi.tag_periods(kpi.report_input(t.price_snapshots, t.subscriptions, t.product_catalog, end), end)


def run_sku_discount_kpis(spark, data_dir):
    return kpi.sku_discount_kpis(tagged_input(spark, data_dir))


def run_category_discount_kpis(spark, data_dir):
    return kpi.category_discount_kpis(tagged_input(spark, data_dir))


def run_dominant_plan(spark, data_dir):
    return kpi.dominant_plan(tagged_input(spark, data_dir))


def run_price_sessions(spark, data_dir):
    return kpi.price_sessions(tagged_input(spark, data_dir))


def priced_sessions(spark: SparkSession, data_dir: str, end=REPORT_END) -> DataFrame:
    """Price sessions of the report periods, read without any orders."""
    t = Tables(spark, data_dir)
    return kpi.price_sessions(kpi.tag_periods(kpi.price_input(t.price_snapshots, t.product_catalog, end), end))


def run_price_variation(spark, data_dir):
    return kpi.price_variation(priced_sessions(spark, data_dir))


def run_time_weighted_price(spark, data_dir):
    return kpi.time_weighted_price(priced_sessions(spark, data_dir))


def run_price_period_deltas(spark, data_dir):
    """How average prices and their variation moved from the prior period, per store, product and plan."""
    return kpi.price_period_deltas(cut_lineage(priced_sessions(spark, data_dir)))


def run_discount_history_audit(spark, data_dir):
    """Every discount that went live, judged by whether it undercut recent prices."""
    return history.discount_history_audit(Tables(spark, data_dir).price_snapshots)


def run_kpi_period_deltas(spark, data_dir):
    return kpi.compare_periods(kpi.sku_discount_kpis(tagged_input(spark, data_dir)))


def run_dataset_profile(spark, data_dir):
    return kpi.dataset_profile(tagged_input(spark, data_dir))


def kpi_report(spark: SparkSession, data_dir: str, end=REPORT_END) -> DataFrame:
    """The whole report: price, discount and order KPIs of products, subcategories and categories
    for every period and store, with the change of each against the prior period."""
    # Several aggregations read the tagged daily rows; they are written once to the
    # checkpoint folder instead of being recomputed or pinned in executor memory.
    return kpi.report_table(cut_lineage(tagged_input(spark, data_dir, end)))


def run_kpi_report(spark, data_dir):
    return kpi_report(spark, data_dir)
