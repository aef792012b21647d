"""Readers for the stored pricing tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are lazy,
so filters and column choices of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "product_catalog", "price_requests", "plan_rules", "price_snapshots",
    "subscriptions", "offer_pages", "site_trust", "market_history", "inventory",
    "ladder_segments", "insurance_bands", "ladder_points",
    "margin_sheet", "requested_skus", "recommendations", "warning_log",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).price_requests``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
