"""Stock review jobs over the stored inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgrid.operators import stock
from rentgrid.session import output_folder
from rentgrid.sources import sinks
from rentgrid.sources.tables import Tables


def run_months_of_stock(spark, data_dir):
    mos = stock.months_of_stock(Tables(spark, data_dir).inventory)
    return mos.select("variant_sku", "market", "category_name", "subcategory_name", "months_of_stock")


def run_standardize_features(spark, data_dir):
    z = stock.standardize_features(stock.months_of_stock(Tables(spark, data_dir).inventory))
    return z.select("variant_sku", *stock.Z)


def run_low_stock_split(spark, data_dir):
    return stock.low_stock_split(stock.months_of_stock(Tables(spark, data_dir).inventory))


def run_product_stock_cover(spark, data_dir):
    """Months of stock per market and product, from actual orders."""
    t = Tables(spark, data_dir)
    return stock.product_stock_cover(t.inventory, t.subscriptions)


def stock_review(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Cluster every segment's variants; published split by market and category when ``out_path`` is given."""
    z = stock.standardize_features(stock.months_of_stock(Tables(spark, data_dir).inventory))
    clustered = stock.cluster_stock(z)
    if out_path is not None:
        sinks.write_report(clustered, out_path, by=["market", "category_name"], fmt="csv",
                           order=["cluster_label", "variant_sku"])
    return clustered


def run_stock_review(spark, data_dir):
    return stock_review(spark, data_dir, out_path=output_folder(spark, data_dir, "stock_review"))


def run_cluster_profile(spark, data_dir):
    return stock.cluster_profile(stock_review(spark, data_dir))
