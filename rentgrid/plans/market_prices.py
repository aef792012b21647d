"""Market-price jobs over the stored tables.

The daily job parses the landed pages, attaches own prices and site trust,
drops outliers, estimates eight prices and a reliability score per product and
stores the crawl day. The consensus job averages the reliable stored days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import market as mk
from rentgrid.operators import market_history as mh
from rentgrid.operators.market_days import estimate_days, estimate_view
from rentgrid.operators.outliers import flag_price_outliers, inliers
from rentgrid.session import cut_lineage, output_folder
from rentgrid.sources import sinks
from rentgrid.sources.tables import Tables


def _offers(spark, data_dir) -> DataFrame:
    return mk.flatten_offers(Tables(spark, data_dir).offer_pages)


def _trusted(spark, data_dir) -> DataFrame:
    t = Tables(spark, data_dir)
    return mk.trusted_offers(mk.flatten_offers(t.offer_pages), t.site_trust, t.product_catalog)


def run_read_offer_pages(spark, data_dir):
    return mk.read_offer_pages(Tables(spark, data_dir).offer_pages)


def run_flatten_offers(spark, data_dir):
    return _offers(spark, data_dir)


def run_trusted_offers(spark, data_dir):
    return _trusted(spark, data_dir)


def run_offer_stats(spark, data_dir):
    return mk.offer_stats(_trusted(spark, data_dir))


def run_trust_weighted_price(spark, data_dir):
    return mk.trust_weighted_price(_trusted(spark, data_dir))


def run_geometric_price(spark, data_dir):
    return mk.geometric_price(_trusted(spark, data_dir))


def run_reliability_score(spark, data_dir):
    return mk.reliability_score(_trusted(spark, data_dir))


def run_weighted_quartiles(spark, data_dir):
    return mk.weighted_quartiles(_trusted(spark, data_dir))


def run_ideal_price(spark, data_dir):
    return mk.ideal_price(_trusted(spark, data_dir))


def run_named_site_prices(spark, data_dir):
    return mk.named_site_prices(_offers(spark, data_dir))


def newest_page_day(pages: DataFrame):
    return pages.agg(F.max("crawl_date")).first()[0]


def _trusted_of_day(spark, data_dir, day=None) -> DataFrame:
    t = Tables(spark, data_dir)
    day = day if day is not None else newest_page_day(t.offer_pages)
    pages = t.offer_pages.where(F.col("crawl_date") == F.lit(day))
    return mk.trusted_offers(mk.flatten_offers(pages), t.site_trust, t.product_catalog)


def run_site_frequency(spark, data_dir):
    return mk.site_frequency(_trusted_of_day(spark, data_dir))


def run_top_site_prices(spark, data_dir):
    return mk.top_site_prices(_trusted_of_day(spark, data_dir))


def run_flag_price_outliers(spark, data_dir):
    return flag_price_outliers(_trusted(spark, data_dir))


def daily_market_prices(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """The stored market rows of every landed crawl day; written to ``history_path`` when given."""
    t = Tables(spark, data_dir)
    rows = estimate_days(mk.flatten_offers(t.offer_pages), t.site_trust, t.product_catalog)
    if history_path is not None:
        sinks.write_market_history(rows, history_path)
    return rows


def run_daily_market_prices(spark, data_dir):
    """Estimate and store every landed crawl day, then return the stored rows."""
    path = output_folder(spark, data_dir, "daily_market_prices")
    rows = daily_market_prices(spark, data_dir, path)
    return sinks.read_market_history(spark, path).select(*rows.columns)


def run_market_estimates_from_offers(spark, data_dir):
    """The same estimates over all trusted offers, without outlier removal."""
    t = Tables(spark, data_dir)
    offers = cut_lineage(mk.flatten_offers(t.offer_pages))
    trusted = cut_lineage(mk.trusted_offers(offers, t.site_trust, t.product_catalog))
    return estimate_view(mk.market_estimates(trusted, mk.in_stock(offers)))


def market_prices_top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older job: after outlier removal, prefer each category's most frequent sites of the day.

    Covers every landed crawl day and adds the brand and retailer prices from all in-stock offers.
    """
    t = Tables(spark, data_dir)
    offers = cut_lineage(mk.flatten_offers(t.offer_pages))
    trusted = mk.trusted_offers(offers, t.site_trust, t.product_catalog)
    kept = cut_lineage(inliers(flag_price_outliers(trusted)))
    return mk.top_site_prices(kept, by_day=True).join(mk.named_site_prices(offers), list(mk.OFFER_KEYS), "left")


def run_market_prices_top_sites(spark, data_dir):
    return market_prices_top_sites(spark, data_dir)


def market_consensus(spark: SparkSession, data_dir: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """Trailing market price per product; published to ``out_path`` when given."""
    result = mh.market_consensus(Tables(spark, data_dir).market_history, as_of)
    if out_path is not None:
        sinks.write_report(result, out_path)
    return result


def run_market_consensus(spark, data_dir):
    return market_consensus(spark, data_dir, out_path=output_folder(spark, data_dir, "market_consensus"))


def run_latest_crawl(spark, data_dir):
    return mh.latest_crawl(Tables(spark, data_dir).market_history)


def run_duplicate_history_rows(spark, data_dir):
    return mh.duplicate_history_rows(Tables(spark, data_dir).market_history)


def store_market_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the market history by crawl day and return the stored table read back."""
    path = path or output_folder(spark, data_dir, "market_history")
    history = Tables(spark, data_dir).market_history
    sinks.write_market_history(history, path)
    stored = spark.read.parquet(path)
    return stored.select(*history.columns)


def run_store_market_history(spark, data_dir):
    return store_market_history(spark, data_dir)
