"""Intake jobs over the stored tables: new products from a margin sheet, and approved optimiser
recommendations, each turned into price requests and run through the repricing job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import intake as it
from rentgrid.operators.market_history import market_consensus
from rentgrid.plans.repricing import STORE_UPLOAD_COLUMNS, reprice
from rentgrid.session import cut_lineage
from rentgrid.sources.tables import Tables

log = logging.getLogger(__name__)


def _requested(t: Tables) -> DataFrame:
    return it.requested_rows(t.margin_sheet, t.requested_skus, t.product_catalog)


def _approved(t: Tables) -> DataFrame:
    return it.approved_recommendations(t.recommendations, t.product_catalog, market_consensus(t.market_history))


def run_new_sku_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review table of the margin sheet: price, purchase share and margin per SKU and plan."""
    return it.new_sku_summary(Tables(spark, data_dir).margin_sheet)


def run_new_sku_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price requests for the requested products of the margin sheet."""
    return it.new_sku_requests(_requested(Tables(spark, data_dir))).select(*it.REQUEST_COLUMNS)


def recommendation_requests(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Price requests for approved recommendations; warns of approvals without any price."""
    approved = cut_lineage(_approved(Tables(spark, data_dir)))
    dropped = approved.where(~it.has_price()).count()
    if dropped:
        log.warning("%d approved recommendations have no price and were dropped", dropped)
    return it.recommendation_requests(approved, run_ts or F.current_timestamp())


def run_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendation_requests(spark, data_dir)


def run_intake_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding of both intakes, before their requests go to repricing."""
    t = Tables(spark, data_dir)
    new = it.new_sku_findings(t.margin_sheet, t.requested_skus, _requested(t))
    return new.unionByName(it.recommendation_findings(_approved(t)))


def _reprice(spark: SparkSession, t: Tables, requests: DataFrame, history: DataFrame | None) -> DataFrame:
    sheet = cut_lineage(it.request_layout(requests))
    return reprice(spark, sheet, t.plan_rules, history, t.product_catalog).upload.select(*STORE_UPLOAD_COLUMNS)


def run_price_new_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload rows of the requested new products, which have no price history to check."""
    return _reprice(spark, Tables(spark, data_dir), run_new_sku_requests(spark, data_dir), None)


def run_apply_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload rows of the approved recommendations."""
    t = Tables(spark, data_dir)
    return _reprice(spark, t, recommendation_requests(spark, data_dir), t.price_snapshots)
