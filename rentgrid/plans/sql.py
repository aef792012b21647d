"""Reference SQL of the queries that have an exact stated result, by query name."""

from __future__ import annotations

from rentgrid.plans import history_checks_sql as h
from rentgrid.plans import kpi_report_sql as k
from rentgrid.plans import ladders_sql as lq
from rentgrid.plans import stock_review_sql as sq
from rentgrid.plans import upload_sql as u
from rentgrid.plans import market_prices_sql as m
from rentgrid.plans import repricing_sql as r


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over the stored tables, each registered as a view of its name."""
    return {
        "clean_price_requests": r.CLEAN_PRICE_REQUESTS_SQL,
        "expand_stores": r.EXPAND_STORES_SQL,
        "assign_partner_store": r.ASSIGN_PARTNER_STORE_SQL,
        "price_lines": r.PRICE_LINES_SQL,
        "unpriced_requests": r.UNPRICED_REQUESTS_SQL,
        "required_field_findings": r.REQUIRED_FIELD_FINDINGS_SQL,
        "taxonomy_findings": r.TAXONOMY_FINDINGS_SQL,
        "unknown_target_findings": r.UNKNOWN_TARGET_FINDINGS_SQL,
        "missing_rule_findings": r.MISSING_RULE_FINDINGS_SQL,
        "missing_price_findings": r.MISSING_PRICE_FINDINGS_SQL,
        "discount_cell_findings": r.DISCOUNT_CELL_FINDINGS_SQL,
        "active_hierarchy_findings": r.ACTIVE_HIERARCHY_FINDINGS_SQL,
        "high_hierarchy_findings": r.HIGH_HIERARCHY_FINDINGS_SQL,
        "rrp_band_findings": r.RRP_BAND_FINDINGS_SQL,
        "charm_price_findings": r.CHARM_PRICE_FINDINGS_SQL,
        "minimum_price_findings": r.MINIMUM_PRICE_FINDINGS_SQL,
        "change_tag_findings": r.CHANGE_TAG_FINDINGS_SQL,
        "bulky_premium_findings": r.BULKY_PREMIUM_FINDINGS_SQL,
        "discount_coverage_findings": r.DISCOUNT_COVERAGE_FINDINGS_SQL,
        "sku_store_matrix": r.SKU_STORE_MATRIX_SQL,
        "upload_summary": r.UPLOAD_SUMMARY_SQL,
        "price_stats": r.PRICE_STATS_SQL,
        "publish_clean_requests": u.PUBLISH_CLEAN_REQUESTS_SQL,
        "impute_bulky_flags": r.IMPUTE_BULKY_FLAGS_SQL,
        "margin_column_findings": h.MARGIN_COLUMN_FINDINGS_SQL,
        "median_anchor_findings": h.MEDIAN_ANCHOR_FINDINGS_SQL,
        "lowest_anchor_findings": h.LOWEST_ANCHOR_FINDINGS_SQL,
        "discount_classification": h.DISCOUNT_CLASSIFICATION_SQL,
        "findings_summary": h.FINDINGS_SUMMARY_SQL,
        "streaming_daily_orders": k.DAILY_ORDERS_SQL,
        "reprice_store_prices": u.REPRICE_STORE_PRICES_SQL,
        "reprice_partner_prices": u.REPRICE_PARTNER_PRICES_SQL,
        "price_change_log": u.PRICE_CHANGE_LOG_SQL,
        "streaming_offer_flatten": m.FLATTEN_OFFERS_SQL,
        "snapshot_price_lines": k.SNAPSHOT_PRICE_LINES_SQL,
        "lowest_prices": k.LOWEST_PRICES_SQL,
        "price_history_extremes": k.PRICE_HISTORY_EXTREMES_SQL,
        "median_high": k.MEDIAN_HIGH_SQL,
        "daily_orders": k.DAILY_ORDERS_SQL,
        "daily_prices_orders": k.DAILY_PRICES_ORDERS_SQL,
        "sku_discount_kpis": k.SKU_DISCOUNT_KPIS_SQL,
        "category_discount_kpis": k.CATEGORY_DISCOUNT_KPIS_SQL,
        "dominant_plan": k.DOMINANT_PLAN_SQL,
        "price_sessions": k.PRICE_SESSIONS_SQL,
        "streaming_price_sessions": k.PRICE_SESSIONS_SQL,
        "price_variation": k.PRICE_VARIATION_SQL,
        "time_weighted_price": k.TIME_WEIGHTED_PRICE_SQL,
        "dataset_profile": k.DATASET_PROFILE_SQL,
        "kpi_period_deltas": k.KPI_PERIOD_DELTAS_SQL,
        "read_offer_pages": m.READ_OFFER_PAGES_SQL,
        "flatten_offers": m.FLATTEN_OFFERS_SQL,
        "trusted_offers": m.TRUSTED_OFFERS_SQL,
        "offer_stats": m.OFFER_STATS_SQL,
        "trust_weighted_price": m.TRUST_WEIGHTED_PRICE_SQL,
        "geometric_price": m.GEOMETRIC_PRICE_SQL,
        "reliability_score": m.RELIABILITY_SCORE_SQL,
        "weighted_quartiles": m.WEIGHTED_QUARTILES_SQL,
        "ideal_price": m.IDEAL_PRICE_SQL,
        "named_site_prices": m.NAMED_SITE_PRICES_SQL,
        "site_frequency": m.SITE_FREQUENCY_SQL,
        "top_site_prices": m.TOP_SITE_PRICES_SQL,
        "market_consensus": m.MARKET_CONSENSUS_SQL,
        "latest_crawl": m.LATEST_CRAWL_SQL,
        "duplicate_history_rows": m.DUPLICATE_HISTORY_ROWS_SQL,
        "months_of_stock": sq.MONTHS_OF_STOCK_SQL,
        "standardize_features": sq.STANDARDIZE_FEATURES_SQL,
        "product_stock_cover": sq.PRODUCT_STOCK_COVER_SQL,
        "low_stock_split": sq.LOW_STOCK_SPLIT_SQL,
        "ladder_scenario_costs": lq.LADDER_SCENARIO_COSTS_SQL,
        "ladder_price_bounds": lq.LADDER_PRICE_BOUNDS_SQL,
        "loss_fallback_ladders": lq.LOSS_FALLBACK_LADDERS_SQL,
    }
