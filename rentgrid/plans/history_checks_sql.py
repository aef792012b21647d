"""Reference SQL (DuckDB) of the repricing checks that read price history, the
margin-column schema test and the grouped findings review."""

from __future__ import annotations

from rentgrid.plans.kpi_report_sql import AS_OF_CTE, PLANS_CTE, SNAPSHOT_LINES_CTE
from rentgrid.plans.repricing_sql import (
    ACTIVE_HIERARCHY_FINDINGS_SQL,
    BULKY_PREMIUM_FINDINGS_SQL,
    CHANGE_TAG_FINDINGS_SQL,
    CHARM_PRICE_FINDINGS_SQL,
    DISCOUNT_CELL_FINDINGS_SQL,
    DISCOUNT_COVERAGE_FINDINGS_SQL,
    F,
    HIGH_HIERARCHY_FINDINGS_SQL,
    MINIMUM_PRICE_FINDINGS_SQL,
    MISSING_PRICE_FINDINGS_SQL,
    MISSING_RULE_FINDINGS_SQL,
    PRICE_LINES_BASE,
    REQUIRED_FIELD_FINDINGS_SQL,
    RRP_BAND_FINDINGS_SQL,
    TAXONOMY_FINDINGS_SQL,
    UNKNOWN_TARGET_FINDINGS_SQL,
    L,
)


def _history_ctes() -> str:
    """The 30-day lowest prices and median high prices per store, product and plan, as CTEs
    that follow the price-line CTEs (the plan list is shared)."""
    snapshot = SNAPSHOT_LINES_CTE.replace(PLANS_CTE + ",", "", 1)
    return f"""{snapshot}, {AS_OF_CTE},
lowest AS (
  SELECT store_parent, product_sku, plan, min(active) AS min_active, min(high) AS min_high
  FROM snapshot_lines, as_of
  WHERE snapshot_date > as_of.d - INTERVAL 30 DAY AND snapshot_date <= as_of.d AND active IS NOT NULL
  GROUP BY store_parent, product_sku, plan
),
medians AS (
  SELECT store_parent, product_sku, plan, quantile_cont(CAST(high AS DOUBLE), 0.5) AS median_high
  FROM snapshot_lines, as_of
  WHERE snapshot_date > as_of.d - INTERVAL 30 DAY AND snapshot_date <= as_of.d AND high IS NOT NULL
  GROUP BY store_parent, product_sku, plan
)"""


HISTORY_BASE = f"{PRICE_LINES_BASE}, {_history_ctes()}"

MEDIAN_ANCHOR_FINDINGS_SQL = f"""
{HISTORY_BASE},
d AS (
  SELECT l.*, m.median_high, m.product_sku IS NOT NULL AS has_history
  FROM lines l LEFT JOIN medians m ON m.store_parent = l.store AND m.product_sku = l.sku AND m.plan = l.plan
  WHERE l.allowed AND l.is_discount
)
SELECT {L}, 'above_median_high' AS rule, 'error' AS severity FROM d WHERE CAST(high AS DOUBLE) > median_high
UNION ALL
SELECT {L}, 'no_median_high', 'warning' FROM d WHERE NOT has_history
"""

LOWEST_ANCHOR_FINDINGS_SQL = f"""
{HISTORY_BASE},
d AS (
  SELECT l.*, w.min_active, w.min_high, w.product_sku IS NOT NULL AS has_history
  FROM lines l LEFT JOIN lowest w ON w.store_parent = l.store AND w.product_sku = l.sku AND w.plan = l.plan
  WHERE l.allowed AND l.is_discount
)
SELECT {L}, 'high_above_lowest_active' AS rule, 'warning' AS severity FROM d WHERE high > min_active
UNION ALL
SELECT {L}, 'high_equals_lowest_high', 'warning' FROM d WHERE high > min_active AND high = min_high
UNION ALL
SELECT {L}, 'no_history', 'warning' FROM d WHERE NOT has_history
"""

DISCOUNT_CLASSIFICATION_SQL = f"""
{HISTORY_BASE}
SELECT l.row_id, l.sku, l.store, l.plan,
  CASE WHEN l.old_high > l.old_low THEN CASE WHEN l.active < l.old_low THEN 'ok' ELSE 'not_below_old_low' END
       WHEN l.is_discount AND w.product_sku IS NULL THEN 'no_history'
       WHEN l.is_discount THEN CASE WHEN l.high <= w.min_active THEN 'ok' ELSE 'high_above_30d_low' END
       ELSE 'not_discounted' END AS verdict
FROM lines l LEFT JOIN lowest w ON w.store_parent = l.store AND w.product_sku = l.sku AND w.plan = l.plan
WHERE l.allowed AND l.active IS NOT NULL
"""

_MARGIN_COLUMN_NAMES = ", ".join(f"('{c}', {i})" for i, c in enumerate(
    ("m1_margin", "m3_margin", "m6_margin", "m12_margin", "m18_margin", "m24_margin", "combined_margin")))

MARGIN_COLUMN_FINDINGS_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS sku, {F},
  'missing_margin_column:' || c AS rule, 'warning' AS severity
FROM (VALUES {_MARGIN_COLUMN_NAMES}) t(c, i)
WHERE c NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'price_requests')
"""


def findings_summary_sql(findings_sql: list[str]) -> str:
    """The grouped review of the union of the given findings statements."""
    union = "\nUNION ALL\n".join(f"SELECT row_id, sku, store, plan, rule, severity FROM ({q})" for q in findings_sql)
    return f"""
WITH f AS ({union}),
g AS (
  SELECT rule, severity, sku,
    list_sort(list_distinct(list(plan) FILTER (WHERE plan IS NOT NULL))) AS plan_list,
    list_sort(list_distinct(list(store) FILTER (WHERE store IS NOT NULL))) AS store_list,
    count(*) AS n
  FROM f GROUP BY rule, severity, sku
),
names AS (SELECT product_sku, any_value(product_name) AS product_name FROM product_catalog GROUP BY product_sku)
SELECT g.rule, g.severity, g.sku,
  CASE WHEN len(plan_list) > 0 THEN array_to_string(plan_list, ',') END AS plans,
  CASE WHEN len(store_list) > 0 THEN array_to_string(store_list, ',') END AS stores,
  g.n, COALESCE(substring(n2.product_name, 1, 50), 'Not found') AS product_name
FROM g LEFT JOIN names n2 ON n2.product_sku = g.sku
"""


FINDINGS_SUMMARY_SQL = findings_summary_sql([
    REQUIRED_FIELD_FINDINGS_SQL, TAXONOMY_FINDINGS_SQL, UNKNOWN_TARGET_FINDINGS_SQL, MISSING_RULE_FINDINGS_SQL,
    MISSING_PRICE_FINDINGS_SQL, DISCOUNT_CELL_FINDINGS_SQL, ACTIVE_HIERARCHY_FINDINGS_SQL,
    HIGH_HIERARCHY_FINDINGS_SQL, RRP_BAND_FINDINGS_SQL, CHARM_PRICE_FINDINGS_SQL, MINIMUM_PRICE_FINDINGS_SQL,
    CHANGE_TAG_FINDINGS_SQL, BULKY_PREMIUM_FINDINGS_SQL, MARGIN_COLUMN_FINDINGS_SQL,
    DISCOUNT_COVERAGE_FINDINGS_SQL, MEDIAN_ANCHOR_FINDINGS_SQL, LOWEST_ANCHOR_FINDINGS_SQL,
])
