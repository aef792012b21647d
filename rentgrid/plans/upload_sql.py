"""Reference SQL (DuckDB) of the upload rows of both repricing jobs and of their
price-change audit rows, for a run without a start time (batches sent at once)."""

from __future__ import annotations

from rentgrid.plans import history_checks_sql as history
from rentgrid.plans import repricing_sql as sheet
from rentgrid.plans.repricing_sql import PARTNER_NAMES, PRICE_LINES_BASE

_CELLS = ",\n    ".join(f"max(CASE WHEN plan = {p} AND allowed THEN cell END) AS plan{p}" for p in (1, 3, 6, 12, 18, 24))
_PLAN_COLS = ", ".join(f"u.plan{p}" for p in (1, 3, 6, 12, 18, 24))

_STORE_PLACE = (
    "list_position(['de', 'at', 'nl', 'es', 'us', 'business_us', 'business', 'business_at', 'business_nl', 'business_es'], store_code)"
)

UPLOAD_CTE = f"""{PRICE_LINES_BASE},
priced AS (
  SELECT row_id FROM clean WHERE COALESCE(plan1, plan3, plan6, plan12, plan18, plan24) IS NOT NULL
),
upload_cells AS (
  SELECT row_id, store,
    {_CELLS}
  FROM lines WHERE row_id IN (SELECT row_id FROM priced) GROUP BY row_id, store
),
upload AS (
  SELECT u.row_id, c.sku, c.partner_name, u.store AS store_code, NULLIF(trim(pr.new), '') AS newness, {_PLAN_COLS},
    c.price_change_tag, c.partner_name IS NOT NULL AS is_partner
  FROM upload_cells u JOIN clean c USING (row_id) JOIN price_requests pr USING (row_id)
),
store_upload AS (
  SELECT *, CAST(floor((row_number() OVER (ORDER BY {_STORE_PLACE}, row_id) - 1) / 100) AS INTEGER) AS batch,
    CAST(NULL AS TIMESTAMP) AS scheduled_for
  FROM upload WHERE NOT is_partner
),
partner_upload AS (
  SELECT *, CAST(floor((row_number() OVER (ORDER BY row_id) - 1) / 100) AS INTEGER) AS batch,
    CAST(NULL AS TIMESTAMP) AS scheduled_for
  FROM upload WHERE is_partner AND trim(partner_name) IN ({PARTNER_NAMES})
)"""

_CELL_NAMES = ", ".join(f"plan{p}" for p in (1, 3, 6, 12, 18, 24))

REPRICE_STORE_PRICES_SQL = f"""
{UPLOAD_CTE}
SELECT row_id, sku, store_code, newness, {_CELL_NAMES}, price_change_tag, batch, scheduled_for FROM store_upload
"""

REPRICE_PARTNER_PRICES_SQL = f"""
{UPLOAD_CTE}
SELECT row_id, sku, partner_name, store_code, {_CELL_NAMES}, price_change_tag, batch, scheduled_for
FROM partner_upload
"""

PRICE_CHANGE_LOG_SQL = f"""
{UPLOAD_CTE},
both_jobs AS (
  SELECT sku, store_code, CAST(NULL AS VARCHAR) AS partner_name, newness, {_CELL_NAMES}, price_change_tag,
    scheduled_for FROM store_upload
  UNION ALL
  SELECT sku, store_code, partner_name, newness, {_CELL_NAMES}, price_change_tag, scheduled_for FROM partner_upload
)
SELECT CAST(NULL AS TIMESTAMP) AS logged_at, scheduled_for, 'pricing' AS "user", sku AS product_sku, store_code,
  partner_name, newness, {_CELL_NAMES}, price_change_tag, CAST(NULL AS VARCHAR) AS price_change_reason,
  'run' AS run_id
FROM both_jobs
"""

_ERROR_SOURCES = (
    sheet.REQUIRED_FIELD_FINDINGS_SQL, sheet.TAXONOMY_FINDINGS_SQL, sheet.UNKNOWN_TARGET_FINDINGS_SQL, sheet.DISCOUNT_CELL_FINDINGS_SQL,
    sheet.ACTIVE_HIERARCHY_FINDINGS_SQL, sheet.HIGH_HIERARCHY_FINDINGS_SQL, history.MEDIAN_ANCHOR_FINDINGS_SQL,
)
_ERRORS = "\n  UNION ALL\n".join(f"SELECT row_id, rule FROM ({sql}) WHERE severity = 'error'" for sql in _ERROR_SOURCES)

PUBLISH_CLEAN_REQUESTS_SQL = f"""
WITH found AS (
  {_ERRORS}
),
broken AS (SELECT row_id, string_agg(DISTINCT rule, ',' ORDER BY rule) AS errors FROM found GROUP BY row_id),
uploads AS (
  SELECT row_id, count(*) AS n FROM (
    SELECT row_id FROM ({REPRICE_STORE_PRICES_SQL}) UNION ALL SELECT row_id FROM ({REPRICE_PARTNER_PRICES_SQL})
  ) GROUP BY row_id
)
SELECT r.row_id, NULLIF(trim(r.sku), '') AS sku,
  CASE WHEN errors IS NOT NULL THEN 'quarantined' WHEN n > 0 THEN 'published' ELSE 'no_plan_rule' END AS outcome,
  errors, CASE WHEN errors IS NULL AND n > 0 THEN n ELSE 0 END AS upload_rows
FROM price_requests r LEFT JOIN broken USING (row_id) LEFT JOIN uploads USING (row_id)
"""
