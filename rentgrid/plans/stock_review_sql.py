"""Reference SQL (DuckDB) of the stock-review steps with an exact stated result."""

from __future__ import annotations

from rentgrid.plans.kpi_report_sql import DAILY_ORDERS_CTE

MONTHS_OF_STOCK_CTE = """
mos AS (
  SELECT *,
    CASE WHEN trim(upcs) IS NULL OR trim(upcs) = '' THEN 'EU' ELSE 'US' END AS market,
    CASE WHEN COALESCE(created_subs_last_4weeks, 0) <> 0
           THEN COALESCE(stock_on_hand, 0) / created_subs_last_4weeks
         WHEN COALESCE(stock_on_hand, 0) > 0 THEN 100.0 ELSE 0.0 END AS months_of_stock
  FROM inventory WHERE trim(category_name) IS NOT NULL AND trim(category_name) <> ''
)"""

MONTHS_OF_STOCK_SQL = f"""
WITH {MONTHS_OF_STOCK_CTE}
SELECT variant_sku, market, category_name, subcategory_name, months_of_stock FROM mos
"""

_FEATURES = ("months_of_stock", "avg_days_in_stock", "incoming_qty", "created_subs_last_4weeks", "stock_on_hand")
_Z = ",\n  ".join(
    f"CASE WHEN stddev_pop(f_{f}) OVER seg <> 0 THEN (f_{f} - avg(f_{f}) OVER seg) / stddev_pop(f_{f}) OVER seg "
    f"ELSE 0.0 END AS z_{f}"
    for f in _FEATURES
)

STANDARDIZE_FEATURES_SQL = f"""
WITH {MONTHS_OF_STOCK_CTE},
feats AS (
  SELECT variant_sku, market, category_name, subcategory_name,
    {", ".join(f"COALESCE(CAST({f} AS DOUBLE), 0.0) AS f_{f}" for f in _FEATURES)}
  FROM mos
)
SELECT variant_sku,
  {_Z}
FROM feats
WINDOW seg AS (PARTITION BY market, category_name, subcategory_name)
"""

LOW_STOCK_SPLIT_SQL = f"""
WITH {MONTHS_OF_STOCK_CTE}
SELECT variant_sku, months_of_stock, -1 AS cluster_label FROM mos WHERE months_of_stock < 1
"""

PRODUCT_STOCK_COVER_SQL = f"""
WITH {DAILY_ORDERS_CTE},
stock AS (
  SELECT CASE WHEN COALESCE(trim(upcs), '') = '' THEN 'EU' ELSE 'US' END AS market, product_sku, count(*) AS variants,
    sum(CASE WHEN isnan(stock_on_hand) THEN 0 ELSE COALESCE(stock_on_hand, 0) END) AS stock,
    sum(CASE WHEN isnan(incoming_qty) THEN 0 ELSE COALESCE(incoming_qty, 0) END) AS incoming,
    sum(CASE WHEN isnan(created_subs_last_4weeks) THEN 0 ELSE COALESCE(created_subs_last_4weeks, 0) END) AS sheet_orders
  FROM inventory GROUP BY ALL
),
demand AS (
  SELECT CASE WHEN store_code IN ('us', 'business_us') THEN 'US' ELSE 'EU' END AS market, product_sku, sum(orders) AS orders
  FROM daily_orders WHERE order_date >= DATE '2026-11-03' AND order_date < DATE '2026-12-01' GROUP BY ALL
),
joined AS (
  SELECT market, product_sku, COALESCE(variants, 0) AS variants, COALESCE(stock, 0) AS stock, COALESCE(incoming, 0) AS incoming,
    COALESCE(sheet_orders, 0) AS sheet_orders, CAST(COALESCE(orders, 0) AS BIGINT) AS orders
  FROM stock FULL JOIN demand USING (market, product_sku)
)
SELECT *, CASE WHEN orders > 0 THEN stock / orders WHEN stock > 0 THEN 100.0 ELSE 0.0 END AS months_of_stock,
  orders - sheet_orders AS order_gap
FROM joined
"""
