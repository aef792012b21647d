"""Reference SQL (DuckDB) for the price-history and KPI-report queries.

The reference date is the newest snapshot day; report periods end the day after it.
"""

from rentgrid.plans.repricing_sql import _parse

PLAN_CELL = ("CASE p.plan WHEN 1 THEN m1_price WHEN 3 THEN m3_price WHEN 6 THEN m6_price "
             "WHEN 12 THEN m12_price WHEN 18 THEN m18_price ELSE m24_price END")

PLANS_CTE = "plans(plan) AS (VALUES (1), (3), (6), (12), (18), (24))"
AS_OF_CTE = "as_of AS (SELECT max(snapshot_date) AS d FROM price_snapshots)"


def _band(pct_num: str, high: str) -> str:
    """Discount band from 100 x (high - active) compared exactly with band x high."""
    bands = [0, 5, 10, 15, 20, 25, 30, 50, 100]
    whens = " ".join(f"WHEN {pct_num} <= {b} * {high} THEN {b}" for b in bands)
    return f"CASE {whens} END"


SNAPSHOT_LINES_CTE = f"""
{PLANS_CTE},
snap AS (SELECT DISTINCT * FROM price_snapshots),
cells AS (
  SELECT snapshot_date, store_parent, product_sku, p.plan, NULLIF(trim({PLAN_CELL}), '') AS cell
  FROM snap CROSS JOIN plans p
),
parsed AS (
  SELECT *, {_parse('cell', 'active')} AS active, {_parse('cell', 'high')} AS high,
    {_parse('cell', 'discount')} AS is_discount
  FROM cells
),
snapshot_lines AS (
  SELECT *,
    CASE WHEN active IS NULL THEN NULL
         WHEN is_discount AND high > 0 THEN CAST(100 * (high - active) AS DOUBLE) / CAST(high AS DOUBLE)
         ELSE 0 END AS discount_pct,
    CASE WHEN active IS NULL THEN NULL
         WHEN is_discount AND high > 0 THEN {_band('100 * (high - active)', 'high')}
         ELSE 0 END AS discount_band
  FROM parsed
)"""

SNAPSHOT_PRICE_LINES_SQL = f"""
WITH {SNAPSHOT_LINES_CTE}
SELECT snapshot_date, store_parent, product_sku, plan, cell, active, high, is_discount, discount_pct, discount_band
FROM snapshot_lines
"""

LOWEST_PRICES_SQL = f"""
WITH {SNAPSHOT_LINES_CTE}, {AS_OF_CTE}
SELECT store_parent, product_sku, plan, min(active) AS min_active, min(high) AS min_high
FROM snapshot_lines, as_of
WHERE snapshot_date > as_of.d - INTERVAL 30 DAY AND snapshot_date <= as_of.d AND active IS NOT NULL
GROUP BY store_parent, product_sku, plan
"""

PRICE_HISTORY_EXTREMES_SQL = f"""
WITH {SNAPSHOT_LINES_CTE}, {AS_OF_CTE},
low AS (
  SELECT store_parent, product_sku, plan, min(active) AS min_active, min(high) AS min_high
  FROM snapshot_lines, as_of
  WHERE snapshot_date > as_of.d - INTERVAL 30 DAY AND snapshot_date <= as_of.d AND active IS NOT NULL
  GROUP BY store_parent, product_sku, plan
),
high60 AS (
  SELECT store_parent, product_sku, plan, max(high) AS max_high_60d
  FROM snapshot_lines, as_of
  WHERE snapshot_date > as_of.d - INTERVAL 60 DAY AND snapshot_date <= as_of.d
  GROUP BY store_parent, product_sku, plan
)
SELECT low.*, high60.max_high_60d FROM low LEFT JOIN high60 USING (store_parent, product_sku, plan)
"""

MEDIAN_HIGH_SQL = f"""
WITH {SNAPSHOT_LINES_CTE}, {AS_OF_CTE}
SELECT store_parent, product_sku, plan, quantile_cont(CAST(high AS DOUBLE), 0.5) AS median_high
FROM snapshot_lines, as_of
WHERE snapshot_date > as_of.d - INTERVAL 30 DAY AND snapshot_date <= as_of.d AND high IS NOT NULL
GROUP BY store_parent, product_sku, plan
"""

DAILY_ORDERS_CTE = """
active_subs AS (
  SELECT DISTINCT subscription_id, store_code, product_sku, rental_period,
    CAST(timezone('UTC', created_date) AS DATE) AS order_date
  FROM subscriptions WHERE upper(trim(status)) = 'ACTIVE'
),
daily_orders AS (
  SELECT store_code, product_sku, rental_period, order_date, count(*) AS orders
  FROM active_subs GROUP BY store_code, product_sku, rental_period, order_date
)"""

DAILY_ORDERS_SQL = f"WITH {DAILY_ORDERS_CTE} SELECT * FROM daily_orders"

DAILY_PRICES_ORDERS_CTE = f"""
{DAILY_ORDERS_CTE},
plan_orders AS (
  SELECT order_date, store_code, product_sku,
    sum(orders) FILTER (WHERE rental_period = 1) AS m1_orders,
    sum(orders) FILTER (WHERE rental_period = 3) AS m3_orders,
    sum(orders) FILTER (WHERE rental_period = 6) AS m6_orders,
    sum(orders) FILTER (WHERE rental_period = 12) AS m12_orders,
    sum(orders) FILTER (WHERE rental_period = 18) AS m18_orders,
    sum(orders) FILTER (WHERE rental_period = 24) AS m24_orders
  FROM daily_orders GROUP BY order_date, store_code, product_sku
),
daily AS (
  SELECT s.snapshot_date, s.store_parent, s.product_sku, c.product_name, c.category_name,
    c.subcategory_name, c.brand, s.m1_price, s.m3_price, s.m6_price, s.m12_price, s.m18_price, s.m24_price,
    CAST(o.m1_orders AS BIGINT) AS m1_orders, CAST(o.m3_orders AS BIGINT) AS m3_orders,
    CAST(o.m6_orders AS BIGINT) AS m6_orders, CAST(o.m12_orders AS BIGINT) AS m12_orders,
    CAST(o.m18_orders AS BIGINT) AS m18_orders, CAST(o.m24_orders AS BIGINT) AS m24_orders
  FROM (SELECT DISTINCT * FROM price_snapshots) s
  JOIN product_catalog c ON c.product_sku = s.product_sku
  LEFT JOIN plan_orders o ON o.order_date = s.snapshot_date AND o.store_code = s.store_parent
    AND o.product_sku = s.product_sku
)"""

DAILY_PRICES_ORDERS_SQL = f"WITH {DAILY_PRICES_ORDERS_CTE} SELECT * FROM daily"

TAGGED_CTE = f"""
{DAILY_PRICES_ORDERS_CTE},
report_end AS (SELECT DATE '2026-12-01' AS e),
periods AS (
  SELECT 'cur7' AS period, CAST(e - INTERVAL 7 DAY AS DATE) AS p_start, CAST(e AS DATE) AS p_end, 7 AS period_days FROM report_end
  UNION ALL SELECT 'prev7', CAST(e - INTERVAL 14 DAY AS DATE), CAST(e - INTERVAL 7 DAY AS DATE), 7 FROM report_end
  UNION ALL SELECT 'cur28', CAST(e - INTERVAL 28 DAY AS DATE), CAST(e AS DATE), 28 FROM report_end
  UNION ALL SELECT 'prev28', CAST(e - INTERVAL 56 DAY AS DATE), CAST(e - INTERVAL 28 DAY AS DATE), 28 FROM report_end
),
tagged AS (
  SELECT d.*, p.period, p.p_start, p.p_end, p.period_days
  FROM daily d JOIN periods p ON d.snapshot_date >= p.p_start AND d.snapshot_date < p.p_end
),
m12 AS (
  SELECT t.*, {_parse('NULLIF(trim(m12_price), \'\')', 'active')} AS a12,
    {_parse('NULLIF(trim(m12_price), \'\')', 'high')} AS h12,
    {_parse('NULLIF(trim(m12_price), \'\')', 'discount')} AS d12
  FROM tagged t
),
m12d AS (
  SELECT *, CASE WHEN a12 IS NULL THEN NULL
                 WHEN d12 AND h12 > 0 THEN CAST(100 * (h12 - a12) AS DOUBLE) / CAST(h12 AS DOUBLE)
                 ELSE 0 END AS pct12
  FROM m12
)"""

DISCOUNT_AGGS = """
  CAST(sum(COALESCE(m1_orders, 0)) AS BIGINT) AS m1_orders, CAST(sum(COALESCE(m3_orders, 0)) AS BIGINT) AS m3_orders,
  CAST(sum(COALESCE(m6_orders, 0)) AS BIGINT) AS m6_orders, CAST(sum(COALESCE(m12_orders, 0)) AS BIGINT) AS m12_orders,
  CAST(sum(COALESCE(m18_orders, 0)) AS BIGINT) AS m18_orders, CAST(sum(COALESCE(m24_orders, 0)) AS BIGINT) AS m24_orders,
  COALESCE(sum(pct12 * COALESCE(m12_orders, 0)), 0) AS m12_discount_x_orders,
  CAST(COALESCE(sum(COALESCE(m12_orders, 0)) FILTER (WHERE d12), 0) AS BIGINT) AS m12_n_discount_orders"""

SKU_DISCOUNT_KPIS_SQL = f"""
WITH {TAGGED_CTE},
k AS (SELECT period, store_parent, product_sku, {DISCOUNT_AGGS} FROM m12d GROUP BY period, store_parent, product_sku)
SELECT *, CASE WHEN m12_n_discount_orders <> 0 THEN m12_discount_x_orders / m12_n_discount_orders END AS m12_avg_discount
FROM k
"""

CATEGORY_DISCOUNT_KPIS_SQL = f"""
WITH {TAGGED_CTE},
k AS (
  SELECT period, store_parent, 'subcategory' AS level, category_name, subcategory_name, {DISCOUNT_AGGS}
  FROM m12d GROUP BY period, store_parent, category_name, subcategory_name
  UNION ALL
  SELECT period, store_parent, 'category', category_name, CAST(NULL AS VARCHAR), {DISCOUNT_AGGS}
  FROM m12d GROUP BY period, store_parent, category_name
)
SELECT *, CASE WHEN m12_n_discount_orders <> 0 THEN m12_discount_x_orders / m12_n_discount_orders END AS m12_avg_discount,
  CASE WHEN m12_orders <> 0 THEN 100.0 * m12_n_discount_orders / m12_orders END AS saturation_pct
FROM k
"""

DOMINANT_PLAN_SQL = f"""
WITH {TAGGED_CTE},
{PLANS_CTE},
levels AS (
  SELECT period, store_parent, 'sku' AS level, product_sku AS grp, * EXCLUDE (period, store_parent) FROM tagged
  UNION ALL
  SELECT period, store_parent, 'subcategory', category_name || '|' || subcategory_name, * EXCLUDE (period, store_parent) FROM tagged
  UNION ALL
  SELECT period, store_parent, 'category', category_name, * EXCLUDE (period, store_parent) FROM tagged
),
totals AS (
  SELECT period, store_parent, level, grp, p.plan,
    sum(COALESCE(CASE p.plan WHEN 1 THEN m1_orders WHEN 3 THEN m3_orders WHEN 6 THEN m6_orders
                 WHEN 12 THEN m12_orders WHEN 18 THEN m18_orders ELSE m24_orders END, 0)) AS total
  FROM levels CROSS JOIN plans p GROUP BY period, store_parent, level, grp, p.plan
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period, store_parent, level, grp
    ORDER BY total DESC, CASE WHEN level = 'category' THEN plan ELSE -plan END) AS rk,
    max(total) OVER (PARTITION BY period, store_parent, level, grp) AS mx
  FROM totals
)
SELECT period, store_parent, level, grp AS "group",
  CASE WHEN mx = 0 THEN 'no_orders' ELSE CAST(plan AS VARCHAR) END AS dominant
FROM ranked WHERE rk = 1
"""

SESSIONS_CTE = f"""
{TAGGED_CTE},
{PLANS_CTE},
plan_days AS (
  SELECT period, p_end, store_parent, product_sku, snapshot_date, p.plan,
    NULLIF(trim({PLAN_CELL}), '') AS cell,
    CASE p.plan WHEN 1 THEN m1_orders WHEN 3 THEN m3_orders WHEN 6 THEN m6_orders
                WHEN 12 THEN m12_orders WHEN 18 THEN m18_orders ELSE m24_orders END AS orders
  FROM tagged CROSS JOIN plans p
),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR cell IS DISTINCT FROM lag(cell) OVER w THEN 1 ELSE 0 END AS starts
  FROM plan_days
  WINDOW w AS (PARTITION BY period, store_parent, product_sku, plan ORDER BY snapshot_date, cell NULLS LAST)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY period, store_parent, product_sku, plan ORDER BY snapshot_date, cell NULLS LAST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
),
grouped AS (
  SELECT period, store_parent, product_sku, plan, sid, min(snapshot_date) AS start_date, max(cell) AS cell,
    CAST(sum(COALESCE(orders, 0)) AS BIGINT) AS orders, max(p_end) AS p_end
  FROM numbered GROUP BY period, store_parent, product_sku, plan, sid
),
kept AS (
  SELECT *, {_parse('cell', 'active')} AS active FROM grouped
),
sessions AS (
  SELECT period, store_parent, product_sku, plan, start_date, cell, active, orders,
    CAST(date_diff('day', start_date, COALESCE(lead(start_date) OVER (
      PARTITION BY period, store_parent, product_sku, plan ORDER BY start_date, cell), p_end)) AS INTEGER) AS days
  FROM kept WHERE active IS NOT NULL
)"""

PRICE_SESSIONS_SQL = f"WITH {SESSIONS_CTE} SELECT * FROM sessions"

PRICE_VARIATION_SQL = f"""
WITH {SESSIONS_CTE}
SELECT period, store_parent, product_sku, plan,
  CASE WHEN avg(CAST(active AS DOUBLE)) <> 0 THEN stddev_pop(CAST(active AS DOUBLE)) / avg(CAST(active AS DOUBLE)) END AS coeff
FROM sessions GROUP BY period, store_parent, product_sku, plan
"""

TIME_WEIGHTED_PRICE_SQL = f"""
WITH {SESSIONS_CTE}
SELECT period, store_parent, product_sku, plan,
  CASE WHEN sum(days) <> 0 THEN sum(CAST(active AS DOUBLE) * days) / sum(days) END AS avg_price_over_days
FROM sessions GROUP BY period, store_parent, product_sku, plan
"""

DATASET_PROFILE_SQL = f"""
WITH {TAGGED_CTE}
SELECT period, count(DISTINCT snapshot_date) AS n_days, count(DISTINCT product_sku) AS n_products,
  count(DISTINCT store_parent) AS n_stores, count(DISTINCT category_name) AS n_categories,
  count(DISTINCT subcategory_name) AS n_subcategories, max(period_days) AS period_days
FROM tagged GROUP BY period
"""

_KPIS = ("m1_orders", "m3_orders", "m6_orders", "m12_orders", "m18_orders", "m24_orders",
         "m12_discount_x_orders", "m12_n_discount_orders", "m12_avg_discount")
_DELTAS = ",\n  ".join(
    f"CAST(c.{m} AS DOUBLE) - CAST(p.{m} AS DOUBLE) AS delta_{m}, "
    f"CASE WHEN p.{m} <> 0 THEN 100.0 * (CAST(c.{m} AS DOUBLE) - CAST(p.{m} AS DOUBLE)) / CAST(p.{m} AS DOUBLE) END AS pct_delta_{m}"
    for m in _KPIS
)

KPI_PERIOD_DELTAS_SQL = f"""
WITH {TAGGED_CTE},
k0 AS (SELECT period, store_parent, product_sku, {DISCOUNT_AGGS} FROM m12d GROUP BY period, store_parent, product_sku),
k AS (SELECT *, CASE WHEN m12_n_discount_orders <> 0 THEN m12_discount_x_orders / m12_n_discount_orders END AS m12_avg_discount FROM k0),
pairs(win, cur, prev) AS (VALUES ('7', 'cur7', 'prev7'), ('28', 'cur28', 'prev28'))
SELECT pairs.win AS "window", c.store_parent, c.product_sku,
  {_DELTAS}
FROM pairs JOIN k c ON c.period = pairs.cur
LEFT JOIN k p ON p.period = pairs.prev AND p.store_parent = c.store_parent AND p.product_sku = c.product_sku
"""
