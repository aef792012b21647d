"""Reference SQL (DuckDB) of the price-ladder steps with an exact stated result."""

from __future__ import annotations

from rentgrid.config import LADDER_SHARES, MARKET_PRICE_GRID, PLANS


def _shares(kind: str) -> str:
    cases = " ".join(f"WHEN {p} THEN CAST('{LADDER_SHARES[kind][p]}' AS DECIMAL(10,5))" for p in PLANS)
    return f"(CASE plan {cases} END)"


_GRID = " UNION ALL ".join(f"SELECT unnest(range({a}, {b + 1}, {s})) AS mkt_price" for a, b, s in MARKET_PRICE_GRID)
_PLANS = ", ".join(f"({p})" for p in PLANS)

COSTS_CTE = f"""
grid AS ({_GRID}),
plans(plan) AS (VALUES {_PLANS}),
seg AS (
  SELECT regexp_replace(trim(cat_brand), '^"+|"+$', '', 'g') AS cat_brand, category, sub_category, brand,
    CAST(depreciation_months AS INTEGER) AS d, CAST(op_costs_eur AS DOUBLE) AS op
  FROM ladder_segments
),
costs AS (
  SELECT s.cat_brand, s.category, s.sub_category, s.brand, CAST(g.mkt_price AS INTEGER) AS mkt_price,
    CAST(p.plan AS INTEGER) AS plan,
    CASE WHEN s.d IS NOT NULL AND s.d <> 0 AND s.op IS NOT NULL THEN
      s.op + CAST(b.value AS DOUBLE) * p.plan + g.mkt_price / s.d * p.plan
      + g.mkt_price * (0.06 / 12) * 0.95 * (1 - 6.0 / s.d) * p.plan + g.mkt_price * (0.0525 / 12) * p.plan
    END AS total_cost,
    CASE WHEN s.d IS NOT NULL AND s.d <> 0 AND s.op IS NOT NULL THEN 'ok' ELSE 'invalid_input' END AS status
  FROM seg s CROSS JOIN grid g CROSS JOIN plans p
  JOIN insurance_bands b ON b.category = s.category
    AND CAST(b.price_from AS DOUBLE) <= g.mkt_price AND g.mkt_price < CAST(b.price_to AS DOUBLE)
)"""

LADDER_SCENARIO_COSTS_SQL = f"WITH {COSTS_CTE} SELECT * FROM costs"

BOUNDS_CTE = f"""{COSTS_CTE},
points AS (SELECT DISTINCT CAST(price AS DECIMAL(12,2)) AS price FROM ladder_points),
targets AS (
  SELECT *, CAST(mkt_price AS DECIMAL(12,2)) * {_shares("lower")} AS v_lower,
    CAST(mkt_price AS DECIMAL(12,2)) * {_shares("ideal")} AS v_ideal,
    CAST(mkt_price AS DECIMAL(12,2)) * {_shares("upper")} AS v_upper,
    CAST(mkt_price AS DECIMAL(12,2)) * {_shares("maximum")} AS v_max
  FROM costs
),
snapped AS (
  SELECT t.*,
    greatest(COALESCE((SELECT max(price) FROM points WHERE price <= t.v_max), 3.90), 3.90) AS p_max,
    (SELECT min(price) FROM points WHERE price >= t.v_lower) AS up_lower,
    (SELECT min(price) FROM points WHERE price >= t.v_ideal) AS up_ideal,
    (SELECT max(price) FROM points WHERE price <= t.v_upper) AS down_upper
  FROM targets t
),
bounds AS (
  SELECT *, least(COALESCE(up_lower, p_max), p_max) AS p_lower, least(COALESCE(up_ideal, p_max), p_max) AS p_ideal
  FROM snapped
),
bounded AS (
  SELECT *, least(greatest(COALESCE(down_upper, 3.90), p_lower), p_max) AS p_upper FROM bounds
)"""

LADDER_PRICE_BOUNDS_SQL = f"""
WITH {BOUNDS_CTE}
SELECT cat_brand, sub_category, mkt_price, plan, CAST(p_lower AS DECIMAL(12,2)) AS p_lower,
  CAST(p_ideal AS DECIMAL(12,2)) AS p_ideal, CAST(p_upper AS DECIMAL(12,2)) AS p_upper,
  CAST(p_max AS DECIMAL(12,2)) AS p_max
FROM bounded
"""

LOSS_FALLBACK_LADDERS_SQL = f"""
WITH {BOUNDS_CTE},
ok AS (SELECT *, 0.957 - total_cost / (CAST(p_max AS DOUBLE) * plan) AS margin FROM bounded WHERE status = 'ok'),
falls AS (
  SELECT cat_brand, sub_category, mkt_price FROM ok
  GROUP BY ALL HAVING bool_or(plan IN (1, 3, 6, 12) AND margin < 0)
)
SELECT o.cat_brand, o.sub_category, o.mkt_price, o.plan, CAST(o.p_max AS DECIMAL(12,2)) AS price,
  CAST({_shares("maximum").replace("plan", "o.plan")} AS DOUBLE) AS share, o.margin
FROM ok o JOIN falls f ON f.cat_brand = o.cat_brand AND f.sub_category = o.sub_category AND f.mkt_price = o.mkt_price
"""
