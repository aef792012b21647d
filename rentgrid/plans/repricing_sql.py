"""Reference SQL (DuckDB) for the repricing queries, written independently of the
Spark code from the rules each query states. Tests run both and compare."""

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

CLEAN_REQUESTS_CTE = f"""
clean AS (
  SELECT row_id,
    NULLIF(trim(sku), '') AS sku,
    lower(NULLIF(trim(category), '')) AS category,
    lower(NULLIF(trim(subcategory), '')) AS subcategory,
    CASE WHEN regexp_matches(trim(bulky), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(bulky) AS INTEGER) END AS bulky,
    NULLIF(trim(store_code), '') AS store_code,
    NULLIF(trim(partner_name), '') AS partner_name,
    CASE WHEN regexp_matches(trim(rrp), '{NUMBER}') THEN TRY_CAST(trim(rrp) AS DECIMAL(12,2)) END AS rrp,
    NULLIF(trim(plan1), '') AS plan1, NULLIF(trim(plan3), '') AS plan3, NULLIF(trim(plan6), '') AS plan6,
    NULLIF(trim(plan12), '') AS plan12, NULLIF(trim(plan18), '') AS plan18, NULLIF(trim(plan24), '') AS plan24,
    NULLIF(trim(price_change_tag), '') AS price_change_tag,
    old_low_plan1, old_high_plan1, old_low_plan3, old_high_plan3, old_low_plan6, old_high_plan6,
    old_low_plan12, old_high_plan12, old_low_plan18, old_high_plan18, old_low_plan24, old_high_plan24
  FROM price_requests
)"""

TARGETS_CTE = """
store_tokens AS (
  SELECT c.*, regexp_extract_all(lower(c.store_code), '[a-z0-9_]+') AS toks
  FROM clean c WHERE c.partner_name IS NULL
),
store_rows AS (
  SELECT DISTINCT s.row_id, s.store
  FROM (
    SELECT row_id,
      CASE WHEN t = 'b2b_de' THEN 'business'
           WHEN starts_with(t, 'b2b_') THEN 'business_' || substr(t, 5)
           ELSE t END AS store
    FROM (SELECT row_id, unnest(CASE WHEN toks IS NULL OR len(toks) = 0 THEN [NULL::VARCHAR] ELSE toks END) AS t
          FROM store_tokens)
  ) s
),
partner_rows AS (
  SELECT row_id,
    CASE WHEN contains(replace(lower(partner_name), ' ', '_'), '_es') THEN 'business_es'
         WHEN contains(replace(lower(partner_name), ' ', '_'), '_nl') THEN 'business_nl'
         WHEN contains(replace(lower(partner_name), ' ', '_'), '_at') THEN 'business_at'
         WHEN contains(replace(lower(partner_name), ' ', '_'), '_us') THEN 'business_us'
         ELSE 'business' END AS store
  FROM clean WHERE partner_name IS NOT NULL
),
targets AS (
  SELECT c.*, t.store, (c.partner_name IS NOT NULL) AS is_partner
  FROM (SELECT * FROM store_rows UNION ALL SELECT * FROM partner_rows) t JOIN clean c USING (row_id)
)"""

RULES_CTE = """
store_groups(store_group, store) AS (VALUES
  ('de', 'de'), ('de', 'at'), ('de', 'nl'), ('de', 'es'), ('us', 'us'),
  ('business', 'business'), ('business', 'business_at'), ('business', 'business_nl'),
  ('business', 'business_es'), ('business', 'business_us')),
rule_rows AS (
  SELECT DISTINCT lower(trim(r.category)) AS category, lower(trim(r.subcategory)) AS subcategory,
    CAST(r.bulky AS INTEGER) AS bulky, g.store, r.duration_plan
  FROM plan_rules r JOIN store_groups g ON lower(trim(r.duration_plan_leader)) = g.store_group
),
rule_plans AS (
  SELECT DISTINCT category, subcategory, bulky, store,
    CAST(unnest(regexp_extract_all(duration_plan, '[0-9]+')) AS INTEGER) AS plan
  FROM rule_rows
),
rule_keys AS (SELECT DISTINCT category, subcategory, bulky, store FROM rule_rows)"""


def _parse(cell: str, part: str) -> str:
    """SQL for the active or high price of a cell (null when the cell does not parse)."""
    n_commas = f"(length({cell}) - length(replace({cell}, ',', '')))"
    first = f"trim(split_part({cell}, ',', 1))"
    second = f"trim(split_part({cell}, ',', 2))"
    single = f"({n_commas} = 0 AND regexp_matches({cell}, '{NUMBER}'))"
    pair = f"({n_commas} = 1 AND regexp_matches({first}, '{NUMBER}') AND regexp_matches({second}, '{NUMBER}'))"
    if part == "discount":
        return f"COALESCE({pair}, false)"
    value = second if part == "high" else first
    return (f"CASE WHEN {single} THEN CAST({cell} AS DECIMAL(18,6)) "
            f"WHEN {pair} THEN CAST({value} AS DECIMAL(18,6)) END")


LINES_CTE = f"""
plans(plan) AS (VALUES (1), (3), (6), (12), (18), (24)),
ruled AS (
  SELECT t.* FROM targets t JOIN rule_keys k
    ON t.category = k.category AND t.subcategory = k.subcategory AND t.store = k.store AND t.bulky = k.bulky
),
raw_lines AS (
  SELECT r.row_id, r.sku, r.store, r.bulky, r.rrp, p.plan,
    CASE p.plan WHEN 1 THEN r.plan1 WHEN 3 THEN r.plan3 WHEN 6 THEN r.plan6
                WHEN 12 THEN r.plan12 WHEN 18 THEN r.plan18 ELSE r.plan24 END AS cell,
    CASE p.plan WHEN 1 THEN r.old_low_plan1 WHEN 3 THEN r.old_low_plan3 WHEN 6 THEN r.old_low_plan6
                WHEN 12 THEN r.old_low_plan12 WHEN 18 THEN r.old_low_plan18 ELSE r.old_low_plan24 END AS old_low,
    CASE p.plan WHEN 1 THEN r.old_high_plan1 WHEN 3 THEN r.old_high_plan3 WHEN 6 THEN r.old_high_plan6
                WHEN 12 THEN r.old_high_plan12 WHEN 18 THEN r.old_high_plan18 ELSE r.old_high_plan24 END AS old_high,
    EXISTS (SELECT 1 FROM rule_plans rp WHERE rp.category = r.category AND rp.subcategory = r.subcategory
            AND rp.store = r.store AND rp.bulky = r.bulky AND rp.plan = p.plan) AS allowed
  FROM ruled r CROSS JOIN plans p
),
lines AS (
  SELECT row_id, sku, store, bulky, rrp, plan, cell, allowed, old_low, old_high,
    CASE WHEN allowed THEN {_parse('cell', 'active')} END AS active,
    CASE WHEN allowed THEN {_parse('cell', 'high')} END AS high,
    {_parse('cell', 'discount')} AS is_discount
  FROM raw_lines
)"""

PRICE_LINES_BASE = f"WITH {CLEAN_REQUESTS_CTE}, {TARGETS_CTE}, {RULES_CTE}, {LINES_CTE}"

CLEAN_PRICE_REQUESTS_SQL = f"""
WITH {CLEAN_REQUESTS_CTE}
SELECT row_id, sku, category, subcategory, bulky, store_code, partner_name, rrp,
  plan1, plan3, plan6, plan12, plan18, plan24, price_change_tag
FROM clean
"""

EXPAND_STORES_SQL = f"""
WITH {CLEAN_REQUESTS_CTE}, {TARGETS_CTE}
SELECT t.row_id, c.sku, t.store FROM store_rows t JOIN clean c USING (row_id)
"""

ASSIGN_PARTNER_STORE_SQL = f"""
WITH {CLEAN_REQUESTS_CTE}, {TARGETS_CTE}
SELECT t.row_id, c.sku, c.partner_name, t.store FROM partner_rows t JOIN clean c USING (row_id)
"""

PRICE_LINES_SQL = f"""
{PRICE_LINES_BASE}
SELECT row_id, sku, store, plan, cell, allowed, active, high, is_discount, rrp,
  CASE WHEN rrp <> 0 THEN CAST(active AS DOUBLE) / CAST(rrp AS DOUBLE) END AS active_ratio,
  CASE WHEN rrp <> 0 THEN CAST(high AS DOUBLE) / CAST(rrp AS DOUBLE) END AS high_ratio,
  CASE WHEN high <> 0 THEN CAST(high - active AS DOUBLE) / CAST(high AS DOUBLE) END AS discount_ratio
FROM lines
"""

UNPRICED_REQUESTS_SQL = f"""
WITH {CLEAN_REQUESTS_CTE}
SELECT row_id, sku FROM clean
WHERE COALESCE(plan1, plan3, plan6, plan12, plan18, plan24) IS NULL
"""

F = "CAST(NULL AS VARCHAR) AS store, CAST(NULL AS INTEGER) AS plan"

REQUIRED_FIELD_FINDINGS_SQL = f"""
WITH {CLEAN_REQUESTS_CTE}
SELECT row_id, sku, {F}, 'sku_missing' AS rule, 'error' AS severity FROM clean
  WHERE sku IS NULL OR NOT contains(sku, 'GR')
UNION ALL SELECT row_id, sku, {F}, 'category_missing', 'error' FROM clean WHERE category IS NULL
UNION ALL SELECT row_id, sku, {F}, 'subcategory_missing', 'error' FROM clean WHERE subcategory IS NULL
UNION ALL SELECT row_id, sku, {F}, 'bulky_invalid', 'error' FROM clean WHERE bulky IS NULL OR bulky NOT IN (0, 1)
UNION ALL SELECT row_id, sku, {F}, 'rrp_missing', 'error' FROM clean WHERE rrp IS NULL OR rrp = 0
"""

TAXONOMY_FINDINGS_SQL = f"""
WITH {CLEAN_REQUESTS_CTE},
cats AS (SELECT DISTINCT lower(trim(category)) AS v FROM plan_rules),
subs AS (SELECT DISTINCT lower(trim(subcategory)) AS v FROM plan_rules),
rows AS (SELECT * FROM clean WHERE category IS NOT NULL OR subcategory IS NOT NULL)
SELECT row_id, sku, {F}, 'unknown_category' AS rule, 'error' AS severity FROM rows
  WHERE category IS NULL OR category NOT IN (SELECT v FROM cats WHERE v IS NOT NULL)
UNION ALL
SELECT row_id, sku, {F}, 'unknown_subcategory', 'error' FROM rows
  WHERE subcategory IS NULL OR subcategory NOT IN (SELECT v FROM subs WHERE v IS NOT NULL)
"""

PARTNER_NAMES = ("'Partner Retail DE', 'Partner Retail AT', 'Partner Retail NL', 'Partner Retail ES', "
                 "'Partner Retail US', 'Partner Market DE', 'Partner Market AT'")
STORE_CODES = ("'de', 'at', 'nl', 'es', 'us', 'business', 'business_at', 'business_nl', "
               "'business_es', 'business_us'")

UNKNOWN_TARGET_FINDINGS_SQL = f"""
WITH {CLEAN_REQUESTS_CTE}, {TARGETS_CTE}
SELECT s.row_id, c.sku, s.store, CAST(NULL AS INTEGER) AS plan, 'unknown_store' AS rule, 'error' AS severity
FROM store_rows s JOIN clean c USING (row_id)
WHERE s.store IS NULL OR s.store NOT IN ({STORE_CODES})
UNION ALL
SELECT row_id, sku, {F}, 'unknown_partner', 'error' FROM clean
WHERE partner_name IS NOT NULL AND trim(partner_name) NOT IN ({PARTNER_NAMES})
"""

MISSING_RULE_FINDINGS_SQL = f"""
WITH {CLEAN_REQUESTS_CTE}, {TARGETS_CTE}, {RULES_CTE}
SELECT t.row_id, t.sku, t.store, CAST(NULL AS INTEGER) AS plan, 'no_plan_rule' AS rule, 'warning' AS severity
FROM targets t
WHERE t.store IN ({STORE_CODES}) AND t.category IS NOT NULL AND t.subcategory IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rule_keys k WHERE k.category = t.category AND k.subcategory = t.subcategory
                  AND k.store = t.store AND k.bulky = t.bulky)
"""

L = "row_id, sku, store, plan"

MISSING_PRICE_FINDINGS_SQL = f"""
{PRICE_LINES_BASE}
SELECT {L}, 'missing_price' AS rule, 'warning' AS severity FROM lines WHERE allowed AND active IS NULL
"""

DISCOUNT_CELL_FINDINGS_SQL = f"""
{PRICE_LINES_BASE}
SELECT {L}, 'active_above_high' AS rule, 'error' AS severity FROM lines
  WHERE allowed AND is_discount AND active > high
UNION ALL
SELECT {L}, 'active_equals_high', 'error' FROM lines WHERE allowed AND is_discount AND active = high
"""

PAIRS_CTE = """
previous(plan, shorter) AS (VALUES (3, 1), (6, 3), (12, 6), (18, 12), (24, 18)),
pairs AS (
  SELECT l.row_id, l.sku, l.store, l.plan, l.bulky, l.active, l.high, s.active AS s_active, s.high AS s_high,
    s.is_discount AS s_discount
  FROM lines l JOIN previous p ON l.plan = p.plan
  JOIN lines s ON s.row_id = l.row_id AND s.store = l.store AND s.plan = p.shorter
)"""

ACTIVE_HIERARCHY_FINDINGS_SQL = f"""
{PRICE_LINES_BASE}, {PAIRS_CTE}
SELECT {L}, 'active_hierarchy' AS rule, 'error' AS severity FROM pairs
  WHERE active IS NOT NULL AND s_active IS NOT NULL AND active > s_active
UNION ALL
SELECT {L}, 'active_hierarchy_equal', 'warning' FROM pairs
  WHERE active IS NOT NULL AND s_active IS NOT NULL AND active = s_active
"""

HIGH_HIERARCHY_FINDINGS_SQL = f"""
{PRICE_LINES_BASE}, {PAIRS_CTE}
SELECT {L}, 'high_hierarchy' AS rule, 'error' AS severity FROM pairs
  WHERE s_discount AND high IS NOT NULL AND s_high IS NOT NULL AND high > s_high
UNION ALL
SELECT {L}, 'high_hierarchy_equal', 'warning' FROM pairs
  WHERE s_discount AND high IS NOT NULL AND s_high IS NOT NULL AND high = s_high
"""

RRP_BAND_FINDINGS_SQL = f"""
{PRICE_LINES_BASE},
bands(plan, lo, hi) AS (VALUES (1, 0.06, 0.20), (3, 0.05, 0.12), (6, 0.04, 0.08), (12, 0.035, 0.075),
                               (18, 0.03, 0.06), (24, 0.025, 0.05)),
b AS (SELECT l.*, CAST(bands.lo AS DECIMAL(10,4)) AS lo, CAST(bands.hi AS DECIMAL(10,4)) AS hi,
        l.active * CAST(sign(l.rrp) AS INTEGER) AS signed_active, abs(l.rrp) AS scale
      FROM lines l JOIN bands USING (plan) WHERE l.active IS NOT NULL AND l.rrp IS NOT NULL AND l.rrp <> 0)
SELECT {L}, 'rrp_too_cheap' AS rule, 'warning' AS severity FROM b WHERE signed_active <= scale * lo
UNION ALL
SELECT {L}, 'rrp_too_dear', 'warning' FROM b WHERE signed_active >= scale * hi
"""

CHARM_PRICE_FINDINGS_SQL = f"""
{PRICE_LINES_BASE}
SELECT {L}, 'not_charm' AS rule, 'warning' AS severity FROM lines
WHERE active IS NOT NULL AND active - trunc(active) <> 0.90
"""

MINIMUM_PRICE_FINDINGS_SQL = f"""
{PRICE_LINES_BASE}
SELECT {L}, 'below_minimum' AS rule, 'warning' AS severity FROM lines WHERE active < 4
"""

CHANGE_TAG_FINDINGS_SQL = f"""
WITH {CLEAN_REQUESTS_CTE}
SELECT min(row_id) AS row_id, sku, {F}, 'missing_tag' AS rule, 'warning' AS severity
FROM clean WHERE price_change_tag IS NULL GROUP BY sku
"""

BULKY_PREMIUM_FINDINGS_SQL = f"""
{PRICE_LINES_BASE}
SELECT o.row_id, o.sku, o.store, 1 AS plan, 'bulky_premium' AS rule, 'warning' AS severity
FROM lines o JOIN lines t ON t.row_id = o.row_id AND t.store = o.store AND t.plan = 3
WHERE o.plan = 1 AND o.bulky = 1 AND o.active IS NOT NULL AND t.active IS NOT NULL AND o.active < 3 * t.active
"""

DISCOUNT_COVERAGE_FINDINGS_SQL = f"""
{PRICE_LINES_BASE}
SELECT row_id, min(sku) AS sku, store, CAST(NULL AS INTEGER) AS plan, 'partial_discount' AS rule, 'error' AS severity
FROM lines GROUP BY row_id, store
HAVING count(*) FILTER (WHERE allowed AND is_discount) > 0
   AND count(*) FILTER (WHERE allowed AND is_discount) < count(*) FILTER (WHERE allowed)
"""

SKU_STORE_MATRIX_SQL = f"""
{PRICE_LINES_BASE},
pairs AS (SELECT DISTINCT row_id, store, sku FROM lines)
SELECT sku,
  count(*) FILTER (WHERE store = 'de') AS de, count(*) FILTER (WHERE store = 'at') AS at,
  count(*) FILTER (WHERE store = 'nl') AS nl, count(*) FILTER (WHERE store = 'es') AS es,
  count(*) FILTER (WHERE store = 'us') AS us, count(*) FILTER (WHERE store = 'business') AS business,
  count(*) FILTER (WHERE store = 'business_at') AS business_at,
  count(*) FILTER (WHERE store = 'business_nl') AS business_nl,
  count(*) FILTER (WHERE store = 'business_es') AS business_es,
  count(*) FILTER (WHERE store = 'business_us') AS business_us
FROM pairs GROUP BY sku
"""

UPLOAD_SUMMARY_SQL = f"""
{PRICE_LINES_BASE},
pairs AS (
  SELECT l.row_id, l.store, min(l.bulky) AS bulky, min(l.rrp) AS rrp, min(t.subcategory) AS subcategory,
    string_agg(CAST(l.plan AS VARCHAR), ',' ORDER BY l.plan) FILTER (WHERE l.allowed) AS plans
  FROM lines l JOIN targets t ON t.row_id = l.row_id AND t.store = l.store
  GROUP BY l.row_id, l.store
)
SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS value, count(*) AS n FROM pairs
UNION ALL SELECT 'bulky', NULL, count(*) FILTER (WHERE bulky = 1) FROM pairs
UNION ALL SELECT 'rrp_over_2000', NULL, count(*) FILTER (WHERE rrp > 2000) FROM pairs
UNION ALL SELECT 'plans', COALESCE(plans, ''), count(*) FROM pairs GROUP BY COALESCE(plans, '')
UNION ALL SELECT 'store', store, count(*) FROM pairs GROUP BY store
UNION ALL SELECT 'subcategory', subcategory, count(*) FROM pairs GROUP BY subcategory
"""

PRICE_STATS_SQL = f"""
{PRICE_LINES_BASE},
measures AS (
  SELECT plan, 'active_ratio' AS measure, CASE WHEN rrp <> 0 THEN CAST(active AS DOUBLE) / CAST(rrp AS DOUBLE) END AS value
    FROM lines WHERE active IS NOT NULL
  UNION ALL SELECT plan, 'active', CAST(active AS DOUBLE) FROM lines WHERE active IS NOT NULL
  UNION ALL SELECT plan, 'high', CAST(high AS DOUBLE) FROM lines WHERE active IS NOT NULL
  UNION ALL SELECT plan, 'discount_ratio', CASE WHEN high <> 0 THEN CAST(high - active AS DOUBLE) / CAST(high AS DOUBLE) END
    FROM lines WHERE active IS NOT NULL
)
SELECT plan, measure, count(*) AS n, avg(value) AS mean,
  CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  max(value) AS max
FROM measures WHERE value IS NOT NULL GROUP BY plan, measure
"""

IMPUTE_BULKY_FLAGS_SQL = f"""
WITH {CLEAN_REQUESTS_CTE},
j AS (
  SELECT c.row_id, c.sku, c.bulky AS raw_bulky, lower(trim(p.size)) AS size
  FROM clean c LEFT JOIN product_catalog p ON p.product_sku = c.sku
)
SELECT row_id, sku,
  CASE WHEN raw_bulky IS NULL THEN CASE WHEN size = 'bulky' THEN 1 ELSE 0 END ELSE raw_bulky END AS bulky,
  raw_bulky IS NULL AS imputed,
  (CASE WHEN raw_bulky IS NULL THEN CASE WHEN size = 'bulky' THEN 1 ELSE 0 END ELSE raw_bulky END) IN (0, 1) AS bulky_valid
FROM j
"""

