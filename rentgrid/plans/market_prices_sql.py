"""Reference SQL (DuckDB) of the market-price queries that have an exact stated
result, over the stored tables registered as views of their names. The tests
compare each Spark job with these statements."""

from __future__ import annotations

from rentgrid.config import RETAILER_PATTERNS, TOP_SITE_DEVIATION, TOP_SITES

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"


def _round2(x: str) -> str:
    """Half-up rounding to cents, the way the jobs round (through decimal)."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)"


PRODUCTS_CTE = f"""
pages AS (SELECT DISTINCT crawl_date, body FROM offer_pages),
products AS (
  SELECT pg.crawl_date, r.value AS p
  FROM pages pg, json_each(pg.body, '$.results') r
)"""

OFFERS_CTE = f"""{PRODUCTS_CTE},
site_keys AS (
  SELECT pr.crawl_date, pr.p->>'product_code' AS product_code, pr.p->>'name' AS name,
    pr.p->'brand'->>'name' AS brand_name, pr.p->'category'->>'name' AS category_name,
    trim(CASE WHEN contains(s.key, '—') THEN regexp_extract(s.key, '^(.*)—', 1) ELSE s.key END) AS site,
    CASE WHEN json_type(s.value->'price') IN {_NUMBER_TYPES} THEN CAST(s.value->>'price' AS DOUBLE) END AS price,
    CASE WHEN json_type(s.value->'stock') = 'BOOLEAN' THEN CAST(s.value->>'stock' AS BOOLEAN) END AS stock,
    s.id AS key_pos
  FROM products pr, json_each(pr.p->'summary') s
),
offers AS (
  SELECT crawl_date, product_code, arg_max(name, key_pos) AS name, arg_max(brand_name, key_pos) AS brand_name,
    arg_max(category_name, key_pos) AS category_name, site,
    arg_max(price, CASE WHEN price IS NOT NULL THEN key_pos END) AS price,
    arg_max(stock, CASE WHEN stock IS NOT NULL THEN key_pos END) AS stock
  FROM site_keys WHERE product_code IS NOT NULL AND site IS NOT NULL
  GROUP BY crawl_date, product_code, site
)"""

TRUSTED_CTE = f"""{OFFERS_CTE},
trust AS (
  SELECT lower(trim(category)) AS cat, lower(trim(link_only)) AS site, min(trust) AS trust
  FROM site_trust GROUP BY 1, 2
),
inhouse AS (
  SELECT product_sku, CASE WHEN regexp_matches(trim(market_price), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
    THEN TRY_CAST(trim(market_price) AS DOUBLE) END AS inhouse_price
  FROM product_catalog
),
trusted AS (
  SELECT o.crawl_date, o.product_code, o.name, o.brand_name, o.category_name, o.site, o.price,
    i.inhouse_price, CAST(COALESCE(t.trust, 1) AS INTEGER) AS trust
  FROM offers o
  LEFT JOIN trust t ON t.cat = lower(trim(o.category_name)) AND t.site = lower(trim(o.site))
  LEFT JOIN inhouse i ON i.product_sku = o.product_code
  WHERE o.stock AND o.price IS NOT NULL
    AND lower(trim(o.category_name)) IN (SELECT cat FROM trust)
)"""

READ_OFFER_PAGES_SQL = f"""
WITH {PRODUCTS_CTE}
SELECT crawl_date, CAST(p->>'id' AS BIGINT) AS product_id, p->>'name' AS name, p->>'product_code' AS product_code,
  p->>'barcode' AS barcode,
  CASE WHEN json_type(p->'cost') IN {_NUMBER_TYPES} THEN CAST(p->>'cost' AS DOUBLE) END AS cost,
  p->>'tags' AS tags,
  CAST(p->'brand'->>'id' AS BIGINT) AS brand_id, p->'brand'->>'name' AS brand_name,
  CAST(p->'category'->>'id' AS BIGINT) AS category_id, p->'category'->>'name' AS category_name,
  CAST(json_array_length(json_keys(p->'summary')) AS INTEGER) AS n_site_keys
FROM products
"""

FLATTEN_OFFERS_SQL = f"WITH {OFFERS_CTE} SELECT * FROM offers"

TRUSTED_OFFERS_SQL = f"WITH {TRUSTED_CTE} SELECT * FROM trusted"

OFFER_STATS_SQL = f"""
WITH {TRUSTED_CTE}
SELECT crawl_date, product_code, any_value(category_name) AS category_name, median(price) AS median_price,
  avg(price) AS mean_price, count(*) AS number_sites
FROM trusted GROUP BY crawl_date, product_code
"""

TRUST_WEIGHTED_PRICE_SQL = f"""
WITH {TRUSTED_CTE}
SELECT crawl_date, product_code, sum(trust * price) / sum(trust) AS wavg_price, CAST(sum(trust) AS BIGINT) AS trust_sum
FROM trusted GROUP BY crawl_date, product_code
"""

GEOMETRIC_PRICE_SQL = f"""
WITH {TRUSTED_CTE}
SELECT crawl_date, product_code, {_round2("exp(avg(CASE WHEN price > 0 THEN ln(price) END))")} AS gmean_price
FROM trusted GROUP BY crawl_date, product_code
"""

RELIABILITY_SCORE_SQL = f"""
WITH {TRUSTED_CTE},
per_product AS (
  SELECT crawl_date, product_code, any_value(category_name) AS category_name, CAST(sum(trust) AS BIGINT) AS trust_sum
  FROM trusted GROUP BY crawl_date, product_code
),
per_category AS (SELECT crawl_date, category_name, avg(trust) AS category_mean FROM trusted GROUP BY 1, 2)
SELECT p.crawl_date, p.product_code, p.category_name, p.trust_sum, c.category_mean,
  {_round2("p.trust_sum / c.category_mean")} AS reliability_score
FROM per_product p LEFT JOIN per_category c ON c.crawl_date = p.crawl_date AND c.category_name = p.category_name
"""

QUARTILES_CTE = f"""{TRUSTED_CTE},
repeated AS (
  SELECT t.crawl_date, t.product_code, t.price FROM trusted t, range(t.trust) WHERE t.price > 0
),
quartiles AS (
  SELECT crawl_date, product_code,
    quantile_cont(price, 0.0) AS q0, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
    quantile_cont(price, 0.75) AS q75, quantile_cont(price, 1.0) AS q100
  FROM repeated GROUP BY crawl_date, product_code
)"""

WEIGHTED_QUARTILES_SQL = f"WITH {QUARTILES_CTE} SELECT * FROM quartiles"

IDEAL_PRICE_SQL = f"""
WITH {QUARTILES_CTE},
ranges AS (
  SELECT crawl_date, product_code,
    arg_min(lo, (width, i)) AS range_lo, arg_min(hi, (width, i)) AS range_hi
  FROM (
    SELECT crawl_date, product_code,
      unnest([round(q25 - q0, 6), round(q50 - q25, 6), round(q75 - q50, 6), round(q100 - q75, 6)]) AS width,
      unnest([0, 1, 2, 3]) AS i, unnest([q0, q25, q50, q75]) AS lo, unnest([q25, q50, q75, q100]) AS hi
    FROM quartiles
  ) GROUP BY crawl_date, product_code
)
SELECT r.crawl_date, r.product_code, r.range_lo, r.range_hi,
  {_round2("avg(CASE WHEN t.price >= r.range_lo AND t.price <= r.range_hi THEN t.price END)")} AS ideal_price,
  CASE WHEN any_value(t.inhouse_price) IS NOT NULL
    THEN any_value(t.inhouse_price) >= r.range_lo AND any_value(t.inhouse_price) <= r.range_hi END AS inhouse_inside
FROM ranges r JOIN trusted t ON t.crawl_date = r.crawl_date AND t.product_code = r.product_code
GROUP BY r.crawl_date, r.product_code, r.range_lo, r.range_hi
"""

NAMED_SITE_PRICES_SQL = f"""
WITH {OFFERS_CTE},
listed AS (SELECT * FROM offers WHERE stock AND price IS NOT NULL)
SELECT crawl_date, product_code,
  min(CASE WHEN brand_name IS NOT NULL AND contains(lower(site), lower(replace(brand_name, ' ', ''))) THEN price END)
    AS brand_price,
  min(CASE WHEN contains(lower(site), '{RETAILER_PATTERNS[0].lower()}') THEN price END) AS retailer1_price,
  min(CASE WHEN contains(lower(site), '{RETAILER_PATTERNS[1].lower()}') THEN price END) AS retailer2_price
FROM listed GROUP BY crawl_date, product_code
"""

DAY_CTE = f"""{TRUSTED_CTE},
day_offers AS (SELECT * FROM trusted WHERE crawl_date = (SELECT max(crawl_date) FROM offer_pages)),
frequency AS (
  SELECT c.category_name, s.site, CAST(count(o.site) AS BIGINT) AS n_offers
  FROM (SELECT DISTINCT category_name FROM day_offers) c
  CROSS JOIN (SELECT DISTINCT site FROM day_offers) s
  LEFT JOIN day_offers o ON o.category_name = c.category_name AND o.site = s.site
  GROUP BY c.category_name, s.site
)"""

SITE_FREQUENCY_SQL = f"WITH {DAY_CTE} SELECT * FROM frequency"

TOP_SITE_PRICES_SQL = f"""
WITH {DAY_CTE},
tops AS (
  SELECT category_name, site FROM (
    SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY n_offers DESC, site) AS rk
    FROM frequency WHERE n_offers > 0
  ) WHERE rk <= {TOP_SITES}
),
agg AS (
  SELECT o.product_code, avg(o.price) AS mean_price,
    avg(CASE WHEN t.site IS NOT NULL THEN o.price END) AS top_mean,
    count(t.site) AS top_count
  FROM day_offers o LEFT JOIN tops t ON t.category_name = o.category_name AND t.site = o.site
  GROUP BY o.product_code
)
SELECT product_code, mean_price, top_mean, top_count,
  CASE WHEN top_count > 0 AND abs(top_mean - mean_price) >= {TOP_SITE_DEVIATION} * mean_price
    THEN top_mean ELSE mean_price END AS final_price
FROM agg
"""

MARKET_CONSENSUS_SQL = """
WITH recent AS (
  SELECT DISTINCT * FROM market_history
  WHERE crawl_date >= (SELECT max(crawl_date) FROM market_history) - INTERVAL 30 DAY
    AND crawl_date <= (SELECT max(crawl_date) FROM market_history)
    AND reliability_score >= 2.7
),
rows AS (
  SELECT *, (SELECT avg(x) FROM unnest([median_price, mean_price, wavg_price, gmean_price, ideal_price,
                                         brand_price, retailer1_price, retailer2_price]) t(x)) AS row_mean
  FROM recent
)
SELECT product_code, name, brand_name, category_name, avg(row_mean) AS final_price,
  avg(reliability_score) AS reliability_score
FROM rows GROUP BY product_code, name, brand_name, category_name
"""

LATEST_CRAWL_SQL = """
SELECT max(crawl_date) AS latest,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM market_history
                         WHERE crawl_date = (SELECT max(crawl_date) FROM market_history))) AS n_rows
FROM market_history
"""

DUPLICATE_HISTORY_ROWS_SQL = """
SELECT product_code, crawl_date, copies FROM (
  SELECT *, count(*) AS copies FROM market_history GROUP BY ALL
) WHERE copies > 1
"""
