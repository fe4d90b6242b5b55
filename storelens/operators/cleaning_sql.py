"""Reference SQL (DuckDB dialect) for the cleaned load tables."""

CLEAN_PRODUCTS = """
SELECT DISTINCT *,
  round_even(CASE WHEN list_price <> 0
    THEN (CAST(list_price AS DECIMAL(18,4)) - CAST(cost_price AS DECIMAL(18,4))) * 100 / CAST(list_price AS DECIMAL(18,4)) END, 2)
    AS margin_pct,
  CASE WHEN list_price > 0 AND list_price <= 100 THEN 'Budget' WHEN list_price > 100 AND list_price <= 500 THEN 'Mid-range'
       WHEN list_price > 500 AND list_price <= 1000 THEN 'Premium' WHEN list_price > 1000 THEN 'Luxury' END AS price_tier,
  CASE WHEN stock_qty < 20 THEN 1 ELSE 0 END AS is_low_stock
FROM catalog
"""

VALIDATE_LOAD = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT median(unit_price) AS med FROM l),
f AS (SELECT l.*, coalesce(unit_price, med) AS price FROM l, m),
r AS (SELECT *, round_even(CAST(price AS DECIMAL(18,4)) * quantity, 2) AS gross FROM f),
n AS (SELECT *, round_even(gross * (100 - discount_pct) * 0.01, 2) AS net FROM r)
SELECT (SELECT count(DISTINCT customer_id) FROM accounts) AS customer_count, count(*) AS order_count,
  CAST(round(coalesce(sum(net) FILTER (WHERE lower(trim(status)) = 'completed'), 0), 2) AS DOUBLE)
    AS completed_net_revenue,
  count(*) FILTER (WHERE price IS NULL) AS null_price_count
FROM n
"""

REFERENCE_SQL = {
    "clean_products": CLEAN_PRODUCTS,
    "validate_load": VALIDATE_LOAD,
}

CLEAN_CUSTOMERS = """
WITH a AS (
  SELECT DISTINCT ON (customer_id) * FROM accounts ORDER BY customer_id, extracted_at
), p AS (
  SELECT *, trim(signup_date) AS s FROM a
)
SELECT customer_id, full_name, coalesce(email, 'no-email@unknown.com') AS email,
  CASE WHEN city = 'Unknown' THEN 'Not Specified' ELSE city END AS city, state, country, region,
  CASE WHEN segment IS NULL THEN NULL
       ELSE upper(substr(regexp_replace(segment, '^\\s+|\\s+$', '', 'g'), 1, 1))
            || lower(substr(regexp_replace(segment, '^\\s+|\\s+$', '', 'g'), 2)) END AS segment,
  CASE WHEN regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(s, '\\d{4}/\\d{2}/\\d{2}') THEN try_strptime(s, '%Y/%m/%d')::DATE END AS signup_date,
  CAST(DATE '2024-01-01' - CASE WHEN regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(s, '\\d{4}/\\d{2}/\\d{2}') THEN try_strptime(s, '%Y/%m/%d')::DATE END AS INTEGER) AS tenure_days,
  is_active, credit_limit, plan
FROM p
"""

CLEAN_ORDERS = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT median(unit_price) AS med FROM l),
f AS (SELECT l.*, coalesce(unit_price, med) AS price FROM l, m),
g AS (SELECT *, round_even(CAST(price AS DECIMAL(18,4)) * quantity, 2) AS gross FROM f)
SELECT order_id, line_no, customer_id, product_id, CAST(order_ts AS DATE) AS order_date, category, quantity,
  price AS unit_price, discount_pct, status, warehouse_id, CAST(gross AS DOUBLE) AS gross_revenue,
  CAST(round_even(gross * (100 - discount_pct) * 0.01, 2) AS DOUBLE) AS net_revenue,
  strftime(order_ts, '%Y-%m') AS order_month, 'Q' || CAST(quarter(order_ts) AS VARCHAR) AS order_quarter,
  CASE WHEN lower(trim(status)) = 'completed' THEN 1 ELSE 0 END AS is_completed,
  CASE WHEN lower(trim(status)) = 'returned' THEN 1 ELSE 0 END AS is_returned
FROM g
"""

REFERENCE_SQL["clean_customers"] = CLEAN_CUSTOMERS
REFERENCE_SQL["clean_orders"] = CLEAN_ORDERS
