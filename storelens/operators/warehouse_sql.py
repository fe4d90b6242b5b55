"""Reference SQL (DuckDB dialect) for the warehouse reports."""

_LINES = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (
  SELECT *, lower(trim(status)) AS st,
    round(CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01, 2) AS net,
    round(CAST(unit_cost AS DECIMAL(18,4)) * quantity, 2) AS cost
  FROM l
), y AS (SELECT *, net - cost AS profit FROM x)
"""

MONTHLY_REVENUE_YTD = _LINES + """
, g AS (
  SELECT year(order_ts) AS year, month(order_ts) AS month_number, sum(net) AS net_revenue,
    sum(profit) AS gross_profit, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, round(avg(net), 2) AS avg_order_value
  FROM y WHERE st NOT IN ('returned', 'cancelled') GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, CAST(month_number AS INTEGER) AS month_number,
  strftime(make_date(year, month_number, 1), '%B') AS month_name,
  'Q' || CAST(quarter(make_date(year, month_number, 1)) AS VARCHAR) AS quarter_name,
  net_revenue, gross_profit, total_orders, unique_customers, CAST(avg_order_value AS DOUBLE) AS avg_order_value,
  sum(net_revenue) OVER (PARTITION BY year ORDER BY month_number) AS ytd_revenue
FROM g
"""

CATEGORY_REVENUE_RANK = _LINES + """
, c AS (SELECT DISTINCT product_id, category AS cat FROM catalog),
j AS (SELECT y.*, c.cat, round(CASE WHEN net <> 0 THEN profit * 100 / net END, 2) AS margin
      FROM y JOIN c USING (product_id) WHERE st NOT IN ('returned', 'cancelled')),
g AS (SELECT cat AS category, sum(net) AS category_revenue, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS unique_customers, round(avg(margin), 2) AS avg_margin
      FROM j GROUP BY cat)
SELECT category, category_revenue, order_count, unique_customers, CAST(avg_margin AS DOUBLE) AS avg_margin,
  CAST(rank() OVER (ORDER BY category_revenue DESC) AS INTEGER) AS revenue_rank,
  CAST(round(category_revenue * 100.0 / sum(category_revenue) OVER (), 2) AS DOUBLE) AS revenue_share_pct,
  sum(category_revenue) OVER (ORDER BY category_revenue DESC, category ROWS UNBOUNDED PRECEDING)
    AS running_total
FROM g
"""

ROLLING_MONTHLY_REVENUE = _LINES + """
, g AS (SELECT year(order_ts) AS year, month(order_ts) AS month_number, sum(net) AS monthly_revenue
        FROM y WHERE st <> 'cancelled' GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(month_number AS INTEGER) AS month_number,
  strftime(make_date(year, month_number, 1), '%B') AS month_name, monthly_revenue,
  CAST(round(avg(monthly_revenue) OVER (ORDER BY year, month_number ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS DOUBLE)
    AS rolling_3m_avg,
  lag(monthly_revenue) OVER (ORDER BY year, month_number) AS prev_month_revenue,
  CAST(round((monthly_revenue - lag(monthly_revenue) OVER (ORDER BY year, month_number)) * 100.0
        / nullif(lag(monthly_revenue) OVER (ORDER BY year, month_number), 0), 2) AS DOUBLE) AS mom_growth_pct
FROM g
"""

YOY_CATEGORY_GROWTH = _LINES + """
, c AS (SELECT DISTINCT product_id, category AS cat FROM catalog),
g AS (SELECT year(order_ts) AS year, c.cat AS category, sum(net) AS current_revenue,
        count(DISTINCT order_id) AS current_orders
      FROM y JOIN c USING (product_id) WHERE st <> 'returned' GROUP BY 1, 2)
SELECT CAST(g.year AS INTEGER) AS year, g.category, g.current_revenue, p.current_revenue AS prev_revenue,
  CAST(round((g.current_revenue - p.current_revenue) * 100.0 / nullif(p.current_revenue, 0), 2) AS DOUBLE)
    AS yoy_growth_pct,
  g.current_orders, CAST(round(g.current_revenue / g.current_orders, 2) AS DOUBLE) AS revenue_per_order
FROM g LEFT JOIN g p ON p.year = g.year - 1 AND p.category IS NOT DISTINCT FROM g.category
"""

GEO_REVENUE = _LINES + """
, a AS (SELECT customer_id, arg_max(region, extracted_at) AS region, arg_max(state, extracted_at) AS state,
          arg_max(city, extracted_at) AS city FROM accounts GROUP BY 1),
g AS (SELECT region, state, city, count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_id) AS unique_customers, sum(net) AS rev, avg(net) AS aov,
        sum(profit) AS profit
      FROM y JOIN a USING (customer_id) WHERE st <> 'cancelled' GROUP BY 1, 2, 3)
SELECT region, state, city, total_orders, unique_customers,
  CAST(round(rev, 2) AS DOUBLE) AS total_revenue, CAST(round(aov, 2) AS DOUBLE) AS avg_order_value,
  CAST(round(profit, 2) AS DOUBLE) AS total_profit,
  CAST(rank() OVER (PARTITION BY region ORDER BY rev DESC) AS INTEGER) AS rank_in_region,
  CAST(round(rev * 100.0 / sum(rev) OVER (PARTITION BY region), 2) AS DOUBLE) AS pct_of_region_revenue
FROM g
"""

CHECK_CONSTRAINTS = """
SELECT 'accounts' AS table_name, 'customer_id' AS column_name, 'unique' AS rule,
  count(*) - count(DISTINCT customer_id) AS violations FROM accounts
UNION ALL SELECT 'catalog', 'product_id', 'unique', count(*) - count(DISTINCT product_id) FROM catalog
UNION ALL SELECT 'order_lines', 'order_id+line_no', 'unique',
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, line_no FROM order_lines
                                    WHERE order_id IS NOT NULL AND line_no IS NOT NULL)) FROM order_lines
UNION ALL SELECT 'order_lines', 'unit_price', 'not_null', count(*) FILTER (WHERE unit_price IS NULL) FROM order_lines
UNION ALL SELECT 'accounts', 'email', 'not_null', count(*) FILTER (WHERE email IS NULL) FROM accounts
UNION ALL SELECT 'order_lines', 'customer_id', 'foreign_key', count(*) FROM order_lines o
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = o.customer_id)
UNION ALL SELECT 'order_lines', 'product_id', 'foreign_key', count(*) FROM order_lines o
  WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_id = o.product_id)
UNION ALL SELECT 'catalog', 'list_price', 'positive', count(*) FILTER (WHERE list_price IS NULL OR list_price <= 0) FROM catalog
"""

REFERENCE_SQL = {
    "monthly_revenue_ytd": MONTHLY_REVENUE_YTD,
    "category_revenue_rank": CATEGORY_REVENUE_RANK,
    "rolling_monthly_revenue": ROLLING_MONTHLY_REVENUE,
    "yoy_category_growth": YOY_CATEGORY_GROWTH,
    "geo_revenue": GEO_REVENUE,
    "check_constraints": CHECK_CONSTRAINTS,
}

BUILD_DIM_DATE = """
WITH span AS (SELECT CAST(min(order_ts) AS DATE) AS a, CAST(max(order_ts) AS DATE) AS b FROM order_lines),
d AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS full_date FROM span)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
  CAST(isodow(full_date) AS SMALLINT) AS day_of_week, strftime(full_date, '%A') AS day_name,
  CAST(day(full_date) AS SMALLINT) AS day_of_month, CAST(dayofyear(full_date) AS SMALLINT) AS day_of_year,
  CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year, CAST(month(full_date) AS SMALLINT) AS month_number,
  strftime(full_date, '%B') AS month_name, strftime(full_date, '%b') AS month_abbr,
  CAST(quarter(full_date) AS SMALLINT) AS quarter, 'Q' || CAST(quarter(full_date) AS VARCHAR) AS quarter_name,
  CAST(year(full_date) AS SMALLINT) AS year, CAST(year(full_date) AS SMALLINT) AS fiscal_year,
  CAST(quarter(full_date) AS SMALLINT) AS fiscal_quarter, isodow(full_date) >= 6 AS is_weekend,
  false AS is_holiday
FROM d
"""

REFERENCE_SQL["build_dim_date"] = BUILD_DIM_DATE

CUSTOMER_LIFETIME_VALUE = _LINES + """
, a AS (SELECT customer_id, arg_max(full_name, extracted_at) AS full_name, arg_max(segment, extracted_at) AS segment,
          arg_max(city, extracted_at) AS city, arg_max(region, extracted_at) AS region FROM accounts GROUP BY 1),
g AS (SELECT customer_id, min(CAST(order_ts AS DATE)) AS first_purchase, max(CAST(order_ts AS DATE)) AS last_purchase,
        count(DISTINCT order_id) AS total_orders, sum(net) AS total_spent, avg(net) AS aov,
        count(DISTINCT date_trunc('month', order_ts)) AS active_months
      FROM y WHERE st NOT IN ('returned', 'cancelled') GROUP BY 1),
j AS (SELECT * FROM g JOIN a USING (customer_id))
SELECT customer_id, full_name, segment, city, region, first_purchase, last_purchase, total_orders, total_spent,
  CAST(round(aov, 2) AS DOUBLE) AS avg_order_value,
  CAST(last_purchase - first_purchase AS INTEGER) AS customer_lifespan_days, active_months,
  ((CAST(total_spent * 100 AS BIGINT) * 2 + active_months) // (2 * active_months)) / 100.0
    AS avg_monthly_spend,
  CAST(ntile(4) OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INTEGER) AS spend_quartile,
  CASE WHEN total_orders >= 10 AND total_spent >= 50000 THEN 'Champion'
       WHEN total_orders >= 5 AND total_spent >= 20000 THEN 'Loyal'
       WHEN total_orders >= 3 AND total_spent >= 5000 THEN 'Potential'
       WHEN last_purchase >= DATE '2025-01-01' - INTERVAL 90 DAY THEN 'New' ELSE 'At Risk' END AS rfm_segment
FROM j
"""

PRODUCT_PERFORMANCE = _LINES + """
, c AS (SELECT DISTINCT product_id, category AS cat, product_name, brand,
          CASE WHEN list_price > 0 AND list_price <= 100 THEN 'Budget' WHEN list_price > 100 AND list_price <= 500 THEN 'Mid-range'
               WHEN list_price > 500 AND list_price <= 1000 THEN 'Premium' WHEN list_price > 1000 THEN 'Luxury' END AS price_tier
        FROM catalog),
j AS (SELECT y.*, c.cat AS category_c, c.product_name, c.brand, c.price_tier,
        round(CASE WHEN net <> 0 THEN profit * 100 / net END, 2) AS margin
      FROM y JOIN c USING (product_id) WHERE st <> 'returned'),
g AS (SELECT category_c AS category, product_name, brand, price_tier, sum(quantity) AS units_sold,
        sum(net) AS total_revenue, sum(profit) AS total_profit, round(avg(margin), 2) AS avg_margin_pct
      FROM j GROUP BY 1, 2, 3, 4)
SELECT category, product_name, brand, price_tier, CAST(units_sold AS BIGINT) AS units_sold, total_revenue, total_profit,
  CAST(avg_margin_pct AS DOUBLE) AS avg_margin_pct,
  CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank,
  CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS rank_in_category
FROM g
"""

MONTHLY_SALES_SNAPSHOT = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT *, round(CAST(unit_price AS DECIMAL(18,4)) * quantity, 2) AS gross,
        round(CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01, 2) AS net,
        round(CAST(unit_cost AS DECIMAL(18,4)) * quantity, 2) AS cost,
        CASE WHEN lower(trim(status)) = 'returned' THEN 1 ELSE 0 END AS ret FROM l),
a AS (SELECT customer_id, arg_max(city, extracted_at) AS city, arg_max(state, extracted_at) AS state,
        arg_max(country, extracted_at) AS country FROM accounts GROUP BY 1),
g AS (SELECT year(order_ts) AS year, month(order_ts) AS month, quarter(order_ts) AS quarter, customer_id, product_id,
        count(DISTINCT order_id) AS total_orders, sum(quantity) AS total_units, sum(gross) AS gross_revenue,
        sum(net) AS net_revenue, sum(net - cost) AS total_profit, sum(ret) AS return_count, count(*) AS n
      FROM x GROUP BY 1, 2, 3, 4, 5)
SELECT CAST(year AS SMALLINT) AS year, CAST(month AS SMALLINT) AS month, CAST(quarter AS SMALLINT) AS quarter,
  customer_id, product_id, city, state, country, CAST(total_orders AS INTEGER) AS total_orders,
  CAST(total_units AS INTEGER) AS total_units, gross_revenue, net_revenue, total_profit,
  CAST(((CAST(net_revenue * 100 AS BIGINT) * 2 + total_orders) // (2 * total_orders)) / 100.0
    AS DECIMAL(12,2)) AS avg_order_value, CAST(return_count AS INTEGER) AS return_count,
  round(return_count * 100.0 / n, 2) AS return_rate_pct
FROM g LEFT JOIN a USING (customer_id)
"""

REFERENCE_SQL["customer_lifetime_value"] = CUSTOMER_LIFETIME_VALUE
REFERENCE_SQL["product_performance"] = PRODUCT_PERFORMANCE
REFERENCE_SQL["monthly_sales_snapshot"] = MONTHLY_SALES_SNAPSHOT

CLTV_SEGMENT_SUMMARY = "WITH v AS (" + CUSTOMER_LIFETIME_VALUE + """)
SELECT rfm_segment, count(*) AS customer_count, CAST(round(avg(total_spent), 2) AS DOUBLE) AS avg_cltv,
  round(avg(total_orders), 1) AS avg_orders, CAST(sum(total_spent) AS DECIMAL(24,2)) AS segment_revenue,
  CAST(row_number() OVER (ORDER BY round(avg(total_spent), 2) DESC, rfm_segment) AS INTEGER) AS sort_order
FROM v GROUP BY rfm_segment
"""

REFERENCE_SQL["cltv_segment_summary"] = CLTV_SEGMENT_SUMMARY
