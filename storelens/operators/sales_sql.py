"""Reference SQL (DuckDB dialect) for the sales dashboard tables."""

_MEASURES = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
a AS (SELECT customer_id, arg_max(region, extracted_at) AS region FROM accounts GROUP BY 1),
r AS (
  SELECT l.*, a.region,
    round_even(CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01, 2) AS rev,
    round_even(CAST(unit_cost AS DECIMAL(18,4)) * quantity, 2) AS cst
  FROM l LEFT JOIN a USING (customer_id)
), m AS (
  SELECT *, rev - cst AS prf FROM r
), s AS (
  SELECT order_id, line_no, order_ts, category, region, channel, sales_rep, quantity,
    CAST(rev AS DOUBLE) AS revenue, CAST(cst AS DOUBLE) AS cost, CAST(prf AS DOUBLE) AS profit,
    CAST(round_even(CASE WHEN rev <> 0 THEN CAST(prf AS DECIMAL(20,2)) * 100 / rev END, 2) AS DOUBLE) AS margin,
    strftime(order_ts, '%Y-%m') AS month, 'Q' || CAST(quarter(order_ts) AS VARCHAR) AS quarter
  FROM m
)
"""

SALES_MEASURES = _MEASURES + "SELECT * FROM s"

SALES_BY_DIMENSION = _MEASURES + """
, t AS (
  SELECT 'month' AS dimension, month AS value, revenue, profit FROM s
  UNION ALL SELECT 'category', category, revenue, profit FROM s
  UNION ALL SELECT 'channel', channel, revenue, profit FROM s
  UNION ALL SELECT 'region', region, revenue, profit FROM s
  UNION ALL SELECT 'quarter', quarter, revenue, profit FROM s
), g AS (
  SELECT dimension, value, sum(CAST(revenue AS DECIMAL(20,2))) AS revenue,
    sum(CAST(profit AS DECIMAL(20,2))) AS profit
  FROM t WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT dimension, value, CAST(revenue AS DOUBLE) AS revenue, CAST(profit AS DOUBLE) AS profit,
  CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY dimension) AS DOUBLE) * 100 AS share_pct
FROM g
"""

TOP_SALES_REPS = _MEASURES + """
, g AS (SELECT sales_rep, CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS total, avg(margin) AS margin
        FROM s WHERE sales_rep IS NOT NULL GROUP BY 1)
SELECT sales_rep, total, margin, CAST(row_number() OVER (ORDER BY total DESC, sales_rep) AS INTEGER) AS position
FROM g ORDER BY total DESC, sales_rep LIMIT 10
"""

REFERENCE_SQL = {
    "sales_measures": SALES_MEASURES,
    "sales_by_dimension": SALES_BY_DIMENSION,
    "top_sales_reps": TOP_SALES_REPS,
}

SALES_DASHBOARD = _MEASURES + """
SELECT sum(revenue) AS total_revenue, sum(profit) AS total_profit, CAST(sum(quantity) AS BIGINT) AS units_sold, avg(margin) AS avg_margin,
  (SELECT region FROM s WHERE region IS NOT NULL GROUP BY 1 ORDER BY sum(revenue) DESC, 1 LIMIT 1) AS top_region,
  (SELECT category FROM s GROUP BY 1 ORDER BY sum(revenue) DESC, 1 LIMIT 1) AS top_category
FROM s
"""

REFERENCE_SQL["sales_dashboard_run"] = SALES_DASHBOARD
