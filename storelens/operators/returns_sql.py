"""Reference SQL (DuckDB dialect) for the returns reports, over the raw
tables registered as views under their own names."""

_LINES = """
WITH l AS (
  SELECT DISTINCT * FROM order_lines
), x AS (
  SELECT *,
    CASE WHEN lower(trim(status)) = 'returned' THEN 1 ELSE 0 END AS is_returned,
    CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01 AS value
  FROM l
)
"""

CATEGORY_RETURN_RATES = _LINES + """
SELECT category, count(*) AS total_orders, sum(is_returned) AS total_returns,
  round(avg(is_returned) * 100, 2) AS return_rate_pct,
  round(avg(value), 2) AS avg_order_value,
  round(coalesce(sum(CASE WHEN is_returned = 1 THEN value END), 0), 2) AS lost_revenue
FROM x GROUP BY category
"""

CHANNEL_RETURNS = _LINES + """
SELECT channel, count(*) AS total_orders, sum(is_returned) AS total_returns,
  round(avg(is_returned) * 100, 2) AS return_rate_pct,
  round(coalesce(sum(CASE WHEN is_returned = 1 THEN value END), 0), 2) AS revenue_lost
FROM x GROUP BY channel
"""

DELIVERY_IMPACT = _LINES + """
, b AS (
  SELECT *, CASE WHEN delivery_days <= 3 THEN '1-3 days' WHEN delivery_days <= 7 THEN '4-7 days'
    WHEN delivery_days <= 10 THEN '8-10 days' ELSE '11+ days' END AS delivery_bucket
  FROM x
)
SELECT delivery_bucket,
  CASE delivery_bucket WHEN '1-3 days' THEN 1 WHEN '4-7 days' THEN 2 WHEN '8-10 days' THEN 3 ELSE 4 END
    AS bucket_order,
  count(*) AS orders, round(avg(is_returned) * 100, 2) AS return_rate_pct,
  round(avg(value), 2) AS avg_order_value
FROM b GROUP BY delivery_bucket
"""

MONTHLY_RETURN_TREND = _LINES + """
, m AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, count(*) AS total_orders,
    sum(is_returned) AS returns, avg(is_returned) * 100 AS rate
  FROM x GROUP BY 1
)
SELECT order_month, total_orders, returns, round(rate, 2) AS return_rate_pct,
  round(avg(rate) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2)
    AS moving_avg_3m
FROM m
"""

RETURN_REASON_COUNTS = _LINES + """
, r AS (
  SELECT return_reason, count(*) AS cases FROM x
  WHERE is_returned = 1 AND return_reason IS NOT NULL GROUP BY 1
)
SELECT return_reason, cases, row_number() OVER (ORDER BY cases DESC, return_reason) AS position
FROM r
"""

RETURN_REASON_BREAKDOWN = _LINES + """
, r AS (
  SELECT return_reason, category, count(*) AS return_count, avg(value) AS v
  FROM x WHERE is_returned = 1 AND return_reason IS NOT NULL GROUP BY 1, 2
)
SELECT return_reason, category, return_count,
  round(return_count * 100.0 / sum(return_count) OVER (), 2) AS pct_of_total_returns,
  round(v, 2) AS avg_return_value
FROM r
"""

HIGH_RISK_SEGMENTS = _LINES + """
, b AS (
  SELECT *, CASE WHEN delivery_days <= 3 THEN '1-3 days' WHEN delivery_days <= 7 THEN '4-7 days'
    WHEN delivery_days <= 10 THEN '8-10 days' ELSE '11+ days' END AS delivery_bucket
  FROM x
)
SELECT category, channel, delivery_bucket, count(*) AS segment_orders,
  round(avg(is_returned) * 100, 2) AS segment_return_rate, round(sum(value), 2) AS segment_revenue
FROM b GROUP BY 1, 2, 3 HAVING avg(is_returned) > 0.30
"""

RETURN_RATE_BY_DIMENSION = _LINES + """
, t AS (
  SELECT 'overall' AS dimension, 'all' AS value, is_returned FROM x
  UNION ALL SELECT 'category', category, is_returned FROM x
  UNION ALL SELECT 'channel', channel, is_returned FROM x
  UNION ALL SELECT 'delivery_bin', CASE WHEN delivery_days > 0 AND delivery_days <= 3 THEN '1-3d'
      WHEN delivery_days > 3 AND delivery_days <= 7 THEN '4-7d'
      WHEN delivery_days > 7 AND delivery_days <= 10 THEN '8-10d'
      WHEN delivery_days > 10 AND delivery_days <= 15 THEN '11+d' END, is_returned FROM x
  UNION ALL SELECT 'month', strftime(order_ts, '%Y-%m'), is_returned FROM x
)
SELECT dimension, value, count(*) AS lines, sum(is_returned) AS returns,
  sum(is_returned) * 100.0 / count(*) AS return_rate_pct,
  CASE WHEN dimension <> 'category' THEN NULL
       WHEN sum(is_returned) * 100.0 / count(*) > 25 THEN 'red'
       WHEN sum(is_returned) * 100.0 / count(*) > 20 THEN 'amber' ELSE 'green' END AS band
FROM t WHERE value IS NOT NULL GROUP BY 1, 2
"""

RETURN_SUMMARY = _LINES + """
, u AS (
  SELECT 'Category Return Rates' AS analysis_type, category AS dimension,
    round(avg(is_returned) * 100, 2) AS metric, count(*) AS volume FROM x GROUP BY category
  UNION ALL
  SELECT 'Channel Performance', channel, round(avg(is_returned) * 100, 2), count(*)
  FROM x GROUP BY channel
)
SELECT *, row_number() OVER (ORDER BY analysis_type, metric DESC, dimension) AS sort_order FROM u
"""

REFERENCE_SQL = {
}

RETURN_FINDINGS = """
WITH l AS (
  SELECT DISTINCT order_id, line_no, category, channel, return_reason, CAST(lower(trim(status)) = 'returned' AS INTEGER) AS back
  FROM order_lines
),
c AS (SELECT category, avg(back) * 100 AS rate FROM l GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1),
h AS (SELECT channel, avg(back) * 100 AS rate FROM l GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1),
r AS (SELECT return_reason, count(*) AS n FROM l WHERE back = 1 AND return_reason IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
SELECT (SELECT count(*) FROM l) AS total_lines, (SELECT CAST(sum(back) AS BIGINT) FROM l) AS total_returns,
  (SELECT avg(back) * 100 FROM l) AS return_rate_pct, (SELECT category FROM c) AS top_category,
  (SELECT rate FROM c) AS top_category_rate_pct, (SELECT channel FROM h) AS worst_channel,
  (SELECT rate FROM h) AS worst_channel_rate_pct, (SELECT return_reason FROM r) AS top_reason,
  coalesce((SELECT n FROM r), 0) AS top_reason_count
"""

REFERENCE_SQL |= {}

REGIONAL_RETURN_RANK = """
WITH a AS (SELECT customer_id, arg_max(region, extracted_at) AS region FROM accounts GROUP BY 1),
l AS (
  SELECT DISTINCT order_id, line_no, customer_id, category, CAST(lower(trim(status)) = 'returned' AS INTEGER) AS back,
    CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01 AS value
  FROM order_lines
),
g AS (
  SELECT region, category, avg(back) AS rate, sum(value) AS revenue, coalesce(sum(value) FILTER (WHERE back = 1), 0) AS lost
  FROM l LEFT JOIN a USING (customer_id) GROUP BY 1, 2
)
SELECT region, category, round(rate * 100, 2) AS return_rate_pct,
  CAST(rank() OVER (PARTITION BY region ORDER BY rate DESC) AS INTEGER) AS rank_in_region,
  CAST(round(revenue, 2) AS DOUBLE) AS total_revenue, CAST(round(lost, 2) AS DOUBLE) AS revenue_at_risk
FROM g
"""
