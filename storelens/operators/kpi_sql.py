"""Reference SQL (DuckDB dialect) for the KPI reports."""

_ORDERS = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (
  SELECT order_id, CAST(min(order_ts) AS DATE) AS order_date,
    arg_min(customer_id, line_no) AS customer_id, arg_min(status, line_no) AS status,
    coalesce(sum(CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01), 0)
      AS order_value
  FROM l GROUP BY order_id
)
"""

MONTHLY_REVENUE_GROWTH = _ORDERS + """
, m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, sum(order_value) AS revenue,
    avg(order_value) AS avg_order_value
  FROM o WHERE lower(trim(status)) = 'completed' GROUP BY 1
)
SELECT month, total_orders, unique_customers, CAST(revenue AS DOUBLE) AS revenue,
  CAST(avg_order_value AS DOUBLE) AS avg_order_value,
  CAST(sum(revenue) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cumulative_revenue,
  CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE) AS prev_month_revenue,
  round((revenue - lag(revenue) OVER (ORDER BY month)) * 100.0
        / nullif(lag(revenue) OVER (ORDER BY month), 0), 2) AS mom_growth_pct,
  round((revenue - lag(revenue, 12) OVER (ORDER BY month)) * 100.0
        / nullif(lag(revenue, 12) OVER (ORDER BY month), 0), 2) AS yoy_growth_pct
FROM m
"""

ACQUISITION_AND_CHURN = _ORDERS + """
, om AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM o),
c AS (SELECT customer_id, min(month) AS first_m, max(month) AS last_m FROM om GROUP BY 1),
a AS (SELECT month, count(DISTINCT customer_id) AS active_count FROM om GROUP BY 1),
n AS (SELECT first_m AS month, count(*) AS new_customers FROM c GROUP BY 1),
ch AS (SELECT CAST(last_m + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS churned_customers
       FROM c WHERE last_m < DATE '2024-11-01' GROUP BY 1),
j AS (
  SELECT a.month, active_count, coalesce(new_customers, 0) AS new_customers,
    coalesce(churned_customers, 0) AS churned_customers
  FROM a LEFT JOIN n USING (month) LEFT JOIN ch USING (month)
)
SELECT month, active_count, new_customers, churned_customers,
  round(churned_customers * 100.0 / lag(active_count) OVER (ORDER BY month), 2) AS churn_rate_pct,
  round(nullif(new_customers, 0) * 100.0 / lag(active_count) OVER (ORDER BY month), 2)
    AS new_customer_rate_pct
FROM j
"""

NPS_MONTHLY = """
WITH r AS (SELECT DISTINCT * FROM nps_responses WHERE score BETWEEN 0 AND 10),
m AS (
  SELECT survey_month, count(*) AS total_responses,
    count(*) FILTER (WHERE score >= 9) AS promoters,
    count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
    count(*) FILTER (WHERE score <= 6) AS detractors
  FROM r GROUP BY 1
), s AS (
  SELECT *, round((promoters - detractors) * 100.0 / total_responses, 1) AS nps_score FROM m
)
SELECT *, avg(nps_score) OVER (ORDER BY survey_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
  AS rolling_3m_nps
FROM s
"""

REFERENCE_SQL = {
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH,
    "acquisition_and_churn": ACQUISITION_AND_CHURN,
    "nps_monthly": NPS_MONTHLY,
}

PRODUCT_KPIS = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
done AS (SELECT order_id FROM l GROUP BY order_id HAVING lower(trim(arg_min(status, line_no))) = 'completed'),
c AS (SELECT DISTINCT product_id, product_name, category AS cat, cost_price FROM catalog),
j AS (SELECT l.product_id, c.product_name, c.cat, quantity, unit_price, cost_price
      FROM l JOIN done USING (order_id) JOIN c USING (product_id)),
g AS (SELECT product_id, product_name, cat AS category, count(*) AS units_sold,
        sum(CAST(unit_price AS DECIMAL(18,4)) * quantity) AS rev, sum(CAST(cost_price AS DECIMAL(18,4)) * quantity) AS cost
      FROM j GROUP BY 1, 2, 3),
m AS (SELECT *, rev - cost AS profit, (rev - cost) * 100.0 / nullif(rev, 0) AS margin FROM g),
r AS (SELECT product_id, product_name, category, units_sold, CAST(rev AS DOUBLE) AS gross_revenue,
        CAST(profit AS DOUBLE) AS gross_profit, round(margin, 2) AS margin_pct,
        CAST(rank() OVER (ORDER BY rev DESC NULLS FIRST) AS INTEGER) AS revenue_rank,
        CAST(rank() OVER (ORDER BY margin DESC NULLS FIRST) AS INTEGER) AS margin_rank,
        CAST(rank() OVER (PARTITION BY category ORDER BY rev DESC NULLS FIRST) AS INTEGER) AS rank_in_category
      FROM m)
SELECT * FROM r WHERE revenue_rank <= 20
"""

REFERENCE_SQL["product_kpis"] = PRODUCT_KPIS

RESTATED_MONTHS = """
WITH l AS (SELECT DISTINCT order_id, line_no, CAST(date_trunc('month', order_ts) AS DATE) AS month, ingested_at AS arrived,
    CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01 AS v FROM order_lines),
x AS (SELECT *, arrived < month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS early FROM l),
c AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM campaign_days),
d AS (
  SELECT month, campaign_id, day, arg_max(coalesce(ad_spend, 0), reported_at) AS final, max(reported_at) AS arrived,
    arg_max(coalesce(ad_spend, 0), reported_at) FILTER (WHERE reported_at < month + INTERVAL 1 MONTH + INTERVAL 1 DAY) AS early
  FROM c GROUP BY 1, 2, 3
),
m AS (
  SELECT 'revenue' AS measure, month, coalesce(sum(v) FILTER (WHERE early), 0)::DOUBLE AS reported_value, coalesce(sum(v), 0)::DOUBLE AS final_value, max(arrived) AS last_arrival
  FROM x GROUP BY month
  UNION ALL SELECT 'orders', month, count(DISTINCT order_id) FILTER (WHERE early), count(DISTINCT order_id), max(arrived) FROM x GROUP BY month
  UNION ALL SELECT 'ad_spend', month, coalesce(sum(early), 0), sum(final), max(arrived) FROM d GROUP BY month
)
SELECT measure, month, reported_value, final_value, (final_value - reported_value) / nullif(reported_value, 0) * 100 AS change_pct, last_arrival FROM m
"""

REFERENCE_SQL["restated_months_run"] = RESTATED_MONTHS
