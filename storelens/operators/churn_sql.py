"""Reference SQL (DuckDB dialect) for the churn reports (as of 2025-01-01)."""

_FLAGS = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (
  SELECT order_id, CAST(min(order_ts) AS DATE) AS order_date,
    arg_min(customer_id, line_no) AS customer_id,
    sum(CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01) AS order_value
  FROM l GROUP BY order_id
),
a AS (SELECT customer_id, arg_max(plan, extracted_at) AS plan, arg_max(region, extracted_at) AS region,
        arg_max(signup_date, extracted_at) AS signup_text
      FROM accounts GROUP BY customer_id),
c AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS total_orders,
        CAST(sum(order_value) AS DOUBLE) AS total_spent,
        CAST(avg(order_value) AS DOUBLE) AS avg_order_value
      FROM o GROUP BY customer_id),
f AS (
  SELECT c.customer_id, last_order_date, total_orders, total_spent, avg_order_value,
    CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS days_since_last_order, plan, region,
    CASE WHEN regexp_full_match(trim(signup_text), '\\d{4}-\\d{2}-\\d{2}')
           THEN try_strptime(trim(signup_text), '%Y-%m-%d')::DATE
         WHEN regexp_full_match(trim(signup_text), '\\d{4}/\\d{2}/\\d{2}')
           THEN try_strptime(trim(signup_text), '%Y/%m/%d')::DATE END AS signup_date
  FROM c JOIN a USING (customer_id)
), flags AS (
  SELECT *, (DATE '2025-01-01' - signup_date) / 30.0 AS tenure_months,
    CASE WHEN days_since_last_order > 90 THEN 1 ELSE 0 END AS is_churned
  FROM f
)
"""

CHURN_FLAGS = _FLAGS + """
SELECT customer_id, last_order_date, total_orders, total_spent, avg_order_value,
  days_since_last_order, plan, region, signup_date, tenure_months, is_churned FROM flags
"""

SEGMENT_CHURN = _FLAGS + """
SELECT plan, region, count(*) AS total_customers, sum(is_churned) AS churned,
  round(sum(is_churned) * 100.0 / count(*), 2) AS churn_rate_pct,
  round(avg(total_spent), 2) AS avg_cltv, round(avg(tenure_months), 1) AS avg_tenure_months
FROM flags GROUP BY plan, region
"""

TENURE_CHURN = _FLAGS + """
, b AS (SELECT *, CASE WHEN tenure_months <= 6 THEN '0-6 months' WHEN tenure_months <= 12 THEN '7-12 months'
          WHEN tenure_months <= 24 THEN '13-24 months' WHEN tenure_months <= 36 THEN '25-36 months'
          ELSE '36+ months' END AS tenure_bucket FROM flags)
SELECT tenure_bucket,
  CASE tenure_bucket WHEN '0-6 months' THEN 1 WHEN '7-12 months' THEN 2 WHEN '13-24 months' THEN 3
    WHEN '25-36 months' THEN 4 ELSE 5 END AS bucket_order,
  count(*) AS customers, sum(is_churned) AS churned,
  round(sum(is_churned) * 100.0 / count(*), 2) AS churn_rate_pct
FROM b GROUP BY tenure_bucket
"""

MONTHLY_CHURN = _FLAGS + """
, m AS (SELECT CAST(date_trunc('month', last_order_date) AS DATE) AS month, count(*) AS customers_at_risk,
          sum(is_churned) AS churned_count, sum(is_churned) * 100.0 / count(*) AS rate
        FROM flags GROUP BY 1)
SELECT month, customers_at_risk, churned_count, round(rate, 2) AS churn_rate_pct,
  round(avg(rate) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS rolling_3m_churn
FROM m
"""

CHURN_RATE_BY = """
WITH a AS (SELECT customer_id, arg_max(plan, extracted_at) AS plan, arg_max(region, extracted_at) AS region,
             arg_max(tenure_months, extracted_at) AS tenure_months,
             arg_max(late_payments, extracted_at) AS late_payments,
             arg_max(churned, extracted_at) AS churned
           FROM accounts GROUP BY customer_id),
t AS (
  SELECT 'overall' AS dimension, 'all' AS value, churned FROM a
  UNION ALL SELECT 'plan', plan, churned FROM a
  UNION ALL SELECT 'tenure_bin', CASE WHEN tenure_months > 0 AND tenure_months <= 6 THEN '0-6m'
      WHEN tenure_months > 6 AND tenure_months <= 12 THEN '7-12m'
      WHEN tenure_months > 12 AND tenure_months <= 24 THEN '13-24m'
      WHEN tenure_months > 24 AND tenure_months <= 36 THEN '25-36m'
      WHEN tenure_months > 36 AND tenure_months <= 60 THEN '37-60m' END, churned FROM a
  UNION ALL SELECT 'late_payments', CAST(late_payments AS VARCHAR), churned FROM a
  UNION ALL SELECT 'region', region, churned FROM a
)
SELECT dimension, value, count(*) AS customers, sum(churned) AS churned,
  avg(churned) * 100 AS churn_rate_pct
FROM t WHERE value IS NOT NULL GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "churn_flags": CHURN_FLAGS,
    "segment_churn": SEGMENT_CHURN,
    "tenure_churn": TENURE_CHURN,
    "monthly_churn": MONTHLY_CHURN,
    "churn_rate_by": CHURN_RATE_BY,
}

CHURN_RISK_SCORE = _FLAGS + """
, r AS (SELECT customer_id, arg_max(support_calls, extracted_at) AS support_calls,
          arg_max(late_payments, extracted_at) AS late_payments,
          arg_max(complaints_6m, extracted_at) AS complaints_6m FROM accounts GROUP BY 1),
s AS (
  SELECT f.*, r.support_calls, r.late_payments, r.complaints_6m,
    CAST((CASE WHEN tenure_months < 12 THEN 30 ELSE 0 END + CASE WHEN support_calls > 7 THEN 25 ELSE 0 END
      + CASE WHEN late_payments > 3 THEN 25 ELSE 0 END + CASE WHEN plan = 'Basic' THEN 10 ELSE 0 END
      + CASE WHEN complaints_6m > 2 THEN 10 ELSE 0 END) * 0.01 AS DECIMAL(3,2)) AS churn_score
  FROM flags f JOIN r USING (customer_id)
)
SELECT customer_id, plan, region, tenure_months, days_since_last_order, total_orders, total_spent,
  support_calls, late_payments, complaints_6m, churn_score,
  CASE WHEN churn_score >= 0.60 THEN 'High Risk' WHEN churn_score >= 0.30 THEN 'Medium Risk' ELSE 'Low Risk' END
    AS risk_segment
FROM s
"""

RETENTION_WORKLIST = """
WITH s AS (""" + CHURN_RISK_SCORE + """), k AS (SELECT * FROM s WHERE risk_segment IN ('High Risk', 'Medium Risk'))
SELECT customer_id, plan, region, tenure_months, days_since_last_order, support_calls, late_payments,
  churn_score, risk_segment, CAST(rank() OVER (ORDER BY churn_score DESC) AS INTEGER) AS risk_rank
FROM k
"""

REFERENCE_SQL["churn_risk_score"] = CHURN_RISK_SCORE
REFERENCE_SQL["retention_worklist"] = RETENTION_WORKLIST
