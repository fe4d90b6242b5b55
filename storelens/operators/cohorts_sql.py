"""Reference SQL (DuckDB dialect) for the first-order cohort reports."""

_ORDERS = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (
  SELECT order_id, CAST(date_trunc('month', min(order_ts)) AS DATE) AS m,
    arg_min(customer_id, line_no) AS customer_id,
    coalesce(sum(CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01), 0)
      AS order_value
  FROM l GROUP BY order_id
),
c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY 1),
x AS (
  SELECT o.*, cohort_month,
    CAST((year(m) * 12 + month(m)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER)
      AS months_since_first
  FROM o JOIN c USING (customer_id)
)
"""

COHORT_ACTIVITY = _ORDERS + """
SELECT customer_id, cohort_month, m AS activity_month, count(*) AS orders_placed,
  CAST(sum(order_value) AS DOUBLE) AS monthly_revenue, months_since_first
FROM x GROUP BY customer_id, cohort_month, m, months_since_first
"""

FIRST_ORDER_RETENTION = _ORDERS + """
, g AS (SELECT cohort_month, months_since_first, count(DISTINCT customer_id) AS active_users
        FROM x GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_month, months_since_first, active_users, cohort_users,
  round(active_users * 100.0 / cohort_users, 2) AS retention_rate_pct
FROM g JOIN s USING (cohort_month)
"""

COHORT_REVENUE = _ORDERS + """
, g AS (SELECT cohort_month, months_since_first, sum(order_value) AS rev FROM x GROUP BY 1, 2)
SELECT cohort_month, months_since_first, CAST(round(rev, 2) AS DOUBLE) AS cohort_revenue,
  CAST(round(sum(rev) OVER (PARTITION BY cohort_month ORDER BY months_since_first
                            ROWS UNBOUNDED PRECEDING), 2) AS DOUBLE) AS cumulative_revenue
FROM g
"""

REFERENCE_SQL = {
    "cohort_activity": COHORT_ACTIVITY,
    "first_order_retention": FIRST_ORDER_RETENTION,
    "cohort_revenue": COHORT_REVENUE,
}

_SIGNUP = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT order_id, CAST(min(order_ts) AS DATE) AS order_date, arg_min(customer_id, line_no) AS customer_id
      FROM l GROUP BY order_id),
a AS (SELECT customer_id, trim(arg_max(signup_date, extracted_at)) AS s FROM accounts GROUP BY 1),
u AS (SELECT customer_id,
        CASE WHEN regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(s, '\\d{4}/\\d{2}/\\d{2}') THEN try_strptime(s, '%Y/%m/%d')::DATE END AS signup
      FROM a),
x AS (SELECT o.customer_id, CAST(date_trunc('month', signup) AS DATE) AS cohort,
        CAST((year(order_date) * 12 + month(order_date)) - (year(signup) * 12 + month(signup)) AS INTEGER)
          AS months_since
      FROM o JOIN u USING (customer_id) WHERE signup IS NOT NULL AND order_date >= signup),
g AS (SELECT cohort, months_since, count(DISTINCT customer_id) AS users FROM x GROUP BY 1, 2),
r AS (SELECT g.*, z.users AS cohort_size,
        round_even(g.users * 100.0 / z.users, 1) AS retention_pct
      FROM g LEFT JOIN g z ON z.cohort = g.cohort AND z.months_since = 0)
"""

COHORT_REPORT_RUN = _SIGNUP + "SELECT cohort, months_since, users, cohort_size, retention_pct FROM r"

RETENTION_SUMMARY = _SIGNUP + """
SELECT count(DISTINCT cohort) AS cohorts,
  avg(retention_pct) FILTER (WHERE months_since = 1) AS avg_month1_retention,
  avg(retention_pct) FILTER (WHERE months_since = 3) AS avg_month3_retention
FROM r
"""

REFERENCE_SQL["cohort_report_run"] = COHORT_REPORT_RUN
REFERENCE_SQL["retention_summary"] = RETENTION_SUMMARY

RETENTION_MATRIX = _SIGNUP + "SELECT cohort, " + ", ".join(
    f"max(retention_pct) FILTER (WHERE months_since = {m}) AS m{m}" for m in range(12)) + " FROM r GROUP BY cohort"

REFERENCE_SQL["retention_matrix"] = RETENTION_MATRIX
