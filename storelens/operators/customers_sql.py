"""Reference SQL (DuckDB dialect) for acquisition cost and customer profiles."""

ACQUISITION_COST = """
WITH first AS (SELECT customer_id, min(order_ts) AS ts FROM order_lines GROUP BY 1),
won AS (
  SELECT c.customer_id, arg_max(c.campaign_id, (c.clicked_at, c.click_id)) AS campaign_id
  FROM ad_clicks c JOIN first f ON c.customer_id = f.customer_id AND c.clicked_at < f.ts
  WHERE c.campaign_id IS NOT NULL GROUP BY 1
),
l AS (SELECT DISTINCT * FROM order_lines),
o AS (
  SELECT order_id, arg_min(customer_id, line_no) AS customer_id, arg_min(status, line_no) AS status,
    sum(CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01) AS v
  FROM l GROUP BY 1
),
spent AS (SELECT customer_id, sum(v) AS v FROM o WHERE lower(trim(status)) = 'completed' GROUP BY 1),
gained AS (
  SELECT campaign_id, count(*) AS n, sum(v) AS v FROM won LEFT JOIN spent USING (customer_id) GROUP BY 1
),
days AS (
  SELECT campaign_id, day, arg_max(coalesce(ad_spend, 0), reported_at) AS spend, arg_max(platform, reported_at) AS platform
  FROM campaign_days GROUP BY 1, 2
),
c AS (SELECT campaign_id, arg_max(platform, day) AS platform, sum(spend) AS spend FROM days GROUP BY 1),
r AS (
  SELECT campaign_id, platform, coalesce(spend, 0) AS ad_spend, coalesce(n, 0) AS customers_won,
    CAST(coalesce(v, 0) AS DOUBLE) AS revenue
  FROM c FULL JOIN gained USING (campaign_id)
),
x AS (SELECT *, ad_spend / nullif(customers_won, 0) AS cac, revenue / nullif(customers_won, 0) AS ltv FROM r)
SELECT campaign_id, platform, ad_spend, customers_won, cac, revenue, ltv, ltv / nullif(cac, 0) AS ltv_cac,
  CASE WHEN ltv / nullif(cac, 0) >= 3 THEN 'green' WHEN ltv / nullif(cac, 0) >= 2 THEN 'amber'
       WHEN ltv / nullif(cac, 0) IS NOT NULL THEN 'red' END AS health
FROM x
"""

CUSTOMER_PROFILE = """
WITH ids AS (
  SELECT customer_id FROM accounts UNION SELECT customer_id FROM order_lines UNION SELECT customer_id FROM support_tickets
  UNION SELECT customer_id FROM nps_responses UNION SELECT user_id FROM web_sessions
),
a AS (SELECT customer_id, arg_max(plan, extracted_at) AS plan, arg_max(region, extracted_at) AS region FROM accounts GROUP BY 1),
l AS (SELECT DISTINCT * FROM order_lines),
o AS (
  SELECT customer_id, count(DISTINCT order_id) AS n,
    sum(CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01) AS spent,
    CAST(max(order_ts) AS DATE) AS last, avg(CASE WHEN lower(trim(status)) = 'returned' THEN 100.0 ELSE 0 END) AS returned
  FROM l GROUP BY 1
),
t AS (
  SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE resolved_at IS NULL) AS open, avg(csat_score) AS csat
  FROM support_tickets GROUP BY 1
),
s AS (SELECT customer_id, arg_max(score, (submitted_at, response_id)) AS score FROM nps_responses WHERE score BETWEEN 0 AND 10 GROUP BY 1),
w AS (SELECT user_id AS customer_id, count(DISTINCT session_id) AS n, max(session_date) AS last FROM web_sessions GROUP BY 1)
SELECT customer_id, plan, region, coalesce(o.n, 0) AS total_orders, CAST(coalesce(o.spent, 0) AS DOUBLE) AS total_spent,
  o.last AS last_order_date, returned AS return_rate_pct, coalesce(t.n, 0) AS tickets, coalesce(open, 0) AS open_tickets,
  csat AS avg_csat, score AS last_nps_score, coalesce(w.n, 0) AS sessions, w.last AS last_session_date
FROM ids LEFT JOIN a USING (customer_id) LEFT JOIN o USING (customer_id) LEFT JOIN t USING (customer_id)
  LEFT JOIN s USING (customer_id) LEFT JOIN w USING (customer_id)
WHERE customer_id IS NOT NULL
"""

REFERENCE_SQL = {"acquisition_cost_run": ACQUISITION_COST, "customer_profile_run": CUSTOMER_PROFILE}
