"""Reference SQL (DuckDB dialect) for the storefront funnel reports."""

_ENFORCED = """
WITH s AS (SELECT DISTINCT * FROM web_sessions),
e AS (
  SELECT *, coalesce(visit, 0) AS v1,
    least(coalesce(product_view, 0), coalesce(visit, 0)) AS v2
  FROM s
), e2 AS (SELECT *, least(coalesce(add_to_cart, 0), v2) AS v3 FROM e),
e3 AS (SELECT *, least(coalesce(checkout, 0), v3) AS v4 FROM e2),
f AS (SELECT *, least(coalesce(purchase, 0), v4) AS v5 FROM e3)
"""

FUNNEL_BY_CHANNEL = _ENFORCED + """
, g AS (SELECT channel, sum(v1) AS visits, sum(v3) AS cart_adds, sum(v5) AS purchases FROM f GROUP BY 1),
r AS (SELECT *, round_even(purchases * 100.0 / nullif(visits, 0), 2) AS overall_conv_pct,
        round_even(purchases * 100.0 / nullif(cart_adds, 0), 2) AS cart_conv_pct FROM g)
SELECT *, CAST(row_number() OVER (ORDER BY overall_conv_pct DESC NULLS LAST, channel) AS INTEGER) AS conv_rank
FROM r
"""

FUNNEL_BY_DEVICE = _ENFORCED + """
, g AS (SELECT device, sum(v1) AS visits, sum(v3) AS cart_adds, sum(v4) AS checkouts, sum(v5) AS purchases
        FROM f WHERE device IS NOT NULL GROUP BY 1)
SELECT *, round_even(purchases * 100.0 / nullif(visits, 0), 2) AS overall_conv_pct,
  round_even(purchases * 100.0 / nullif(checkouts, 0), 2) AS checkout_conv_pct FROM g
"""

CONVERSION_MATRIX = _ENFORCED + """
SELECT channel, device, count(*) AS sessions, avg(v5) * 100 AS purchase_rate_pct
FROM f WHERE device IS NOT NULL GROUP BY 1, 2
"""

FUNNEL_MONTHLY = _ENFORCED + """
, g AS (SELECT strftime(session_date, '%Y-%m') AS month, sum(v1) AS visits, sum(v5) AS purchases
        FROM f GROUP BY 1),
r AS (SELECT *, round_even(purchases * 100.0 / nullif(visits, 0), 2) AS conv_pct FROM g)
SELECT *, avg(conv_pct) OVER () AS avg_conv_pct FROM r
"""

REFERENCE_SQL = {
    "funnel_by_channel": FUNNEL_BY_CHANNEL,
    "funnel_by_device": FUNNEL_BY_DEVICE,
    "conversion_matrix": CONVERSION_MATRIX,
    "funnel_monthly": FUNNEL_MONTHLY,
}

FUNNEL_REPORT_RUN = _ENFORCED + """
, t AS (SELECT sum(v1) AS a, sum(v2) AS b, sum(v3) AS c, sum(v4) AS d, sum(v5) AS e FROM f),
st AS (
  SELECT 1 AS stage_order, 'Visit' AS stage, a AS users, a AS first FROM t
  UNION ALL SELECT 2, 'Product View', b, a FROM t
  UNION ALL SELECT 3, 'Add to Cart', c, a FROM t
  UNION ALL SELECT 4, 'Checkout', d, a FROM t
  UNION ALL SELECT 5, 'Purchase', e, a FROM t
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, users,
  round_even(users * 100.0 / nullif(first, 0), 1) AS pct_of_visits,
  CASE WHEN stage_order = 1 THEN 100.0
       ELSE round_even(users * 100.0 / nullif(lag(users) OVER (ORDER BY stage_order), 0), 1) END AS step_conversion,
  coalesce(lag(users) OVER (ORDER BY stage_order) - users, 0) AS drop_off
FROM st
"""

FUNNEL_STAGE_PROFILE = _ENFORCED + """
, t AS (SELECT 'channel' AS dimension, channel AS value, v1, v2, v3, v4, v5 FROM f
        UNION ALL SELECT 'device', device, v1, v2, v3, v4, v5 FROM f WHERE device IS NOT NULL),
g AS (SELECT dimension, value, sum(v1) AS a, sum(v2) AS b, sum(v3) AS c, sum(v4) AS d, sum(v5) AS e
      FROM t GROUP BY 1, 2),
st AS (SELECT dimension, value, 1 AS stage_order, 'Visit' AS stage, a AS users, a FROM g
      UNION ALL SELECT dimension, value, 2, 'Product View', b, a FROM g
      UNION ALL SELECT dimension, value, 3, 'Add to Cart', c, a FROM g
      UNION ALL SELECT dimension, value, 4, 'Checkout', d, a FROM g
      UNION ALL SELECT dimension, value, 5, 'Purchase', e, a FROM g)
SELECT dimension, value, CAST(stage_order AS INTEGER) AS stage_order, stage, users,
  users * 100.0 / nullif(a, 0) AS pct_of_visits
FROM st
"""

REFERENCE_SQL["funnel_report_run"] = FUNNEL_REPORT_RUN
REFERENCE_SQL["funnel_stage_profile"] = FUNNEL_STAGE_PROFILE

FUNNEL_FINDINGS = _ENFORCED + """
, t AS (SELECT sum(v1) AS a, sum(v2) AS b, sum(v3) AS c, sum(v4) AS d, sum(v5) AS e FROM f),
steps AS (
  SELECT 1 AS i, 'Product View' AS stage, a AS before, b AS after FROM t UNION ALL SELECT 2, 'Add to Cart', b, c FROM t
  UNION ALL SELECT 3, 'Checkout', c, d FROM t UNION ALL SELECT 4, 'Purchase', d, e FROM t
),
ch AS (SELECT channel, sum(v5) / sum(v1) AS r FROM f GROUP BY 1),
dv AS (SELECT device, sum(v5) / sum(v1) AS r FROM f WHERE device IS NOT NULL GROUP BY 1)
SELECT 'overall_conversion' AS finding, printf('%.2f', round(e * 100 / a, 2)) AS value FROM t
UNION ALL SELECT 'largest_drop_stage', (SELECT stage FROM steps ORDER BY before - after DESC, i LIMIT 1)
UNION ALL SELECT 'best_channel', (SELECT channel FROM ch ORDER BY r DESC, channel LIMIT 1)
UNION ALL SELECT 'worst_channel', (SELECT channel FROM ch ORDER BY r, channel LIMIT 1)
UNION ALL SELECT 'best_device', (SELECT device FROM dv ORDER BY r DESC, device LIMIT 1)
UNION ALL SELECT 'band_' || lower(replace(stage, ' ', '_')),
  CASE WHEN after * 100 / before >= 50 THEN 'green' WHEN after * 100 / before >= 30 THEN 'amber' ELSE 'red' END FROM steps
"""

REFERENCE_SQL["funnel_findings"] = FUNNEL_FINDINGS
