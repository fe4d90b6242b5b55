"""Reference SQL (DuckDB dialect) for the lake serving tables."""

_CURATED = """
WITH e AS (SELECT DISTINCT * FROM order_events),
c AS (
  SELECT ingest_date AS batch_date, event_id, payload.category AS category, payload.order_id AS order_id,
    payload.quantity AS quantity, payload.status AS status, payload.warehouse AS warehouse,
    payload.source AS source,
    round_even(CAST(payload.unit_price AS DECIMAL(18,4)) * payload.quantity, 2) AS gross_revenue
  FROM e
)
"""

DAILY_CATEGORY = _CURATED + """
SELECT batch_date, category, count(order_id) AS total_orders, coalesce(sum(quantity), 0) AS units,
  CAST(round_even(coalesce(sum(gross_revenue), 0), 2) AS DOUBLE) AS revenue,
  count(*) FILTER (WHERE status = 'delivered') AS completed,
  count(*) FILTER (WHERE status = 'returned') AS returned,
  CAST(round_even(avg(gross_revenue), 2) AS DOUBLE) AS aov,
  round_even(count(*) FILTER (WHERE status = 'delivered') * 100.0 / nullif(count(order_id), 0), 2)
    AS completion_rate,
  round_even(count(*) FILTER (WHERE status = 'returned') * 100.0 / nullif(count(order_id), 0), 2)
    AS return_rate
FROM c WHERE category IS NOT NULL GROUP BY 1, 2
"""

WAREHOUSE_PERFORMANCE = _CURATED + """
SELECT warehouse, count(order_id) AS orders, CAST(coalesce(sum(gross_revenue), 0) AS DOUBLE) AS revenue,
  count(*) FILTER (WHERE status = 'delivered') AS completed,
  round_even(count(*) FILTER (WHERE status = 'delivered') * 100.0 / nullif(count(order_id), 0), 2)
    AS completion_rate
FROM c WHERE warehouse IS NOT NULL GROUP BY 1
"""

CHANNEL_ATTRIBUTION = _CURATED + """
, g AS (SELECT source, count(order_id) AS orders, coalesce(sum(gross_revenue), 0) AS revenue
        FROM c WHERE source IS NOT NULL GROUP BY 1)
SELECT source, orders, CAST(revenue AS DOUBLE) AS revenue,
  round_even(revenue * 100.0 / nullif(sum(revenue) OVER (), 0), 2) AS revenue_pct FROM g
"""

REFERENCE_SQL = {
    "daily_category": DAILY_CATEGORY,
    "warehouse_performance": WAREHOUSE_PERFORMANCE,
    "channel_attribution": CHANNEL_ATTRIBUTION,
}
