"""Reference SQL (DuckDB dialect) for products bought together."""

CROSS_SELL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, count(*) AS held FROM i GROUP BY 1),
p AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
r AS (
  SELECT p.*, x.held, y.held AS companion_held, row_number() OVER (
    PARTITION BY p.product_id ORDER BY orders_together DESC, y.held, companion_id) AS companion_rank
  FROM p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = companion_id
)
SELECT product_id, companion_id, CAST(companion_rank AS INTEGER) AS companion_rank, orders_together,
  orders_together / held AS confidence,
  orders_together / held / (companion_held / (SELECT count(DISTINCT order_id) FROM order_lines)) AS lift
FROM r WHERE companion_rank <= 5
"""

REFERENCE_SQL = {"cross_sell_run": CROSS_SELL}
