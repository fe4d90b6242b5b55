"""Reference SQL (DuckDB dialect) for the daily series and two detectors."""

_CATEGORY_SERIES = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (
  SELECT category, CAST(order_ts AS DATE) AS date, order_id,
    sum(CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01) AS revenue,
    max(CASE WHEN lower(trim(status)) = 'returned' THEN 1 ELSE 0 END) AS returned
  FROM l GROUP BY customer_id, 2, order_id, category
), d AS (
  SELECT category, date, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
    CAST(count(DISTINCT order_id) AS DOUBLE) AS orders,
    CAST(count(DISTINCT CASE WHEN returned = 1 THEN order_id END) AS DOUBLE) AS returns
  FROM o WHERE category IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT category AS segment, 'revenue' AS metric, date, revenue AS value FROM d
  UNION ALL SELECT category, 'orders', date, orders FROM d
  UNION ALL SELECT category, 'returns', date, returns FROM d
)
"""

ZSCORE_ANOMALIES = _CATEGORY_SERIES + """
, w AS (
  SELECT *, avg(value) OVER p AS mu, stddev_samp(value) OVER p AS sd, count(value) OVER p AS n
  FROM s WINDOW p AS (PARTITION BY segment, metric ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), f AS (
  SELECT *, (value - mu) / mu * 100 AS dev FROM w
  WHERE n = 30 AND sd <> 0 AND mu <> 0 AND abs(value - mu) / sd >= 3.2
)
SELECT date, metric, segment, 'Z-Score' AS method, round_even(value, 2) AS actual,
  round_even(mu, 2) AS expected, round_even(dev, 1) AS deviation_pct,
  CASE WHEN abs(dev) >= 40 THEN 'critical' WHEN abs(dev) >= 20 THEN 'warning' ELSE 'info' END AS severity,
  CASE WHEN dev > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM f
"""

WEEKLY_SERIES = _CATEGORY_SERIES + """
, wk AS (SELECT segment, metric, CAST(date + INTERVAL (6 - (isodow(date) - 1)) DAY AS DATE) AS week_end, value FROM s),
g AS (SELECT segment, metric, week_end, sum(value) AS value FROM wk GROUP BY 1, 2, 3),
span AS (SELECT segment, metric, min(week_end) AS a, max(week_end) AS b FROM g GROUP BY 1, 2),
spine AS (SELECT segment, metric, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_end FROM span)
SELECT spine.segment, spine.metric, spine.week_end, coalesce(g.value, 0.0) AS value
FROM spine LEFT JOIN g USING (segment, metric, week_end)
"""

IQR_ANOMALIES = """
WITH d AS (
  SELECT CAST(opened_at AS DATE) AS date, CAST(count(*) AS DOUBLE) AS tickets_opened,
    CAST(count(*) FILTER (WHERE escalated) AS DOUBLE) AS escalations, avg(csat_score) AS csat_score
  FROM support_tickets GROUP BY 1
), s AS (
  SELECT 'tickets_opened' AS metric, date, tickets_opened AS value FROM d
  UNION ALL SELECT 'escalations', date, escalations FROM d
  UNION ALL SELECT 'csat_score', date, csat_score FROM d WHERE csat_score IS NOT NULL
), q AS (
  SELECT metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS med,
    quantile_cont(value, 0.75) AS q3 FROM s GROUP BY 1
), f AS (
  SELECT s.*, med, (value - med) / med * 100 AS dev FROM s JOIN q USING (metric)
  WHERE med <> 0 AND (value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1))
)
SELECT date, metric, 'Support' AS segment, 'IQR Fence' AS method, round_even(value, 2) AS actual,
  round_even(med, 2) AS expected, round_even(dev, 1) AS deviation_pct,
  CASE WHEN abs(dev) >= 40 THEN 'critical' WHEN abs(dev) >= 20 THEN 'warning' ELSE 'info' END AS severity,
  CASE WHEN dev > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM f
"""

REFERENCE_SQL = {
    "zscore_anomalies": ZSCORE_ANOMALIES,
    "weekly_series": WEEKLY_SERIES,
    "iqr_anomalies": IQR_ANOMALIES,
}

ANOMALY_DRIVERS = """
WITH a AS (SELECT customer_id, arg_max(region, extracted_at) AS region FROM accounts GROUP BY 1),
l AS (
  SELECT DISTINCT order_id, line_no, customer_id, CAST(order_ts AS DATE) AS day, category, channel,
    CAST(unit_price AS DECIMAL(18,4)) * quantity * (100 - discount_pct) * 0.01 AS v FROM order_lines
),
x AS (SELECT l.*, region FROM l LEFT JOIN a USING (customer_id)),
t AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day, min(day) AS first FROM x),
s AS (SELECT t.day, first, coalesce(sum(v), 0) AS v FROM t LEFT JOIN x ON t.day = x.day GROUP BY ALL),
e AS (SELECT *, sum(v) OVER (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS before FROM s),
u AS (
  SELECT day AS d, v - before / 30 AS day_gap FROM e
  WHERE day >= first + INTERVAL 30 DAY AND before > 0 AND abs(v * 30 - before) * 10 >= before * 4
),
g AS (
  SELECT d AS day, day_gap,
    concat_ws('+', CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
      CASE WHEN grouping(channel) = 0 THEN 'channel' END) AS level, category, region, channel,
    CAST(coalesce(sum(v) FILTER (WHERE x.day = d), 0) AS DOUBLE) AS actual,
    CAST(coalesce(sum(v) FILTER (WHERE x.day < d), 0) AS DOUBLE) / 30 AS expected
  FROM u JOIN x ON x.day BETWEEN d - 30 AND d
  GROUP BY GROUPING SETS ((d, day_gap, category), (d, day_gap, region), (d, day_gap, channel), (d, day_gap, category, region),
    (d, day_gap, category, channel), (d, day_gap, region, channel), (d, day_gap, category, region, channel))
)
SELECT day, level, category, region, channel, actual, expected, actual - expected AS gap, (actual - expected) / day_gap AS share FROM g
"""

REFERENCE_SQL["anomaly_drivers_run"] = ANOMALY_DRIVERS
