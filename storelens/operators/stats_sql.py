"""Reference SQL (DuckDB dialect) for the engagement and descriptive statistics."""

_POSTS = """
WITH p AS (
  SELECT *, round_even(CASE WHEN reach <> 0
      THEN CAST(likes + comments + shares AS DECIMAL(38,0)) * 100 / reach END, 2) AS engagement_rate
  FROM social_posts
)
"""

ENGAGEMENT_BY_PLATFORM = _POSTS + """
, g AS (
  SELECT 'platform' AS dimension, platform AS value, count(*) AS posts,
    avg(engagement_rate) AS avg_engagement_rate, avg(reach) AS avg_reach FROM p GROUP BY platform
  UNION ALL
  SELECT 'post_type', post_type, count(*), avg(engagement_rate), CAST(NULL AS DOUBLE) FROM p GROUP BY post_type
)
SELECT *, CAST(row_number() OVER (PARTITION BY dimension
    ORDER BY avg_engagement_rate DESC NULLS LAST, value) AS INTEGER) AS rank_in_dimension
FROM g
"""

CONTENT_MATRIX = _POSTS + """
, g AS (SELECT platform, post_type, count(*) AS posts, avg(engagement_rate) AS avg_engagement_rate
        FROM p GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY platform ORDER BY avg_engagement_rate DESC NULLS LAST, post_type) <= 3
  AS is_recommended
FROM g
"""

COLUMN_SUMMARY = """
SELECT count(market_value_m) AS count, avg(market_value_m) AS mean, median(market_value_m) AS median,
  min(market_value_m) AS min, max(market_value_m) AS max
FROM players
"""

BOX_STATS = """
WITH a AS (SELECT customer_id, arg_max(support_calls, extracted_at) AS v, arg_max(churned, extracted_at) AS churned
           FROM accounts GROUP BY 1),
q AS (SELECT churned, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM a WHERE v IS NOT NULL GROUP BY 1),
j AS (SELECT a.churned, CAST(v AS DOUBLE) AS v, q1 AS lo_q, q3 AS hi_q, q3 - q1 AS spread
      FROM a JOIN q USING (churned) WHERE v IS NOT NULL)
SELECT q.churned, n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(v) FILTER (WHERE v >= lo_q - 1.5 * spread) AS lower_whisker,
  max(v) FILTER (WHERE v <= hi_q + 1.5 * spread) AS upper_whisker,
  count(*) FILTER (WHERE v < lo_q - 1.5 * spread OR v > hi_q + 1.5 * spread) AS outliers
FROM q JOIN j USING (churned) GROUP BY q.churned, n, q.q1, q.median, q.q3
"""

REFERENCE_SQL = {
    "engagement_by_platform": ENGAGEMENT_BY_PLATFORM,
    "content_matrix": CONTENT_MATRIX,
    "column_summary": COLUMN_SUMMARY,
    "box_stats": BOX_STATS,
}

BEST_POSTING_CHOICES = _POSTS + """
, g AS (
  SELECT 'platform' AS dimension, platform AS value, 0 AS hour, avg(engagement_rate) AS rate FROM p GROUP BY ALL
  UNION ALL SELECT 'post_type', post_type, 0, avg(engagement_rate) FROM p GROUP BY ALL
  UNION ALL SELECT 'day_posted', day_posted, 0, avg(engagement_rate) FROM p GROUP BY ALL
  UNION ALL SELECT 'hour_posted', CAST(hour_posted AS VARCHAR), hour_posted, avg(engagement_rate) FROM p GROUP BY ALL
)
SELECT dimension, value AS best_value, rate AS avg_engagement_rate FROM g WHERE rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY rate DESC, hour, value) = 1
"""

DAY_HOUR_MATRIX = _POSTS + """
, d AS (SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day_posted,
          unnest(range(1, 8)) AS day_order)
SELECT day_posted, CAST(day_order AS INTEGER) AS day_order, """ + ", ".join(
    f"avg(engagement_rate) FILTER (WHERE hour_posted = {h}) AS h{h}" for h in range(24)) + """
FROM p JOIN d USING (day_posted) GROUP BY ALL
"""

LEAGUE_SUMMARY = """
SELECT league, count(*) AS players, round_even(avg(market_value_m), 2) AS avg_value, round_even(sum(market_value_m), 2) AS total_value,
  CAST(row_number() OVER (ORDER BY round_even(avg(market_value_m), 2) DESC NULLS LAST, league) AS INTEGER) AS value_rank
FROM players GROUP BY league
"""

LABEL_ENCODE = "WITH v AS (" + " UNION ".join(
    f"SELECT '{table}.{column}' AS source_column, {column} AS value FROM {table} WHERE {column} IS NOT NULL"
    for table, columns in (("accounts", ("plan", "region", "acquisition_channel")),
                           ("players", ("position", "league", "nationality", "preferred_foot"))) for column in columns) + """)
SELECT source_column, value, CAST(row_number() OVER (PARTITION BY source_column ORDER BY value) - 1 AS INTEGER) AS code FROM v
"""

REFERENCE_SQL |= {"best_posting_choices": BEST_POSTING_CHOICES, "day_hour_matrix": DAY_HOUR_MATRIX,
                  "league_summary": LEAGUE_SUMMARY, "label_encode": LABEL_ENCODE}
