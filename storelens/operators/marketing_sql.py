"""Reference SQL (DuckDB dialect) for the paid social reports."""

_MONTHS = """
WITH d AS (
  SELECT campaign_id, day, arg_max(platform, reported_at) AS platform,
    coalesce(arg_max(ad_spend, reported_at), 0) AS ad_spend, arg_max(impressions, reported_at) AS impressions,
    arg_max(reach, reported_at) AS reach, arg_max(clicks, reported_at) AS clicks,
    arg_max(conversions, reported_at) AS conversions, arg_max(revenue, reported_at) AS revenue,
    arg_max(engagements, reported_at) AS engagements, arg_max(followers_gained, reported_at) AS followers_gained
  FROM campaign_days GROUP BY campaign_id, day
), m AS (
  SELECT platform, CAST(date_trunc('month', day) AS DATE) AS month, sum(reach) AS reach,
    sum(impressions) AS impressions, sum(engagements) AS engagements,
    sum(followers_gained) AS followers_gained, sum(clicks) AS clicks, sum(conversions) AS conversions,
    CAST(sum(CAST(ad_spend AS DECIMAL(20,2))) AS DOUBLE) AS ad_spend,
    CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS revenue
  FROM d GROUP BY 1, 2
)
"""

PLATFORM_MONTHS = _MONTHS + """
SELECT *, round_even(engagements * 100.0 / nullif(reach, 0), 2) AS engagement_rate,
  round_even(CASE WHEN ad_spend = 0 THEN 0 ELSE revenue / ad_spend END, 2) AS roas,
  round_even(ad_spend / nullif(impressions, 0) * 1000, 2) AS cpm,
  round_even(ad_spend / greatest(clicks, 1), 2) AS cpc,
  round_even(ad_spend / greatest(conversions, 1), 2) AS cost_per_conversion
FROM m
"""

PLATFORM_TRENDS = _MONTHS + """
SELECT month, platform, reach, engagements,
  round_even(engagements * 100.0 / nullif(reach, 0), 2) AS engagement_rate FROM m
"""

PLATFORM_WINNERS = _MONTHS + """
, k AS (SELECT platform, round_even(ad_spend / nullif(impressions, 0) * 1000, 2) AS cpm,
          round_even(CASE WHEN ad_spend = 0 THEN 0 ELSE revenue / ad_spend END, 2) AS roas FROM m),
g AS (SELECT platform, round_even(avg(cpm), 2) AS avg_cpm, round_even(avg(roas), 2) AS avg_roas
      FROM k GROUP BY 1)
SELECT platform, avg_cpm, avg_roas,
  CASE WHEN avg_cpm < 8 THEN 'green' WHEN avg_cpm < 12 THEN 'amber' WHEN avg_cpm IS NOT NULL THEN 'red' END
    AS cpm_band,
  avg_roas > 1 AS above_break_even
FROM g
"""

REFERENCE_SQL = {
    "platform_months": PLATFORM_MONTHS,
    "platform_trends": PLATFORM_TRENDS,
    "platform_winners": PLATFORM_WINNERS,
}

PLATFORM_SUMMARY = """
WITH k AS (""" + PLATFORM_MONTHS + """)
SELECT platform, sum(reach) AS total_reach, sum(engagements) AS total_engagements,
  sum(followers_gained) AS total_followers,
  CAST(sum(CAST(ad_spend AS DECIMAL(28,8))) AS DOUBLE) AS total_spend,
  CAST(sum(CAST(revenue AS DECIMAL(28,8))) AS DOUBLE) AS total_revenue,
  round_even(avg(engagement_rate), 2) AS avg_eng_rate, round_even(avg(roas), 2) AS avg_roas,
  round_even(avg(cpm), 2) AS avg_cpm,
  round_even(sum(reach) / nullif(CAST(sum(CAST(ad_spend AS DECIMAL(28,8))) AS DOUBLE), 0), 2) AS reach_per_dollar,
  round_even(sum(engagements) / nullif(CAST(sum(CAST(ad_spend AS DECIMAL(28,8))) AS DOUBLE), 0), 2)
    AS engagement_per_dollar,
  round_even(sum(followers_gained) / nullif(CAST(sum(CAST(ad_spend AS DECIMAL(28,8))) AS DOUBLE), 0), 2)
    AS follower_per_dollar
FROM k GROUP BY platform
"""

PLATFORM_LEADERS = "WITH s AS (" + PLATFORM_SUMMARY + """),
m AS (
  SELECT 'avg_eng_rate' AS metric, platform, avg_eng_rate AS value, -avg_eng_rate AS place FROM s
  UNION ALL SELECT 'avg_roas', platform, avg_roas, -avg_roas FROM s
  UNION ALL SELECT 'reach_per_dollar', platform, reach_per_dollar, -reach_per_dollar FROM s
  UNION ALL SELECT 'follower_per_dollar', platform, follower_per_dollar, -follower_per_dollar FROM s
  UNION ALL SELECT 'avg_cpm', platform, avg_cpm, avg_cpm FROM s
)
SELECT metric, platform, value FROM m
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY place NULLS LAST, platform) = 1
"""

REFERENCE_SQL["platform_leaders"] = PLATFORM_LEADERS
REFERENCE_SQL["platform_summary"] = PLATFORM_SUMMARY
