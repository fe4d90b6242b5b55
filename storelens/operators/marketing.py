"""Paid and organic social scorecard.

Campaign results may be restated; every report first keeps the latest
report per (campaign, day), a single hash aggregate with ``max_by``. The
platform-level tables are tiny (platforms x months), so their ranks and
scaling run on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expr import half_even, month_start, pct, ratio

# Composite score weights over min-max scaled platform metrics.
SCORE_WEIGHTS = {
    "avg_eng_rate": 0.25,
    "total_reach": 0.20,
    "avg_roas": 0.20,
    "reach_per_dollar": 0.15,
    "engagement_per_dollar": 0.10,
    "total_followers": 0.10,
}
MONTHLY_BUDGET = 50000.0
# Cost-per-mille bands: green below 8, amber below 12, else red; ROAS break-even is 1.
CPM_GREEN, CPM_AMBER, BREAK_EVEN_ROAS = 8.0, 12.0, 1.0


def latest_reports(campaign_days: DataFrame) -> DataFrame:
    cols = [c for c in campaign_days.columns if c not in ("campaign_id", "day")]
    latest = (campaign_days.groupBy("campaign_id", "day")
              .agg(F.max_by(F.struct(*cols), "reported_at").alias("r"))
              .select("campaign_id", "day", "r.*"))
    return latest.withColumn("ad_spend", F.coalesce("ad_spend", F.lit(0.0)))


def ad_metrics(df: DataFrame) -> DataFrame:
    """Engagement rate, ROAS, CPM, CPC and cost per conversion, half to even."""
    spend = F.col("ad_spend")
    return df.withColumns({
        "engagement_rate": half_even(pct("engagements", "reach"), 2),
        "roas": half_even(F.when(spend == 0, F.lit(0.0)).otherwise(ratio("revenue", spend)), 2),
        "cpm": half_even(ratio(spend, "impressions") * 1000, 2),
        "cpc": half_even(ratio(spend, F.greatest(F.col("clicks"), F.lit(1))), 2),
        "cost_per_conversion": half_even(ratio(spend, F.greatest(F.col("conversions"), F.lit(1))), 2),
    })


def platform_months(campaign_days: DataFrame) -> DataFrame:
    d = latest_reports(campaign_days)
    g = d.groupBy("platform", month_start("day").alias("month")).agg(
        *[F.sum(c).cast("long").alias(c) for c in ["reach", "impressions", "engagements",
                                                   "followers_gained", "clicks", "conversions"]],
        F.sum(F.col("ad_spend").cast("decimal(28,8)")).cast("double").alias("ad_spend"),
        F.sum(F.col("revenue").cast("decimal(28,8)")).cast("double").alias("revenue"))
    return ad_metrics(g)


def platform_summary(months: DataFrame) -> DataFrame:
    g = months.groupBy("platform").agg(
        F.sum("reach").alias("total_reach"), F.sum("engagements").alias("total_engagements"),
        F.sum("followers_gained").alias("total_followers"),
        F.sum(F.col("ad_spend").cast("decimal(28,8)")).cast("double").alias("total_spend"),
        F.sum(F.col("revenue").cast("decimal(28,8)")).cast("double").alias("total_revenue"),
        half_even(F.avg("engagement_rate"), 2).alias("avg_eng_rate"),
        half_even(F.avg("roas"), 2).alias("avg_roas"),
        half_even(F.avg("cpm"), 2).alias("avg_cpm"))
    return g.withColumns({
        "reach_per_dollar": half_even(ratio("total_reach", "total_spend"), 2),
        "engagement_per_dollar": half_even(ratio("total_engagements", "total_spend"), 2),
        "follower_per_dollar": half_even(ratio("total_followers", "total_spend"), 2),
    })


# Measures on which one platform leads, and whether the highest value does.
LEADING_MEASURES = {"avg_eng_rate": True, "avg_roas": True, "reach_per_dollar": True, "follower_per_dollar": True, "avg_cpm": False}


def platform_leaders(summary: DataFrame) -> DataFrame:
    """The best platform per measure; ties go to the alphabetically first, and
    a platform without a value never leads."""
    values = summary.select("platform", F.explode(F.array(*(
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("value"), (-F.col(name) if highest else F.col(name)).alias("place"))
        for name, highest in LEADING_MEASURES.items()))).alias("m")).select("platform", "m.*")
    order = F.when(F.col("value").isNotNull(), F.struct("place", "platform"))
    return values.groupBy("metric").agg(F.min_by("platform", order).alias("platform"), F.min_by("value", order).alias("value"))



def minmax_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - min) / (max - min) per column over all rows; a constant column gives 0."""
    w = Window.partitionBy()
    out = df
    for c in cols:
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        out = out.withColumn(f"{c}_scaled",
                             F.coalesce(F.try_divide(F.col(c) - lo, hi - lo), F.lit(0.0)))
    return out


def composite_score(summary: DataFrame, weights: dict[str, float] | None = None,
                    budget: float = MONTHLY_BUDGET) -> DataFrame:
    """Weighted 0-10 score (weighted sum rounded to 3 places, times 10,
    rounded to 2), strict rank 1..n, and the budget share it earns."""
    weights = weights or SCORE_WEIGHTS
    x = minmax_scale(summary, list(weights))
    raw = sum((F.col(f"{c}_scaled") * w for c, w in weights.items()), F.lit(0.0))
    x = x.withColumn("platform_score", half_even(half_even(raw, 3) * 10, 2))
    x = x.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("platform_score").desc(), F.col("platform"))))
    return allocate_budget(x, budget).select(
        "rank", "platform", "platform_score", *weights.keys(),
        *[f"{c}_scaled" for c in weights], "budget_allocation_pct", "recommended_budget")


def allocate_budget(scores: DataFrame, budget: float = MONTHLY_BUDGET) -> DataFrame:
    """Share of the total score rounded to 1 place, and the budget from that
    rounded share rounded to whole units (no remainder fix-up)."""
    total = F.sum("platform_score").over(Window.partitionBy())
    share = half_even(pct("platform_score", total), 1)
    return (scores.withColumn("budget_allocation_pct", share)
            .withColumn("recommended_budget",
                        half_even(F.col("budget_allocation_pct") / 100 * budget, 0)))


def platform_trends(campaign_days: DataFrame) -> DataFrame:
    d = latest_reports(campaign_days)
    g = d.groupBy(month_start("day").alias("month"), "platform").agg(
        F.sum("reach").cast("long").alias("reach"), F.sum("engagements").cast("long").alias("engagements"))
    return g.withColumn("engagement_rate", half_even(pct("engagements", "reach"), 2))


def content_matrix(posts: DataFrame, top: int = 3) -> DataFrame:
    from storelens.operators.stats import with_engagement

    g = with_engagement(posts).groupBy("platform", "post_type").agg(
        F.count("*").alias("posts"), F.avg("engagement_rate").alias("avg_engagement_rate"))
    w = Window.partitionBy("platform").orderBy(F.col("avg_engagement_rate").desc_nulls_last(),
                                               F.col("post_type"))
    return g.withColumn("is_recommended", F.row_number().over(w) <= top)


def platform_winners(months: DataFrame) -> DataFrame:
    g = months.groupBy("platform").agg(half_even(F.avg("cpm"), 2).alias("avg_cpm"),
                                       half_even(F.avg("roas"), 2).alias("avg_roas"))
    cpm = F.col("avg_cpm")
    return g.select("platform", "avg_cpm", "avg_roas",
                    F.when(cpm < CPM_GREEN, "green").when(cpm < CPM_AMBER, "amber")
                    .when(cpm.isNotNull(), "red").alias("cpm_band"),
                    (F.col("avg_roas") > BREAK_EVEN_ROAS).alias("above_break_even"))
