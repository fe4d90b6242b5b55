"""Paid social scorecard jobs over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import marketing
from storelens.plans.sources import Sources
from storelens.sources.tables import stored


def _months(spark: SparkSession, root: str) -> DataFrame:
    return marketing.platform_months(Sources(spark, root).campaign_days)


def platform_months(spark: SparkSession, root: str) -> DataFrame:
    return _months(spark, root)


def platform_summary(spark: SparkSession, root: str) -> DataFrame:
    return marketing.platform_summary(_months(spark, root))


def platform_leaders(spark: SparkSession, root: str) -> DataFrame:
    return marketing.platform_leaders(platform_summary(spark, root))


def composite_score(spark: SparkSession, root: str) -> DataFrame:
    return marketing.composite_score(marketing.platform_summary(_months(spark, root)))


def budget_allocation(spark: SparkSession, root: str) -> DataFrame:
    return composite_score(spark, root).select(
        "rank", "platform", "platform_score", "budget_allocation_pct", "recommended_budget")


def platform_trends(spark: SparkSession, root: str) -> DataFrame:
    return marketing.platform_trends(Sources(spark, root).campaign_days)


def content_matrix(spark: SparkSession, root: str) -> DataFrame:
    return marketing.content_matrix(Sources(spark, root).social_posts)


def platform_winners(spark: SparkSession, root: str) -> DataFrame:
    return marketing.platform_winners(_months(spark, root))


def platform_scorecard_run(spark: SparkSession, root: str) -> DataFrame:
    """Write monthly results, the summary, trends and verdicts; return the
    scorecard with each platform's budget."""
    months = stored(_months(spark, root), root, "marketing", "platform_months")
    summary = marketing.platform_summary(months)
    stored(summary, root, "marketing", "platform_summary")
    stored(marketing.platform_trends(Sources(spark, root).campaign_days), root, "marketing", "platform_trends")
    stored(marketing.platform_winners(months), root, "marketing", "platform_winners")
    return marketing.composite_score(summary)
