"""Engagement study and descriptive statistics over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import stats
from storelens.operators.base import latest_accounts
from storelens.plans.sources import Sources
from storelens.sources.tables import stored


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).social_posts


def engagement_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return stats.engagement_by_platform(_posts(spark, root))


def best_posting_choices(spark: SparkSession, root: str) -> DataFrame:
    return stats.best_posting_choices(_posts(spark, root))


def day_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.day_hour_matrix(_posts(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.post_correlations(_posts(spark, root))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(_posts(spark, root), stats.HISTOGRAM_COLUMNS, 40)


def density_curve(spark: SparkSession, root: str) -> DataFrame:
    return stats.density_curve(_posts(spark, root), "likes", 200)


def engagement_eda_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the side tables of the study, then return per-post rates."""
    posts = _posts(spark, root)
    for name, df in [("engagement_by_platform", stats.engagement_by_platform(posts)),
                     ("day_hour_matrix", stats.day_hour_matrix(posts)),
                     ("correlation_matrix", stats.post_correlations(posts)),
                     ("best_posting_choices", stats.best_posting_choices(posts)),
                     ("histograms", stats.histogram(posts, stats.HISTOGRAM_COLUMNS, 40))]:
        stored(df, root, "engagement", name)
    return stats.post_engagement(posts)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    acc = latest_accounts(Sources(spark, root).accounts, ["support_calls", "churned"])
    return stats.box_stats(acc, "support_calls", "churned")


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.column_summary(Sources(spark, root).players, "market_value_m")


def polynomial_trend(spark: SparkSession, root: str) -> DataFrame:
    return stats.polynomial_trend(Sources(spark, root).players, "age", "market_value_m", 100)


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_value_quantiles(Sources(spark, root).order_lines)


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_monthly_active_customers(Sources(spark, root).order_lines)
