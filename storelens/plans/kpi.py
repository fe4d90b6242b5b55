"""KPI jobs over the raw sources in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.expr import month_start, ratio, status_is
from storelens.operators import kpi
from storelens.operators.base import orders
from storelens.operators.restated import restated_months
from storelens.plans.sources import Sources
from storelens.sources.tables import stored


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return kpi.monthly_revenue_growth(Sources(spark, root).order_lines)


def acquisition_and_churn(spark: SparkSession, root: str) -> DataFrame:
    return kpi.acquisition_and_churn(Sources(spark, root).order_lines)


def product_kpis(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return kpi.product_kpis(s.order_lines, s.catalog)


def nps_monthly(spark: SparkSession, root: str) -> DataFrame:
    return kpi.nps_monthly(Sources(spark, root).nps_responses)


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row per month: completed revenue, new customers, order value,
    churn, NPS and lifetime value over acquisition cost.

    Acquisition cost is the month's paid spend per new customer; lifetime
    value is the month's completed revenue per active customer.
    """
    s = Sources(spark, root)
    o = orders(s.order_lines)
    done = (o.where(status_is("status", "completed"))
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.sum("order_value").cast("double").alias("revenue"),
                 F.avg("order_value").cast("double").alias("avg_order_value")))
    acq = kpi.acquisition_and_churn(s.order_lines).select(
        "month", "active_count", "new_customers", "churn_rate_pct")
    nps = kpi.nps_monthly(s.nps_responses).select(F.col("survey_month").alias("month"),
                                                  "nps_score")
    spend = (s.campaign_days.groupBy("campaign_id", "day")
             .agg(F.max_by("ad_spend", "reported_at").alias("ad_spend"))
             .groupBy(month_start("day").alias("month"))
             .agg(F.sum(F.coalesce("ad_spend", F.lit(0.0))).alias("ad_spend")))
    m = acq.join(done, "month", "left").join(nps, "month", "left").join(spend, "month", "left")
    cltv = ratio("revenue", "active_count")
    cac = ratio("ad_spend", F.nullif("new_customers", F.lit(0)))
    return m.select("month", "revenue", "new_customers", "avg_order_value", "churn_rate_pct",
                    "nps_score", ratio(cltv, cac).alias("cltv_cac_ratio"))


def restated_months_run(spark: SparkSession, root: str) -> DataFrame:
    """Store and return how far each month moved after its report."""
    s = Sources(spark, root)
    return stored(restated_months(s.order_lines, s.campaign_days), root, "kpi", "restated_months")


def kpi_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard of the latest month against the one before, with health
    bands of the latest month attached to every metric row."""
    monthly = monthly_kpis(spark, root).cache()
    card = kpi.kpi_scorecard(monthly)
    latest = monthly.orderBy(F.col("month").desc()).limit(1)
    health = kpi.kpi_health(latest)
    return card.crossJoin(F.broadcast(health.select("month_label", "cltv_cac_band",
                                                    "churn_band", "nps_at_benchmark")))
