"""What customers cost to win, and one profile per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.expr import MONEY, flag, line_value, pct, ratio, status_is
from storelens.operators.base import distinct_lines, orders
from storelens.operators.joins import spread_join
from storelens.operators.marketing import latest_reports

# Lifetime value over acquisition cost: green from 3, amber from 2.
HEALTHY_RATIO, FAIR_RATIO = 3, 2


def won_customers(order_lines: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """``customer_id, campaign_id, first_order_ts``: the campaign of each
    customer's last ad click before the first order.

    Clicks without customer or campaign don't count; of clicks at one moment
    the one with the highest id does. Customers who never clicked before they
    ordered are absent.
    """
    first = order_lines.groupBy("customer_id").agg(F.min("order_ts").alias("first_order_ts"))
    clicks = ad_clicks.where("customer_id is not null and campaign_id is not null") \
        .select("customer_id", "campaign_id", "click_id", "clicked_at")
    before = spread_join(clicks, first, "customer_id", ["click_id"]).where("clicked_at < first_order_ts")
    return before.groupBy("customer_id").agg(
        F.max_by("campaign_id", F.struct("clicked_at", "click_id")).alias("campaign_id"),
        F.min("first_order_ts").alias("first_order_ts"))


def acquisition_cost(won: DataFrame, order_lines: DataFrame, campaign_days: DataFrame) -> DataFrame:
    """Per campaign: spend, customers won and cost of each, the value of their
    completed orders, and a health band for value over cost."""
    spent = orders(order_lines).where(status_is("status", "completed")) \
        .groupBy("customer_id").agg(F.sum("order_value").alias("_revenue"))
    gained = won.join(spent, "customer_id", "left").groupBy("campaign_id").agg(
        F.count("*").alias("customers_won"), F.sum("_revenue").alias("_revenue"))
    days = latest_reports(campaign_days.select("campaign_id", "day", "platform", "ad_spend", "reported_at"))
    campaigns = days.groupBy("campaign_id").agg(
        F.max_by("platform", "day").alias("platform"),
        F.sum(F.col("ad_spend").cast("decimal(28,8)")).cast("double").alias("_spend"))
    both = campaigns.join(gained, "campaign_id", "full").select(
        "campaign_id", "platform", F.coalesce("_spend", F.lit(0.0)).alias("ad_spend"),
        F.coalesce("customers_won", F.lit(0)).cast("long").alias("customers_won"),
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    ltv_cac = F.col("ltv_cac")
    return both.withColumn("cac", ratio("ad_spend", "customers_won")) \
        .withColumn("ltv", ratio("revenue", "customers_won")) \
        .withColumn("ltv_cac", ratio("ltv", "cac")) \
        .withColumn("health", F.when(ltv_cac >= HEALTHY_RATIO, "green").when(ltv_cac >= FAIR_RATIO, "amber")
                    .when(ltv_cac.isNotNull(), "red")) \
        .select("campaign_id", "platform", "ad_spend", "customers_won", "cac", "revenue", "ltv", "ltv_cac", "health")


def customer_profile(accounts: DataFrame, order_lines: DataFrame, support_tickets: DataFrame,
                     nps_responses: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """One row per customer seen anywhere, from one aggregate over all sources.

    Each source gives rows with its own measures and nulls for the others; their
    union is reduced once. A customer with very many orders or sessions is
    reduced within each task first.
    """
    lines = distinct_lines(order_lines, ["customer_id", "order_ts", "quantity", "unit_price", "discount_pct", "status"])
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.sum(line_value()).alias("spent"), F.max("order_ts").cast("date").alias("order_date"),
        F.count("*").alias("lines"), F.sum(flag(status_is("status", "returned"))).alias("returned"))
    valid = F.col("score").between(0, 10)
    parts = [
        accounts.select("customer_id", F.struct("extracted_at", "plan", "region").alias("account")),
        per_order.select("customer_id", F.lit(1).alias("orders"), "spent", "order_date", "lines", "returned"),
        support_tickets.select("customer_id", "ticket_id", "resolved_at", "csat_score").distinct().select(
            "customer_id", F.lit(1).alias("tickets"), flag(F.col("resolved_at").isNull()).alias("open"), "csat_score"),
        nps_responses.where(valid).select("customer_id", F.struct("submitted_at", "response_id", "score").alias("answer")),
        nps_responses.select("customer_id").distinct(),
        web_sessions.groupBy(F.col("user_id").alias("customer_id"), "session_id").agg(F.max("session_date").alias("session_date"))
        .select("customer_id", F.lit(1).alias("sessions"), "session_date"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return rows.where("customer_id is not null").groupBy("customer_id").agg(
        F.max("account").alias("_account"), total("orders").alias("total_orders"),
        F.coalesce(F.sum("spent"), F.lit(0).cast(MONEY)).cast("double").alias("total_spent"),
        F.max("order_date").alias("last_order_date"), pct(F.sum("returned"), F.sum("lines")).alias("return_rate_pct"),
        total("tickets").alias("tickets"), total("open").alias("open_tickets"), F.avg("csat_score").alias("avg_csat"),
        F.max("answer").alias("_answer"), total("sessions").alias("sessions"), F.max("session_date").alias("last_session_date")) \
        .select("customer_id", "_account.plan", "_account.region", "total_orders", "total_spent", "last_order_date",
                "return_rate_pct", "tickets", "open_tickets", "avg_csat", F.col("_answer.score").alias("last_nps_score"),
                "sessions", "last_session_date")
