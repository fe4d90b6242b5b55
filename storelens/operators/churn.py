"""Customer churn: inactivity flags, segment views and a rule-based score.

The flag table is one row per ordering customer. It is built by reducing
order lines to orders and then to customers (hash aggregates with map-side
partial aggregation) before the join to the account extract, so a customer
that holds a large share of all lines reaches the join as a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storelens.functions.expr import (half_up, label_order, month_start, ordered_buckets,
                                      parse_loose_date, pct, right_closed_bins)
from storelens.operators.base import orders

TENURE_BUCKETS = ["0-6 months", "7-12 months", "13-24 months", "25-36 months", "36+ months"]
TENURE_BOUNDS = [6, 12, 24, 36]
# Observed-churn tenure bins: (0,6], (6,12], (12,24], (24,36], (36,60].
SNAPSHOT_TENURE_EDGES = [0, 6, 12, 24, 36, 60]
SNAPSHOT_TENURE_LABELS = ["0-6m", "7-12m", "13-24m", "25-36m", "37-60m"]

# Rule score in hundredths: (condition column, points).
RISK_RULES = [
    ("tenure_months < 12", 30),
    ("support_calls > 7", 25),
    ("late_payments > 3", 25),
    ("plan = 'Basic'", 10),
    ("complaints_6m > 2", 10),
]
HIGH_RISK, MEDIUM_RISK = 0.60, 0.30


def churn_flags(order_lines: DataFrame, accounts_latest: DataFrame,
                as_of: dt.date = dt.date(2025, 1, 1), inactive_days: int = 90) -> DataFrame:
    per_customer = orders(order_lines, empty_value_as_zero=False).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("total_orders"),
        F.sum("order_value").cast("double").alias("total_spent"),
        F.avg("order_value").cast("double").alias("avg_order_value"),
    )
    acc = accounts_latest.select("customer_id", "plan", "region", "signup_date")
    x = per_customer.join(acc, "customer_id")
    signup = parse_loose_date("signup_date")
    days = F.datediff(F.lit(as_of), F.col("last_order_date"))
    return x.select(
        "customer_id", "last_order_date", "total_orders", "total_spent", "avg_order_value",
        days.alias("days_since_last_order"), "plan", "region", signup.alias("signup_date"),
        (F.datediff(F.lit(as_of), signup) / F.lit(30.0)).alias("tenure_months"),
        F.when(days > inactive_days, 1).otherwise(0).alias("is_churned"),
    )


def segment_churn(flags: DataFrame) -> DataFrame:
    g = flags.groupBy("plan", "region").agg(
        F.count("*").alias("total_customers"), F.sum("is_churned").cast("long").alias("churned"),
        F.avg("total_spent").alias("_spend"), F.avg("tenure_months").alias("_tenure"))
    return g.select("plan", "region", "total_customers", "churned",
                    half_up(pct("churned", "total_customers"), 2).alias("churn_rate_pct"),
                    half_up("_spend", 2).alias("avg_cltv"),
                    half_up("_tenure", 1).alias("avg_tenure_months"))


def tenure_churn(flags: DataFrame) -> DataFrame:
    b = ordered_buckets("tenure_months", TENURE_BOUNDS, TENURE_BUCKETS)
    g = flags.groupBy(b.alias("tenure_bucket")).agg(
        F.count("*").alias("customers"), F.sum("is_churned").cast("long").alias("churned"))
    return g.select("tenure_bucket", label_order("tenure_bucket", TENURE_BUCKETS).alias("bucket_order"),
                    "customers", "churned",
                    half_up(pct("churned", "customers"), 2).alias("churn_rate_pct"))


def monthly_churn(flags: DataFrame) -> DataFrame:
    g = flags.groupBy(month_start("last_order_date").alias("month")).agg(
        F.count("*").alias("customers_at_risk"),
        F.sum("is_churned").cast("long").alias("churned_count"))
    rate = pct("churned_count", "customers_at_risk")
    w = Window.orderBy("month").rowsBetween(-2, Window.currentRow)
    return g.select("month", "customers_at_risk", "churned_count",
                    half_up(rate, 2).alias("churn_rate_pct"),
                    half_up(F.avg(rate).over(w), 2).alias("rolling_3m_churn"))


def churn_risk_score(flags: DataFrame, accounts_latest: DataFrame,
                     rules: list[tuple[str, int]] | None = None) -> DataFrame:
    """Sum of rule points (in hundredths, so the score is an exact decimal)."""
    rules = rules or RISK_RULES
    acc = accounts_latest.select("customer_id", "support_calls", "late_payments", "complaints_6m")
    x = flags.join(acc, "customer_id")
    points = sum((F.when(F.expr(cond), F.lit(p)).otherwise(F.lit(0)) for cond, p in rules),
                 F.lit(0))
    score = (points.cast(DecimalType(5, 0)) / F.lit(100)).cast(DecimalType(3, 2))
    x = x.withColumn("churn_score", score)
    seg = (F.when(F.col("churn_score") >= HIGH_RISK, "High Risk")
           .when(F.col("churn_score") >= MEDIUM_RISK, "Medium Risk").otherwise("Low Risk"))
    return x.select("customer_id", "plan", "region", "tenure_months", "days_since_last_order",
                    "total_orders", "total_spent", "support_calls", "late_payments",
                    "complaints_6m", "churn_score", seg.alias("risk_segment"))


def retention_worklist(scored: DataFrame) -> DataFrame:
    """High and Medium risk rows ranked by score.

    The rank is 1 + the number of kept rows with a higher score. Scores take
    at most 2^len(rules) values, so the ranks are computed on the per-score
    counts and joined back through a broadcast of that tiny table; no task
    ever sorts all customers.
    """
    kept = scored.where(F.col("risk_segment").isin("High Risk", "Medium Risk"))
    counts = kept.groupBy("churn_score").agg(F.count("*").alias("_n"))
    higher = F.sum("_n").over(Window.orderBy(F.col("churn_score").desc())
                              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select("churn_score", (F.coalesce(higher, F.lit(0)) + 1).cast("int")
                          .alias("risk_rank"))
    return kept.join(F.broadcast(ranks), "churn_score").select(
        "customer_id", "plan", "region", "tenure_months", "days_since_last_order",
        "support_calls", "late_payments", "churn_score", "risk_segment", "risk_rank")


def churn_rate_by(accounts_latest: DataFrame) -> DataFrame:
    """Observed churn rate overall and per plan, tenure bin, late payments
    and region, in one pass over the snapshot."""
    tags = F.array(
        F.struct(F.lit("overall").alias("d"), F.lit("all").alias("v")),
        F.struct(F.lit("plan").alias("d"), F.col("plan").alias("v")),
        F.struct(F.lit("tenure_bin").alias("d"),
                 right_closed_bins("tenure_months", SNAPSHOT_TENURE_EDGES,
                                   SNAPSHOT_TENURE_LABELS).alias("v")),
        F.struct(F.lit("late_payments").alias("d"),
                 F.col("late_payments").cast("string").alias("v")),
        F.struct(F.lit("region").alias("d"), F.col("region").alias("v")),
    )
    g = (accounts_latest.select(F.explode(tags).alias("t"), "churned")
         .where(F.col("t.v").isNotNull())
         .groupBy(F.col("t.d").alias("dimension"), F.col("t.v").alias("value"))
         .agg(F.count("*").alias("customers"), F.sum("churned").cast("long").alias("churned"),
              (F.avg("churned") * 100).alias("churn_rate_pct")))
    return g


def churn_headline(accounts_latest: DataFrame) -> DataFrame:
    """One row: customers, churned, overall, Basic and Premium rates, worst region."""
    a = accounts_latest
    head = a.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("churned") == 1).alias("churned"),
        (F.avg("churned") * 100).alias("churn_rate_pct"),
        (F.avg(F.when(F.col("plan") == "Basic", F.col("churned"))) * 100).alias("basic_rate_pct"),
        (F.avg(F.when(F.col("plan") == "Premium", F.col("churned"))) * 100)
        .alias("premium_rate_pct"),
    )
    worst = (a.where(F.col("region").isNotNull()).groupBy("region")
             .agg(F.avg("churned").alias("r"))
             .agg(F.min_by("region", F.struct(-F.col("r"), F.col("region"))).alias("worst_region")))
    return head.crossJoin(F.broadcast(worst))
