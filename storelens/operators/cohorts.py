"""Cohort retention, by first order month and by signup month.

Orders are reduced to one row per (customer, month) before any
customer-level step, so the cohort assignment (a per-customer minimum) and
the joins touch at most one row per customer and active month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expr import half_even, half_up, month_index, month_start, pct
from storelens.operators.base import orders

MATRIX_OFFSETS = list(range(12))


def customer_months(order_lines: DataFrame) -> DataFrame:
    """Per customer and order month: orders and revenue, with the cohort
    (first order month) and whole months since it."""
    o = orders(order_lines).withColumn("activity_month", month_start("order_date"))
    cm = o.groupBy("customer_id", "activity_month").agg(
        F.count("*").alias("orders_placed"), F.sum("order_value").alias("_rev"))
    first = cm.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    x = cm.join(first, "customer_id")
    return x.withColumn("months_since_first",
                        (month_index("activity_month") - month_index("cohort_month")).cast("int"))


def cohort_activity(order_lines: DataFrame) -> DataFrame:
    x = customer_months(order_lines)
    return x.select("customer_id", "cohort_month", "activity_month", "orders_placed",
                    F.col("_rev").cast("double").alias("monthly_revenue"), "months_since_first")


def first_order_retention(order_lines: DataFrame) -> DataFrame:
    x = customer_months(order_lines)
    g = x.groupBy("cohort_month", "months_since_first").agg(
        F.countDistinct("customer_id").alias("active_users"))
    size = g.where("months_since_first = 0").select(
        "cohort_month", F.col("active_users").alias("cohort_users"))
    return g.join(size, "cohort_month").select(
        "cohort_month", "months_since_first", "active_users", "cohort_users",
        half_up(pct("active_users", "cohort_users"), 2).alias("retention_rate_pct"))


def cohort_revenue(order_lines: DataFrame) -> DataFrame:
    x = customer_months(order_lines)
    g = x.groupBy("cohort_month", "months_since_first").agg(F.sum("_rev").alias("_rev"))
    w = (Window.partitionBy("cohort_month").orderBy("months_since_first")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return g.select("cohort_month", "months_since_first",
                    half_up("_rev", 2).alias("cohort_revenue"),
                    half_up(F.sum("_rev").over(w), 2).alias("cumulative_revenue"))


def signup_retention(order_lines: DataFrame, users: DataFrame) -> DataFrame:
    """Signup-month cohorts. The denominator is the cohort's users active in
    month 0, so a rate can exceed 100. ``users`` carries customer_id and a
    parsed ``signup`` date."""
    u = users.where(F.col("signup").isNotNull()).select("customer_id", "signup")
    cm = (orders(order_lines).select("customer_id", "order_date")
          .groupBy("customer_id", month_start("order_date").alias("m"))
          .agg(F.max("order_date").alias("_last")))
    x = (cm.join(u, "customer_id").where(F.col("_last") >= F.col("signup"))
         .select("customer_id", month_start("signup").alias("cohort"),
                 (month_index("m") - month_index("signup")).cast("int").alias("months_since")))
    g = x.groupBy("cohort", "months_since").agg(F.countDistinct("customer_id").alias("users"))
    size = g.where("months_since = 0").select("cohort", F.col("users").alias("cohort_size"))
    return g.join(size, "cohort", "left").select(
        "cohort", "months_since", "users", "cohort_size",
        half_even(pct("users", "cohort_size"), 1).alias("retention_pct"))


def retention_matrix(retention: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    offsets = offsets or MATRIX_OFFSETS
    p = (retention.where(F.col("months_since").isin(offsets))
         .groupBy("cohort").pivot("months_since", offsets).agg(F.first("retention_pct")))
    full = retention.select("cohort").distinct().join(p, "cohort", "left")
    return full.select("cohort", *[F.col(str(k)).cast("double").alias(f"m{k}") for k in offsets])


def retention_summary(retention: DataFrame) -> DataFrame:
    return retention.agg(
        F.countDistinct("cohort").alias("cohorts"),
        F.avg(F.when(F.col("months_since") == 1, F.col("retention_pct"))).alias("avg_month1_retention"),
        F.avg(F.when(F.col("months_since") == 3, F.col("retention_pct"))).alias("avg_month3_retention"),
    )
