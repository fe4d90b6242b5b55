"""How monthly figures moved after they were first reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.expr import MONEY, growth_pct, line_value, month_start

REPORT_AFTER_DAYS = 1    # days after a month's end at which it is reported


def restated_months(order_lines: DataFrame, campaign_days: DataFrame, after_days: int = REPORT_AFTER_DAYS) -> DataFrame:
    """``measure, month, reported_value, final_value, change_pct, last_arrival``
    for revenue, orders and ad spend.

    The reported value takes only what had arrived ``after_days`` after the
    month's end; a campaign day restated later counts with its earlier report.
    """
    def in_time(arrival: str, month: str = "month") -> Column:
        return F.col(arrival) < F.date_add(F.add_months(month, 1), after_days).cast("timestamp_ntz")

    lines = order_lines.select("order_id", "line_no", month_start("order_ts").alias("month"), line_value().alias("value"), "ingested_at") \
        .groupBy("order_id", "line_no", "month").agg(F.max("value").alias("value"), F.min("ingested_at").alias("at"))
    per_order = lines.groupBy("month", "order_id").agg(
        F.sum("value").alias("value"), F.sum(F.when(in_time("at"), F.col("value"))).alias("early"),
        F.max(in_time("at")).alias("seen"), F.max("at").alias("at"))
    months = per_order.groupBy("month").agg(
        F.sum("value").alias("value"), F.sum("early").alias("early"), F.count("*").cast(MONEY).alias("orders"),
        F.count_if("seen").cast(MONEY).alias("early_orders"), F.max("at").alias("last_arrival"))
    report = F.struct("reported_at", F.coalesce("ad_spend", F.lit(0.0)).alias("spend"))
    days = campaign_days.withColumn("month", month_start("day")).groupBy("campaign_id", "day", "month").agg(
        F.max(report).alias("final"), F.max(F.when(in_time("reported_at"), report)).alias("early"))
    spend = days.groupBy("month").agg(
        F.sum(F.col("early.spend").cast("decimal(28,8)")).alias("reported"), F.sum(F.col("final.spend").cast("decimal(28,8)")).alias("final"),
        F.max("final.reported_at").alias("last_arrival"))
    parts = [months.select(F.lit("revenue").alias("measure"), "month", F.col("early").alias("reported"), F.col("value").alias("final"), "last_arrival"),
             months.select(F.lit("orders").alias("measure"), "month", F.col("early_orders").alias("reported"), F.col("orders").alias("final"), "last_arrival"),
             spend.select(F.lit("ad_spend").alias("measure"), "month", "reported", "final", "last_arrival")]
    value = {f"{c}_value": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("reported", "final")}
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumns(value).select(
        "measure", "month", "reported_value", "final_value", growth_pct("final_value", "reported_value").alias("change_pct"), "last_arrival")
