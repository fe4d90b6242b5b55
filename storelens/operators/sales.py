"""Sales dashboard measures and breakdowns.

Per-line measures are rounded half to even, each from the already rounded
earlier value, in exact decimal arithmetic. Breakdowns for several
dimensions are computed in one pass by tagging each line with its
(dimension, value) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storelens.functions.expr import gross_value, line_value, month_label, quarter_label
from storelens.operators.base import distinct_lines
from storelens.operators.joins import spread_join

D2 = DecimalType(20, 2)
BREAKDOWN_DIMENSIONS = ["month", "category", "channel", "region", "quarter"]


def sales_measures(order_lines: DataFrame, accounts_latest: DataFrame) -> DataFrame:
    lines = distinct_lines(order_lines, ["order_ts", "category", "customer_id", "channel",
                                         "sales_rep", "quantity", "unit_price", "unit_cost",
                                         "discount_pct"])
    x = spread_join(lines, accounts_latest.select("customer_id", "region"), "customer_id", ["order_id", "line_no"],
                    "left", order_lines)
    revenue = F.bround(line_value(), 2).cast(D2)
    cost = F.bround(gross_value("quantity", "unit_cost"), 2).cast(D2)
    x = x.withColumn("_rev", revenue).withColumn("_cost", cost)
    x = x.withColumn("_profit", (F.col("_rev") - F.col("_cost")).cast(D2))
    margin = F.when(F.col("_rev") != 0,
                    F.bround(F.col("_profit") * F.lit(100) / F.col("_rev"), 2))
    return x.select(
        "order_id", "line_no", "order_ts", "category", "region", "channel", "sales_rep",
        "quantity", F.col("_rev").cast("double").alias("revenue"),
        F.col("_cost").cast("double").alias("cost"),
        F.col("_profit").cast("double").alias("profit"),
        margin.cast("double").alias("margin"),
        month_label("order_ts").alias("month"), quarter_label("order_ts").alias("quarter"))


def sales_kpis(measures: DataFrame) -> DataFrame:
    head = measures.agg(
        F.sum(F.col("revenue").cast(D2)).cast("double").alias("total_revenue"),
        F.sum(F.col("profit").cast(D2)).cast("double").alias("total_profit"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.avg("margin").alias("avg_margin"))

    def top(dim: str) -> DataFrame:
        return (measures.where(F.col(dim).isNotNull()).groupBy(dim)
                .agg(F.sum(F.col("revenue").cast(D2)).alias("r"))
                .agg(F.min_by(dim, F.struct(-F.col("r"), F.col(dim))).alias(f"top_{dim}")))

    return head.crossJoin(F.broadcast(top("region"))).crossJoin(F.broadcast(top("category")))


def sales_by_dimension(measures: DataFrame, dims: list[str] | None = None) -> DataFrame:
    dims = dims or BREAKDOWN_DIMENSIONS
    tags = F.array(*[F.struct(F.lit(d).alias("d"), F.col(d).cast("string").alias("v"))
                     for d in dims])
    g = (measures.select(F.explode(tags).alias("t"), "revenue", "profit")
         .where(F.col("t.v").isNotNull())
         .groupBy(F.col("t.d").alias("dimension"), F.col("t.v").alias("value"))
         .agg(F.sum(F.col("revenue").cast(D2)).alias("_rev"),
              F.sum(F.col("profit").cast(D2)).alias("_profit")))
    total = F.sum("_rev").over(Window.partitionBy("dimension"))
    return g.select("dimension", "value", F.col("_rev").cast("double").alias("revenue"),
                    F.col("_profit").cast("double").alias("profit"),
                    (F.try_divide(F.col("_rev").cast("double"), total.cast("double")) * 100)
                    .alias("share_pct"))


def top_sales_reps(measures: DataFrame, k: int = 10) -> DataFrame:
    per = (measures.where(F.col("sales_rep").isNotNull()).groupBy("sales_rep")
           .agg(F.sum(F.col("revenue").cast(D2)).cast("double").alias("total"),
                F.avg("margin").alias("margin")))
    top = per.orderBy(F.col("total").desc(), F.col("sales_rep")).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("sales_rep"))
    return top.withColumn("position", F.row_number().over(w))
