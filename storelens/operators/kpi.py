"""Revenue, acquisition, product and satisfaction KPIs.

Each monthly report first reduces the order table to one row per month (a
partial + final hash aggregate), and only then applies the row-ordered
windows (running totals, lags, moving means). Those windows see a few dozen
rows, so running them in a single task costs nothing at any input size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expr import (gross_value, growth_pct, half_up, month_start, pct,
                                      status_is)
from storelens.functions.positions import with_rank
from storelens.operators.base import distinct_lines, orders
from storelens.operators.joins import spread_join


def _by_row(order_col: str) -> Window:
    return Window.orderBy(order_col)


def monthly_revenue_growth(order_lines: DataFrame) -> DataFrame:
    """Completed orders per month with cumulative revenue and MoM / YoY growth.

    Growth compares with the row 1 and 12 rows back (rows, not calendar
    months), NULL without such a row or when it is 0.
    """
    o = orders(order_lines).where(status_is("status", "completed"))
    monthly = o.groupBy(month_start("order_date").alias("month")).agg(
        F.count("*").alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("order_value").alias("_rev"),
        F.avg("order_value").alias("_aov"),
    )
    w = _by_row("month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month", "total_orders", "unique_customers",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_aov").cast("double").alias("avg_order_value"),
        F.sum("_rev").over(running).cast("double").alias("cumulative_revenue"),
        F.lag("_rev", 1).over(w).cast("double").alias("prev_month_revenue"),
        half_up(growth_pct("_rev", F.lag("_rev", 1).over(w)), 2).alias("mom_growth_pct"),
        half_up(growth_pct("_rev", F.lag("_rev", 12).over(w)), 2).alias("yoy_growth_pct"),
    )


def acquisition_and_churn(order_lines: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per active month: active, new and churned customers with rates against
    the previous row's actives.

    A customer churns in the month after their last order month, when that
    last month lies before ``as_of``'s month minus two months.
    """
    o = orders(order_lines).select("customer_id", month_start("order_date").alias("month"))
    per_customer = o.groupBy("customer_id").agg(F.min("month").alias("first_m"),
                                                 F.max("month").alias("last_m"))
    active = o.groupBy("month").agg(F.countDistinct("customer_id").alias("active_count"))
    new = (per_customer.groupBy(F.col("first_m").alias("month"))
           .agg(F.count("*").alias("new_customers")))
    cutoff = F.add_months(F.trunc(F.lit(as_of), "month"), -2)
    churned = (per_customer.where(F.col("last_m") < cutoff)
               .groupBy(F.add_months("last_m", 1).alias("month"))
               .agg(F.count("*").alias("churned_customers")))
    m = (active.join(new, "month", "left").join(churned, "month", "left")
         .fillna(0, ["new_customers", "churned_customers"]))
    prev = F.lag("active_count", 1).over(_by_row("month"))
    return m.select(
        "month", "active_count", "new_customers", "churned_customers",
        half_up(pct("churned_customers", prev), 2).alias("churn_rate_pct"),
        half_up(pct(F.nullif("new_customers", F.lit(0)), prev), 2).alias("new_customer_rate_pct"),
    )


def product_kpis(order_lines: DataFrame, catalog: DataFrame, top: int = 20) -> DataFrame:
    """Top products by gross revenue among completed orders, with ranks by
    revenue, margin and within category (ties share ranks, NULLs first)."""
    lines = distinct_lines(order_lines, ["status", "product_id", "quantity", "unit_price"])
    completed = (lines.groupBy("order_id").agg(F.min_by("status", "line_no").alias("_st"))
                 .where(status_is("_st", "completed")).select("order_id"))
    cat = catalog.dropDuplicates(["product_id"]).select(
        "product_id", "product_name", "category", "cost_price")
    x = spread_join(lines.join(completed, "order_id", "left_semi"), cat, "product_id", ["order_id", "line_no"], counted=order_lines)
    per = x.groupBy("product_id", "product_name", "category").agg(
        F.count("*").alias("units_sold"),
        F.sum(gross_value()).alias("_rev"),
        F.sum(gross_value("quantity", "cost_price")).alias("_cost"),
    ).withColumn("_profit", F.col("_rev") - F.col("_cost"))
    per = per.withColumn("_margin", pct("_profit", "_rev"))
    per = with_rank(per, "_rev", "product_id", "revenue_rank", nulls_first=True)
    per = with_rank(per, "_margin", "product_id", "margin_rank", nulls_first=True)
    per = with_rank(per, "_rev", "product_id", "rank_in_category", ["category"], nulls_first=True)
    return per.where(F.col("revenue_rank") <= top).select(
        "product_id", "product_name", "category", "units_sold",
        F.col("_rev").cast("double").alias("gross_revenue"),
        F.col("_profit").cast("double").alias("gross_profit"),
        half_up("_margin", 2).alias("margin_pct"), "revenue_rank", "margin_rank",
        "rank_in_category")


def nps_monthly(nps_responses: DataFrame) -> DataFrame:
    """Net promoter score per survey month with a three-row rolling mean of
    the rounded score."""
    r = (nps_responses.dropDuplicates(["response_id"])
         .where(F.col("score").between(0, 10)))
    m = r.groupBy("survey_month").agg(
        F.count("*").alias("total_responses"),
        F.count_if(F.col("score") >= 9).alias("promoters"),
        F.count_if(F.col("score").between(7, 8)).alias("passives"),
        F.count_if(F.col("score") <= 6).alias("detractors"),
    ).withColumn("nps_score", half_up(pct(F.col("promoters") - F.col("detractors"),
                                          "total_responses"), 1))
    w = _by_row("survey_month").rowsBetween(-2, Window.currentRow)
    return m.withColumn("rolling_3m_nps", F.avg("nps_score").over(w))


def kpi_scorecard(monthly: DataFrame, period: str = "month",
                  inverse: tuple[str, ...] = ("churn_rate_pct",)) -> DataFrame:
    """Latest against previous period for every metric column of ``monthly``.

    ``change_pct`` is 0 when the previous value is 0 or missing; a change is
    favourable when it rises, or falls for the ``inverse`` metrics.
    """
    metrics = [c for c in monthly.columns if c != period]
    long = monthly.unpivot([period], metrics, "metric", "value")
    w = Window.partitionBy("metric").orderBy(F.col(period).desc())
    ranked = long.withColumn("_rn", F.row_number().over(w))
    latest = ranked.where("_rn = 1").select("metric", F.col(period).alias("period"),
                                            F.col("value").cast("double").alias("latest"))
    prev = ranked.where("_rn = 2").select("metric", F.col("value").cast("double").alias("previous"))
    out = latest.join(prev, "metric", "left")
    change = F.coalesce(growth_pct("latest", "previous"), F.lit(0.0))
    inv = F.col("metric").isin(list(inverse))
    return out.select(
        "metric", "period", "latest", "previous",
        half_up(change, 2).alias("change_pct"),
        ((change > 0) != inv).alias("favourable"),
    )


def kpi_health(monthly: DataFrame, nps_benchmark: float = 50.0) -> DataFrame:
    """Month label and traffic-light bands for CLTV/CAC, churn and NPS."""
    ratio = F.col("cltv_cac_ratio")
    churn = F.col("churn_rate_pct")
    return monthly.select(
        F.date_format("month", "MMM yyyy").alias("month_label"),
        half_up(ratio, 2).alias("cltv_cac_ratio"),
        F.when(ratio >= 3, "green").when(ratio >= 2, "amber").when(ratio.isNotNull(), "red")
        .alias("cltv_cac_band"),
        churn.alias("churn_rate_pct"),
        F.when(churn > 5, "red").when(churn > 3, "amber").when(churn.isNotNull(), "green")
        .alias("churn_band"),
        F.col("nps_score"),
        (F.col("nps_score") >= F.lit(nps_benchmark)).alias("nps_at_benchmark"),
    )
