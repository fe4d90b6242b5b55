"""Sales dashboard jobs over the raw sources in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import sales
from storelens.operators.base import latest_accounts
from storelens.plans.sources import Sources
from storelens.sources.tables import stored


def sales_measures(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return sales.sales_measures(s.order_lines, latest_accounts(s.accounts, ["region"]))


def sales_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_dimension(sales_measures(spark, root))


def top_sales_reps(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_sales_reps(sales_measures(spark, root))


def sales_dashboard_run(spark: SparkSession, root: str) -> DataFrame:
    """Persist the per-line measures once, write the breakdown and rep
    tables from them, and return the headline row."""
    measures = stored(sales_measures(spark, root), root, "sales", "sales_measures")
    stored(sales.sales_by_dimension(measures), root, "sales", "sales_by_dimension")
    stored(sales.top_sales_reps(measures), root, "sales", "top_sales_reps")
    return sales.sales_kpis(measures)
