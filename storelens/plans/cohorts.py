"""Cohort jobs over the raw sources in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import cohorts
from storelens.operators.base import latest_accounts, with_signup
from storelens.plans.sources import Sources
from storelens.sources.tables import stored


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_activity(Sources(spark, root).order_lines)


def first_order_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.first_order_retention(Sources(spark, root).order_lines)


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_revenue(Sources(spark, root).order_lines)


def signup_retention(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return cohorts.signup_retention(s.order_lines, with_signup(latest_accounts(s.accounts, ["signup_date"])))


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.retention_matrix(signup_retention(spark, root))


def retention_summary(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.retention_summary(signup_retention(spark, root))


def cohort_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the signup retention table, its matrix and summary; return the
    retention rows as written."""
    retention = stored(signup_retention(spark, root), root, "cohorts", "signup_retention")
    stored(cohorts.retention_matrix(retention), root, "cohorts", "retention_matrix")
    stored(cohorts.retention_summary(retention), root, "cohorts", "retention_summary")
    return retention
