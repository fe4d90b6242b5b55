"""Churn jobs over the raw sources in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import churn
from storelens.operators.base import latest_accounts
from storelens.plans.sources import Sources


def _flags(s: Sources) -> DataFrame:
    return churn.churn_flags(s.order_lines,
                             latest_accounts(s.accounts, ["plan", "region", "signup_date"]))


def churn_flags(spark: SparkSession, root: str) -> DataFrame:
    return _flags(Sources(spark, root))


def segment_churn(spark: SparkSession, root: str) -> DataFrame:
    return churn.segment_churn(_flags(Sources(spark, root)))


def tenure_churn(spark: SparkSession, root: str) -> DataFrame:
    return churn.tenure_churn(_flags(Sources(spark, root)))


def monthly_churn(spark: SparkSession, root: str) -> DataFrame:
    return churn.monthly_churn(_flags(Sources(spark, root)))


def churn_risk_score(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    risk_cols = ["support_calls", "late_payments", "complaints_6m"]
    return churn.churn_risk_score(_flags(s), latest_accounts(s.accounts, risk_cols))


def retention_worklist(spark: SparkSession, root: str) -> DataFrame:
    return churn.retention_worklist(churn_risk_score(spark, root))


def churn_rate_by(spark: SparkSession, root: str) -> DataFrame:
    cols = ["plan", "tenure_months", "late_payments", "region", "churned"]
    return churn.churn_rate_by(latest_accounts(Sources(spark, root).accounts, cols))
