"""Storefront funnel jobs over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import funnel
from storelens.plans.sources import Sources
from storelens.sources.tables import stored


def _enforced(spark: SparkSession, root: str) -> DataFrame:
    return funnel.enforce_funnel(Sources(spark, root).web_sessions)


def enforce_funnel(spark: SparkSession, root: str) -> DataFrame:
    return _enforced(spark, root)


def funnel_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_by_channel(_enforced(spark, root))


def funnel_by_device(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_by_device(_enforced(spark, root))


def funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_monthly(_enforced(spark, root))


def funnel_stage_profile(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_stage_profile(_enforced(spark, root))


def conversion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return funnel.conversion_matrix(_enforced(spark, root))


def funnel_findings(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_findings(_enforced(spark, root))


def funnel_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the repaired sessions once, build every side table from them,
    and return the stage summary."""
    sessions = stored(_enforced(spark, root), root, "funnel", "sessions_enforced")
    for name, df in [("funnel_by_channel", funnel.funnel_by_channel(sessions)),
                     ("funnel_by_device", funnel.funnel_by_device(sessions)),
                     ("funnel_monthly", funnel.funnel_monthly(sessions)),
                     ("funnel_findings", funnel.funnel_findings(sessions))]:
        stored(df, root, "funnel", name)
    return funnel.funnel_summary(sessions)
