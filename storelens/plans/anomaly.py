"""Anomaly scan jobs over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import anomaly
from storelens.operators.base import latest_accounts
from storelens.operators.drivers import anomaly_drivers, daily_cells
from storelens.plans.sources import Sources
from storelens.sources.tables import stored

FINDINGS = ["date", "metric", "segment", "method", "actual", "expected", "deviation_pct",
            "severity", "direction"]


def metric_series(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return anomaly.metric_series(s.order_lines, latest_accounts(s.accounts, ["region"]), s.support_tickets,
                                 s.campaign_days).drop("source")


def _series(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return anomaly.metric_series(s.order_lines, latest_accounts(s.accounts, ["region"]), s.support_tickets,
                                 s.campaign_days)


def zscore_anomalies(spark: SparkSession, root: str) -> DataFrame:
    series = anomaly.category_series(Sources(spark, root).order_lines)
    return anomaly.zscore_anomalies(series).select(*FINDINGS)


def iqr_anomalies(spark: SparkSession, root: str) -> DataFrame:
    series = anomaly.support_series(Sources(spark, root).support_tickets)
    return anomaly.iqr_anomalies(series).select(*FINDINGS)


def weekly_series(spark: SparkSession, root: str) -> DataFrame:
    series = anomaly.category_series(Sources(spark, root).order_lines)
    return anomaly.weekly_series(series).drop("source")


def wow_anomalies(spark: SparkSession, root: str) -> DataFrame:
    series = anomaly.marketing_series(Sources(spark, root).campaign_days)
    return anomaly.wow_anomalies(series).select(*FINDINGS)


def trend_anomalies(spark: SparkSession, root: str) -> DataFrame:
    series = anomaly.category_series(Sources(spark, root).order_lines)
    return anomaly.trend_anomalies(series).select(*FINDINGS)


def dedup_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.dedup_anomalies(anomaly.detect(_series(spark, root))).select(*FINDINGS)


def narrate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.narrate_anomalies(anomaly.dedup_anomalies(anomaly.detect(_series(spark, root))))


def _findings(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.anomaly_run(_series(spark, root))


def anomaly_detection_run(spark: SparkSession, root: str) -> DataFrame:
    """Persist the daily series once, run the detector plan, and write the
    narrated findings and the report tables built from them."""
    s = Sources(spark, root)
    series = stored(_series(spark, root), root, "anomaly", "metric_series")
    findings = stored(anomaly.anomaly_run(series), root, "anomaly", "findings")
    stored(anomaly.severity_counts(findings), root, "anomaly", "severity_counts")
    stored(anomaly.trailing_kpis(s.order_lines, s.support_tickets, s.campaign_days), root, "anomaly", "trailing_kpis")
    stored(anomaly.revenue_timeline(s.order_lines, latest_accounts(s.accounts, ["region"]), findings),
           root, "anomaly", "revenue_timeline")
    return findings


def trailing_kpis(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return anomaly.trailing_kpis(s.order_lines, s.support_tickets, s.campaign_days)


def revenue_timeline(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return anomaly.revenue_timeline(s.order_lines, latest_accounts(s.accounts, ["region"]),
                                    _findings(spark, root))


def severity_counts(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.severity_counts(_findings(spark, root))


def search_anomalies(spark: SparkSession, root: str, severity: str | None = "critical",
                     text: str | None = "revenue") -> DataFrame:
    return anomaly.search_anomalies(_findings(spark, root), severity, text)


def anomaly_drivers_run(spark: SparkSession, root: str) -> DataFrame:
    """Store daily revenue per segment, then what drove each unusual day; return that."""
    s = Sources(spark, root)
    cells = stored(daily_cells(s.order_lines, latest_accounts(s.accounts, ["region"])), root, "anomaly", "daily_cells")
    return stored(anomaly_drivers(cells), root, "anomaly", "drivers")
