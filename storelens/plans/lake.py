"""Order event lake jobs: daily batch, serving tables and backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import lake
from storelens.plans.sources import Sources
from storelens.session import source_path
from storelens.sources.tables import cluster_for_write, write_json_lines, write_parquet

def _paths(spark: SparkSession, root: str) -> dict[str, str]:
    return {"raw": source_path(spark, root, "lake", "raw", "order_events"),
            "curated": source_path(spark, root, "lake", "curated", "order_events"),
            "serving": source_path(spark, root, "lake", "serving"),
            "progress": source_path(spark, root, "lake", "backfill_progress")}


def _curated_all(events: DataFrame) -> DataFrame:
    return lake.curate_events(events)


def daily_category(spark: SparkSession, root: str) -> DataFrame:
    return lake.daily_category(_curated_all(Sources(spark, root).order_events))


def warehouse_performance(spark: SparkSession, root: str) -> DataFrame:
    return lake.warehouse_performance(lake.daily_sums(_curated_all(Sources(spark, root).order_events)))


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    return lake.channel_attribution(lake.daily_sums(_curated_all(Sources(spark, root).order_events)))


def land_and_curate(spark: SparkSession, root: str, events: DataFrame, days: list[dt.date]) -> None:
    """Land the given days' events as raw JSON, read them back from the raw
    layer (partition-pruned) and write their curated partitions."""
    p = _paths(spark, root)
    todays = events.where(F.col("ingest_date").isin(days))
    parts = ("year", "month", "day")
    write_json_lines(cluster_for_write(lake.with_day_partitions(todays), parts, "event_id"),
                     p["raw"], parts)
    raw = spark.read.schema(lake.RAW_SCHEMA).json(p["raw"]).where(lake.day_filter(days))
    curated = lake.curate_events(raw.drop("year", "month", "day"))
    write_parquet(cluster_for_write(curated, ("batch_date",), "event_id"), p["curated"],
                  ("batch_date",))


def rebuild_serving(spark: SparkSession, root: str, days: list[dt.date] | None = None) -> None:
    """Serving tables from the curated layer. Of the events only the given days
    (all, if none are given) are read; their sums replace those days' sums, and
    the cross-day tables add up the sums of all days."""
    p = _paths(spark, root)
    curated = spark.read.parquet(p["curated"])
    day_rows = curated.where(F.col("batch_date").isin(days)) if days else curated
    write_parquet(cluster_for_write(lake.daily_sums(day_rows), ("batch_date",)), p["serving"] + "/daily_sums", ("batch_date",))
    sums = spark.read.parquet(p["serving"] + "/daily_sums")
    write_parquet(cluster_for_write(lake.daily_category(day_rows), ("batch_date",)),
                  p["serving"] + "/daily_category", ("batch_date",))
    write_parquet(lake.warehouse_performance(sums), p["serving"] + "/warehouse_performance")
    write_parquet(lake.channel_attribution(sums), p["serving"] + "/channel_attribution")


def lake_daily_batch(spark: SparkSession, root: str, batch_date: dt.date | None = None) -> DataFrame:
    """Run one landing day (the latest one unless given) through raw, curated
    and serving; return that day's curated rows."""
    events = Sources(spark, root).order_events
    if batch_date is None:
        batch_date = events.agg(F.max("ingest_date")).first()[0]
    land_and_curate(spark, root, events, [batch_date])
    rebuild_serving(spark, root, [batch_date])
    curated = spark.read.parquet(_paths(spark, root)["curated"])
    return curated.where(F.col("batch_date") == F.lit(batch_date)).select(
        "event_id", "event_ts", *lake.PAYLOAD_FIELDS, "batch_date", "gross_revenue",
        "is_completed", "is_cancelled", "is_returned")


def lake_backfill(spark: SparkSession, root: str, days_per_run: int = 92) -> DataFrame:
    """Land and curate every landing day, oldest first.

    Days go in date order in runs of consecutive days; after each run its
    days are appended to a progress table. A restart skips finished days and
    resumes at the first unfinished one; a run cut short is redone whole,
    and dynamic partition overwrite replaces any partial day it left.
    """
    p = _paths(spark, root)
    events = Sources(spark, root).order_events
    days = sorted(r[0] for r in events.select("ingest_date").distinct().collect())
    try:
        done = {r[0] for r in spark.read.parquet(p["progress"]).collect()}
    except Exception:
        done = set()
    todo = [d for d in days if d not in done]
    for i in range(0, len(todo), days_per_run):
        chunk = todo[i:i + days_per_run]
        land_and_curate(spark, root, events, chunk)
        spark.createDataFrame([(d,) for d in chunk], "batch_date date").write.mode("append") \
            .parquet(p["progress"])
    rebuild_serving(spark, root)
    curated = spark.read.parquet(p["curated"])
    return curated.select("batch_date", "event_id", "event_ts", *lake.PAYLOAD_FIELDS,
                          "gross_revenue", "is_completed", "is_cancelled", "is_returned")
