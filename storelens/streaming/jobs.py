"""Structured Streaming jobs.

Each job reads a stream, merges every micro-batch into its table with an
idempotent ``foreachBatch`` merge, and keeps its progress in a checkpoint
folder under the session's ``spark.checkpoint.dir``. Stopping and
restarting (or replaying a micro-batch) therefore neither loses nor
repeats rows. ``run_until_caught_up`` drains whatever is available
(``availableNow``) and stops, which is how a scheduled job runs the stream.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import lake
from storelens.operators import warehouse as wh
from storelens.streaming.merge import merge_first, table_exists


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str) -> None:
    q = (stream.writeStream.queryName(name).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# --------------------------------------------------------------------------- order events

def curate_event_stream(events: DataFrame, sink: str, checkpoint: str) -> None:
    """Curated events, one row per event_id over the whole stream, kept from
    its earliest landing day; the sink is partitioned by that day."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = lake.curate_events(batch, "ingest_date", "first_ingest_date")
        merge_first(rows, sink, ["event_id"], "first_ingest_date", "first_ingest_date")

    run_until_caught_up(events, handle, checkpoint, "curate_events")


# --------------------------------------------------------------------------- order lines

ORDER_FACT_COLS = ["order_id", "line_no", "customer_id", "product_id", "order_ts", "category",
                   "quantity", "unit_price", "unit_cost", "discount_pct", "status",
                   "warehouse_id", "channel"]


def upsert_order_line_stream(lines: DataFrame, sink: str, checkpoint: str) -> None:
    """Order fact keyed by (order_id, line_no), partitioned by order date;
    re-sent and late lines land once, with their first arrival time."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ORDER_FACT_COLS, F.col("ingested_at").alias("first_ingested_at"),
                            F.col("order_ts").cast("date").alias("order_date"))
        merge_first(rows, sink, ["order_id", "line_no"], "first_ingested_at", "order_date")

    run_until_caught_up(lines, handle, checkpoint, "order_lines_upsert")


# --------------------------------------------------------------------------- customer changes

def customer_change_stream(updates: DataFrame, accounts_latest: DataFrame, root: str,
                           checkpoint: str) -> None:
    """Type-2 customer dimension maintained from the change feed.

    Every batch appends its changes to a feed history (deduplicated on
    change_id), recomputes the versions of the customers it touches from
    their initial extract row plus their full history (so a change that
    arrives late is placed by its change time), and writes the new
    dimension to a fresh version folder; a small pointer table names the
    current folder. A replayed batch starts from the version before it.
    """
    history = f"{root}/history"
    pointer = f"{root}/pointer"
    spark = updates.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["change_id"])
        if table_exists(spark, history):
            fresh = fresh.join(spark.read.parquet(history).select("change_id"), "change_id",
                               "left_anti")
        fresh.write.mode("append").parquet(history)
        touched = batch.select("customer_id").distinct()
        feed = spark.read.parquet(history).join(touched, "customer_id", "left_semi")
        init = accounts_latest.join(touched, "customer_id", "left_semi")
        redone = wh.scd2_from_events(wh.scd2_events(init, feed))
        current = current_dimension(spark, root, batch_id)
        if current is None:
            base = wh.customer_scd2_merge(accounts_latest, feed.limit(0))
        else:
            base = current
        merged = base.join(touched, "customer_id", "left_anti").unionByName(redone)
        folder = f"{root}/versions/v{batch_id:09d}-{uuid4().hex}"
        merged.write.parquet(folder)
        (spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string")
         .write.mode("append").parquet(pointer))

    run_until_caught_up(updates, handle, checkpoint, "customer_changes")


def current_dimension(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest version, or the newest that precedes the batch ``before``."""
    pointer = f"{root}/pointer"
    if not table_exists(spark, pointer):
        return None
    versions = spark.read.parquet(pointer)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    latest = versions.orderBy(F.col("batch_id").desc()).first()
    return latest and spark.read.parquet(latest["folder"])


# --------------------------------------------------------------------------- sessions

def daily_session_stream(sessions: DataFrame, root: str, checkpoint: str) -> None:
    """Daily counts per channel. Sessions are merged once per session_id into
    a session table; each batch then recomputes only the days it touched and
    replaces those day partitions of the daily table."""
    table = f"{root}/sessions"
    daily = f"{root}/daily"
    spark = sessions.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_first(batch, table, ["session_id"], "started_at", "session_date")
        days = batch.select("session_date").distinct()
        s = spark.read.parquet(table).join(days, "session_date", "left_semi")
        counts = daily_counts(s).checkpoint()
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("session_date").parquet(daily))

    run_until_caught_up(sessions, handle, checkpoint, "daily_sessions")


def daily_counts(sessions: DataFrame) -> DataFrame:
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    return sessions.groupBy("session_date", "channel").agg(
        F.countDistinct("session_id").alias("sessions"),
        F.sum(z("visit")).cast("long").alias("visits"),
        F.sum(z("add_to_cart")).cast("long").alias("carts"),
        F.sum(z("purchase")).cast("long").alias("purchases"),
        F.countDistinct("user_id").alias("known_users"))
