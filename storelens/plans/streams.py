"""Streaming jobs over the raw sources, drained to the end of the input.

Each source table is read as a file stream. Output and checkpoint folders
are named after the source folder, so streams over different inputs never
share state, and running a job again resumes from its checkpoint.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.base import latest_accounts
from storelens.operators.warehouse import SCD_TRACKED
from storelens.plans.sources import Sources
from storelens.session import checkpoint_root, output_path
from storelens.sources.tables import SCHEMAS, table_path
from storelens.streaming import jobs


def _tag(root: str) -> str:
    return hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """File stream of one table. All files that wait when a job starts are one
    micro-batch: a merge reads the table it merges into, which would cost
    files times table size if every file were merged on its own. The path is
    a pattern because a stream accepts a table that is a single file only
    that way; a folder of part files matches it too."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(table_path(root, name)[:-1] + "[t]")


def _dirs(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    tag = _tag(root)
    return (output_path(spark, "streams", name, tag),
            os.path.join(checkpoint_root(spark), "streams", name, tag))


def stream_curate_events(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, root, "curated_events")
    jobs.curate_event_stream(_stream(spark, root, "order_events"), out, ckpt)
    return spark.read.parquet(out).select(
        "event_id", "event_ts", "order_id", "customer_id", "category", "quantity", "unit_price",
        "status", "warehouse", "source", "first_ingest_date", "gross_revenue", "is_completed",
        "is_cancelled", "is_returned")


def stream_order_lines_upsert(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, root, "order_fact")
    jobs.upsert_order_line_stream(_stream(spark, root, "order_lines"), out, ckpt)
    return spark.read.parquet(out).select(*jobs.ORDER_FACT_COLS, "first_ingested_at")


def stream_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, root, "customer_dimension")
    accounts = latest_accounts(Sources(spark, root).accounts, SCD_TRACKED)
    jobs.customer_change_stream(_stream(spark, root, "account_updates"), accounts, out, ckpt)
    return jobs.current_dimension(spark, out).drop("customer_sk")


def stream_daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, root, "daily_sessions")
    jobs.daily_session_stream(_stream(spark, root, "web_sessions"), out, ckpt)
    return spark.read.parquet(out + "/daily").select(
        "session_date", "channel", "sessions", "visits", "carts", "purchases", "known_users")
