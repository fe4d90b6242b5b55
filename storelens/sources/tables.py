"""Declared schemas of the raw sources, and readers and writers for them.

Reading with a declared schema (instead of inferring it) keeps jobs stable
when a file carries an extra or re-typed column, and lets Catalyst prune
columns and push filters straight into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

from storelens.session import run_path


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
DT, TS = DateType(), TimestampNTZType()

EVENT_PAYLOAD = _schema(
    ("order_id", S), ("customer_id", S), ("category", S), ("quantity", I),
    ("unit_price", D), ("status", S), ("warehouse", S), ("source", S),
)

SCHEMAS: dict[str, StructType] = {
    "accounts": _schema(
        ("customer_id", L), ("full_name", S), ("email", S), ("city", S), ("state", S),
        ("country", S), ("region", S), ("segment", S), ("signup_date", S), ("is_active", B),
        ("credit_limit", L), ("plan", S), ("acquisition_channel", S), ("tenure_months", I),
        ("num_products", I), ("support_calls", I), ("late_payments", I), ("complaints_6m", I),
        ("monthly_charges", D), ("avg_session_days", D), ("churned", I), ("extracted_at", TS),
    ),
    "account_updates": _schema(
        ("change_id", L), ("customer_id", L), ("changed_at", TS), ("op", S), ("full_name", S),
        ("email", S), ("city", S), ("state", S), ("country", S), ("segment", S),
        ("credit_limit", L), ("is_active", B),
    ),
    "catalog": _schema(
        ("product_id", L), ("product_name", S), ("category", S), ("sub_category", S),
        ("brand", S), ("cost_price", D), ("list_price", D), ("stock_qty", I),
        ("is_active", B), ("launch_date", DT),
    ),
    "order_lines": _schema(
        ("order_id", L), ("line_no", I), ("customer_id", L), ("product_id", L),
        ("order_ts", TS), ("category", S), ("quantity", I), ("unit_price", D),
        ("unit_cost", D), ("discount_pct", I), ("status", S), ("warehouse_id", S),
        ("channel", S), ("payment_method", S), ("sales_rep", S), ("delivery_days", I),
        ("return_reason", S), ("ingested_at", TS),
    ),
    "order_events": _schema(
        ("event_id", S), ("event_type", S), ("ts", S), ("payload", EVENT_PAYLOAD),
        ("ingest_date", DT),
    ),
    "nps_responses": _schema(
        ("response_id", L), ("customer_id", L), ("survey_month", DT), ("score", I),
        ("submitted_at", TS), ("comment", S),
    ),
    "web_sessions": _schema(
        ("session_id", S), ("user_id", L), ("session_date", DT), ("started_at", TS),
        ("channel", S), ("device", S), ("category", S), ("visit", I), ("product_view", I),
        ("add_to_cart", I), ("checkout", I), ("purchase", I),
    ),
    "social_posts": _schema(
        ("post_id", L), ("platform", S), ("post_type", S), ("posted_at", TS),
        ("day_posted", S), ("hour_posted", I), ("reach", L), ("impressions", L),
        ("likes", L), ("comments", L), ("shares", L), ("followers", L), ("caption", S),
    ),
    "campaign_days": _schema(
        ("campaign_id", L), ("campaign_name", S), ("platform", S), ("day", DT),
        ("ad_spend", D), ("impressions", L), ("reach", L), ("clicks", L),
        ("conversions", L), ("revenue", D), ("engagements", L), ("followers_gained", L),
        ("posts", I), ("organic_reach_pct", I), ("reported_at", TS),
    ),
    "ad_clicks": _schema(
        ("click_id", L), ("campaign_id", L), ("customer_id", L), ("clicked_at", TS), ("device", S),
    ),
    "support_tickets": _schema(
        ("ticket_id", L), ("customer_id", L), ("opened_at", TS), ("resolved_at", TS),
        ("channel", S), ("topic", S), ("priority", S), ("escalated", B),
        ("csat_score", I), ("description", S),
    ),
    "players": _schema(
        ("player_id", L), ("full_name", S), ("position", S), ("league", S),
        ("nationality", S), ("preferred_foot", S), ("age", I), ("appearances", I),
        ("goals", I), ("assists", I), ("contract_years_left", I), ("international", I),
        ("int_caps", I), ("weeks_injured", I), ("goals_per_90", D), ("avg_rating", D),
        ("pass_accuracy", D), ("dribbles_per_90", D), ("tackles_per_90", D),
        ("market_value_m", D),
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw source under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


FILES_PER_PARTITION_CONF = "spark.storelens.filesPerPartition"


def cluster_for_write(df: DataFrame, partition_by: tuple[str, ...],
                      salt_col: str | None = None) -> DataFrame:
    """Group rows by their output partition before a partitioned write, so
    each partition is written by a few tasks instead of every task.

    ``spark.storelens.filesPerPartition`` (default 1) spreads each output
    partition over that many tasks by a hash of ``salt_col``, which keeps a
    large day from landing in one task.
    """
    n = int(df.sparkSession.conf.get(FILES_PER_PARTITION_CONF, "1"))
    keys = [F.col(c) for c in partition_by]
    if n > 1 and salt_col:
        keys.append(F.pmod(F.hash(F.col(salt_col)), F.lit(n)))
    return df.repartition(*keys)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  mode: str = "overwrite") -> None:
    """Write Parquet; with ``partition_by`` an overwrite replaces only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def stored(df: DataFrame, source: str, *parts: str) -> DataFrame:
    """Write a table made from ``source`` to a folder of this run, and read it back."""
    path = run_path(df.sparkSession, source, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_lines(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write JSON Lines, replacing only the partitions present in ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.json(path)


def read_table_dated(spark: SparkSession, name: str, date_cols: tuple[str, ...] = ()) -> DataFrame:
    """Scan a catalog table and parse the named text columns as dates."""
    df = spark.table(name)
    return df.withColumns({c: F.to_date(F.col(c)) for c in date_cols}) if date_cols else df
