"""Raw / curated / serving layers for the order event feed.

* Raw: JSON Lines under ``year=YYYY/month=MM/day=DD`` (zero-padded) of the
  landing day, written with dynamic partition overwrite so a rerun replaces
  exactly the days it writes.
* Curated: typed, flattened, deduplicated Parquet partitioned by
  ``batch_date``; the same overwrite rule.
* Serving: aggregates over the curated layer.

Event timestamps are parsed by Spark's own cast (no per-row Python);
only values that state UTC ('Z' or '+00:00') are read, anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storelens.functions.expr import gross_value, half_even, pct
from storelens.sources.tables import SCHEMAS

PAYLOAD_FIELDS = ["order_id", "customer_id", "category", "quantity", "unit_price", "status",
                  "warehouse", "source"]
RAW_SCHEMA = StructType(SCHEMAS["order_events"].fields + [
    StructField("year", StringType()), StructField("month", StringType()),
    StructField("day", StringType())])


def utc_instant(c: str | Column) -> Column:
    """ISO-8601 text with a 'Z' or '+00:00' suffix as a UTC wall-clock timestamp."""
    s = F.col(c) if isinstance(c, str) else c
    bare = F.regexp_replace(s, r"(Z|\+00:00)$", "")
    return F.when(s.rlike(r"(Z|\+00:00)$"), F.try_to_timestamp(bare).cast("timestamp_ntz"))


def with_day_partitions(events: DataFrame, date_col: str = "ingest_date") -> DataFrame:
    d = F.col(date_col)
    return events.withColumns({
        "year": F.lpad(F.year(d).cast("string"), 4, "0"),
        "month": F.lpad(F.month(d).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    })


def day_filter(dates: list) -> Column:
    """Partition predicate on year/month/day for the given landing days."""
    cond = None
    for d in dates:
        c = ((F.col("year") == f"{d.year:04d}") & (F.col("month") == f"{d.month:02d}") &
             (F.col("day") == f"{d.day:02d}"))
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


def curate_events(raw: DataFrame, date_col: str = "ingest_date",
                  out_date: str = "batch_date") -> DataFrame:
    """Flatten, type and deduplicate events: one row per (landing day, event_id)."""
    x = raw.dropDuplicates([date_col, "event_id"])
    flat = [F.col(f"payload.{f}").alias(f) for f in PAYLOAD_FIELDS]
    x = x.select("event_id", utc_instant("ts").alias("event_ts"), *flat,
                 F.col(date_col).alias(out_date))
    status = F.col("status")
    return x.withColumns({
        "gross_revenue": half_even(gross_value("quantity", "unit_price"), 2),
        "is_completed": F.when(status == "delivered", 1).otherwise(0),
        "is_cancelled": F.when(status == "cancelled", 1).otherwise(0),
        "is_returned": F.when(status == "returned", 1).otherwise(0),
    })


def daily_category(curated: DataFrame) -> DataFrame:
    g = curated.where(F.col("category").isNotNull()).groupBy("batch_date", "category").agg(
        F.count("order_id").alias("total_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.col("gross_revenue").cast("decimal(20,2)")), F.lit(0)).alias("_rev"),
        F.sum("is_completed").cast("long").alias("completed"),
        F.sum("is_returned").cast("long").alias("returned"),
        F.avg(F.col("gross_revenue").cast("decimal(20,2)")).alias("_aov"))
    return g.select("batch_date", "category", "total_orders", "units",
                    half_even("_rev", 2).alias("revenue"), "completed", "returned",
                    half_even("_aov", 2).alias("aov"),
                    half_even(pct("completed", "total_orders"), 2).alias("completion_rate"),
                    half_even(pct("returned", "total_orders"), 2).alias("return_rate"))


def daily_sums(curated: DataFrame) -> DataFrame:
    """What the cross-day tables need of each day: a few rows per day that
    are kept and added up, so a new day reads no older events."""
    return curated.groupBy("batch_date", "warehouse", "source").agg(
        F.count("order_id").alias("orders"), F.sum(F.col("gross_revenue").cast("decimal(20,2)")).alias("revenue"),
        F.sum("is_completed").cast("long").alias("completed"))


def warehouse_performance(sums: DataFrame) -> DataFrame:
    g = sums.where(F.col("warehouse").isNotNull()).groupBy("warehouse").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.sum("completed").alias("completed"))
    return g.withColumn("completion_rate", half_even(pct("completed", "orders"), 2))


def channel_attribution(sums: DataFrame) -> DataFrame:
    g = sums.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy())
    return g.select("source", "orders", F.col("_rev").cast("double").alias("revenue"),
                    half_even(pct("_rev", total), 2).alias("revenue_pct"))
