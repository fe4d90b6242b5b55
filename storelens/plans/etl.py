"""Batch load of the cleaned extracts, with an audit trail and checks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import cleaning
from storelens.plans.sources import Sources
from storelens.session import source_path
from storelens.sources.files import arrivals, load_table, read_csv, read_json_arrays
from storelens.sources.tables import SCHEMAS, stored, write_parquet

DEFAULT_LOADED_AT = dt.datetime(2025, 1, 2, 3, 0, 0)
LOAD_TABLES = ("dim_customers", "dim_products", "fact_orders")


def load_source_files(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Load the delivered files ``accounts`` and ``order_lines`` (CSV) and
    ``catalog`` (JSON arrays) of a folder into the stored tables ``*_raw`` of
    ``source``, and report per column what arrived."""
    readers = {"accounts": read_csv, "order_lines": read_csv, "catalog": read_json_arrays}
    return arrivals({name: load_table(read(spark, os.path.join(folder, name), SCHEMAS[name]), source, f"{name}_raw")[0]
                     for name, read in readers.items()})


def run_id_for(loaded_at: dt.datetime) -> str:
    return loaded_at.strftime("%Y%m%d_%H%M%S")


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_customers(Sources(spark, root).accounts)


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_orders(Sources(spark, root).order_lines)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_products(Sources(spark, root).catalog)


def validate_load(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return cleaning.validate_load(s.accounts, s.order_lines)


def etl_batch_load(spark: SparkSession, root: str, run_id: str | None = None,
                   loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Clean the three extracts, replace the load tables, append this run's
    audit rows and validation figures, and return the audit rows.

    Audit and validation tables are partitioned by run_id and written with
    dynamic partition overwrite: a rerun replaces only its own partition, and
    rows of earlier runs are never touched.
    """
    run_id = run_id or run_id_for(loaded_at)
    s = Sources(spark, root)
    outputs = {
        "dim_customers": cleaning.clean_customers(s.accounts),
        "dim_products": cleaning.clean_products(s.catalog),
        "fact_orders": cleaning.clean_orders(s.order_lines),
    }
    written = {}
    for name, df in outputs.items():
        written[name] = stored(df, root, "etl", name)
    audit = None
    for name in LOAD_TABLES:
        part = written[name].agg(F.count("*").alias("rows")).select(
            F.lit(run_id).alias("run_id"), F.lit(name).alias("table_name"), "rows",
            F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"))
        audit = part if audit is None else audit.unionByName(part)
    audit_path = source_path(spark, root, "etl", "load_audit")
    write_parquet(audit, audit_path, partition_by=("run_id",))
    fact = written["fact_orders"]
    checks = (written["dim_customers"].agg(F.count("*").alias("customer_count"))
              .crossJoin(fact.agg(
                  F.count("*").alias("order_count"),
                  F.round(F.coalesce(F.sum(F.when(F.col("is_completed") == 1,
                                                  F.col("net_revenue").cast("decimal(20,2)"))),
                                     F.lit(0)), 2).cast("double").alias("completed_net_revenue"),
                  F.count_if(F.col("unit_price").isNull()).alias("null_price_count")))
              .withColumn("run_id", F.lit(run_id)))
    write_parquet(checks, source_path(spark, root, "etl", "load_validation"), partition_by=("run_id",))
    return (spark.read.schema(audit.schema).parquet(audit_path).where(F.col("run_id") == run_id)
            .select("run_id", "table_name", "rows", "loaded_at"))
