"""Star-schema build and warehouse reports over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import warehouse as wh
from storelens.operators.base import latest_accounts
from storelens.plans.sources import Sources
from storelens.operators.warehouse_views import VIEWS
from storelens.session import run_path, source_database, source_path
from storelens.sources.tables import cluster_for_write, stored

GEO = ["city", "state", "country"]

# Typed table definitions, created when absent.
TABLE_DDL = {
    "dim_date": ("date_key INT, full_date DATE, day_of_week SMALLINT, day_name STRING, "
                 "day_of_month SMALLINT, day_of_year SMALLINT, week_of_year SMALLINT, "
                 "month_number SMALLINT, month_name STRING, month_abbr STRING, quarter SMALLINT, "
                 "quarter_name STRING, year SMALLINT, fiscal_year SMALLINT, "
                 "fiscal_quarter SMALLINT, is_weekend BOOLEAN, is_holiday BOOLEAN", None),
    "dim_product": ("product_sk BIGINT, product_id BIGINT, product_name STRING, category STRING, "
                    "sub_category STRING, brand STRING, price_tier STRING, "
                    "cost_price DECIMAL(12,2), list_price DECIMAL(12,2), margin_pct DECIMAL(5,2), "
                    "is_active BOOLEAN, launch_date DATE", None),
    "dim_geography": ("geo_sk BIGINT, city STRING, state STRING, country STRING, region STRING",
                      None),
    "dim_channel": ("channel_sk BIGINT, channel_name STRING, channel_type STRING", None),
    "fact_sales": ("order_id BIGINT, order_line_id STRING, date_key INT, customer_sk BIGINT, "
                   "product_sk BIGINT, geo_sk BIGINT, channel_sk BIGINT, quantity INT, "
                   "unit_price DECIMAL(12,2), discount_pct DECIMAL(5,2), "
                   "discount_amount DECIMAL(12,2), gross_revenue DECIMAL(14,2), "
                   "net_revenue DECIMAL(14,2), cost_of_goods DECIMAL(14,2), "
                   "gross_profit DECIMAL(14,2), profit_margin_pct DECIMAL(6,2), "
                   "is_returned SMALLINT, is_cancelled SMALLINT, order_status STRING, "
                   "payment_method STRING, warehouse_id STRING, etl_batch_id STRING, "
                   "customer_id BIGINT, product_id BIGINT, year INT",
                   "year"),
    "fact_monthly_snapshot": ("quarter SMALLINT, customer_id BIGINT, product_id BIGINT, "
                              "city STRING, state STRING, country STRING, total_orders INT, "
                              "total_units INT, gross_revenue DECIMAL(16,2), "
                              "net_revenue DECIMAL(16,2), total_profit DECIMAL(16,2), "
                              "avg_order_value DECIMAL(12,2), return_count INT, "
                              "return_rate_pct DECIMAL(6,2), year SMALLINT, month SMALLINT",
                              "year, month"),
}


def warehouse_database(root: str) -> str:
    """The database of the star schema built from the tables under ``root``."""
    return source_database(root, "wh")


def _versions(spark: SparkSession, root: str) -> DataFrame:
    """A log of ``name, at, path``: the folder of each version of each table."""
    path, schema = source_path(spark, root, "warehouse", "versions"), "name string, at timestamp, path string"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _create_table(spark: SparkSession, database: str, name: str, path: str | None, new: str = "") -> None:
    """The typed table over the files in ``path``, or an empty one at ``new``."""
    cols, parts = TABLE_DDL[name]
    part = f" PARTITIONED BY ({parts})" if parts else ""
    spark.sql(f"CREATE TABLE {database}.{name} ({cols}) USING parquet{part} LOCATION '{path or new}'")
    if parts and path:
        spark.sql(f"MSCK REPAIR TABLE {database}.{name}")


def create_warehouse(spark: SparkSession, root: str) -> str:
    """Create the database and every typed table that does not exist yet, over
    its latest version if one was written before; return the database's name."""
    database = warehouse_database(root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    missing = [name for name in TABLE_DDL if not spark.catalog.tableExists(f"{database}.{name}")]
    if missing:
        latest = {r["name"]: r["path"] for r in _versions(spark, root).groupBy("name").agg(F.max_by("path", "at").alias("path")).collect()}
        for name in missing:
            _create_table(spark, database, name, latest.get(name), run_path(spark, root, "warehouse", name))
    return database


def _publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a new version of a table and point the table to it. Earlier
    versions stay, and with them what earlier runs returned."""
    spark, table = df.sparkSession, f"{warehouse_database(root)}.{name}"
    path, parts = run_path(spark, root, "warehouse", name), TABLE_DDL[name][1]
    schema = spark.table(table).schema
    writer = df.select(*(F.col(f.name).cast(f.dataType) for f in schema)).write
    (writer.partitionBy(*parts.split(", ")) if parts else writer).parquet(path)
    spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("at"), F.lit(path).alias("path")) \
        .write.mode("append").parquet(source_path(spark, root, "warehouse", "versions"))
    spark.sql(f"DROP TABLE {table}")  # its files stay
    _create_table(spark, warehouse_database(root), name, path)
    return spark.read.schema(schema).parquet(path)


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return wh.build_dim_date(Sources(spark, root).order_lines)


def build_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return wh.build_product_dimension(Sources(spark, root).catalog)


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return wh.customer_scd2_merge(latest_accounts(s.accounts, wh.SCD_TRACKED), s.account_updates)


def customer_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the type-2 customer table: write the merged dimension to a
    new version folder named by the high-water marks of the feed and the
    extract, then point the table at it. The same input maps to the same folder, so a rerun finds the
    table already current and leaves it unchanged."""
    s, database = Sources(spark, root), warehouse_database(root)
    mark = s.account_updates.agg(F.max("change_id").alias("m"), F.count("*").alias("n")).first()
    extract = s.accounts.agg(F.unix_micros(F.max("extracted_at").cast("timestamp")).alias("at"), F.count("*").alias("n")).first()
    folder = source_path(spark, root, "warehouse", "dim_customer",
                         f"v_{mark['m']}_{mark['n']}_{extract['at']}_{extract['n']}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.dim_customer"
    current = None
    if spark.catalog.tableExists(table):
        current = (spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
                   .where(F.col("col_name") == "Location").first()["data_type"])
    if current is None or not current.rstrip("/").endswith("/".join(folder.split("/")[-4:])):
        merged = wh.customer_scd2_merge(latest_accounts(s.accounts, wh.SCD_TRACKED),
                                         s.account_updates)
        merged.write.mode("overwrite").parquet(folder)
        if current is None:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
        else:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
    return spark.table(table)


def monthly_sales_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the months present in the order lines, leaving others as they
    are, and return the written rows of those months."""
    s = Sources(spark, root)
    rows = wh.monthly_sales_snapshot(s.order_lines, latest_accounts(s.accounts, GEO))
    folder = source_path(spark, root, "warehouse", "monthly_sales")
    cluster_for_write(rows, ("year", "month"), "customer_id").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(folder)
    months = s.order_lines.select(F.year("order_ts").alias("year"), F.month("order_ts").alias("month")).distinct()
    written = spark.read.schema(rows.schema).parquet(folder)
    return written.join(months, written["year"].eqNullSafe(months["year"]) & written["month"].eqNullSafe(months["month"]),
                        "left_semi").select(rows.columns)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return wh.check_constraints(s.accounts, s.catalog, s.order_lines)


def star_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema, check its keys and references as stored, and
    store the violations beside it."""
    warehouse_build(spark, root)
    return _checked(spark, root)


def _checked(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: spark.table(f"{warehouse_database(root)}.{name}") for name in [*TABLE_DDL, "dim_customer"]}
    return stored(wh.star_constraints(tables), root, "warehouse", "constraints")


def warehouse_build(spark: SparkSession, root: str, batch_id: str = "wh-batch-1") -> DataFrame:
    """Build every dimension and fact of the star, then check its keys.

    Each source folder has a star schema of its own. Product keys already
    assigned are kept.
    """
    s, database = Sources(spark, root), create_warehouse(spark, root)
    _publish(wh.build_dim_date(s.order_lines), root, "dim_date")
    customers = customer_scd2_merge(spark, root)
    existing = spark.table(f"{database}.dim_product")
    products = _publish(wh.build_product_dimension(s.catalog, None if existing.isEmpty() else existing), root, "dim_product")
    geography = _publish(wh.build_geography_dimension(latest_accounts(s.accounts, GEO + ["region"]), customers), root, "dim_geography")
    channels = _publish(wh.build_channel_dimension(s.order_lines), root, "dim_channel")
    fact = _publish(wh.build_fact_sales(s.order_lines, customers, products, geography, channels, batch_id), root, "fact_sales")
    _publish(wh.monthly_sales_snapshot(s.order_lines, latest_accounts(s.accounts, GEO)), root, "fact_monthly_snapshot")
    _checked(spark, root)
    return fact.drop("year", "customer_id", "product_id")


def warehouse_audit_run(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema, publish its report views, and compare raw lines,
    fact, view and snapshot month by month."""
    warehouse_build(spark, root)
    database = warehouse_database(root)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(db=database)}")
    return stored(wh.reconcile_months(
        Sources(spark, root).order_lines, *(spark.table(f"{database}.{name}") for name in
                                            ("fact_sales", "vw_monthly_revenue", "fact_monthly_snapshot"))), root, "warehouse", "audit")


def monthly_revenue_ytd(spark: SparkSession, root: str) -> DataFrame:
    return wh.monthly_revenue_ytd(Sources(spark, root).order_lines)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return wh.product_performance(s.order_lines, s.catalog)


def category_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return wh.category_revenue_rank(s.order_lines, s.catalog)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return wh.customer_lifetime_value(
        s.order_lines, latest_accounts(s.accounts, ["full_name", "segment", "city", "region"]))


def cltv_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return wh.cltv_segment_summary(customer_lifetime_value(spark, root))


def yoy_category_growth(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return wh.yoy_category_growth(s.order_lines, s.catalog)


def rolling_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return wh.rolling_monthly_revenue(Sources(spark, root).order_lines)


def geo_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return wh.geo_revenue(s.order_lines, latest_accounts(s.accounts, ["region", "state", "city"]))
