"""Star-schema warehouse: dimensions, facts, constraint checks and reports.

Design notes for large inputs:

* Reports reduce order lines per customer (or per customer and order)
  before joining the account extract, so a customer holding a large share
  of all lines reaches the join as a few rows.
* Surrogate keys of geography, channel and customer versions are 64-bit
  hashes of their natural keys: stable across reruns and computed without
  any global ordering. Product keys must follow product_id order, so they
  use the distributed position helper rather than an unpartitioned window.
* The type-2 merge never groups one customer's history into one task:
  "previous change" and "next version" are equi-joins on global positions
  (see ``scd2_from_events``), so a customer with a very long history is
  spread over many tasks like any other rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storelens.functions.expr import (flag, half_up, month_start, pct, price, status_is, strip)
from storelens.functions.positions import ntile_of, with_position, with_rank
from storelens.operators.base import distinct_lines
from storelens.operators.joins import spread_join
from storelens.operators.cleaning import price_tier

DEC = DecimalType


def _dec(p: int, s: int = 2) -> DecimalType:
    return DecimalType(p, s)


EPOCH_START = dt.datetime(1900, 1, 1)
SCD_TRACKED = ["full_name", "email", "city", "state", "country", "segment", "credit_limit",
               "is_active"]


# --------------------------------------------------------------------------- dimensions

def build_dim_date(order_lines: DataFrame, holidays: Sequence[dt.date] = (),
                   fiscal_start: int = 1) -> DataFrame:
    """One row per day from the first to the last order date."""
    span = order_lines.agg(F.min("order_ts").cast("date").alias("a"),
                           F.max("order_ts").cast("date").alias("b"))
    d = span.select(F.explode(F.sequence("a", "b")).alias("full_date"))
    month = F.month("full_date")
    shifted = (month - F.lit(fiscal_start) + 12) % 12
    fy = F.year("full_date") + F.when((F.lit(fiscal_start) > 1) & (month >= fiscal_start), 1).otherwise(0)
    hol = F.col("full_date").isin(list(holidays)) if holidays else F.lit(False)
    s = "smallint"
    return d.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
        "full_date",
        (F.weekday("full_date") + 1).cast(s).alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofmonth("full_date").cast(s).alias("day_of_month"),
        F.dayofyear("full_date").cast(s).alias("day_of_year"),
        F.weekofyear("full_date").cast(s).alias("week_of_year"),
        month.cast(s).alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.date_format("full_date", "MMM").alias("month_abbr"),
        F.quarter("full_date").cast(s).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("full_date").cast("string")).alias("quarter_name"),
        F.year("full_date").cast(s).alias("year"),
        fy.cast(s).alias("fiscal_year"),
        (F.floor(shifted / 3) + 1).cast(s).alias("fiscal_quarter"),
        (F.weekday("full_date") >= 5).alias("is_weekend"),
        hol.alias("is_holiday"),
    )


def build_product_dimension(catalog: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Product dimension. Existing keys are kept, also those of products that
    left the catalog, whose rows stay as they were; new product_ids get keys
    above the current maximum in ascending product_id order."""
    c = catalog.dropDuplicates(["product_id"])
    lp, cp = price("list_price"), price("cost_price")
    rows = c.select(
        "product_id",
        F.coalesce("product_name", F.lit("Unknown")).alias("product_name"),
        "category",
        F.coalesce("sub_category", F.lit("Unknown")).alias("sub_category"),
        F.coalesce("brand", F.lit("Unknown")).alias("brand"),
        price_tier().alias("price_tier"),
        F.round(cp, 2).cast(_dec(12)).alias("cost_price"),
        F.round(lp, 2).cast(_dec(12)).alias("list_price"),
        F.round(F.when(lp != 0, (lp - cp) * 100 / lp), 2).cast(_dec(5)).alias("margin_pct"),
        "is_active", "launch_date",
    )
    cols = ["product_sk"] + rows.columns
    if existing is None:
        return with_position(rows, [F.col("product_id")], "product_sk").select(*cols)
    keys = existing.select("product_id", "product_sk")
    old = rows.join(keys, "product_id")
    new = rows.join(keys, "product_id", "left_anti")
    top = existing.agg(F.coalesce(F.max("product_sk"), F.lit(0)).alias("_top"))
    numbered = with_position(new, [F.col("product_id")], "_n")
    numbered = numbered.crossJoin(F.broadcast(top)).withColumn(
        "product_sk", (F.col("_top") + F.col("_n")).cast("long"))
    departed = existing.join(rows.select("product_id"), "product_id", "left_anti")
    return old.select(*cols).unionByName(numbered.select(*cols)).unionByName(departed.select(*cols))


def hashed_key(*cols: str | Column) -> Column:
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def build_geography_dimension(*sources: DataFrame) -> DataFrame:
    """Distinct (city, state, country) over the given frames; the region is
    taken from any source that carries one ('Unknown' otherwise)."""
    parts = [d.select("city", "state", "country",
                      (F.col("region") if "region" in d.columns else F.lit(None).cast("string"))
                      .alias("region")) for d in sources]
    g = parts[0]
    for p in parts[1:]:
        g = g.unionByName(p)
    g = g.groupBy("city", "state", "country").agg(F.max("region").alias("region"))
    return g.select(hashed_key("city", "state", "country").alias("geo_sk"),
                    "city", "state", "country",
                    F.coalesce("region", F.lit("Unknown")).alias("region"))


def build_channel_dimension(order_lines: DataFrame) -> DataFrame:
    c = order_lines.select("channel").distinct()
    online = F.col("channel").isin("Web", "Mobile App", "Marketplace")
    return c.select(hashed_key("channel").alias("channel_sk"), F.col("channel").alias("channel_name"),
                    F.when(online, "Online").otherwise("Offline").alias("channel_type"))


# --------------------------------------------------------------------------- type-2 customers

def scd2_from_events(events: DataFrame, key: str = "customer_id",
                     tracked: Sequence[str] = SCD_TRACKED) -> DataFrame:
    """Versions from an ordered change history.

    ``events`` holds ``key``, ``tracked`` columns, ``_ts`` (change time) and
    ``_seq`` (tie-break). A row opens a version when its tracked values
    differ (NULL equal to NULL) from the row before it in (``_ts``,
    ``_seq``) order for the same key; the first row always opens one.

    No step groups one key's history into one task, so a customer with a
    very long history does not stall the job. Rows get global positions in
    (key, ``_ts``, ``_seq``) order, computed over range partitions that
    split a hot key across tasks. "The row before" is an equi-join on
    position - 1, whose keys are unique and spread evenly. The version
    number and the end of each version come the same way from the
    positions of the opening rows.
    """
    order = [F.col(key), F.col("_ts").asc_nulls_first(), F.col("_seq").asc_nulls_first()]
    vals = F.struct(*[F.col(c) for c in tracked])
    e = events.select(key, "_ts", "_seq", *tracked).withColumn("_vals", vals)
    pos = with_position(e, order, "_p")
    prev = pos.select((F.col("_p") + 1).alias("_p"), F.col(key).alias("_pk"),
                      F.col("_vals").alias("_pv"))
    x = pos.join(prev, "_p", "left")
    opened = x.where(F.col("_pk").isNull() | (F.col("_pk") != F.col(key)) |
                     ~F.col("_pv").eqNullSafe(F.col("_vals")))
    op = with_position(opened.select(key, "_ts", "_seq", *tracked), order, "_q")
    first = op.groupBy(key).agg(F.min("_q").alias("_q0"))
    nxt = op.select((F.col("_q") - 1).alias("_q"), F.col(key).alias("_nk"),
                    F.col("_ts").alias("_nts"))
    v = op.join(first, key).join(nxt, "_q", "left")
    end = F.when(F.col("_nk") == F.col(key), F.col("_nts"))
    v = v.select(key, "_seq", *tracked, F.col("_ts").alias("effective_start"), end.alias("effective_end"),
                 (F.col("_q") - F.col("_q0") + 1).cast("int").alias("version"))
    return v.select(
        hashed_key(key, "effective_start", "_seq").alias("customer_sk"), key, "version", *tracked,
        "effective_start", "effective_end", F.col("effective_end").isNull().alias("is_current"))


def scd2_events(accounts_latest: DataFrame, updates: DataFrame,
                start: dt.datetime = EPOCH_START) -> DataFrame:
    """Initial versions from the extract followed by the change feed."""
    init = accounts_latest.select(
        "customer_id", *SCD_TRACKED, F.lit(start).cast("timestamp_ntz").alias("_ts"),
        F.lit(None).cast("long").alias("_seq"))
    feed = updates.dropDuplicates(["change_id"]).select(
        "customer_id", *SCD_TRACKED, F.col("changed_at").alias("_ts"),
        F.col("change_id").alias("_seq"))
    return init.unionByName(feed)


def customer_scd2_merge(accounts_latest: DataFrame, updates: DataFrame) -> DataFrame:
    return scd2_from_events(scd2_events(accounts_latest, updates))


# --------------------------------------------------------------------------- facts

def _round(c: Column, p: int, s: int = 2) -> Column:
    return F.round(c, s).cast(_dec(p, s))


def build_fact_sales(order_lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                     dim_geography: DataFrame, dim_channel: DataFrame,
                     batch_id: str) -> DataFrame:
    """Order-line fact with surrogate keys: the customer version valid at
    order time, product, geography of that version, and channel."""
    lines = distinct_lines(order_lines, ["customer_id", "product_id", "order_ts", "channel",
                                         "quantity", "unit_price", "unit_cost", "discount_pct",
                                         "status", "payment_method", "warehouse_id"])
    versions = dim_customer.select(
        "customer_id", "customer_sk", "effective_start", "effective_end", hashed_key("city", "state", "country").alias("_geo")) \
        .join(dim_geography.select(F.col("geo_sk").alias("_geo"), "geo_sk"), "_geo", "left").drop("_geo")
    valid = ((F.col("order_ts") >= F.col("effective_start")) &
             (F.col("effective_end").isNull() | (F.col("order_ts") < F.col("effective_end"))))
    line = ["order_id", "line_no"]
    x = spread_join(lines, versions, "customer_id", line, "left", order_lines, valid)
    x = spread_join(x, dim_product.select("product_id", "product_sk"), "product_id", line, "left", order_lines) \
        .join(F.broadcast(dim_channel.select(F.col("channel_name").alias("channel"), "channel_sk")),  # one row per channel
              "channel", "left")
    p = price("unit_price")
    q = F.col("quantity").cast(_dec(20, 0))
    d = F.col("discount_pct").cast(_dec(5, 2))
    gross = p * q
    disc = gross * d / 100
    net = gross - disc
    cost = price("unit_cost") * q
    profit = net - cost
    margin = F.when(net != 0, profit * 100 / net)
    return x.select(
        "order_id",
        F.concat_ws("-", F.col("order_id").cast("string"), F.col("line_no").cast("string"))
        .alias("order_line_id"),
        F.date_format("order_ts", "yyyyMMdd").cast("int").alias("date_key"),
        "customer_sk", "product_sk", "geo_sk", "channel_sk", "quantity",
        _round(p, 12).alias("unit_price"), d.alias("discount_pct"),
        _round(disc, 12).alias("discount_amount"), _round(gross, 14).alias("gross_revenue"),
        _round(net, 14).alias("net_revenue"), _round(cost, 14).alias("cost_of_goods"),
        _round(profit, 14).alias("gross_profit"), _round(margin, 6).alias("profit_margin_pct"),
        flag(status_is("status", "returned")).cast("smallint").alias("is_returned"),
        flag(status_is("status", "cancelled")).cast("smallint").alias("is_cancelled"),
        strip("status").alias("order_status"), "payment_method", "warehouse_id",
        F.lit(batch_id).alias("etl_batch_id"), "customer_id", "product_id",
        F.year("order_ts").alias("year"),
    )


def line_measures(order_lines: DataFrame) -> DataFrame:
    """Distinct lines with net, cost and profit rounded half away from zero."""
    x = distinct_lines(order_lines, ["customer_id", "product_id", "order_ts", "quantity",
                                     "unit_price", "unit_cost", "discount_pct", "status"])
    q = F.col("quantity").cast(_dec(20, 0))
    net = F.round(price("unit_price") * q * (F.lit(100) - F.col("discount_pct")) / 100, 2)
    cost = F.round(price("unit_cost") * q, 2)
    gross = F.round(price("unit_price") * q, 2)
    return (x.withColumn("gross", gross.cast(_dec(20)))
            .withColumn("net", net.cast(_dec(20)))
            .withColumn("cost", cost.cast(_dec(20)))
            .withColumn("profit", (F.col("net") - F.col("cost")).cast(_dec(20)))
            .withColumn("is_returned", flag(status_is("status", "returned")))
            .withColumn("is_cancelled", flag(status_is("status", "cancelled"))))


def monthly_sales_snapshot(order_lines: DataFrame, accounts_latest: DataFrame) -> DataFrame:
    x = line_measures(order_lines)
    geo = accounts_latest.select("customer_id", "city", "state", "country")
    keys = [F.year("order_ts").cast("smallint").alias("year"),
            F.month("order_ts").cast("smallint").alias("month"),
            F.quarter("order_ts").cast("smallint").alias("quarter"),
            "customer_id", "product_id"]
    per_order = x.groupBy(*keys, "order_id").agg(
        F.sum("quantity").alias("_units"), F.sum("gross").alias("_gross"),
        F.sum("net").alias("_net"), F.sum("profit").alias("_profit"),
        F.sum("is_returned").alias("_ret"), F.count("*").alias("_lines"))
    per = per_order.groupBy("year", "month", "quarter", "customer_id", "product_id").agg(
        F.count("*").alias("_orders"),
        F.sum("_units").alias("_units"), F.sum("_gross").alias("_gross"),
        F.sum("_net").alias("_net"), F.sum("_profit").alias("_profit"),
        F.sum("_ret").alias("_ret"), F.sum("_lines").alias("_lines"))
    g = per.join(geo, "customer_id", "left")
    n_orders = F.col("_orders")
    return g.select(
        "year", "month", "quarter", "customer_id", "product_id", "city", "state", "country",
        n_orders.cast("int").alias("total_orders"), F.col("_units").cast("int").alias("total_units"),
        F.col("_gross").cast(_dec(16)).alias("gross_revenue"),
        F.col("_net").cast(_dec(16)).alias("net_revenue"),
        F.col("_profit").cast(_dec(16)).alias("total_profit"),
        F.round(F.col("_net") / n_orders, 2).cast(_dec(12)).alias("avg_order_value"),
        F.col("_ret").cast("int").alias("return_count"),
        F.round(F.col("_ret").cast(_dec(20, 0)) * 100 / F.col("_lines"), 2).cast(_dec(6))
        .alias("return_rate_pct"),
    )


def check_constraints(accounts: DataFrame, catalog: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Violation counts of the load's key, not-null, foreign-key and
    positive-price rules on the sources as received."""
    acc = accounts.agg(
        (F.count("*") - F.countDistinct("customer_id")).alias("uk"),
        F.count_if(F.col("email").isNull()).alias("nn_email"))
    cat = catalog.agg(
        (F.count("*") - F.countDistinct("product_id")).alias("uk"),
        F.count_if(F.col("list_price").isNull() | (F.col("list_price") <= 0)).alias("pos"))
    ol = order_lines.agg(
        (F.count("*") - F.count_distinct("order_id", "line_no")).alias("uk"),
        F.count_if(F.col("unit_price").isNull()).alias("nn_price"))
    by_cust = order_lines.groupBy("customer_id").agg(F.count("*").alias("n"))
    fk_c = (by_cust.join(accounts.select("customer_id").distinct(), "customer_id", "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("fk_c")))
    by_prod = order_lines.groupBy("product_id").agg(F.count("*").alias("n"))
    fk_p = (by_prod.join(catalog.select("product_id").distinct(), "product_id", "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("fk_p")))
    one = (acc.select(F.col("uk").alias("a_uk"), "nn_email")
           .crossJoin(cat.select(F.col("uk").alias("c_uk"), "pos"))
           .crossJoin(ol.select(F.col("uk").alias("o_uk"), "nn_price"))
           .crossJoin(fk_c).crossJoin(fk_p))
    rules = [
        ("accounts", "customer_id", "unique", "a_uk"),
        ("catalog", "product_id", "unique", "c_uk"),
        ("order_lines", "order_id+line_no", "unique", "o_uk"),
        ("order_lines", "unit_price", "not_null", "nn_price"),
        ("accounts", "email", "not_null", "nn_email"),
        ("order_lines", "customer_id", "foreign_key", "fk_c"),
        ("order_lines", "product_id", "foreign_key", "fk_p"),
        ("catalog", "list_price", "positive", "pos"),
    ]
    arr = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                             F.lit(r).alias("rule"), F.col(v).cast("long").alias("violations"))
                    for t, c, r, v in rules])
    return one.select(F.explode(arr).alias("r")).select("r.*")



UNIQUE_KEYS = [("dim_date", "date_key"), ("dim_customer", "customer_sk"), ("dim_product", "product_sk"), ("dim_product", "product_id"),
               ("dim_geography", "geo_sk"), ("dim_channel", "channel_sk"), ("fact_sales", "order_line_id")]
REQUIRED = ["date_key", "customer_sk", "product_sk"]
REFERENCES = {"date_key": "dim_date", "customer_sk": "dim_customer", "product_sk": "dim_product", "geo_sk": "dim_geography",
              "channel_sk": "dim_channel"}


def star_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every key, required reference and foreign key of the star.

    Rows are counted per key value first, so a value with many rows costs no
    more than others.
    """
    fact = tables["fact_sales"]

    def rule(table: str, column: str, kind: str, found: DataFrame) -> DataFrame:
        return found.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("rule"),
                            F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))

    rules = []
    for table, key in UNIQUE_KEYS:
        per_value = tables[table].groupBy(key).agg(F.count("*").alias("n"))
        rules.append(rule(table, key, "unique", per_value.agg((F.sum("n") - F.count(key)).alias("violations"))))
    missing = fact.agg(*(F.count_if(F.col(key).isNull()).alias(key) for key in REQUIRED))
    rules += [rule("fact_sales", key, "not_null", missing.select(F.col(key).alias("violations"))) for key in REQUIRED]
    for key, dimension in REFERENCES.items():
        lost = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")).join(tables[dimension], key, "left_anti")
        rules.append(rule("fact_sales", key, "foreign_key", lost.agg(F.sum("n").alias("violations"))))
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def reconcile_months(order_lines: DataFrame, fact: DataFrame, revenue_view: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per month what the raw lines, the stored fact, the report view and the
    snapshot say, and whether they agree to the cent.

    Every source is reduced to months before the four are put together.
    """
    at = [F.year("order_ts").alias("year"), F.month("order_ts").alias("month")]
    raw = order_lines.groupBy(*at, "order_id", "line_no").agg(F.count("*").alias("n")).groupBy("year", "month").agg(
        F.sum("n").alias("source_rows"), F.sum(F.col("n") - 1).alias("repeated_rows"))
    day, off = F.col("date_key"), (F.col("is_returned") == 1) | (F.col("is_cancelled") == 1)
    stored = fact.groupBy(F.floor(day / 10_000).cast("int").alias("year"), (F.floor(day / 100) % 100).cast("int").alias("month")).agg(
        F.count("*").alias("fact_lines"), F.count_if(F.col("net_revenue").isNull()).alias("unpriced_lines"),
        F.sum("net_revenue").alias("fact_revenue"), F.sum(F.when(off, F.col("net_revenue"))).alias("excluded_revenue"))
    report = revenue_view.select("year", F.col("month_number").alias("month"), F.col("net_revenue").alias("report_revenue"))
    summed = snapshot.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.sum("net_revenue").alias("snapshot_revenue"))
    both = raw
    for part in (stored, report, summed):
        both = both.join(part, ["year", "month"], "full")
    both = both.na.fill(0)
    balanced = ((F.col("fact_lines") == F.col("source_rows") - F.col("repeated_rows"))
                & (F.col("report_revenue") == F.col("fact_revenue") - F.col("excluded_revenue"))
                & (F.col("snapshot_revenue") == F.col("fact_revenue")))
    money = ["fact_revenue", "excluded_revenue", "report_revenue", "snapshot_revenue"]
    return both.withColumn("balanced", balanced).select(
        "year", "month", "source_rows", "repeated_rows", "fact_lines", "unpriced_lines",
        *(F.col(c).cast("double").alias(c) for c in money), "balanced")

# --------------------------------------------------------------------------- reports

def _net_lines(order_lines: DataFrame, exclude: Sequence[str]) -> DataFrame:
    x = line_measures(order_lines)
    for status in exclude:
        x = x.where(~status_is("status", status))
    return x


def monthly_revenue_ytd(order_lines: DataFrame) -> DataFrame:
    x = _net_lines(order_lines, ["returned", "cancelled"])
    g = x.groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("month_number")).agg(
        F.sum("net").alias("_net"), F.sum("profit").alias("_profit"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.avg("net").alias("_avg"))
    first = F.make_date("year", "month_number", F.lit(1))
    ytd = F.sum("_net").over(Window.partitionBy("year").orderBy("month_number"))
    return g.select(
        "year", "month_number", F.date_format(first, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(first).cast("string")).alias("quarter_name"),
        F.col("_net").cast(_dec(16)).alias("net_revenue"),
        F.col("_profit").cast(_dec(16)).alias("gross_profit"),
        "total_orders", "unique_customers", half_up("_avg", 2).alias("avg_order_value"),
        ytd.cast(_dec(18)).alias("ytd_revenue"))


def _with_catalog(order_lines: DataFrame, lines: DataFrame, catalog: DataFrame, cols: Sequence[str]) -> DataFrame:
    c = catalog.dropDuplicates(["product_id"]).select("product_id", *cols)
    return spread_join(lines.drop("category"), c, "product_id", ["order_id", "line_no"], counted=order_lines)


def _margin(net: str = "net", profit: str = "profit") -> Column:
    return F.round(F.when(F.col(net) != 0, F.col(profit) * 100 / F.col(net)), 2)


def product_performance(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    x = _with_catalog(order_lines, _net_lines(order_lines, ["returned"]), catalog,
                      ["category", "product_name", "brand", "list_price"])
    x = x.withColumn("price_tier", price_tier()).withColumn("margin", _margin())
    keys = ["category", "product_name", "brand", "price_tier"]
    g = x.groupBy(*keys).agg(F.sum("quantity").cast("long").alias("units_sold"),
                             F.sum("net").alias("_rev"), F.sum("profit").alias("_profit"),
                             F.avg("margin").alias("_margin"))
    g = g.withColumn("_tk", F.struct(*keys))
    g = with_rank(g, "_rev", "_tk", "revenue_rank", nulls_first=True)
    g = with_rank(g, "_rev", "_tk", "rank_in_category", ["category"], nulls_first=True)
    return g.select(
        *keys, "units_sold", F.col("_rev").cast(_dec(24)).alias("total_revenue"),
        F.col("_profit").cast(_dec(24)).alias("total_profit"),
        half_up("_margin", 2).alias("avg_margin_pct"), "revenue_rank", "rank_in_category")


def category_revenue_rank(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    x = _with_catalog(order_lines, _net_lines(order_lines, ["returned", "cancelled"]), catalog, ["category"])
    x = x.withColumn("margin", _margin())
    g = x.groupBy("category").agg(
        F.sum("net").alias("_rev"), F.countDistinct("order_id").alias("order_count"),
        F.countDistinct("customer_id").alias("unique_customers"), F.avg("margin").alias("_m"))
    total = F.sum("_rev").over(Window.partitionBy())
    running = F.sum("_rev").over(Window.orderBy(F.col("_rev").desc(), F.col("category"))
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return g.select(
        "category", F.col("_rev").cast(_dec(24)).alias("category_revenue"), "order_count",
        "unique_customers", half_up("_m", 2).alias("avg_margin"),
        F.rank().over(Window.orderBy(F.col("_rev").desc())).alias("revenue_rank"),
        half_up(pct("_rev", total), 2).alias("revenue_share_pct"),
        running.cast(_dec(24)).alias("running_total"))


RFM_RULES = [("Champion", 10, 50000), ("Loyal", 5, 20000), ("Potential", 3, 5000)]


def customer_lifetime_value(order_lines: DataFrame, accounts_latest: DataFrame,
                            as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    x = _net_lines(order_lines, ["returned", "cancelled"]).withColumn(
        "order_date", F.col("order_ts").cast("date"))
    per = x.groupBy("customer_id").agg(
        F.min("order_date").alias("first_purchase"), F.max("order_date").alias("last_purchase"),
        F.countDistinct("order_id").alias("total_orders"), F.sum("net").alias("_spent"),
        F.avg("net").alias("_avg"), F.countDistinct(month_start("order_date")).alias("active_months"))
    acc = accounts_latest.select("customer_id", "full_name", "segment", "city", "region")
    y = per.join(acc, "customer_id")
    ranked = with_position(y, [F.col("_spent").desc_nulls_last(), F.col("customer_id")], "_pos")
    total = ranked.agg(F.count("*").alias("_total"))
    ranked = ranked.crossJoin(F.broadcast(total))
    seg = None
    for name, n_orders, spend in RFM_RULES:
        cond = (F.col("total_orders") >= n_orders) & (F.col("_spent") >= spend)
        seg = F.when(cond, name) if seg is None else seg.when(cond, name)
    seg = seg.when(F.col("last_purchase") >= F.date_sub(F.lit(as_of), 90), "New").otherwise("At Risk")
    return ranked.select(
        "customer_id", "full_name", "segment", "city", "region", "first_purchase",
        "last_purchase", "total_orders", F.col("_spent").cast(_dec(24)).alias("total_spent"),
        half_up("_avg", 2).alias("avg_order_value"),
        F.datediff("last_purchase", "first_purchase").alias("customer_lifespan_days"),
        "active_months",
        half_up(F.col("_spent") / F.col("active_months"), 2).alias("avg_monthly_spend"),
        ntile_of(F.col("_pos"), F.col("_total"), 4).alias("spend_quartile"),
        seg.alias("rfm_segment"))


def cltv_segment_summary(cltv: DataFrame) -> DataFrame:
    g = cltv.groupBy("rfm_segment").agg(
        F.count("*").alias("customer_count"), F.avg("total_spent").alias("_avg"),
        F.avg("total_orders").alias("_orders"), F.sum("total_spent").alias("segment_revenue"))
    g = g.withColumn("avg_cltv", half_up("_avg", 2))
    return g.select("rfm_segment", "customer_count", "avg_cltv",
                    half_up("_orders", 1).alias("avg_orders"),
                    F.col("segment_revenue").cast(_dec(24)).alias("segment_revenue"),
                    F.row_number().over(Window.orderBy(F.col("avg_cltv").desc(), "rfm_segment"))
                    .alias("sort_order"))


def yoy_category_growth(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    x = _with_catalog(order_lines, _net_lines(order_lines, ["returned"]), catalog, ["category"])
    g = x.groupBy(F.year("order_ts").alias("year"), "category").agg(
        F.sum("net").alias("_rev"), F.countDistinct("order_id").alias("current_orders"))
    prev = g.select((F.col("year") + 1).alias("year"), F.col("category").alias("_cat"),
                    F.col("_rev").alias("_prev"))
    j = g.join(prev, (g["year"] == prev["year"]) & g["category"].eqNullSafe(prev["_cat"]), "left")
    return j.select(
        g["year"], "category", F.col("_rev").cast(_dec(24)).alias("current_revenue"),
        F.col("_prev").cast(_dec(24)).alias("prev_revenue"),
        half_up(pct(F.col("_rev") - F.col("_prev"), "_prev"), 2).alias("yoy_growth_pct"),
        "current_orders", half_up(F.col("_rev") / F.col("current_orders"), 2)
        .alias("revenue_per_order"))


def rolling_monthly_revenue(order_lines: DataFrame) -> DataFrame:
    x = _net_lines(order_lines, ["cancelled"])
    g = x.groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("month_number")) \
        .agg(F.sum("net").alias("_rev"))
    w = Window.orderBy("year", "month_number")
    prev = F.lag("_rev").over(w)
    return g.select(
        "year", "month_number",
        F.date_format(F.make_date("year", "month_number", F.lit(1)), "MMMM").alias("month_name"),
        F.col("_rev").cast(_dec(24)).alias("monthly_revenue"),
        half_up(F.avg("_rev").over(w.rowsBetween(-2, Window.currentRow)), 2).alias("rolling_3m_avg"),
        prev.cast(_dec(24)).alias("prev_month_revenue"),
        half_up(pct(F.col("_rev") - prev, prev), 2).alias("mom_growth_pct"))


def geo_revenue(order_lines: DataFrame, accounts_latest: DataFrame) -> DataFrame:
    x = _net_lines(order_lines, ["cancelled"])
    per = x.groupBy("customer_id", "order_id").agg(
        F.sum("net").alias("_net"), F.count("net").alias("_n"), F.sum("profit").alias("_profit"))
    geo = accounts_latest.select("customer_id", "region", "state", "city")
    g = spread_join(per, geo, "customer_id", ["order_id"], counted=order_lines).groupBy("region", "state", "city").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("_net").alias("_rev"), F.sum("_n").alias("_n"), F.sum("_profit").alias("_profit"))
    region_total = F.sum("_rev").over(Window.partitionBy("region"))
    return g.select(
        "region", "state", "city", "total_orders", "unique_customers",
        half_up("_rev", 2).alias("total_revenue"),
        half_up(F.col("_rev") / F.col("_n"), 2).alias("avg_order_value"),
        half_up("_profit", 2).alias("total_profit"),
        F.rank().over(Window.partitionBy("region").orderBy(F.col("_rev").desc())).alias("rank_in_region"),
        half_up(pct("_rev", region_total), 2).alias("pct_of_region_revenue"))
