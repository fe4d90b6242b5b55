"""Shared row sets every report starts from.

* ``distinct_lines``: one row per ``(order_id, line_no)``. Copies of a line
  are identical, so a hash aggregate on the key (with map-side partial
  dedup) is all it takes; no sort and no window.
* ``orders``: one row per order, rolled up from its lines in one aggregate.
* ``latest_accounts``: the newest extract row per customer, via ``max_by``
  on the extraction time, again a single hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.expr import line_value, norm_text, parse_loose_date


def distinct_lines(order_lines: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per (order_id, line_no).

    Copies of a line are identical, so with ``cols`` (the columns the caller
    needs) this is a DISTINCT over the key and those columns: a hash
    aggregate with map-side partial dedup, and a Parquet scan of just those
    columns. Without ``cols`` every column is kept.
    """
    if cols:
        keep = list(dict.fromkeys(["order_id", "line_no", *cols]))
        return order_lines.select(*keep).distinct()
    return order_lines.dropDuplicates(["order_id", "line_no"])


def with_line_value(lines: DataFrame, name: str = "value") -> DataFrame:
    return lines.withColumn(name, line_value())


ORDER_COLS = ["order_ts", "customer_id", "status", "quantity", "unit_price", "discount_pct"]


def orders(order_lines: DataFrame, empty_value_as_zero: bool = True) -> DataFrame:
    """One row per order_id: earliest ``order_ts``, customer and status of the
    lowest line, and ``order_value`` = the sum of its distinct line values
    with NULL prices skipped. An order with no price at all is worth 0, or
    NULL when ``empty_value_as_zero`` is false."""
    lines = with_line_value(distinct_lines(order_lines, ORDER_COLS))
    value = F.sum("value")
    if empty_value_as_zero:
        value = F.coalesce(value, F.lit(0).cast("decimal(38,6)"))
    return lines.groupBy("order_id").agg(
        F.min("order_ts").alias("order_ts"),
        F.min_by("customer_id", "line_no").alias("customer_id"),
        F.min_by("status", "line_no").alias("status"),
        value.alias("order_value"),
    ).withColumn("order_date", F.col("order_ts").cast("date"))


def latest_accounts(accounts: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per customer_id the row with the latest ``extracted_at``, carrying
    ``cols`` (all columns when omitted; naming them lets the scan read only
    those)."""
    cols = [c for c in (cols or accounts.columns) if c != "customer_id"]
    packed = F.struct(*[F.col(c) for c in cols])
    return (accounts.groupBy("customer_id")
            .agg(F.max_by(packed, "extracted_at").alias("_a"))
            .select("customer_id", "_a.*"))


def earliest_accounts(accounts: DataFrame) -> DataFrame:
    """Per customer_id the row with the earliest ``extracted_at``."""
    cols = [c for c in accounts.columns if c != "customer_id"]
    packed = F.struct(*[F.col(c) for c in cols])
    return (accounts.groupBy("customer_id")
            .agg(F.min_by(packed, "extracted_at").alias("_a"))
            .select("customer_id", "_a.*"))


def with_signup(users: DataFrame) -> DataFrame:
    return users.withColumn("signup", parse_loose_date("signup_date"))


def status_norm(df: DataFrame, name: str = "status_n") -> DataFrame:
    return df.withColumn(name, norm_text("status"))


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """Keep the first row per key in ``order_by`` order (add a unique column
    as the last tie-break for a deterministic pick). One hash aggregate:
    ``min_by`` over a struct of the ordering columns."""
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order).alias("_r"))
            .select(*keys, "_r.*"))


def fill_and_replace(df: DataFrame, fills: dict | None = None,
                     replacements: dict[str, dict] | None = None) -> DataFrame:
    """Fill NULLs with constants per column, and replace exact sentinel
    values per column (``{"city": {"Unknown": "Not Specified"}}``)."""
    out = df.fillna(fills) if fills else df
    for col, mapping in (replacements or {}).items():
        out = out.replace(mapping, subset=[col])
    return out
