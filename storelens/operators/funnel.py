"""Storefront conversion funnel.

Sessions are deduplicated on session_id and their stage flags repaired so
that a stage counts only when every earlier stage does (a running minimum
across the flag columns, no per-row Python). Every breakdown is then a
plain sum of 0/1 flags: partial aggregation on each executor, one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expr import half_even, month_label, pct

STAGE_COLS = ["visit", "product_view", "add_to_cart", "checkout", "purchase"]
STAGE_NAMES = ["Visit", "Product View", "Add to Cart", "Checkout", "Purchase"]
# Step-conversion bands: green at or above 50 %, amber at or above 30 %, else red.
GREEN_AT, AMBER_AT = 50.0, 30.0


def enforce_funnel(sessions: DataFrame, stages: list[str] | None = None) -> DataFrame:
    stages = stages or STAGE_COLS
    s = sessions.dropDuplicates(["session_id"])
    prev = None
    cols = {}
    for st in stages:
        v = F.coalesce(F.col(st), F.lit(0))
        cur = v if prev is None else F.least(v, prev)
        cols[st] = cur.cast("int")
        prev = cur
    return s.withColumns(cols).select("session_id", "user_id", "session_date", "channel", "device",
                                      "category", *stages)


def _stage_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in STAGE_COLS])


def funnel_summary(enforced: DataFrame) -> DataFrame:
    sums = _stage_sums(enforced, [])
    stack = F.array(*[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(n).alias("stage"),
                               F.col(c).alias("users"))
                      for i, (c, n) in enumerate(zip(STAGE_COLS, STAGE_NAMES))])
    long = sums.select(F.explode(stack).alias("s")).select("s.*")
    w = Window.orderBy("stage_order")
    prev = F.lag("users").over(w)
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return long.select(
        F.col("stage_order").cast("int"), "stage", "users",
        half_even(pct("users", first), 1).alias("pct_of_visits"),
        F.when(prev.isNull(), F.lit(100.0)).otherwise(half_even(pct("users", prev), 1))
        .alias("step_conversion"),
        F.coalesce(prev - F.col("users"), F.lit(0)).cast("long").alias("drop_off"))


def funnel_by_channel(enforced: DataFrame) -> DataFrame:
    g = _stage_sums(enforced, ["channel"])
    out = g.select("channel", F.col("visit").alias("visits"), F.col("add_to_cart").alias("cart_adds"),
                   F.col("purchase").alias("purchases"),
                   half_even(pct("purchase", "visit"), 2).alias("overall_conv_pct"),
                   half_even(pct("purchase", "add_to_cart"), 2).alias("cart_conv_pct"))
    w = Window.orderBy(F.col("overall_conv_pct").desc_nulls_last(), F.col("channel"))
    return out.withColumn("conv_rank", F.row_number().over(w))


def funnel_by_device(enforced: DataFrame) -> DataFrame:
    g = _stage_sums(enforced.where(F.col("device").isNotNull()), ["device"])
    return g.select("device", F.col("visit").alias("visits"), F.col("add_to_cart").alias("cart_adds"),
                    F.col("checkout").alias("checkouts"), F.col("purchase").alias("purchases"),
                    half_even(pct("purchase", "visit"), 2).alias("overall_conv_pct"),
                    half_even(pct("purchase", "checkout"), 2).alias("checkout_conv_pct"))


def funnel_monthly(enforced: DataFrame) -> DataFrame:
    g = _stage_sums(enforced.withColumn("month", month_label("session_date")), ["month"])
    g = g.select("month", F.col("visit").alias("visits"), F.col("purchase").alias("purchases"),
                 half_even(pct("purchase", "visit"), 2).alias("conv_pct"))
    return g.withColumn("avg_conv_pct", F.avg("conv_pct").over(Window.partitionBy()))


def funnel_stage_profile(enforced: DataFrame) -> DataFrame:
    tags = F.array(F.struct(F.lit("channel").alias("d"), F.col("channel").alias("v")),
                   F.struct(F.lit("device").alias("d"), F.col("device").alias("v")))
    x = enforced.select(F.explode(tags).alias("t"), *STAGE_COLS).where(
        ~((F.col("t.d") == "device") & F.col("t.v").isNull()))
    g = _stage_sums(x.select(F.col("t.d").alias("dimension"), F.col("t.v").alias("value"),
                             *STAGE_COLS), ["dimension", "value"])
    stack = F.array(*[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(n).alias("stage"),
                               F.col(c).alias("users"))
                      for i, (c, n) in enumerate(zip(STAGE_COLS, STAGE_NAMES))])
    return g.select("dimension", "value", "visit", F.explode(stack).alias("s")).select(
        "dimension", "value", F.col("s.stage_order").cast("int").alias("stage_order"),
        F.col("s.stage").alias("stage"), F.col("s.users").alias("users"),
        pct("s.users", "visit").alias("pct_of_visits"))


def conversion_matrix(enforced: DataFrame) -> DataFrame:
    return (enforced.where(F.col("device").isNotNull()).groupBy("channel", "device")
            .agg(F.count("*").alias("sessions"), (F.avg("purchase") * 100).alias("purchase_rate_pct")))


def funnel_findings(enforced: DataFrame) -> DataFrame:
    """Headline facts as (finding, value) text rows."""
    summary = funnel_summary(enforced)
    total = _stage_sums(enforced, []).select(
        F.format_number(F.round(pct("purchase", "visit"), 2), 2).alias("v"))
    total = total.select(F.lit("overall_conversion").alias("finding"),
                         F.regexp_replace("v", ",", "").alias("value"))
    drop = (summary.where("stage_order > 1")
            .agg(F.min_by("stage", F.struct(-F.col("drop_off"), F.col("stage_order"))).alias("value"))
            .select(F.lit("largest_drop_stage").alias("finding"), "value"))

    def rate_pick(key: str, best: bool, name: str) -> DataFrame:
        src = enforced if key == "channel" else enforced.where(F.col(key).isNotNull())
        g = _stage_sums(src, [key]).withColumn("r", F.try_divide(F.col("purchase").cast("double"),
                                                                   F.col("visit").cast("double")))
        order = F.when(F.col("r").isNotNull(),
                       F.struct((-F.col("r") if best else F.col("r")), F.col(key)))
        return g.agg(F.min_by(key, order).alias("value")).select(F.lit(name).alias("finding"), "value")

    step = pct("users", F.col("users") + F.col("drop_off"))  # unrounded
    bands = summary.where("stage_order > 1").select(
        F.concat(F.lit("band_"), F.lower(F.regexp_replace("stage", " ", "_"))).alias("finding"),
        F.when(step >= GREEN_AT, "green").when(step >= AMBER_AT, "amber").otherwise("red").alias("value"))
    out = total.unionByName(drop)
    for part in [rate_pick("channel", True, "best_channel"), rate_pick("channel", False, "worst_channel"),
                 rate_pick("device", True, "best_device"), bands]:
        out = out.unionByName(part)
    return out
