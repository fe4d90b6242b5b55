"""Which segments drive an unusual revenue day."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expr import line_value
from storelens.operators.base import distinct_lines

DIMENSIONS = ("category", "region", "channel")
BEFORE = 30              # calendar days that a day is compared with
UNUSUAL = 40             # per cent


def daily_cells(order_lines: DataFrame, accounts_latest: DataFrame) -> DataFrame:
    """Revenue per day, category, region and channel. Lines are summed per
    customer and day before they meet the accounts."""
    lines = distinct_lines(order_lines, ["customer_id", "order_ts", "category", "channel", "quantity", "unit_price", "discount_pct"])
    return lines.groupBy("customer_id", F.col("order_ts").cast("date").alias("day"), "category", "channel").agg(
        F.sum(line_value()).alias("revenue")) \
        .join(accounts_latest.select("customer_id", "region"), "customer_id", "left") \
        .groupBy("day", *DIMENSIONS).agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))


def unusual_days(cells: DataFrame) -> DataFrame:
    """``day, day_gap`` of days off by ``UNUSUAL`` per cent or more from the mean
    of the days before. One row per calendar day is compared, at any scale."""
    span = cells.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.where("first is not null").select("first", F.explode(F.sequence("first", "last")).alias("day"))
    sold = cells.groupBy("day").agg(F.sum("revenue").alias("revenue"))
    before = Window.orderBy("day").rowsBetween(-BEFORE, -1)
    days = calendar.join(sold, "day", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0))) \
        .withColumn("sum", F.sum("revenue").over(before)).where(F.datediff("day", "first") >= BEFORE)
    gap = F.col("revenue") * BEFORE - F.col("sum")
    return days.where((F.col("sum") > 0) & (F.abs(gap) * 100 >= F.col("sum") * UNUSUAL)) \
        .select("day", (gap.cast("double") / BEFORE).alias("day_gap"))


def anomaly_drivers(cells: DataFrame) -> DataFrame:
    """``day, level, category, region, channel, actual, expected, gap, share``:
    for each unusual day what every category, region, channel and combination
    of them adds to the gap. Shares of a level add up to 1."""
    days = unusual_days(cells)
    near = days.select("day", "day_gap", F.explode(F.sequence(F.date_sub("day", BEFORE), "day")).alias("seen"))
    levels = [c for n in (1, 2, 3) for c in combinations(DIMENSIONS, n)]
    fixed = F.explode(F.array(*(F.struct(F.lit("+".join(level)).alias("level"), *(
        (F.col(d) if d in level else F.lit(None).cast("string")).alias(d) for d in DIMENSIONS)) for level in levels)))
    own = F.col("seen") == F.col("day")
    sums = (cells.withColumnRenamed("day", "seen").join(F.broadcast(near), "seen")  # at most 31 rows per calendar day
            .select("day", "day_gap", "seen", "revenue", fixed.alias("s")).groupBy("day", "day_gap", "s").agg(
        F.coalesce(F.sum(F.when(own, F.col("revenue"))), F.lit(0)).cast("double").alias("actual"),
        (F.coalesce(F.sum(F.when(~own, F.col("revenue"))), F.lit(0)).cast("double") / BEFORE).alias("expected")))
    gap = F.col("actual") - F.col("expected")
    return sums.select("day", "s.*", "actual", "expected", gap.alias("gap"), (gap / F.col("day_gap")).alias("share"))
