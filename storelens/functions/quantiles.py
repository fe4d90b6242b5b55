"""Exact quantiles of a column, without any task that holds all its values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4_096      # ranges counted per pass
DIRECT = 50_000      # distinct values that are counted one by one


def _value_at(df: DataFrame, column: str, rank: int, low: float, high: float) -> float:
    """The value at a 0-based rank of the non-null values, which lie in [low, high].

    Each pass counts values per range and goes on in the range that holds the
    rank. A column has at most a few passes, as each leaves a 4096th of the width.
    """
    x, rows = F.col(column), df
    while low < high:
        inside = rows.where(x.between(low, high))
        few = inside.groupBy(x.alias("x")).agg(F.count("*").alias("n")).limit(DIRECT + 1).agg(F.count("*")).first()[0] <= DIRECT
        step = (high / 2 - low / 2) / BUCKETS * 2
        if few or not step:
            for value, n in inside.groupBy(x.alias("x")).agg(F.count("*").alias("n")).orderBy("x").toLocalIterator():
                if rank < n:
                    return value
                rank -= n
        bucket = F.least(F.floor((x - F.lit(low)) / F.lit(step)), F.lit(BUCKETS - 1))
        counts = inside.groupBy(bucket.alias("b")).agg(F.count("*").alias("n"), F.min(x).alias("low"), F.max(x).alias("high")) \
            .orderBy("b").collect()
        for r in counts:
            if rank < r["n"]:
                low, high = r["low"], r["high"]
                break
            rank -= r["n"]
    return low


def exact_percentile(df: DataFrame, column: str, q: float) -> float | None:
    """The ``q`` quantile (0 to 1) of a numeric column with linear
    interpolation, equal to Spark's ``percentile``; None without any value."""
    values = df.select(F.col(column).cast("double").alias("x")).where("x is not null")
    n, low, high = values.agg(F.count("*"), F.min("x"), F.max("x")).first()
    if not n:
        return None
    place = q * (n - 1)
    below = _value_at(values, "x", math.floor(place), low, high)
    if place == math.floor(place):
        return below
    above = _value_at(values, "x", math.ceil(place), low, high)
    return (math.ceil(place) - place) * below + (place - math.floor(place)) * above
