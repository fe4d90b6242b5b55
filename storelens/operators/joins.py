"""Joins of tables in which a few keys hold many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAVY_KEYS = 256   # keys with the most rows, whose rows are spread
PARTS = 32         # tasks that share the rows of such a key


def spread_join(facts: DataFrame, dimension: DataFrame, key: str, spread: list[str], how: str = "inner",
                counted: DataFrame | None = None, condition: Column | None = None, parts: int = PARTS) -> DataFrame:
    """``facts`` joined with ``dimension`` on ``key`` (``how``: inner or left).

    Rows of the heaviest keys are dealt to ``parts`` groups by a hash of the
    ``spread`` columns, and their dimension rows are copied to each group, so no
    task gets all rows of one key. All other rows join as usual. The list of
    heavy keys has at most ``HEAVY_KEYS`` rows. It comes from ``counted``, a
    table with the same keys that is cheap to read, where ``facts`` is not.
    ``condition`` narrows the matches further.
    """
    counted = facts if counted is None else counted
    heavy = F.broadcast(counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
                        .orderBy(F.col("_rows").desc(), key).limit(HEAVY_KEYS).select(F.col(key).alias("_heavy")))
    is_heavy = F.col("_heavy").isNotNull()
    dealt = facts.join(heavy, F.col(key) == F.col("_heavy"), "left").withColumn(
        "_part", F.when(is_heavy, F.pmod(F.xxhash64(*spread), F.lit(parts)).cast("int")).otherwise(0)).drop("_heavy")
    copied = dimension.withColumnRenamed(key, "_key").join(heavy, F.col("_key") == F.col("_heavy"), "left").withColumn(
        "_copy", F.explode(F.when(is_heavy, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))))).drop("_heavy")
    on = (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_copy"))
    return dealt.join(copied, on if condition is None else on & condition, how).drop("_key", "_part", "_copy")
