"""Positions in a global order, computed without a single-task sort.

A window without ``partitionBy`` sends every row to one task. For tables
that grow with the data (customers, products) this helper instead:

1. range-partitions the rows on the order and sorts within each partition;
2. tags each row with ``monotonically_increasing_id``, whose high bits are
   the partition number and low bits the row's index inside it, and
   checkpoints the result so every later use sees the same numbering;
3. counts rows per partition (one small row per partition), turns the
   counts into offsets, and broadcasts that bounded table back.

Everything stays in the JVM; no row passes through Python or the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33


def _tagged(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with their
    partition (``_pid``) and index inside it (``_local``), checkpointed so
    every later use sees the same numbering."""
    from storelens.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("_mid", F.monotonically_increasing_id())
            .withColumn("_pid", F.shiftright("_mid", _LOW_BITS))
            .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOW_BITS))
            .drop("_mid")
            .checkpoint())


def _offsets(tagged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per partition, the totals of all earlier partitions (one row per
    partition, so the table is bounded by the partition count)."""
    totals = tagged.groupBy("_pid").agg(*[agg.alias(k) for k, agg in sums.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_pid", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"_off_{k}")
                                   for k in sums])


def with_position(df: DataFrame, order: list[Column | str], name: str = "position",
                  start: int = 1) -> DataFrame:
    """Add ``name`` = ``start`` + 0-based position of the row in ``order``.

    ``order`` must be a total order (end with a unique key) for the result
    to be deterministic. Needs the session's checkpoint folder.
    """
    tagged = _tagged(df, order)
    offsets = _offsets(tagged, {"n": F.count("*")})
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off_n") + F.col("_local") + F.lit(start)).cast("long"))
            .drop("_pid", "_local", "_off_n"))


def with_running_sums(df: DataFrame, order: list[Column | str], cols: list[str],
                      prefix: str = "running_") -> DataFrame:
    """Add ``prefix + col`` = sum of ``col`` over this row and every row
    before it in ``order`` (a total order), without a single-task window:
    sums run inside each range partition and add the totals of the
    partitions before it."""
    tagged = _tagged(df, order)
    offsets = _offsets(tagged, {c: F.sum(c) for c in cols})
    w = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    inner = tagged.select("*", *[F.sum(c).over(w).alias(f"_in_{c}") for c in cols])
    out = inner.join(F.broadcast(offsets), "_pid")
    for c in cols:
        out = out.withColumn(prefix + c, F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    return out.drop("_pid", "_local", *[f"_off_{c}" for c in cols], *[f"_in_{c}" for c in cols])


def ntile_of(position: Column, total: Column, tiles: int) -> Column:
    """NTILE bucket (1-based) of a 1-based position among ``total`` rows:
    sizes as equal as possible, earlier buckets larger."""
    q = F.floor(total / tiles)
    rem = total - q * tiles
    big = rem * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def with_rank(df: DataFrame, value: str, tie_key: str, name: str, partition: list[str] | None = None,
              descending: bool = True, nulls_first: bool = False) -> DataFrame:
    """SQL ``RANK()`` of ``value`` (within ``partition`` groups when given),
    without a window over a whole group.

    Rows get global positions in (partition, value, tie_key) order; a row's
    rank is the first position of its (partition, value) minus the first
    position of its partition, plus one. Both minima are hash aggregates
    joined back null-safely, so a large group is spread over all tasks like
    any other rows.
    """
    partition = partition or []
    v = F.col(value)
    if descending:
        v_order = v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    else:
        v_order = v.asc_nulls_first() if nulls_first else v.asc_nulls_last()
    order = [F.col(c).asc_nulls_first() for c in partition] + [v_order, F.col(tie_key)]
    group = F.struct(*[F.col(c) for c in partition]) if partition else F.struct(F.lit(0))
    tagged = df.withColumn("_gk", group).withColumn("_vk", F.struct(group, v))
    pos = with_position(tagged, order, "_rp")
    firsts_v = pos.groupBy(F.col("_vk").alias("_vk2")).agg(F.min("_rp").alias("_v0"))
    firsts_g = pos.groupBy(F.col("_gk").alias("_gk2")).agg(F.min("_rp").alias("_g0"))
    out = (pos.join(firsts_v, pos["_vk"].eqNullSafe(firsts_v["_vk2"]))
           .join(firsts_g, F.col("_gk").eqNullSafe(F.col("_gk2"))))
    return (out.withColumn(name, (F.col("_v0") - F.col("_g0") + 1).cast("int"))
            .drop("_rp", "_v0", "_g0", "_gk", "_vk", "_gk2", "_vk2"))
