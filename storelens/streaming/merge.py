"""Keyed merges used by the streaming jobs' ``foreachBatch`` sinks.

Plain Parquet has no MERGE, so each merge is expressed as Spark writes that
are safe to repeat: new keys are appended, and the rare rows that must be
replaced are rewritten by dynamic partition overwrite of just the
partitions they touch. The new partitions are first written to a folder of
their own and noted in a log, so a stop in the middle of the replacement
loses nothing: the next merge finishes it. Replaying a micro-batch after a
failure finds its keys already present and changes nothing.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import cluster_for_write


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds Parquet files. Any other trouble with reading
    it is an error, not a missing table."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _note(spark: SparkSession, path: str, folder: str, done: bool, emptied: list[str] | None = None) -> None:
    """Log a replacement: ``emptied`` names partitions that lose all rows."""
    spark.createDataFrame([(folder, done, emptied or [])], "folder string, done boolean, emptied array<string>").coalesce(1) \
        .write.mode("append").parquet(f"{path}-replaced/log")


def finish_replacements(spark: SparkSession, path: str, partition_col: str) -> None:
    """Replace the partitions of ``path`` by those that were noted and not
    yet marked as done. Doing so twice gives the same table."""
    log = f"{path}-replaced/log"
    if not table_exists(spark, log):
        return
    for row in spark.read.parquet(log).groupBy("folder").agg(
            F.max("done").alias("done"), F.flatten(F.collect_list("emptied")).alias("emptied")).where("not done").collect():
        for value in row["emptied"]:  # a dynamic overwrite leaves partitions without new rows as they are
            spark.read.parquet(row["folder"]).drop(partition_col).limit(0) \
                .write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
        (spark.read.parquet(row["folder"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
        _note(spark, path, row["folder"], True)


def first_per_key(batch: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``."""
    rest = [c for c in batch.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (batch.groupBy(*keys).agg(F.min_by(packed, order_col).alias("_r"))
            .select(*keys, "_r.*"))


def merge_first(batch: DataFrame, path: str, keys: list[str], order_col: str,
                partition_col: str) -> None:
    """Merge ``batch`` into the table at ``path`` so that every key keeps its
    row with the smallest ``order_col`` over everything merged so far."""
    spark = batch.sparkSession
    finish_replacements(spark, path, partition_col)
    rows = first_per_key(batch, keys, order_col)
    if not table_exists(spark, path):
        cluster_for_write(rows, (partition_col,), keys[0]).write.mode("overwrite") \
            .partitionBy(partition_col).parquet(path)
        return
    stored = spark.read.parquet(path).select(*keys, F.col(order_col).alias("_old"),
                                             F.col(partition_col).alias("_old_part"))
    fresh = rows.join(stored, keys, "left_anti")
    cluster_for_write(fresh, (partition_col,), keys[0]).write.mode("append") \
        .partitionBy(partition_col).parquet(path)
    earlier = rows.join(stored, keys).where(F.col(order_col) < F.col("_old"))
    earlier = earlier.checkpoint()
    if earlier.isEmpty():
        return
    parts = (earlier.select(F.col("_old_part").alias("p"))
             .union(earlier.select(F.col(partition_col).alias("p"))).distinct())
    current = spark.read.parquet(path)
    keep = (current.join(parts, current[partition_col] == parts["p"], "left_semi")
            .join(earlier.select(*keys), keys, "left_anti"))
    folder = f"{path}-replaced/{uuid4().hex}"
    keep.unionByName(earlier.drop("_old", "_old_part")).write.parquet(folder)
    left = spark.read.parquet(folder).select(F.col(partition_col).alias("p")).distinct()
    emptied = parts.join(left, "p", "left_anti").select(F.col("p").cast("string")).where("p is not null")
    _note(spark, path, folder, False, [r["p"] for r in emptied.collect()])
    finish_replacements(spark, path, partition_col)
