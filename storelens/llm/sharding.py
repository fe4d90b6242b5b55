"""Contiguous shards of nearly equal bytes.

Rows are sorted once across range partitions. The byte totals of the
partitions give each partition its place in the global order, and prefix sums
inside a partition give each row its own. Cutting that line at equal targets
puts every row in a shard; no task sees more than its partition, and the
driver sees one small row per partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus
from storelens.session import checkpoint_root


def assign_shards(df: DataFrame, order: list[Column | str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in a shard).

    ``order`` should end with a unique key. A row belongs to the shard that
    holds the middle of its bytes on the global line, so a shard differs from
    the equal target by at most half a row at either end. Existing columns
    named ``shard`` or ``slot`` are replaced. Null sizes count as 0; if all
    sizes are 0, every row is in shard 0. An empty table gives an empty table.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = df.sparkSession
    checkpoint_root(spark)
    df = df.drop("shard", "slot")
    columns = df.columns
    ordered = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
               .sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()).checkpoint())
    totals = {r.part: (r.bytes, r.rows) for r in
              ordered.groupBy(F.col("_part").alias("part"))
              .agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.count("*").alias("rows"))
              .collect()}
    before, place = {}, [0, 0]
    for part in sorted(totals):
        before[part] = tuple(place)
        place = [a + b for a, b in zip(place, totals[part])]
    total = max(1, place[0])

    def locate(batches):
        done = None
        for batch in batches:
            if not len(batch):
                continue
            done = done or list(before[batch.column("_part")[0].as_py()])
            sizes = batch.column(size).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = done[0] + np.cumsum(sizes)
            middle = (ends - sizes / 2) / total * shards
            row = done[1] + np.arange(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["_part"]).columns, pa.array(np.clip(middle.astype(np.int32), 0, shards - 1), pa.int32()),
                 pa.array(row, pa.int64())], names=[*columns, "shard", "slot"])
            done = [int(ends[-1]), int(row[-1]) + 1]

    schema = df.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")).schema
    placed = ordered.mapInArrow(locate, schema)
    firsts = placed.groupBy("shard").agg(F.min("slot").alias("_first"))  # one row per shard
    return (placed.join(F.broadcast(firsts), "shard")
            .select(*df.columns, "shard", (F.col("slot") - F.col("_first")).alias("slot")))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, balanced by UTF-8 bytes plus 8 per document.

    Only ids, sizes and checksums are sorted, never texts. The order begins
    with a hash of the text, so copies of a text lie side by side.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_corpus(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = assign_shards(documents, ["text_hash", "doc_id"], "size", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
