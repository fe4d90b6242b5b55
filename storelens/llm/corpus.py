"""Reading the text tables of a folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from storelens.session import checkpoint_root
from storelens.sources.tables import table_path


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of the folder, for example ``documents`` or ``pages``."""
    return spark.read.parquet(table_path(folder, name))


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the session's checkpoint folder.

    This cuts the lineage like a checkpoint, and the reader knows the true
    size. A checkpoint keeps the optimizer's estimate instead. In a loop of
    joins that estimate is a product that doubles its digits each time, until
    planning takes minutes. Like checkpoints, the files stay in that folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/storelens-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
