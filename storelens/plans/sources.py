"""Lazy access to the raw sources under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.tables import read_table


class Sources:
    """``Sources(spark, root).order_lines`` scans ``root/order_lines.parquet``
    with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
