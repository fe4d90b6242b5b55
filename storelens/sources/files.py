"""Extracts delivered as files: headered CSV and arrays of JSON objects.

Both directions keep every value: outer white space, quotes, line breaks and
microseconds stay, and an empty text is written as ``""`` while a null is
nothing between two commas. Files are read with a declared schema. A record
that does not fit it is set aside with its raw text instead of becoming nulls.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storelens.session import run_path, source_database

RAW = "_raw_record"
_TIME = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV = {"header": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false", **_TIME}


def write_csv(df: DataFrame, path: str) -> None:
    """Write new CSV files, each with a header."""
    df.write.options(**_CSV).csv(path)


def write_json_arrays(df: DataFrame, path: str) -> None:
    """Write new files, one per partition, that each hold an array of objects."""
    def framed(batches):
        before = "["
        for batch in batches:
            rows = batch.column(0).to_pylist()
            if rows:
                lines = [before + rows[0], *("," + r for r in rows[1:])]
                before = ","
                yield pa.RecordBatch.from_pydict({"value": lines})
        yield pa.RecordBatch.from_pydict({"value": ["]" if before == "," else "[]"]})

    df.select(F.to_json(F.struct(*df.columns), _TIME).alias("value")).mapInArrow(framed, "value string").write.text(path)


def _with_raw(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(RAW, StringType())])


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records of headered CSV files; ``_raw_record`` is set where one does not fit.

    A quoted field may hold line breaks, so a task reads whole files.
    """
    empty = uuid4().hex  # stands for "" while the reader takes nothing for a null
    df = spark.read.schema(_with_raw(schema)).options(
        **_CSV, multiLine="true", emptyValue=empty, enforceSchema="false", columnNameOfCorruptRecord=RAW).csv(path)
    return df.select(*(F.when(F.col(f.name) != empty, F.col(f.name)).when(F.col(f.name) == empty, "").alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema), RAW)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The objects of files that hold one array each; ``_raw_record`` is set where one does not fit."""
    return spark.read.schema(_with_raw(schema)).options(
        multiLine="true", columnNameOfCorruptRecord=RAW, **_TIME).json(path)


def load_table(records: DataFrame, source: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Replace the stored table ``name`` by the fitting records and the table
    ``name_rejected`` by the raw text of the others; return both as stored.

    The files are parsed once, into a new folder. The tables then point to it,
    so readers see the old rows or the new ones, never a mixture.
    """
    spark, database = records.sparkSession, source_database(source, "raw")
    columns = [f for f in records.schema if f.name != RAW]
    path = run_path(spark, source, "raw", name)
    records.withColumn("fits", F.col(RAW).isNull()).write.partitionBy("fits").parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, fields, part in ((name, columns, "true"), (f"{name}_rejected", [records.schema[RAW]], "false")):
        layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")  # its files stay
        spark.sql(f"CREATE TABLE {database}.{table} ({layout}) USING parquet LOCATION '{path}/fits={part}'")
    return spark.table(f"{database}.{name}"), spark.table(f"{database}.{name}_rejected")


def arrivals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, distinct values and, for text, empty
    values and characters. All columns are counted in one pass over each table:
    equal values are first added up within the tasks."""
    out = None
    for name, df in tables.items():
        text = {f.name for f in df.schema if isinstance(f.dataType, StringType)}
        value = {c: F.col(c) if t == "string" else (F.col(c) + 0.0 if t in ("double", "float") else F.col(c)).cast("string")
                 for c, t in df.dtypes}
        cells = df.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in value.items())))
                          .alias("x")).groupBy("x.column_name", "x.value").agg(F.count("*").alias("n"))
        columns = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n long")
        n, is_text = F.col("n"), F.col("column_name").isin(*text)
        counted = cells.union(columns).groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"), F.sum(F.when(F.col("value") == "", n).otherwise(0)).alias("empty"),
            F.coalesce(F.sum(n * F.length("value")), F.lit(0)).alias("characters")).select(
            F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "distinct_count",
            F.when(is_text, F.col("empty")).alias("empty_count"), F.when(is_text, F.col("characters")).alias("text_length"))
        out = counted if out is None else out.unionByName(counted)
    return out
