"""Session settings and the shared folders a job writes to.

Jobs that persist tables or cut lineage need a folder every executor can
reach. They take it from the session: ``spark.checkpoint.dir`` for
checkpoints and stream state, and ``spark.storelens.output.dir`` (falling back to
the checkpoint folder) for written tables. Nothing here picks a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
from uuid import uuid4

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.storelens.output.dir"


def build_session(master: str | None = None, app: str = "storelens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC clock, AQE with skew
    handling, no web UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: the configured one, else a folder in
    the shared checkpoint folder, else in the warehouse."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
        root = os.path.join(shared, "storelens")
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def _source_tag(source: str) -> str:
    return hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]


def source_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Folder for what is written from the tables under ``source``; every
    source folder has its own, so results of different sources never mix."""
    return output_path(spark, "sources", _source_tag(source), *parts)


def source_database(source: str, kind: str) -> str:
    """Name of the catalog database for the ``kind`` of tables made from ``source``."""
    return f"storelens_{kind}_{_source_tag(source)}"


def run_path(spark: SparkSession, source: str, *parts: str) -> str:
    """A new folder for one run's table. A later run writes elsewhere, so
    what an earlier run returned stays readable."""
    return source_path(spark, source, *parts, f"run_{uuid4().hex}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not guess a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
