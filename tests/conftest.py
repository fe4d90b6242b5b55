"""Shared fixtures: one local Spark session for the whole run.

Tables come from the folder named by the TEST_DATA_DIR environment variable
(it holds sf0.001, sf0.01 and sf0.1); outputs and checkpoints go to fresh
temporary folders of this run.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from storelens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    out = tmp_path_factory.mktemp("out")
    ckpt = tmp_path_factory.mktemp("ckpt")
    s = build_session("local[*]", app="storelens-tests", shuffle_partitions=8, extra={
        "spark.storelens.output.dir": str(out),
        "spark.checkpoint.dir": str(ckpt),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
