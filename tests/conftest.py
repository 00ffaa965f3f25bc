from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

import support  # sets the process time zone before any Spark rows are collected


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("storefunnel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storefunnel-tests-"))
    assert support.DATA_ROOT
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="storefunnel-test-")
