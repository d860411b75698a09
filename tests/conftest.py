"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding the sample data sets (sf0.001, sf0.01, sf0.1 and odd) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from compare import data_root, duck_for


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fiberlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fiberlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="fiberlens-run-")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def dataset(request):
    """(folder, duckdb connection) for each sample data set the oracle tests use."""
    folder = os.path.join(data_root(), request.param)
    return folder, duck_for(folder)
