"""Shared Spark session and table helpers for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from thermotide import schemas


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="thermotide-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("thermotide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root.rstrip('/')}/sf0.001"


@pytest.fixture()
def table_dir(spark, tmp_path):
    """Write built rows as a table folder: ``write(name, rows)``; returns the folder."""

    def write(name: str, rows: list[tuple]) -> str:
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
        return str(tmp_path)

    return write
