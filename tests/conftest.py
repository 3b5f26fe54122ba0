"""Shared fixtures: a local Spark session and builders of small line tables."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

FILE = "web-01/access.log-20240101"
LOOKUP_FILE = "lookup/hosts-20240101.csv"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logatlas-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="logatlas-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logatlas-ck-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="logatlas-test-")


def log_line(host: str, target: str, when: str = "01/Jan/2024:00:00:00 +0000") -> str:
    """A made-up Common Log Format line for `host` requesting `target`."""
    return f'{host} - - [{when}] "GET {target} HTTP/1.1" 200 10'


def access_table(spark, values, file_name: str = FILE, start_id: int = 1):
    """access_lines rows for the given raw lines, in arrival order."""
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (start_id + i, file_name, i + 1, base + dt.timedelta(seconds=i), v) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no bigint, arrived_at timestamp, value string"
    )


def host_table(spark, values, file_name: str = LOOKUP_FILE, start_id: int = 1):
    """host_lines rows for the given raw lookup lines."""
    rows = [(start_id + i, file_name, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, value string")


def lines_of(folder: str) -> list[str]:
    """Lines of the part files in a folder, read in part-file name order."""
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(line.rstrip("\n") for line in fh)
    return out
