"""Readers for the landing tables, stored as Parquet under one base folder.

access_lines(line_id, file_name, line_no, arrived_at, value)
host_lines(line_id, file_name, value)
log_files(file_name, server, zone, format, opened_at, closed_at)

Only the columns a plan uses are read: Catalyst prunes the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table `name` stored as `<base>/<name>.parquet`."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_access_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_lines")


def read_host_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "host_lines")


def read_log_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_files")
