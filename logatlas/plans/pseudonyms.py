"""Publish the log and the lookup without client addresses and user names.

A host's pseudonym is a keyed hash (HMAC-SHA-256) of its name: equal hosts stay
equal, so all reports still run, and nobody can test a guessed host without the
key.  The hash is taken in Python workers, because a key inside a DataFrame
expression would appear in query plans and event logs.  The key is written nowhere.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.functions.parsing import log_host
from logatlas.plans.common import listings_of, load
from logatlas.sources.storage import work_dir

_PSEUDONYM_DIGITS = 40


def pseudonymiser(key: bytes):
    """A function from a column of host names to their pseudonyms under `key`."""
    if not key:
        raise ValueError("an empty key would let anyone test a guessed host")

    @F.pandas_udf("string")
    def pseudonym(hosts: pd.Series) -> pd.Series:
        names = {h: hmac.new(key, h.encode(), hashlib.sha256).hexdigest()[:_PSEUDONYM_DIGITS] for h in hosts.dropna().unique()}
        return hosts.map(names)

    return pseudonym


def pseudonymise_log(access_lines: DataFrame, key: bytes) -> DataFrame:
    """`access_lines` with the host of each line replaced by its pseudonym and every
    token between it and the request time by '-'.  A line without a host is emptied."""
    host = log_host("value")
    rest = F.substr("value", F.char_length(host) + 1)
    time_at = F.instr(rest, F.lit(" ["))
    names = F.when(time_at > 0, F.left(rest, time_at - 1)).otherwise(rest)
    tail = F.when(time_at > 0, F.substr(rest, time_at)).otherwise(F.lit(""))
    line: Column = F.concat(pseudonymiser(key)(host), F.regexp_replace(names, " [^ ]*", " -"), tail)
    return access_lines.withColumn("value", F.when(host == "", F.lit("")).otherwise(line))


def pseudonymise_lookup(host_lines: DataFrame, key: bytes) -> DataFrame:
    """The usable lines of `host_lines` as 'pseudonym,country'."""
    kept = listings_of(host_lines, keep=["line_id", "file_name"])
    return kept.select("line_id", "file_name", F.concat(pseudonymiser(key)("hostname"), F.lit(","), "country").alias("value"))


def publish_log(access_lines: DataFrame, host_lines: DataFrame, folder: str, key: bytes) -> None:
    """Write both tables under pseudonyms, as access_lines.parquet and
    host_lines.parquet in the new folder `folder`: every report runs on it."""
    pseudonymise_log(access_lines, key).write.parquet(f"{folder}/access_lines.parquet")
    pseudonymise_lookup(host_lines, key).write.parquet(f"{folder}/host_lines.parquet")


def run_pseudonymised_log(spark: SparkSession, base: str, key: bytes | None = None) -> DataFrame:
    """The published log of the tables under `base`.  Without a `key`, a new random
    one is used and forgotten, so two publications can't be linked."""
    lines, lookup = load(spark, base)
    folder = work_dir(spark, "published")
    publish_log(lines, lookup, folder, key or secrets.token_bytes(32))
    return spark.read.parquet(f"{folder}/access_lines.parquet")
