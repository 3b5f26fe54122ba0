"""Where jobs keep their outputs, checkpoints and stream state.

Everything goes under folders every executor can reach: the shared checkpoint
folder that the cluster names in `spark.checkpoint.dir`, or folders the
caller names.  Nothing here deletes or overwrites: each write goes to a new
folder, and keyed outputs (one per micro-batch or run) record every finished
attempt in an append-only `_commits` ledger beside the data.  Readers take the
newest committed attempt of each key, so a replayed batch or a redone run
counts once, and a half-written attempt is never read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"  # names starting with '_' are skipped by Spark's file listing


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails if the cluster names none."""
    try:
        sc = spark.sparkContext
    except Exception:  # remote sessions have no SparkContext; use the setting
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if sc is None:
        return configured
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def freeze(df: DataFrame) -> DataFrame:
    """Materialise `df` as a reliable checkpoint in the shared folder and cut
    its lineage: later reads see exactly these rows, even after executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/logatlas/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df`, written to a fresh shared folder and read from there.

    Like `freeze`, but Spark plans what follows with the size of the files.  Steps
    that repeat need this: estimates of a frozen join grow with every repetition.
    """
    path = f"{work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_attempt() -> str:
    """A new attempt id; ids sort by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at `path`, or None if nothing was written there yet.  Data
    that can't be read for another reason is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_committed(
    df: DataFrame, folder: str, key: dict[str, int | str], partition_by: Sequence[str] = ()
) -> str:
    """Write `df` as a new attempt for `key` under `folder`, divided by the columns
    `partition_by`, then record the attempt in the commit ledger.  Returns the
    attempt's data folder."""
    attempt = new_attempt()
    parts = "/".join(f"{k}={v}" for k, v in key.items())
    path = f"{folder}/{parts}/attempt={attempt}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    spark = df.sparkSession
    record = spark.createDataFrame([(*key.values(), attempt)], [*key.keys(), "attempt"])
    record.coalesce(1).write.mode("append").parquet(f"{folder}/{COMMITS}")
    return path


def committed_attempts(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame | None:
    """(keys..., attempt): the newest committed attempt of each key."""
    ledger = try_read_parquet(spark, f"{folder}/{COMMITS}")
    if ledger is None:
        return None
    return ledger.groupBy(*keys).agg(F.max("attempt").alias("attempt"))


def read_committed(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame | None:
    """Rows of the newest committed attempt of every key (key columns kept)."""
    chosen = committed_attempts(spark, folder, keys)
    data = try_read_parquet(spark, folder)
    if chosen is None or data is None:
        return None
    data = data.withColumn("attempt", F.col("attempt").cast("string"))
    return data.join(chosen, [*keys, "attempt"], "left_semi").drop("attempt")
