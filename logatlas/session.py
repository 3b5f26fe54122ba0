"""Spark settings the jobs are designed for.

`ANALYTICS_CONF` holds the session settings that matter for these plans at
scale; `build_session` applies them to a new session (a cluster's own
settings for the master, memory and `spark.checkpoint.dir` come from
spark-submit or spark-defaults).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ANALYTICS_CONF: dict[str, str] = {
    # Adaptive execution: broadcast joins from measured sizes, coalesced
    # shuffle partitions, and split skewed join partitions at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Large log scans: fewer, larger input splits keep the task count sane.
    "spark.sql.files.maxPartitionBytes": "512m",
    # Request days are UTC days.
    "spark.sql.session.timeZone": "UTC",
    # Keep the ranking limit below the shuffle for top-k reports.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    # Batch jobs run unattended: no web UI.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logatlas", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with `ANALYTICS_CONF`; `shuffle_partitions` sets the initial
    shuffle width (size it to about 256 MB of shuffled data per partition)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in ANALYTICS_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
