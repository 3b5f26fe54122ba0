"""Micro-batch sinks and readers for the streaming jobs.

A sink is a folder with one sub-folder per micro-batch (`batch_id=N`), each
holding the attempts that wrote it, and a ledger of committed attempts.  A
replayed batch writes a new attempt; readers take one committed attempt per
batch, so a replay is never counted twice and nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logatlas.sources.storage import read_committed, write_committed

ACCESS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)


def read_access_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """access_lines as a stream of Parquet files landing under `path` (a folder or glob)."""
    reader = spark.readStream.schema(ACCESS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(batch: DataFrame, sink: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as a committed attempt of `batch_id`."""
    write_committed(batch, sink, {"batch_id": batch_id}, partition_by)


def batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to `<sink>/batch_id=N`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return write


def drain(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str,
    on_batch: Callable[[DataFrame, int], None],
    processing_time: str | None = None,
    state_partitions: int | None = None,
):
    """Run `stream` into `on_batch`.

    By default it processes everything available now and stops (a scheduled
    run); with `processing_time` (for example '1 minute') it keeps running and
    the started query is returned.  Progress and state live in `checkpoint`;
    starting again resumes after the last committed batch.

    `state_partitions` sets how many partitions hold the query's state (size
    it to the state, as for a shuffle).  It applies when a checkpoint is first
    created; a restarted query keeps the width it was created with.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.start()  # the query takes a copy of the session settings here
    finally:
        spark.conf.set(key, previous)
    if processing_time:
        return query
    query.awaitTermination()
    return query


def read_batches(spark: SparkSession, sink: str) -> DataFrame | None:
    """Committed rows of all micro-batches with their batch_id, or None before the first."""
    return read_committed(spark, sink, ["batch_id"])


def _snapshots(sink: str) -> str:
    return f"{sink.rstrip('/')}-snapshots"


def _changelog(spark: SparkSession, sink: str) -> DataFrame | None:
    """The newest compacted snapshot (rows tagged with the batch it covers)
    followed by the committed batches after it."""
    batches = read_batches(spark, sink)
    snapshots = read_committed(spark, _snapshots(sink), ["upto"])
    if snapshots is None:
        return batches
    newest = snapshots.agg(F.max("upto")).first()[0]
    base = snapshots.where(F.col("upto") == newest).withColumnRenamed("upto", "batch_id")
    if batches is None:
        return base
    later = batches.where(F.col("batch_id") > newest)
    return base.unionByName(later.select(*base.columns))


def compact_changelog(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> int | None:
    """Store the newest row of every key of an update-mode sink as a snapshot.

    Readers then start from the snapshot and apply only the batches after it,
    so reading stays proportional to the keys, not to the stream's history.
    Returns the newest batch id the snapshot covers (None for an empty sink).
    """
    log = _changelog(spark, sink)
    if log is None:
        return None
    upto = log.agg(F.max("batch_id")).first()[0]
    rows = latest_per_key(spark, sink, keys, schema)
    write_committed(rows, _snapshots(sink), {"upto": upto})
    return upto


def latest_snapshot(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Rows of the newest batch (for complete-mode results)."""
    batches = read_batches(spark, sink)
    if batches is None:
        return spark.createDataFrame([], schema)
    newest = batches.agg(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == newest).drop("batch_id")


def latest_per_key(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Newest row of each key over all batches (for update-mode changelogs),
    starting from the newest compacted snapshot if there is one."""
    batches = _changelog(spark, sink)
    if batches is None:
        return spark.createDataFrame([], schema)
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    newest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def all_rows(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Every row appended to a sink (for append-only outputs)."""
    batches = read_batches(spark, sink)
    if batches is None:
        return spark.createDataFrame([], schema)
    return batches.drop("batch_id")
