"""Streaming jobs over the access log; the lookup is read once, as a static table.

Running totals (R1), per country and URL counts (R2), URL country sets (R3),
first-seen URLs and hourly counts are stateful aggregations whose state sits
in the checkpoint.  De-duplication of re-deliveries and the malformed-line
quarantine are per-batch jobs (foreachBatch); they read a batch's compressed files
again where they need it twice, as holding it unpacked takes several times the
memory.  Every batch is written as a committed attempt, so a replayed batch is
read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.functions.parsing import malformed_reason
from logatlas.functions.timeparse import request_time
from logatlas.functions.urls import file_day_or_epoch
from logatlas.operators.filters import filter_path_requests
from logatlas.operators.joins import join_spread
from logatlas.plans.common import BASE_SQL, host_dimension, listings_of, requests_of
from logatlas.sources.storage import freeze, work_dir
from logatlas.sources.tables import read_host_lines
from logatlas.streaming.sinks import (
    all_rows,
    batch_writer,
    drain,
    latest_per_key,
    latest_snapshot,
    read_access_stream,
    read_batches,
    write_batch,
)

# Rows whose request time is more than this behind the newest seen time are
# dropped by the hourly counts.
HOURLY_WATERMARK = "2 hours"


def static_dimension(dim: DataFrame) -> DataFrame:
    """The lookup side of a stream-static join, computed once per run.

    Without this every micro-batch would re-read and re-aggregate the lookup;
    the checkpointed copy in the shared folder is read instead.
    """
    return freeze(dim)


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return f"{root}/checkpoint", f"{root}/sink"


def stream_requests_by_country(
    spark: SparkSession, stream: DataFrame, host_lines: DataFrame, checkpoint: str, sink: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """R1 totals kept in streaming state; returns the totals after the stream drains."""
    counts = (
        join_spread(requests_of(stream, keep=["line_id"]), static_dimension(host_dimension(host_lines)))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    drain(counts, checkpoint, "complete", batch_writer(sink), state_partitions=state_partitions)
    return latest_snapshot(spark, sink, "country string, request_count bigint")


def stream_url_counts_by_country(
    spark: SparkSession, stream: DataFrame, host_lines: DataFrame, checkpoint: str, sink: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """R2 counts kept in streaming state; each batch writes the keys it changed."""
    counts = (
        join_spread(
            filter_path_requests(requests_of(stream, keep=["line_id"])), static_dimension(host_dimension(host_lines)))
        .groupBy("country", "url")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    drain(counts, checkpoint, "update", batch_writer(sink), state_partitions=state_partitions)
    return latest_per_key(spark, sink, ["country", "url"], "country string, url string, request_count bigint")


def stream_countries_by_url(
    spark: SparkSession, stream: DataFrame, host_lines: DataFrame, checkpoint: str, sink: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """R3 country sets kept in streaming state (one set per URL, bounded by
    the number of country labels)."""
    listings = static_dimension(listings_of(host_lines).select("hostname", "country").distinct())
    sets = (
        join_spread(filter_path_requests(requests_of(stream, keep=["line_id"])), listings)
        .groupBy("url")
        .agg(F.collect_set("country").alias("countries"))
    )
    drain(sets, checkpoint, "update", batch_writer(sink), state_partitions=state_partitions)
    latest = latest_per_key(spark, sink, ["url"], "url string, countries array<string>")
    return latest.withColumn("countries", F.array_sort("countries"))


def stream_first_seen_urls(
    spark: SparkSession, stream: DataFrame, host_lines: DataFrame, checkpoint: str, sink: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Each country's first request of each URL: smallest line_id and its arrival."""
    firsts = (
        join_spread(
            filter_path_requests(requests_of(stream, keep=["line_id", "arrived_at"])),
            static_dimension(host_dimension(host_lines)))
        .groupBy("country", "url")
        .agg(F.min(F.struct("line_id", "arrived_at")).alias("_first"))
        .select(
            "country",
            "url",
            F.col("_first.line_id").alias("first_line_id"),
            F.col("_first.arrived_at").alias("first_arrived_at"),
        )
    )
    drain(firsts, checkpoint, "update", batch_writer(sink), state_partitions=state_partitions)
    return latest_per_key(
        spark, sink, ["country", "url"],
        "country string, url string, first_line_id bigint, first_arrived_at timestamp",
    )


def stream_hourly_country_counts(
    spark: SparkSession,
    stream: DataFrame,
    host_lines: DataFrame,
    checkpoint: str,
    sink: str,
    watermark: str = HOURLY_WATERMARK,
    state_partitions: int | None = None,
) -> DataFrame:
    """Requests per event-time hour and country.

    The watermark trails the newest request time seen by `watermark`.  Hours
    that end before it leave the state, and rows for such hours are dropped
    as late.  Spark judges lateness against the watermark of the previous
    micro-batch, so a row is dropped once a batch has moved the watermark
    past it.
    """
    timed = requests_of(stream, keep=["line_id", "value"]).select(
        "hostname", "line_id", request_time("value").alias("request_time")
    ).where(F.col("request_time").isNotNull())
    counts = (
        join_spread(timed.withWatermark("request_time", watermark), static_dimension(host_dimension(host_lines)))
        .groupBy(F.window("request_time", "1 hour").alias("hour"), "country")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .select(
            F.col("hour.start").alias("hour_start"), "country", "request_count"
        )
    )
    drain(counts, checkpoint, "update", batch_writer(sink), state_partitions=state_partitions)
    return latest_per_key(
        spark, sink, ["hour_start", "country"], "hour_start timestamp, country string, request_count bigint"
    )


def on_days_of(batch: DataFrame) -> Column:
    """True for rows of the log days in `batch`: a filter on folders, which needs
    the few distinct days as values."""
    days = [r["log_day"] for r in batch.select("log_day").distinct().collect()]
    return F.col("log_day").isin(days)


def dedup_batch(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Rows of a micro-batch that start a logged line (file_name, line_no):
    the smallest line_id of each line in the batch, unless an earlier batch
    already passed that line."""
    firsts = batch.groupBy("file_name", "line_no").agg(
        F.min(F.struct("line_id", "arrived_at", "value")).alias("_r")
    ).select(
        "file_name", "line_no",
        F.col("_r.line_id").alias("line_id"),
        F.col("_r.arrived_at").alias("arrived_at"),
        F.col("_r.value").alias("value"),
    )
    if seen is None:
        return firsts
    return firsts.join(seen.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")


def stream_dedup_redeliveries(spark: SparkSession, stream: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Pass each logged line once; later re-deliveries of a file line are dropped.

    The sink is divided by the day in the log file's name.  A re-delivery repeats
    its file name, so each batch looks up earlier lines only under its own days.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        history = read_batches(spark, sink)
        seen = None
        if history is not None:
            days = on_days_of(batch.select(file_day_or_epoch("file_name").alias("log_day")))
            seen = history.where(F.col("batch_id") < batch_id).where(days)
        kept = dedup_batch(batch, seen).withColumn("log_day", file_day_or_epoch("file_name"))
        write_batch(kept, sink, batch_id, partition_by=["log_day"])

    drain(stream, checkpoint, "append", on_batch)
    return all_rows(
        spark, sink, "file_name string, line_no bigint, line_id bigint, arrived_at timestamp, value string"
    ).select("file_name", "line_no", "line_id", "arrived_at", "value")


def stream_malformed_quarantine(
    spark: SparkSession, stream: DataFrame, checkpoint: str, quarantine: str, passed: str
) -> DataFrame:
    """Route lines with an empty host or under seven tokens to `quarantine`
    (line_id, reason) and pass every other line on, unchanged, to `passed`."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", malformed_reason("value"))
        write_batch(tagged.where(F.col("reason").isNotNull()).select("line_id", "reason"), quarantine, batch_id)
        write_batch(tagged.where(F.col("reason").isNull()).drop("reason"), passed, batch_id)

    drain(stream, checkpoint, "append", on_batch)
    return all_rows(spark, quarantine, "line_id bigint, reason string").select("line_id", "reason")


def _source(base: str) -> str:
    return f"{base.rstrip('/')}/access_lines*.parquet"


def run_streaming_requests_by_country(spark: SparkSession, base: str) -> DataFrame:
    """R1 totals over access_lines under `base` read as a stream; the totals after it drains."""
    ck, sink = _paths(spark, "streaming_requests_by_country")
    stream = read_access_stream(spark, _source(base))
    return stream_requests_by_country(spark, stream, read_host_lines(spark, base), ck, sink)


def run_streaming_url_counts_by_country(spark: SparkSession, base: str) -> DataFrame:
    """R2 counts over access_lines under `base` read as a stream."""
    ck, sink = _paths(spark, "streaming_url_counts_by_country")
    stream = read_access_stream(spark, _source(base))
    return stream_url_counts_by_country(spark, stream, read_host_lines(spark, base), ck, sink)


def run_streaming_countries_by_url(spark: SparkSession, base: str) -> DataFrame:
    """R3 country sets over access_lines under `base` read as a stream."""
    ck, sink = _paths(spark, "streaming_countries_by_url")
    stream = read_access_stream(spark, _source(base))
    return stream_countries_by_url(spark, stream, read_host_lines(spark, base), ck, sink)


def run_streaming_first_seen_urls(spark: SparkSession, base: str) -> DataFrame:
    """Each country's first request of each URL, over the log read as a stream."""
    ck, sink = _paths(spark, "streaming_first_seen_urls")
    stream = read_access_stream(spark, _source(base))
    return stream_first_seen_urls(spark, stream, read_host_lines(spark, base), ck, sink)


def run_streaming_hourly_country_counts(spark: SparkSession, base: str) -> DataFrame:
    """Event-time hourly requests per country, late rows dropped by the watermark."""
    ck, sink = _paths(spark, "streaming_hourly_country_counts")
    stream = read_access_stream(spark, _source(base))
    return stream_hourly_country_counts(spark, stream, read_host_lines(spark, base), ck, sink)


def run_streaming_dedup_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Each logged line once, later re-deliveries dropped, over the log read as a stream."""
    ck, sink = _paths(spark, "streaming_dedup_redeliveries")
    stream = read_access_stream(spark, _source(base))
    return stream_dedup_redeliveries(spark, stream, ck, sink)


def run_streaming_malformed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined log lines (line_id, reason) routed off the stream as they arrive."""
    root = work_dir(spark, "streaming_malformed_quarantine")
    stream = read_access_stream(spark, _source(base))
    return stream_malformed_quarantine(spark, stream, f"{root}/checkpoint", f"{root}/quarantine", f"{root}/passed")


STREAMING_REQUESTS_BY_COUNTRY_SQL = BASE_SQL + "SELECT country, request_count FROM country_counts"
STREAMING_URL_COUNTS_BY_COUNTRY_SQL = BASE_SQL + "SELECT country, url, request_count FROM url_counts"
STREAMING_COUNTRIES_BY_URL_SQL = BASE_SQL + """
SELECT url, list(country ORDER BY country) AS countries FROM url_pairs GROUP BY url
"""
STREAMING_FIRST_SEEN_URLS_SQL = BASE_SQL + """
SELECT country, url, min(line_id) AS first_line_id,
       timezone('UTC', arg_min(arrived_at, line_id)) AS first_arrived_at
FROM path_requests JOIN host_dim USING (hostname) GROUP BY country, url
"""
STREAMING_DEDUP_REDELIVERIES_SQL = """
SELECT file_name, line_no, min(line_id) AS line_id, timezone('UTC', arg_min(arrived_at, line_id)) AS arrived_at,
       arg_min(value, line_id) AS value
FROM access_lines GROUP BY file_name, line_no
"""
STREAMING_MALFORMED_QUARANTINE_SQL = """
SELECT line_id,
       CASE WHEN coalesce(split_part(value, ' ', 1), '') = '' THEN 'empty_host' ELSE 'short_line' END AS reason
FROM access_lines
WHERE coalesce(split_part(value, ' ', 1), '') = '' OR len(string_split(value, ' ')) < 7
"""
