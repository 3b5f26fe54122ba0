"""A full request table, loaded as log lines arrive.

Every load parses its delivery once and writes the lines that no earlier load
has seen, divided by the day in the log file's name and by the UTC day of the
request.  A late line so lands under the day of its request, and a load looks
up earlier lines only under the log days it brings.  Unusable lines are kept in
the same table with a reason: they count as seen, and form the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.functions.parsing import (
    log_agent,
    log_host,
    log_referrer,
    log_size,
    log_status,
    log_target,
    log_tokens,
    malformed_reason,
)
from logatlas.functions.timeparse import request_time, utc_day
from logatlas.functions.urls import file_day_or_epoch
from logatlas.plans.responses import RESPONSES_SQL
from logatlas.sources.storage import new_attempt, read_committed, work_dir, write_committed
from logatlas.sources.tables import read_access_lines

REQUEST_COLUMNS = [
    "day", "file_name", "line_no", "requested_at", "hostname", "method", "url", "status", "size", "referrer", "agent",
]


def _method(value: Column | str) -> Column:
    return F.nullif(F.regexp_replace(F.get(log_tokens(value), 5), '^"', ""), F.lit(""))


def load_requests(delivery: DataFrame, table: str) -> None:
    """Add the lines of `delivery` (rows of access_lines) to the folder `table`.

    Each logged line (file_name, line_no) is taken from its delivery with the
    smallest line_id.  Loads run one after another, in line_id order; loading
    rows again adds nothing.
    """
    spark = delivery.sparkSession
    first = delivery.groupBy("file_name", "line_no").agg(F.min(F.struct("line_id", "value")).alias("_line")).select(
        "file_name", "line_no", "_line.*", file_day_or_epoch("file_name").alias("log_day"))
    seen = read_committed(spark, table, ["load"])
    if seen is not None:
        days = [r[0] for r in delivery.select(file_day_or_epoch("file_name")).distinct().collect()]
        known = seen.where(F.col("log_day").isin(days)).select("file_name", "line_no")
        first = first.join(known, ["file_name", "line_no"], "left_anti")
    at = request_time("value")
    parsed = first.select(
        "log_day", utc_day(at).alias("day"), "line_id", "file_name", "line_no", at.alias("requested_at"),
        log_host("value").alias("hostname"), _method("value").alias("method"), log_target("value").alias("url"),
        log_status("value").alias("status"), log_size("value").alias("size"),
        log_referrer("value").alias("referrer"), log_agent("value").alias("agent"),
        F.coalesce(malformed_reason("value"), F.when(at.isNull(), F.lit("no_time"))).alias("reason"),
    )
    write_committed(parsed, table, {"load": new_attempt()}, partition_by=["log_day", "day"])


def read_requests(spark: SparkSession, table: str) -> DataFrame:
    """The usable lines loaded so far; a filter on `day` reads only its folders."""
    rows = read_committed(spark, table, ["load"]).where("reason IS NULL")
    return rows.withColumn("day", F.col("day").cast("date")).select(*REQUEST_COLUMNS)


def read_unusable_lines(spark: SparkSession, table: str) -> DataFrame:
    """(line_id, reason) of loaded lines without host, target or valid time."""
    return read_committed(spark, table, ["load"]).where("reason IS NOT NULL").select("line_id", "reason")


def run_daily_request_table_load(spark: SparkSession, base: str) -> DataFrame:
    """The request table after loading the log under `base` in two deliveries."""
    lines, table = read_access_lines(spark, base), f"{work_dir(spark, 'request_table')}/requests"
    middle = F.lit(lines.agg(F.percentile_approx("line_id", 0.5)).first()[0])
    load_requests(lines.where(F.col("line_id") <= middle), table)
    load_requests(lines.where(F.col("line_id") > middle), table)
    return read_requests(spark, table)


DAILY_REQUEST_TABLE_LOAD_SQL = RESPONSES_SQL + """,
firsts AS (SELECT min(line_id) AS line_id FROM access_lines GROUP BY file_name, line_no)
SELECT CAST(seen_at AS DATE) AS day, file_name, line_no, seen_at AS requested_at, hostname,
       nullif(regexp_replace(split_part(value, ' ', 6), '^"', ''), '') AS method, url, status, size, referrer, agent
FROM responses JOIN firsts USING (line_id)
WHERE seen_at IS NOT NULL AND len(string_split(value, ' ')) >= 7
"""
