"""Daily requests per country, issued each night and corrected for late log lines.

An issue holds the totals that are new or have changed since the issue before.
Issues are only ever added: what was published stays as it was, also when the
lookup has changed since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logatlas.functions.parsing import log_host
from logatlas.functions.timeparse import request_time, utc_day
from logatlas.operators.aggregations import resolve_host_country
from logatlas.plans.common import listings_of, load
from logatlas.plans.responses import RESPONSES_SQL
from logatlas.sources.storage import new_attempt, read_committed, work_dir, write_committed

ISSUE_COLUMNS = ["day", "country", "issued_on", "revision", "request_count", "added"]


def publish_issues(access_lines: DataFrame, named_listings: DataFrame, folder: str, until: dt.date) -> None:
    """Add the issues up to the night of `until` that `folder` lacks.

    Only lines that arrived since the last issue are parsed.  Those that had been
    delivered before are known by file and line number, the only columns read of
    older lines (`line_id` rises with arrival).
    """
    spark = access_lines.sparkSession
    published = read_committed(spark, folder, ["run"])
    last = published.agg(F.max("until")).first()[0] if published is not None else None
    dated = access_lines.withColumn("issued_on", utc_day("arrived_at"))
    due = dated.where(F.col("issued_on") <= F.lit(until))
    if last is not None:
        due = due.where(F.col("issued_on") > F.lit(last)).join(
            dated.where(F.col("issued_on") <= F.lit(last)).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    line = F.struct("line_id", "issued_on", log_host("value").alias("hostname"), utc_day(request_time("value")).alias("day"))
    first = due.select("file_name", "line_no", line.alias("line")).groupBy("file_name", "line_no").agg(F.min("line").alias("line"))
    per_host = first.select("line.*").where("hostname <> '' AND day IS NOT NULL").groupBy("hostname", "day", "issued_on").agg(
        F.count(F.lit(1)).alias("n"))
    added = per_host.join(resolve_host_country(named_listings), "hostname").groupBy("day", "country", "issued_on").agg(
        F.sum("n").alias("added"))
    so_far = Window.partitionBy("day", "country").orderBy("issued_on")
    issues = added.withColumn("revision", F.row_number().over(so_far)).withColumn("request_count", F.sum("added").over(so_far))
    if published is not None:
        before = published.where("day IS NOT NULL").groupBy("day", "country").agg(
            F.max("revision").alias("revisions"), F.max("request_count").alias("counted"))
        issues = issues.join(before, ["day", "country"], "left").withColumns({
            "revision": F.col("revision") + F.coalesce("revisions", F.lit(0)),
            "request_count": F.col("request_count") + F.coalesce("counted", F.lit(0))})
    # A run without changes leaves one row without a day, so that the next one starts after it.
    mark = spark.range(1).select(F.lit(until).alias("until"))
    rows = issues.select(*ISSUE_COLUMNS).withColumn("until", F.lit(until)).unionByName(mark, allowMissingColumns=True)
    write_committed(rows, folder, {"run": new_attempt()})


def read_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Every total that was issued: `added` is its increase over the one before."""
    return read_committed(spark, folder, ["run"]).where("day IS NOT NULL").select(*ISSUE_COLUMNS)


def run_daily_report_revisions(spark: SparkSession, base: str) -> DataFrame:
    """All issues for the log under `base`, published in two runs."""
    lines, lookup = load(spark, base)
    folder = f"{work_dir(spark, 'issues')}/daily"
    first, last = lines.agg(F.min(utc_day("arrived_at")), F.max(utc_day("arrived_at"))).first() or (None, None)
    last = last or dt.date(1970, 1, 1)
    for until in (last - (last - (first or last)) // 2, last):
        publish_issues(lines, listings_of(lookup), folder, until)
    return read_issues(spark, folder)


DAILY_REPORT_REVISIONS_SQL = RESPONSES_SQL + """,
firsts AS (SELECT min(line_id) AS line_id FROM access_lines GROUP BY file_name, line_no),
changes AS (
    SELECT CAST(seen_at AS DATE) AS day, country, CAST(timezone('UTC', arrived_at) AS DATE) AS issued_on, count(*) AS added
    FROM responses JOIN firsts USING (line_id) JOIN host_dim USING (hostname)
    WHERE seen_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT day, country, issued_on, CAST(row_number() OVER w AS INTEGER) AS revision,
       CAST(sum(added) OVER w AS BIGINT) AS request_count, added
FROM changes WINDOW w AS (PARTITION BY day, country ORDER BY issued_on)
"""
