"""Data-quality jobs: what the reports cannot place, and why.

Every job here aggregates per host or per line before any join, so the join
sides hold one row per host and a hot host is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.functions.parsing import malformed_reason
from logatlas.functions.timeparse import request_time
from logatlas.operators.aggregations import count_by_host, count_by_url
from logatlas.operators.filters import filter_path_requests
from logatlas.plans.common import BASE_SQL, host_dimension, listings_of, load, requests_of
from logatlas.sources.tables import read_access_lines, read_host_lines, read_log_files

_HOUR_MICROS = 3_600 * 1_000_000


def unlisted_host_requests(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Hosts with requests and no kept listing under exactly that name."""
    listed = named_listings.select("hostname").distinct()
    return count_by_host(requests).join(listed, "hostname", "left_anti")


def conflicting_host_labels(named_listings: DataFrame) -> DataFrame:
    """Hosts listed with two or more distinct countries, and the one reports use."""
    per_host = named_listings.groupBy("hostname").agg(
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.max("country").alias("chosen"),
    )
    return per_host.where(F.size("countries") >= 2)


def non_path_targets(requests: DataFrame) -> DataFrame:
    """Targets present but not paths ('*', 'host:443', 'http://...'), with counts."""
    others = requests.where(F.col("url").isNotNull() & ~F.col("url").startswith("/"))
    return count_by_url(others)


def malformed_log_lines(access_lines: DataFrame) -> DataFrame:
    """Lines with an empty host ('empty_host') or under seven tokens ('short_line')."""
    tagged = access_lines.select("line_id", "file_name", "line_no", malformed_reason("value").alias("reason"))
    return tagged.where(F.col("reason").isNotNull())


def lookup_coverage(requests: DataFrame, host_dim: DataFrame) -> DataFrame:
    """One row: all requests, requests from hosts with a country, and their share."""
    per_host = count_by_host(requests).join(host_dim, "hostname", "left")
    totals = per_host.agg(
        F.coalesce(F.sum("request_count"), F.lit(0)).cast("bigint").alias("total_requests"),
        F.coalesce(F.sum(F.when(F.col("country").isNotNull(), F.col("request_count"))), F.lit(0))
        .cast("bigint")
        .alias("located_requests"),
    )
    share = F.when(F.col("total_requests") > 0, F.col("located_requests") / F.col("total_requests"))
    return totals.withColumn("located_share", share.cast("double"))


def report_consistency_check(requests: DataFrame, host_dim: DataFrame) -> DataFrame:
    """Per country: all requests (R1), path requests (R2's total) and r2 <= r1."""
    per_host = requests.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("r1_count"),
        F.count_if(F.col("url").startswith("/")).alias("r2_total"),
    )
    per_country = per_host.join(host_dim, "hostname").groupBy("country").agg(
        F.sum("r1_count").cast("bigint").alias("r1_count"),
        F.sum("r2_total").cast("bigint").alias("r2_total"),
    )
    return per_country.withColumn("ok", F.col("r2_total") <= F.col("r1_count"))


def host_case_variants(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Unlisted hosts that match a listed hostname when both are lower-cased."""
    unlisted = unlisted_host_requests(requests, named_listings)
    folded = named_listings.select(F.lower("hostname").alias("_folded")).distinct()
    return (
        unlisted.withColumn("_folded", F.lower("hostname"))
        .join(folded, "_folded", "left_semi")
        .select("hostname", "request_count")
    )


def late_arrival_profile(access_lines: DataFrame) -> DataFrame:
    """Per file: lines with a parsed request time, those that arrived over an hour
    later, and the longest delay in whole seconds (rounded down)."""
    timed = access_lines.select(
        "file_name",
        (F.unix_micros("arrived_at") - F.unix_micros(request_time("value"))).alias("_delay"),
    ).where(F.col("_delay").isNotNull())
    return timed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("timed_rows"),
        F.count_if(F.col("_delay") > _HOUR_MICROS).alias("late_rows"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def hosts_per_country(host_dim: DataFrame) -> DataFrame:
    """Distinct listed hosts per country of the host dimension, traffic or not."""
    return host_dim.groupBy("country").agg(F.count(F.lit(1)).alias("hosts"))


def log_manifest_reconcile(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Delivered lines against registered files: unregistered, empty and open files."""
    delivered = access_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
    )
    registered = log_files.select("file_name", "closed_at", F.lit(True).alias("_registered"))
    both = delivered.join(registered, "file_name", "full_outer")
    return both.select(
        "file_name",
        F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.coalesce("_registered", F.lit(False)).alias("registered"),
        (F.coalesce("_registered", F.lit(False)) & F.col("closed_at").isNotNull()).alias("closed"),
    )


def url_request_counts(requests: DataFrame) -> DataFrame:
    """Path requests per url from any host, listed or not."""
    return count_by_url(filter_path_requests(requests))


def run_unlisted_host_requests(spark: SparkSession, base: str) -> DataFrame:
    """Hosts whose requests no report can place, with their request counts."""
    lines, lookup = load(spark, base)
    return unlisted_host_requests(requests_of(lines), listings_of(lookup))


def run_conflicting_host_labels(spark: SparkSession, base: str) -> DataFrame:
    """Hosts the lookup gives several countries, with the one the reports use."""
    return conflicting_host_labels(listings_of(read_host_lines(spark, base)))


def run_non_path_targets(spark: SparkSession, base: str) -> DataFrame:
    """Targets that are present but not paths, with their counts."""
    return non_path_targets(requests_of(read_access_lines(spark, base)))


def run_malformed_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Log lines with an empty host or too short to carry a target."""
    return malformed_log_lines(read_access_lines(spark, base))


def run_lookup_coverage(spark: SparkSession, base: str) -> DataFrame:
    """One row: how much of the traffic the lookup places in a country."""
    lines, lookup = load(spark, base)
    return lookup_coverage(requests_of(lines), host_dimension(lookup))


def run_report_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Per country, all requests against path requests: R2 never exceeds R1."""
    lines, lookup = load(spark, base)
    return report_consistency_check(requests_of(lines), host_dimension(lookup))


def run_host_case_variants(spark: SparkSession, base: str) -> DataFrame:
    """Logged hosts that miss the lookup only by letter case."""
    lines, lookup = load(spark, base)
    return host_case_variants(requests_of(lines), listings_of(lookup))


def run_late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per log file, lines that arrived over an hour late and the longest delay."""
    return late_arrival_profile(read_access_lines(spark, base))


def run_hosts_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Distinct listed hosts per country of the host dimension."""
    return hosts_per_country(host_dimension(read_host_lines(spark, base)))


def run_log_manifest_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Delivered log lines against the registered file list."""
    return log_manifest_reconcile(read_access_lines(spark, base), read_log_files(spark, base))


def run_url_request_counts(spark: SparkSession, base: str) -> DataFrame:
    """Path requests per URL from any host."""
    return url_request_counts(requests_of(read_access_lines(spark, base)))


# Request time as parsed from tokens 3 and 4 of a line.
_REQUEST_TIME_SQL = (
    "try_strptime(split_part(value, ' ', 4) || ' ' || split_part(value, ' ', 5), "
    "'[%d/%b/%Y:%H:%M:%S %z]')"
)

UNLISTED_HOST_REQUESTS_SQL = BASE_SQL + """
SELECT hostname, request_count FROM host_counts
WHERE hostname NOT IN (SELECT hostname FROM named)
"""
CONFLICTING_HOST_LABELS_SQL = BASE_SQL + """
SELECT hostname, list(DISTINCT country ORDER BY country) AS countries, max(country) AS chosen
FROM named GROUP BY hostname HAVING count(DISTINCT country) >= 2
"""
NON_PATH_TARGETS_SQL = BASE_SQL + """
SELECT url, count(*) AS request_count FROM requests
WHERE url IS NOT NULL AND NOT starts_with(url, '/') GROUP BY url
"""
MALFORMED_LOG_LINES_SQL = """
SELECT line_id, file_name, line_no,
       CASE WHEN coalesce(split_part(value, ' ', 1), '') = '' THEN 'empty_host'
            ELSE 'short_line' END AS reason
FROM access_lines
WHERE coalesce(split_part(value, ' ', 1), '') = '' OR len(string_split(value, ' ')) < 7
"""
LOOKUP_COVERAGE_SQL = BASE_SQL + """
SELECT CAST(coalesce(sum(request_count), 0) AS BIGINT) AS total_requests,
       CAST(coalesce(sum(CASE WHEN country IS NOT NULL THEN request_count END), 0) AS BIGINT)
           AS located_requests,
       CASE WHEN coalesce(sum(request_count), 0) > 0
            THEN coalesce(sum(CASE WHEN country IS NOT NULL THEN request_count END), 0)
                 / sum(request_count) END AS located_share
FROM host_counts LEFT JOIN host_dim USING (hostname)
"""
REPORT_CONSISTENCY_CHECK_SQL = BASE_SQL + """
SELECT country, CAST(count(*) AS BIGINT) AS r1_count,
       CAST(count(*) FILTER (WHERE starts_with(url, '/')) AS BIGINT) AS r2_total,
       count(*) FILTER (WHERE starts_with(url, '/')) <= count(*) AS ok
FROM requests JOIN host_dim USING (hostname) GROUP BY country
"""
HOST_CASE_VARIANTS_SQL = BASE_SQL + """
SELECT hostname, request_count FROM host_counts
WHERE hostname NOT IN (SELECT hostname FROM named)
  AND lower(hostname) IN (SELECT lower(hostname) FROM named)
"""
LATE_ARRIVAL_PROFILE_SQL = """
WITH timed AS (
    SELECT file_name, epoch_us(arrived_at) - epoch_us(""" + _REQUEST_TIME_SQL + """) AS delay
    FROM access_lines
)
SELECT file_name, count(*) AS timed_rows, count(*) FILTER (WHERE delay > 3600000000) AS late_rows,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM timed WHERE delay IS NOT NULL GROUP BY file_name
"""
HOSTS_PER_COUNTRY_SQL = BASE_SQL + "SELECT country, count(*) AS hosts FROM host_dim GROUP BY country"
LOG_MANIFEST_RECONCILE_SQL = """
WITH delivered AS (
    SELECT file_name, count(*) AS line_rows, count(DISTINCT line_no) AS distinct_lines
    FROM access_lines GROUP BY file_name
)
SELECT coalesce(d.file_name, f.file_name) AS file_name,
       coalesce(d.line_rows, 0) AS line_rows, coalesce(d.distinct_lines, 0) AS distinct_lines,
       f.file_name IS NOT NULL AS registered,
       f.file_name IS NOT NULL AND f.closed_at IS NOT NULL AS closed
FROM delivered d FULL OUTER JOIN log_files f ON d.file_name = f.file_name
"""
URL_REQUEST_COUNTS_SQL = BASE_SQL + """
SELECT url, count(*) AS request_count FROM path_requests GROUP BY url
"""
