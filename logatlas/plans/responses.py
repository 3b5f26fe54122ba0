"""What the servers answered, and how visitors moved: status classes, volume,
dead links, daily rhythm, visits, and traffic that changes country.

Every job reduces the log per host (or link, server, half hour) first, with
partial sums in each map task, so a host or page with a large share of all
lines reaches later steps as few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logatlas.functions.parsing import log_referrer, log_size, log_status
from logatlas.functions.timeparse import request_time, utc_day, utc_hour
from logatlas.functions.urls import lookup_day, server_of
from logatlas.operators.aggregations import resolve_host_country
from logatlas.operators.filters import filter_path_requests
from logatlas.plans.common import BASE_SQL, listings_of, load, requests_of
from logatlas.sources.tables import read_access_lines

VISIT_GAP_SECONDS = 1800


def status_class_by_server_day(requests: DataFrame) -> DataFrame:
    """Responses per server, UTC day and status class (2xx to 5xx).  Lines without
    a valid time or status are left out."""
    status = log_status("value")
    answered = requests.select(
        server_of("file_name").alias("server"),
        utc_day(request_time("value")).alias("day"),
        F.when(status.between(200, 599), F.concat(F.floor(status / 100).cast("string"), F.lit("xx"))).alias("status_class"),
    ).where("day IS NOT NULL AND status_class IS NOT NULL")
    return answered.groupBy("server", "day", "status_class").agg(F.count(F.lit(1)).alias("response_count"))


def bytes_served_by_country(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Response bytes per country, and the requests whose size is unknown.  The
    sum is NULL if no size is known."""
    per_host = requests.select("hostname", log_size("value").alias("size")).groupBy("hostname").agg(
        F.sum("size").alias("size"), F.count_if(F.col("size").isNull()).alias("unknown"))
    located = per_host.join(resolve_host_country(named_listings), "hostname")
    return located.groupBy("country").agg(
        F.sum("size").alias("bytes_served"), F.sum("unknown").alias("unknown_sizes"))


def country_hour_profile(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Requests per country and UTC hour of day, all days together."""
    per_host = (
        requests.select("hostname", utc_hour(request_time("value")).alias("hour")).where("hour IS NOT NULL")
        .groupBy("hostname", "hour").agg(F.count(F.lit(1)).alias("n"))
    )
    located = per_host.join(resolve_host_country(named_listings), "hostname")
    return located.groupBy("country", "hour").agg(F.sum("n").alias("request_count"))


def broken_links(requests: DataFrame) -> DataFrame:
    """Paths answered with 404 and the pages that link to them, with the number of
    such requests and of the hosts that sent them."""
    dead = filter_path_requests(requests).where(log_status("value") == 404).select(
        "hostname", "url", log_referrer("value").alias("referrer")).where("referrer IS NOT NULL")
    per_host = dead.groupBy("url", "referrer", "hostname").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("url", "referrer").agg(
        F.sum("n").alias("request_count"), F.count(F.lit(1)).alias("hosts"))


def host_visits(requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Each host's visits: requests with no pause of more than `gap_seconds`.

    Requests in the same stretch of `gap_seconds` always share a visit, so each
    host is reduced to one row per stretch before its stretches are put in order.
    """
    seconds = F.unix_seconds("at")
    path = F.when(F.col("url").startswith("/"), F.struct("at", "line_id", "url"))
    stretches = (
        requests.select("hostname", "line_id", "url", request_time("value").alias("at")).where("at IS NOT NULL")
        .groupBy("hostname", F.floor(seconds / gap_seconds).alias("stretch"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"),
             F.min(path).alias("entry"), F.max(path).alias("exit"))
    )
    by_time = Window.partitionBy("hostname").orderBy("stretch")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(by_time))
    visits = stretches.withColumn("starts", F.coalesce(pause > gap_seconds, F.lit(True)).cast("int")).withColumn(
        "visit", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return visits.groupBy("hostname", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("request_count"),
        F.min("entry")["url"].alias("entry_url"), F.max("exit")["url"].alias("exit_url"),
    ).drop("visit")


def relabelled_traffic(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Requests per country in force on their day and country in the newest lookup.

    A listing holds from the day in its file's name until a later file lists the
    host again; before the first one the country is NULL.  A host keeps one entry
    per day on which it was listed.
    """
    dated = named_listings.select("hostname", "country", lookup_day("file_name").alias("since")).where("since IS NOT NULL")
    history = dated.groupBy("hostname", "since").agg(F.max("country").alias("country")).groupBy("hostname").agg(
        F.array_sort(F.collect_list(F.struct("since", "country"))).alias("labels"))
    per_host = (
        requests.select("hostname", utc_day(request_time("value")).alias("day")).where("day IS NOT NULL")
        .groupBy("hostname", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    in_force = F.filter("labels", lambda label: label["since"] <= F.col("day"))
    return per_host.join(history, "hostname").groupBy(
        F.try_element_at(in_force, F.lit(-1))["country"].alias("country_then"),
        F.element_at("labels", -1)["country"].alias("country_now"),
    ).agg(F.sum("n").alias("request_count"))


def run_status_class_by_server_day(spark: SparkSession, base: str) -> DataFrame:
    """Responses per server, UTC day and status class."""
    return status_class_by_server_day(requests_of(read_access_lines(spark, base), keep=["file_name", "value"]))


def run_bytes_served_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Response bytes per country."""
    lines, lookup = load(spark, base)
    return bytes_served_by_country(requests_of(lines, keep=["value"]), listings_of(lookup))


def run_country_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    """Requests per country and UTC hour of day."""
    lines, lookup = load(spark, base)
    return country_hour_profile(requests_of(lines, keep=["value"]), listings_of(lookup))


def run_broken_links(spark: SparkSession, base: str) -> DataFrame:
    """Dead links with the pages that hold them."""
    return broken_links(requests_of(read_access_lines(spark, base), keep=["value"]))


def run_host_visits(spark: SparkSession, base: str) -> DataFrame:
    """Visits of every host."""
    return host_visits(requests_of(read_access_lines(spark, base), keep=["line_id", "value"]))


def run_relabelled_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Requests by the country of their day and the present one."""
    lines, lookup = load(spark, base)
    return relabelled_traffic(requests_of(lines, keep=["value"]), listings_of(lookup, keep=["file_name"]))


# Requests with their parsed time (seen_at), status, size, referrer and agent.
RESPONSES_SQL = BASE_SQL + r""",
cells AS (
    SELECT *, timezone('UTC', try_strptime(split_part(value, ' ', 4) || ' ' || split_part(value, ' ', 5),
                                           '[%d/%b/%Y:%H:%M:%S %z]')) AS seen_at,
           regexp_replace(split_part(value, ' ', 9), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS status_text,
           regexp_replace(split_part(value, ' ', 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS size_text,
           regexp_replace(regexp_extract(value, '^(?:[^ ]* ){10}(.*)$', 1, 's'),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tail
    FROM requests
),
responses AS (
    SELECT *, CASE WHEN regexp_full_match(status_text, '[0-9]{3}') THEN CAST(status_text AS INTEGER) END AS status,
           CASE WHEN regexp_full_match(size_text, '[0-9]{1,15}') THEN CAST(size_text AS BIGINT) END AS size,
           nullif(nullif(regexp_extract(tail, '^"(.*?)" "(.*)"$', 1, 's'), ''), '-') AS referrer,
           nullif(nullif(regexp_extract(tail, '^"(.*?)" "(.*)"$', 2, 's'), ''), '-') AS agent
    FROM cells
)
"""
STATUS_CLASS_BY_SERVER_DAY_SQL = RESPONSES_SQL + """
SELECT split_part(file_name, '/', 1) AS server, CAST(seen_at AS DATE) AS day,
       (status // 100) || 'xx' AS status_class, count(*) AS response_count
FROM responses WHERE seen_at IS NOT NULL AND status BETWEEN 200 AND 599 GROUP BY 1, 2, 3
"""
BYTES_SERVED_BY_COUNTRY_SQL = RESPONSES_SQL + """
SELECT country, CAST(sum(size) AS BIGINT) AS bytes_served, count(*) - count(size) AS unknown_sizes
FROM responses JOIN host_dim USING (hostname) GROUP BY country
"""
COUNTRY_HOUR_PROFILE_SQL = RESPONSES_SQL + """
SELECT country, CAST(hour(seen_at) AS INTEGER) AS hour, count(*) AS request_count
FROM responses JOIN host_dim USING (hostname) WHERE seen_at IS NOT NULL GROUP BY 1, 2
"""
BROKEN_LINKS_SQL = RESPONSES_SQL + """
SELECT url, referrer, count(*) AS request_count, count(DISTINCT hostname) AS hosts
FROM responses WHERE starts_with(url, '/') AND status = 404 AND referrer IS NOT NULL GROUP BY url, referrer
"""
HOST_VISITS_SQL = RESPONSES_SQL + """,
steps AS (
    SELECT hostname, line_id, seen_at, CASE WHEN starts_with(url, '/') THEN url END AS path,
           coalesce(epoch(seen_at) - epoch(lag(seen_at) OVER w) > 1800, true) AS starts
    FROM responses WHERE seen_at IS NOT NULL WINDOW w AS (PARTITION BY hostname ORDER BY seen_at, line_id)
),
visits AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY hostname ORDER BY seen_at, line_id) AS visit FROM steps
)
SELECT hostname, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS request_count,
       first(path ORDER BY seen_at, line_id) FILTER (path IS NOT NULL) AS entry_url,
       last(path ORDER BY seen_at, line_id) FILTER (path IS NOT NULL) AS exit_url
FROM visits GROUP BY hostname, visit
"""
RELABELLED_TRAFFIC_SQL = RESPONSES_SQL + r""",
labels AS (
    SELECT hostname, CAST(try_strptime(regexp_extract(file_name, '([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS since,
           max(country) AS country
    FROM named GROUP BY 1, 2 HAVING since IS NOT NULL
),
now AS (SELECT hostname, arg_max(country, since) AS country_now FROM labels GROUP BY hostname),
located AS (
    SELECT hostname, CAST(seen_at AS DATE) AS day, country_now FROM responses JOIN now USING (hostname) WHERE seen_at IS NOT NULL
)
SELECT l.country AS country_then, r.country_now, count(*) AS request_count
FROM located r ASOF LEFT JOIN labels l ON r.hostname = l.hostname AND r.day >= l.since GROUP BY 1, 2
"""
