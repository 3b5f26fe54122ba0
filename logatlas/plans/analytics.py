"""Analytics over located traffic: rankings, shares, fan-out, time and place.

Facts are reduced per host (or per host and url, day, section, server) before
they meet the host dimension, so joins see few rows per host.  Rankings use
`top_per_group`, which limits each map task's rows per group before the
shuffle, so a country holding half of all hosts is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.functions.timeparse import request_time, utc_day
from logatlas.functions.urls import server_of, url_section
from logatlas.operators.aggregations import count_by_host, resolve_host_country
from logatlas.operators.filters import filter_path_requests
from logatlas.operators.joins import count_located, join_host_counts
from logatlas.operators.ranking import top_per_group
from logatlas.plans.common import BASE_SQL, listings_of, load, requests_of
from logatlas.plans.reports import country_counts, host_url_counts, url_counts, url_country_sets
from logatlas.sources.storage import freeze
from logatlas.sources.tables import read_log_files


def _located_by(requests: DataFrame, host_dim: DataFrame, *keys: str) -> DataFrame:
    """Requests counted per (country, keys...)."""
    return count_located(requests, freeze(host_dim), list(keys))


def top_urls_per_country(requests: DataFrame, named_listings: DataFrame, k: int = 10) -> DataFrame:
    """Each country's k most requested URLs (ties by url ascending)."""
    counts = url_counts(requests, named_listings)
    ranked = top_per_group(counts, ["country"], [F.desc("request_count"), F.asc("url")], k)
    return ranked.select("country", F.col("rank").cast("int"), "url", "request_count")


def distinct_countries_per_url(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Number of distinct countries listed for the hosts that requested each URL."""
    sets = url_country_sets(requests, named_listings)
    return sets.select("url", F.size("countries").cast("bigint").alias("country_count"))


def single_country_urls(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """URLs whose requesting hosts are listed under exactly one country in all."""
    sets = url_country_sets(requests, named_listings)
    return sets.where(F.size("countries") == 1).select("url", F.col("countries")[0].alias("country"))


def country_pair_overlap(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """For each pair of countries a < b, the number of URLs both requested.

    URLs are first grouped by their exact country set, so pairs are expanded
    once per distinct set (weighted by its URL count), not once per URL; a set
    holds at most one entry per country label.
    """
    sets = url_country_sets(requests, named_listings)
    by_set = sets.groupBy("countries").agg(F.count(F.lit(1)).alias("_urls"))
    pairs = by_set.select(
        F.explode(
            F.expr(
                "flatten(transform(sequence(1, size(countries)), i -> "
                "transform(slice(countries, i + 1, size(countries) - i), "
                "b -> named_struct('a', countries[i - 1], 'b', b))))"
            )
        ).alias("_pair"),
        "_urls",
    )
    return pairs.groupBy(
        F.col("_pair.a").alias("country_a"), F.col("_pair.b").alias("country_b")
    ).agg(F.sum("_urls").cast("bigint").alias("shared_urls"))


def country_request_share(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Each country's requests and its share of all located requests."""
    counts = country_counts(requests, named_listings)
    total = counts.agg(F.sum("request_count")).scalar()
    return counts.withColumn("share", (F.col("request_count") / total).cast("double"))


def host_url_fanout(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Per located host with path requests: its path requests and distinct URLs."""
    per_host = host_url_counts(requests).groupBy("hostname").agg(
        F.sum("request_count").cast("bigint").alias("path_requests"),
        F.count(F.lit(1)).alias("distinct_urls"),
    )
    located = per_host.join(resolve_host_country(named_listings), "hostname")
    return located.select("hostname", "country", "path_requests", "distinct_urls")


def daily_requests_by_country(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Requests per UTC day of the request time and country; unparsed times drop out."""
    timed = requests.select("hostname", utc_day(request_time("value")).alias("day")).where(
        F.col("day").isNotNull()
    )
    located = _located_by(timed, resolve_host_country(named_listings), "day")
    return located.select("day", "country", "request_count")


def section_requests_by_country(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Path requests per country and site section (first path segment)."""
    sections = filter_path_requests(requests).select("hostname", url_section("url").alias("section"))
    located = _located_by(sections, resolve_host_country(named_listings), "section")
    return located.select("country", "section", "request_count")


def busiest_hosts_per_country(requests: DataFrame, named_listings: DataFrame, k: int = 5) -> DataFrame:
    """Each country's k hosts with the most requests (ties by hostname)."""
    located = join_host_counts(count_by_host(requests), resolve_host_country(named_listings))
    ranked = top_per_group(located, ["country"], [F.desc("request_count"), F.asc("hostname")], k)
    return ranked.select("country", F.col("rank").cast("int"), "hostname", "request_count")


def requests_by_server_country(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Requests per log-writing server and country."""
    servers = requests.select("hostname", server_of("file_name").alias("server"))
    located = _located_by(servers, resolve_host_country(named_listings), "server")
    return located.select("server", "country", "request_count")


def deduplicated_requests_by_country(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Requests per country counting each logged line (file_name, line_no) once,
    however often it was delivered."""
    host_dim = freeze(resolve_host_country(named_listings))
    located = requests.select("hostname", "file_name", "line_no").join(host_dim, "hostname")
    return located.groupBy("country").agg(
        F.count_distinct("file_name", "line_no").alias("request_count")
    )


def closed_file_requests_by_country(
    requests: DataFrame, named_listings: DataFrame, log_files: DataFrame
) -> DataFrame:
    """R1 totals over lines of registered, closed log files only."""
    closed = log_files.where(F.col("closed_at").isNotNull()).select("file_name")
    kept = requests.join(closed, "file_name", "left_semi")
    return country_counts(kept, named_listings)


def _run(fn, keep=()):
    def run(spark: SparkSession, base: str) -> DataFrame:
        lines, lookup = load(spark, base)
        return fn(requests_of(lines, keep), listings_of(lookup))

    run.__doc__ = fn.__doc__
    return run


run_top_urls_per_country = _run(top_urls_per_country)
run_distinct_countries_per_url = _run(distinct_countries_per_url)
run_single_country_urls = _run(single_country_urls)
run_country_pair_overlap = _run(country_pair_overlap)
run_country_request_share = _run(country_request_share)
run_host_url_fanout = _run(host_url_fanout)
run_daily_requests_by_country = _run(daily_requests_by_country, keep=["value"])
run_section_requests_by_country = _run(section_requests_by_country)
run_busiest_hosts_per_country = _run(busiest_hosts_per_country)
run_requests_by_server_country = _run(requests_by_server_country, keep=["file_name"])
run_deduplicated_requests_by_country = _run(deduplicated_requests_by_country, keep=["file_name", "line_no"])


def run_closed_file_requests_by_country(spark: SparkSession, base: str) -> DataFrame:
    """R1 totals over lines of registered, closed log files only."""
    lines, lookup = load(spark, base)
    return closed_file_requests_by_country(
        requests_of(lines, keep=["file_name"]), listings_of(lookup), read_log_files(spark, base)
    )


TOP_URLS_PER_COUNTRY_SQL = BASE_SQL + """
SELECT country, CAST(rank AS INTEGER) AS rank, url, request_count FROM (
    SELECT country, url, request_count,
           row_number() OVER (PARTITION BY country ORDER BY request_count DESC, url) AS rank
    FROM url_counts)
WHERE rank <= 10
"""
DISTINCT_COUNTRIES_PER_URL_SQL = BASE_SQL + """
SELECT url, count(*) AS country_count FROM url_pairs GROUP BY url
"""
SINGLE_COUNTRY_URLS_SQL = BASE_SQL + """
SELECT url, min(country) AS country FROM url_pairs GROUP BY url HAVING count(*) = 1
"""
COUNTRY_PAIR_OVERLAP_SQL = BASE_SQL + """
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_urls
FROM url_pairs a JOIN url_pairs b ON a.url = b.url AND a.country < b.country
GROUP BY a.country, b.country
"""
COUNTRY_REQUEST_SHARE_SQL = BASE_SQL + """
SELECT country, request_count, request_count / sum(request_count) OVER () AS share
FROM country_counts
"""
HOST_URL_FANOUT_SQL = BASE_SQL + """
SELECT hostname, country, count(*) AS path_requests, count(DISTINCT url) AS distinct_urls
FROM path_requests JOIN host_dim USING (hostname) GROUP BY hostname, country
"""
DAILY_REQUESTS_BY_COUNTRY_SQL = BASE_SQL + """
SELECT CAST(timezone('UTC', try_strptime(split_part(value, ' ', 4) || ' ' || split_part(value, ' ', 5),
                                  '[%d/%b/%Y:%H:%M:%S %z]')) AS DATE) AS day,
       country, count(*) AS request_count
FROM requests JOIN host_dim USING (hostname)
WHERE try_strptime(split_part(value, ' ', 4) || ' ' || split_part(value, ' ', 5),
                   '[%d/%b/%Y:%H:%M:%S %z]') IS NOT NULL
GROUP BY 1, 2
"""
SECTION_REQUESTS_BY_COUNTRY_SQL = BASE_SQL + """
SELECT country, regexp_extract(url, '^(/[^/?#]*)', 1) AS section, count(*) AS request_count
FROM path_requests JOIN host_dim USING (hostname) GROUP BY 1, 2
"""
BUSIEST_HOSTS_PER_COUNTRY_SQL = BASE_SQL + """
SELECT country, CAST(rank AS INTEGER) AS rank, hostname, request_count FROM (
    SELECT country, hostname, request_count,
           row_number() OVER (PARTITION BY country ORDER BY request_count DESC, hostname) AS rank
    FROM located_counts)
WHERE rank <= 5
"""
REQUESTS_BY_SERVER_COUNTRY_SQL = BASE_SQL + """
SELECT split_part(file_name, '/', 1) AS server, country, count(*) AS request_count
FROM requests JOIN host_dim USING (hostname) GROUP BY 1, 2
"""
DEDUPLICATED_REQUESTS_BY_COUNTRY_SQL = BASE_SQL + """
SELECT country, count(DISTINCT (file_name, line_no)) AS request_count
FROM requests JOIN host_dim USING (hostname) GROUP BY country
"""
CLOSED_FILE_REQUESTS_BY_COUNTRY_SQL = BASE_SQL + """
SELECT country, count(*) AS request_count
FROM requests JOIN host_dim USING (hostname)
WHERE file_name IN (SELECT file_name FROM log_files WHERE closed_at IS NOT NULL)
GROUP BY country
"""
