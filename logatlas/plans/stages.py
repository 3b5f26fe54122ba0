"""Each intermediate relation of the reports as a job of its own.

These expose the building blocks (scans, filters, host dimension, joins and
unordered aggregates) over the landing tables, so each step can be inspected,
tested and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logatlas.operators.aggregations import (
    count_by_host,
    format_country_list,
    resolve_host_country,
)
from logatlas.operators.filters import filter_named_countries, filter_path_requests
from logatlas.operators.joins import join_host_counts, join_requests_country, join_url_countries
from logatlas.plans.common import BASE_SQL, host_dimension, listings_of, load, path_requests_of, requests_of
from logatlas.operators.ordering import sort_by_count_desc, sort_by_country_then_count, sort_by_url, with_position
from logatlas.plans.reports import country_counts, url_counts, url_country_sets
from logatlas.sources.storage import work_dir
from logatlas.sources.tables import read_access_lines, read_host_lines
from logatlas.sources.text import read_lines, read_report_tsv, scan_access_log, scan_host_country, write_report_tsv


def run_scan_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Log lines as (hostname, url) request rows."""
    return scan_access_log(read_access_lines(spark, base))


def run_scan_host_country(spark: SparkSession, base: str) -> DataFrame:
    """Lookup lines as (hostname, country) rows, blank countries NULL."""
    return scan_host_country(read_host_lines(spark, base))


def run_filter_path_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose target is a path."""
    return filter_path_requests(scan_access_log(read_access_lines(spark, base)))


def run_filter_named_countries(spark: SparkSession, base: str) -> DataFrame:
    """Lookup rows that carry a country."""
    return filter_named_countries(scan_host_country(read_host_lines(spark, base)))


def run_resolve_host_country(spark: SparkSession, base: str) -> DataFrame:
    """Host dimension: one country per listed host."""
    return resolve_host_country(listings_of(read_host_lines(spark, base)))


def run_count_by_host(spark: SparkSession, base: str) -> DataFrame:
    """Requests per host, every line counted."""
    return count_by_host(requests_of(read_access_lines(spark, base)))


def run_join_host_counts(spark: SparkSession, base: str) -> DataFrame:
    """Host totals with the host's country; hosts without a country drop out."""
    lines, lookup = load(spark, base)
    return join_host_counts(count_by_host(requests_of(lines)), host_dimension(lookup))


def run_sum_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Requests per country, unordered."""
    lines, lookup = load(spark, base)
    return country_counts(requests_of(lines), listings_of(lookup))


def run_join_requests_country(spark: SparkSession, base: str) -> DataFrame:
    """Every path request of a located host with its country, repeats kept."""
    lines, lookup = load(spark, base)
    located = join_requests_country(path_requests_of(lines, keep=["line_id"]), host_dimension(lookup))
    return located.select("line_id", "country", "url")


def run_count_by_country_url(spark: SparkSession, base: str) -> DataFrame:
    """Path requests per country and url, unordered."""
    lines, lookup = load(spark, base)
    return url_counts(requests_of(lines), listings_of(lookup))


def run_join_url_countries(spark: SparkSession, base: str) -> DataFrame:
    """Each path request paired with every kept listing of its host."""
    lines, lookup = load(spark, base)
    pairs = join_url_countries(path_requests_of(lines, keep=["line_id"]), listings_of(lookup))
    return pairs.select("line_id", "url", "country")


def run_collect_countries_by_url(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct countries of each url, as an array."""
    lines, lookup = load(spark, base)
    return url_country_sets(requests_of(lines), listings_of(lookup))


def run_format_country_list(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct countries of each url, as one 'A, B' string; unordered."""
    lines, lookup = load(spark, base)
    return format_country_list(url_country_sets(requests_of(lines), listings_of(lookup)))


def run_sort_by_count_desc(spark: SparkSession, base: str) -> DataFrame:
    """Country totals in report order (count descending, country), with position."""
    lines, lookup = load(spark, base)
    return with_position(sort_by_count_desc(country_counts(requests_of(lines), listings_of(lookup))))


def run_sort_by_country_then_count(spark: SparkSession, base: str) -> DataFrame:
    """Country and URL counts in report order (country, count descending, url), with position."""
    lines, lookup = load(spark, base)
    return with_position(sort_by_country_then_count(url_counts(requests_of(lines), listings_of(lookup))))


def run_sort_by_url(spark: SparkSession, base: str) -> DataFrame:
    """URL country lists in url order, with position."""
    lines, lookup = load(spark, base)
    sets = url_country_sets(requests_of(lines), listings_of(lookup))
    return with_position(sort_by_url(format_country_list(sets)))


def run_sink_report_tsv(spark: SparkSession, base: str) -> DataFrame:
    """The lines written for the country totals report, read back as text."""
    lines, lookup = load(spark, base)
    folder = work_dir(spark, "country_counts_tsv")
    write_report_tsv(sort_by_count_desc(country_counts(requests_of(lines), listings_of(lookup))), folder)
    return read_lines(spark, folder)


def run_scan_report_tsv(spark: SparkSession, base: str) -> DataFrame:
    """The URL country lists written as TSV and read back with a fixed schema."""
    lines, lookup = load(spark, base)
    folder = work_dir(spark, "url_lists_tsv")
    sets = url_country_sets(requests_of(lines), listings_of(lookup))
    write_report_tsv(sort_by_url(format_country_list(sets)), folder)
    return read_report_tsv(spark, folder, "url string, countries string")


SORT_BY_COUNT_DESC_SQL = BASE_SQL + """
SELECT country, request_count,
       row_number() OVER (ORDER BY request_count DESC, country) AS position
FROM country_counts
"""
SORT_BY_COUNTRY_THEN_COUNT_SQL = BASE_SQL + """
SELECT country, url, request_count,
       row_number() OVER (ORDER BY country, request_count DESC, url) AS position
FROM url_counts
"""
SORT_BY_URL_SQL = BASE_SQL + """
SELECT url, string_agg(country, ', ' ORDER BY country) AS countries,
       row_number() OVER (ORDER BY url) AS position
FROM url_pairs GROUP BY url
"""
SINK_REPORT_TSV_SQL = BASE_SQL + """
SELECT country || chr(9) || CAST(request_count AS VARCHAR) AS value FROM country_counts
"""
SCAN_REPORT_TSV_SQL = BASE_SQL + """
SELECT url, string_agg(country, ', ' ORDER BY country) AS countries FROM url_pairs GROUP BY url
"""
SCAN_ACCESS_LOG_SQL = BASE_SQL + "SELECT hostname, url FROM requests"
SCAN_HOST_COUNTRY_SQL = BASE_SQL + "SELECT hostname, country FROM listings"
FILTER_PATH_REQUESTS_SQL = BASE_SQL + "SELECT hostname, url FROM path_requests"
FILTER_NAMED_COUNTRIES_SQL = BASE_SQL + "SELECT hostname, country FROM named"
RESOLVE_HOST_COUNTRY_SQL = BASE_SQL + "SELECT hostname, country FROM host_dim"
COUNT_BY_HOST_SQL = BASE_SQL + "SELECT hostname, request_count FROM host_counts"
JOIN_HOST_COUNTS_SQL = BASE_SQL + "SELECT hostname, country, request_count FROM located_counts"
SUM_BY_COUNTRY_SQL = BASE_SQL + "SELECT country, request_count FROM country_counts"
JOIN_REQUESTS_COUNTRY_SQL = BASE_SQL + """
SELECT line_id, country, url FROM path_requests JOIN host_dim USING (hostname)
"""
COUNT_BY_COUNTRY_URL_SQL = BASE_SQL + "SELECT country, url, request_count FROM url_counts"
JOIN_URL_COUNTRIES_SQL = BASE_SQL + """
SELECT p.line_id, p.url, n.country FROM path_requests p JOIN named n USING (hostname)
"""
COLLECT_COUNTRIES_BY_URL_SQL = BASE_SQL + """
SELECT url, list(country ORDER BY country) AS countries FROM url_pairs GROUP BY url
"""
FORMAT_COUNTRY_LIST_SQL = BASE_SQL + """
SELECT url, string_agg(country, ', ' ORDER BY country) AS countries FROM url_pairs GROUP BY url
"""
