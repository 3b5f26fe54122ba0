"""The three reports.

R1 requests_by_country    requests per country, busiest first
R2 url_counts_by_country  requests per country and URL, countries ascending,
                          most requested URL first
R3 countries_by_url       each URL with the distinct countries that requested it

Requests come from hosts with a listing; unlisted hosts drop out.  R1 and R2
give each host one country (its greatest), R3 credits a URL to every country
listed for a requesting host.  R1 counts every line of a host, R2 and R3 only
requests whose target is a path.

Scale notes.  R1 aggregates per host before the join, so the join sees one row
per host on each side.  R2 and R3 join requests with the frozen lookup: Spark
broadcasts it if it is small and otherwise splits busy hosts over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.operators.aggregations import (
    collect_countries_by_url,
    count_by_host,
    format_country_list,
    resolve_host_country,
    sum_by_country,
)
from logatlas.operators.filters import filter_path_requests
from logatlas.operators.joins import count_located, join_host_counts
from logatlas.operators.ordering import (
    sort_by_count_desc,
    sort_by_country_then_count,
    sort_by_url,
    with_position,
)
from logatlas.plans.common import BASE_SQL, listings_of, load, requests_of
from logatlas.sources.storage import freeze


def country_counts(
    requests: DataFrame, named_listings: DataFrame | None, host_dim: DataFrame | None = None
) -> DataFrame:
    """Unordered R1 rows: (country, request_count).  A stored host dimension
    (see `save_host_dimension`) may be given instead of the listings."""
    if host_dim is None:
        host_dim = resolve_host_country(named_listings)
    return sum_by_country(join_host_counts(count_by_host(requests), host_dim))


def host_url_counts(requests: DataFrame) -> DataFrame:
    """Path requests per (hostname, url): the per-host pre-aggregate behind
    URL fan-out and the distinct-URL sketches."""
    return (
        filter_path_requests(requests)
        .groupBy("hostname", "url")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


def url_counts(
    requests: DataFrame,
    named_listings: DataFrame | None,
    host_dim: DataFrame | None = None,
) -> DataFrame:
    """Unordered R2 rows: (country, url, request_count).  A stored host
    dimension may be given instead of the listings."""
    path = filter_path_requests(requests).select("hostname", "url")
    if host_dim is None:
        host_dim = freeze(resolve_host_country(named_listings))
    return count_located(path, host_dim, ["url"])


def url_country_pairs(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """(url, country) pairs, repeats possible: a URL and every country listed
    for a host that requested it."""
    host_countries = freeze(named_listings.select("hostname", "country").distinct())
    path = filter_path_requests(requests).select("hostname", "url")
    return path.join(host_countries, "hostname").select("url", "country")


def url_country_sets(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """(url, countries array) with countries distinct and ascending."""
    return collect_countries_by_url(url_country_pairs(requests, named_listings))


def requests_by_country(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """R1 in report order."""
    return sort_by_count_desc(country_counts(requests, named_listings))


def url_counts_by_country(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """R2 in report order."""
    return sort_by_country_then_count(url_counts(requests, named_listings))


def countries_by_url(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """R3 in report order, countries rendered as 'A, B, C'."""
    sets = url_country_sets(requests, named_listings)
    return sort_by_url(format_country_list(sets))


def run_requests_by_country(spark: SparkSession, base: str) -> DataFrame:
    """R1 rows with their 1-based position in report order."""
    lines, lookup = load(spark, base)
    return with_position(requests_by_country(requests_of(lines), listings_of(lookup)))


def run_url_counts_by_country(spark: SparkSession, base: str) -> DataFrame:
    """R2 rows with their 1-based position in report order."""
    lines, lookup = load(spark, base)
    return with_position(url_counts_by_country(requests_of(lines), listings_of(lookup)))


def run_countries_by_url(spark: SparkSession, base: str) -> DataFrame:
    """R3 rows with their 1-based position in report order."""
    lines, lookup = load(spark, base)
    return with_position(countries_by_url(requests_of(lines), listings_of(lookup)))


REQUESTS_BY_COUNTRY_SQL = BASE_SQL + """
SELECT country, request_count,
       row_number() OVER (ORDER BY request_count DESC, country) AS position
FROM country_counts
"""

URL_COUNTS_BY_COUNTRY_SQL = BASE_SQL + """
SELECT country, url, request_count,
       row_number() OVER (ORDER BY country, request_count DESC, url) AS position
FROM url_counts
"""

COUNTRIES_BY_URL_SQL = BASE_SQL + """
SELECT url, string_agg(country, ', ' ORDER BY country) AS countries,
       row_number() OVER (ORDER BY url) AS position
FROM url_pairs GROUP BY url
"""
