"""Approximate answers: distinct counts, heavy hitters, quantiles, samples.

Sketches (HyperLogLog++, quantile summaries) are mergeable partial aggregates:
every map task builds one per group and only the sketches are shuffled, so a
country with half of all hosts costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.operators.aggregations import count_by_host, count_by_url, resolve_host_country
from logatlas.operators.filters import filter_path_requests
from logatlas.operators.joins import join_host_counts
from logatlas.sources.storage import freeze
from logatlas.plans.common import BASE_SQL, listings_of, load, requests_of

# Relative standard error of the distinct-count sketches: 1% (errors beyond
# 5% are five standard errors away).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
# Share of all path requests that makes a URL a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_hosts_by_country(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Distinct requesting hosts per country.  The join leaves one row per host, so
    counting rows gives the exact number and needs no sketch."""
    located = join_host_counts(count_by_host(requests), resolve_host_country(named_listings))
    return located.groupBy("country").agg(F.count(F.lit(1)).cast("double").alias("hosts"))


def approx_distinct_urls_by_country(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Estimated distinct path URLs per country, without a (country, url) shuffle.

    Each task sends one sketch per country to the final merge.
    """
    host_dim = freeze(resolve_host_country(named_listings))
    located = filter_path_requests(requests).select("hostname", "url").join(host_dim, "hostname")
    return located.groupBy("country").agg(
        F.approx_count_distinct("url", DISTINCT_RSD).cast("double").alias("urls")
    )


def heavy_hitter_urls(requests: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """URLs with at least `share` of all path requests, with their counts.

    Counts are exact (a map-side combined groupBy); the total is a scalar
    subquery, so no row meets another in a cross join.
    """
    counts = count_by_url(filter_path_requests(requests))
    total = counts.agg(F.sum("request_count")).scalar()
    return counts.where(F.col("request_count") >= F.lit(share) * total).select(
        "url", F.col("request_count").cast("double").alias("request_count")
    )


def approx_host_request_quantiles(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Per country, the median and 99th percentile of requests per host."""
    located = join_host_counts(count_by_host(requests), resolve_host_country(named_listings))
    q = F.percentile_approx("request_count", [0.5, 0.99], QUANTILE_ACCURACY)
    return located.groupBy("country").agg(q.alias("_q")).select(
        "country",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p99"),
    )


def sampled_requests_by_country(
    access_lines: DataFrame, named_listings: DataFrame, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Requests per country estimated from a Bernoulli sample of log lines.

    Each raw line is kept with probability `fraction` before it is parsed; a
    country's estimate is its sampled count divided by `fraction`, with the
    binomial standard error.  The sample cuts the parsing, shuffle, join and
    aggregation work by `fraction`.
    """
    sample = requests_of(access_lines.sample(withReplacement=False, fraction=fraction, seed=seed))
    located = join_host_counts(count_by_host(sample), resolve_host_country(named_listings))
    per_country = located.groupBy("country").agg(F.sum("request_count").cast("bigint").alias("sampled_requests"))
    return per_country.select(
        "country",
        "sampled_requests",
        (F.col("sampled_requests") / F.lit(fraction)).alias("estimated_requests"),
        (F.sqrt(F.col("sampled_requests") * F.lit(1.0 - fraction)) / F.lit(fraction)).alias("std_error"),
    )


def _run(fn):
    def run(spark: SparkSession, base: str) -> DataFrame:
        lines, lookup = load(spark, base)
        return fn(requests_of(lines), listings_of(lookup))

    run.__doc__ = fn.__doc__
    return run


run_approx_distinct_hosts_by_country = _run(approx_distinct_hosts_by_country)
run_approx_distinct_urls_by_country = _run(approx_distinct_urls_by_country)
run_approx_host_request_quantiles = _run(approx_host_request_quantiles)


def run_sampled_requests_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Requests per country estimated from a 10% sample of the log lines."""
    lines, lookup = load(spark, base)
    return sampled_requests_by_country(lines, listings_of(lookup))


def run_heavy_hitter_urls(spark: SparkSession, base: str) -> DataFrame:
    """URLs with at least 1% of all path requests."""
    lines, _ = load(spark, base)
    return heavy_hitter_urls(requests_of(lines))


# Exact values the estimates approximate.
DISTINCT_HOSTS_BY_COUNTRY_SQL = BASE_SQL + """
SELECT country, CAST(count(*) AS DOUBLE) AS hosts FROM located_counts GROUP BY country
"""
DISTINCT_URLS_BY_COUNTRY_SQL = BASE_SQL + """
SELECT country, CAST(count(DISTINCT url) AS DOUBLE) AS urls
FROM path_requests JOIN host_dim USING (hostname) GROUP BY country
"""
HEAVY_HITTER_URLS_SQL = BASE_SQL + """
SELECT url, CAST(count(*) AS DOUBLE) AS request_count FROM path_requests GROUP BY url
HAVING count(*) >= 0.01 * (SELECT count(*) FROM path_requests)
"""
