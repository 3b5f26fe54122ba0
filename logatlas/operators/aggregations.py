"""Aggregates of the reports.

Each is a single groupBy: Spark runs a partial aggregate in every map task
before the shuffle, so a host or URL holding a large share of the rows reaches
the reducers as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_host_country(named_listings: DataFrame) -> DataFrame:
    """Host dimension: one row per hostname with its greatest country.

    The greatest label in binary order is picked so that a host listed with
    several countries resolves the same way whatever the file or line order.
    """
    return named_listings.groupBy("hostname").agg(F.max("country").alias("country"))


def count_by_host(requests: DataFrame) -> DataFrame:
    """Requests per host, counting every line: short lines and non-paths included."""
    return requests.groupBy("hostname").agg(F.count(F.lit(1)).alias("request_count"))


def count_by_url(requests: DataFrame) -> DataFrame:
    """Requests per url, whatever the host."""
    return requests.groupBy("url").agg(F.count(F.lit(1)).alias("request_count"))


def sum_by_country(located_counts: DataFrame) -> DataFrame:
    """Adds per-host (or finer) request counts up to per-country totals."""
    return located_counts.groupBy("country").agg(
        F.sum("request_count").cast("bigint").alias("request_count")
    )


def count_by_country_url(located: DataFrame) -> DataFrame:
    """Requests per (country, url).  A `request_count` column, if present, is
    summed (rows already pre-aggregated per host); otherwise rows are counted."""
    if "request_count" in located.columns:
        measure = F.sum("request_count").cast("bigint")
    else:
        measure = F.count(F.lit(1))
    return located.groupBy("country", "url").agg(measure.alias("request_count"))


def collect_countries_by_url(url_pairs: DataFrame) -> DataFrame:
    """Distinct countries of each url, ascending in binary order.

    The set per url is bounded by the number of country labels; partial sets
    are merged map-side, so a url every host requests is no hot spot.
    """
    return url_pairs.groupBy("url").agg(
        F.array_sort(F.collect_set("country")).alias("countries")
    )


def format_country_list(url_sets: DataFrame) -> DataFrame:
    """Render each url's country array as one 'A, B, C' string."""
    return url_sets.withColumn("countries", F.array_join("countries", ", "))
