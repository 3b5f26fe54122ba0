"""Joins of log facts to the lookup, on hostname.

Traffic is skewed: one crawler can send a large share of all lines.  The lookup
is resolved first and frozen, so each join reads two plain inputs: Spark
broadcasts a small lookup, and beyond that splits the busy hosts' rows over
several tasks (adaptive skew joins).  The log is read once either way.  Streams
have no adaptive joins and deal out the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logatlas.sources.storage import freeze

# Streams are joined without adaptive execution; a host's lines go to this many tasks.
STREAM_SPREAD = 16


def count_located(requests: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Requests counted per (country, keys...), each credited to every country its
    host has in `dim`, a stored or frozen table."""
    located = requests.join(dim, "hostname")
    return located.groupBy("country", *keys).agg(F.count(F.lit(1)).alias("request_count"))


def join_host_counts(host_counts: DataFrame, host_dim: DataFrame) -> DataFrame:
    """(hostname, country, request_count) for hosts with requests and a country.

    Both sides hold one row per host and are already hash-partitioned on
    hostname by their aggregations, so the join adds no further shuffle.
    """
    return host_counts.join(host_dim, "hostname", "inner").select(
        "hostname", "country", "request_count"
    )


def join_requests_country(path_requests: DataFrame, host_dim: DataFrame) -> DataFrame:
    """One row per path request whose host has a country, repeats kept."""
    return path_requests.join(freeze(host_dim), "hostname")


def join_url_countries(path_requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Many to many: each path request paired with every kept listing of its host,
    identical listings included."""
    return path_requests.join(named_listings, "hostname", "inner")


def join_spread(requests: DataFrame, lookup: DataFrame, parts: int = STREAM_SPREAD) -> DataFrame:
    """Requests of a stream joined with `lookup` on hostname, each host's rows dealt
    over `parts` tasks by `line_id`; the lookup is repeated once for each part.

    Both sides are always shuffled: Spark judges the lookup by its compressed files,
    and would send all repetitions through the driver as one table."""
    part = F.pmod(F.xxhash64("line_id"), F.lit(parts)).cast("int")
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return requests.withColumn("_part", part).join(copies.hint("merge"), ["hostname", "_part"]).drop("_part")
