"""Shared first steps of every job: parse requests and listings, build the
host dimension, and the matching SQL prefix used to state results in SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logatlas.operators.aggregations import resolve_host_country
from logatlas.operators.filters import filter_named_countries, filter_path_requests
from logatlas.sources.tables import read_access_lines, read_host_lines
from logatlas.sources.text import parse_listings, parse_requests


def requests_of(access_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Requests (keep..., hostname, url) of the access_lines table."""
    return parse_requests(access_lines, keep)


def path_requests_of(access_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Requests whose target is a path."""
    return filter_path_requests(requests_of(access_lines, keep))


def listings_of(host_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Kept listings (keep..., hostname, country): non-empty host and country."""
    return filter_named_countries(parse_listings(host_lines, keep))


def host_dimension(host_lines: DataFrame) -> DataFrame:
    """One country per listed hostname (the greatest in binary order)."""
    return resolve_host_country(listings_of(host_lines))


def save_host_dimension(host_lines: DataFrame, table: str, buckets: int) -> DataFrame:
    """Store the host dimension as catalog table `table`, bucketed and sorted
    by hostname into `buckets` buckets, and return it.

    Reports that join it on hostname with `spark.sql.shuffle.partitions`
    equal to `buckets` shuffle only the traffic side: the stored side is
    already partitioned (and sorted) by hostname.  The table is created new;
    an existing table of that name is an error.
    """
    spark = host_lines.sparkSession
    (
        host_dimension(host_lines)
        .write.bucketBy(buckets, "hostname")
        .sortBy("hostname")
        .format("parquet")
        .saveAsTable(table)
    )
    return spark.table(table)


def load(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The two landing tables every report reads: access_lines, host_lines."""
    return read_access_lines(spark, base), read_host_lines(spark, base)


# SQL over the landing tables that defines requests, listings and the host
# dimension exactly as above; each job's SQL statement continues from it.
# Trimming strips U+0000-U+0020 from both ends of a field.
BASE_SQL = r"""
WITH requests AS (
    SELECT line_id, file_name, line_no, arrived_at, value,
           split_part(value, ' ', 1) AS hostname,
           nullif(regexp_replace(split_part(value, ' ', 7),
                                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS url
    FROM access_lines
    WHERE split_part(value, ' ', 1) <> ''
),
listings AS (
    SELECT line_id, file_name,
           split_part(value, ',', 1) AS hostname,
           nullif(regexp_replace(split_part(value, ',', 2),
                                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS country
    FROM host_lines
    WHERE split_part(value, ',', 1) <> ''
),
named AS (SELECT * FROM listings WHERE country IS NOT NULL),
host_dim AS (SELECT hostname, max(country) AS country FROM named GROUP BY hostname),
path_requests AS (SELECT * FROM requests WHERE starts_with(url, '/')),
host_counts AS (SELECT hostname, count(*) AS request_count FROM requests GROUP BY hostname),
located_counts AS (
    SELECT hostname, country, request_count FROM host_counts JOIN host_dim USING (hostname)
),
country_counts AS (
    SELECT country, CAST(sum(request_count) AS BIGINT) AS request_count
    FROM located_counts GROUP BY country
),
url_counts AS (
    SELECT country, url, count(*) AS request_count
    FROM path_requests JOIN host_dim USING (hostname)
    GROUP BY country, url
),
url_pairs AS (
    SELECT DISTINCT url, country FROM path_requests JOIN named USING (hostname)
)
"""
