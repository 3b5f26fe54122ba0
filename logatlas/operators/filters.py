"""Row filters applied before any shuffle, so Catalyst runs them in the scan stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_path_requests(requests: DataFrame) -> DataFrame:
    """Requests whose target is a path: url starts with '/' ('//x' included).

    '*', 'host:443', absolute 'http://...' targets and NULL urls drop out.
    """
    return requests.where(F.col("url").startswith("/"))


def filter_named_countries(listings: DataFrame) -> DataFrame:
    """Listings that carry a country; NULL (absent or blank) countries drop out."""
    return listings.where(F.length("country") > 0)
