"""Parts of URLs and log file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_section(url: Column | str = "url") -> Column:
    """First path segment: the URL up to the first '/', '?' or '#' after its
    leading slash.  '/' alone and '//x' both give '/'."""
    c = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(c, r"^(/[^/?#]*)", 1)


def server_of(file_name: Column | str = "file_name") -> Column:
    """The writing server: the file name's text before its first '/'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def file_day(file_name: Column | str = "file_name") -> Column:
    """Date in a rotated log file's name ('.../access.log-YYYYMMDD'), or NULL."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(c, r"(\d{8})$", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def file_day_or_epoch(file_name: Column | str = "file_name") -> Column:
    """`file_day`, with 1970-01-01 for undated files: a partition key without NULL."""
    return F.coalesce(file_day(file_name), F.date_from_unix_date(F.lit(0)))


def lookup_day(file_name: Column | str = "file_name") -> Column:
    """Date in a lookup file's name ('...YYYYMMDD.csv'), or NULL."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(c, r"([0-9]{8})\.csv\z", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")
