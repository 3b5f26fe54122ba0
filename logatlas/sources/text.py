"""Raw lines in, typed rows out; reports out as tab-separated text and back.

A line table is any DataFrame with a string column `value`: the `value`
column of the landing tables, or `spark.read.text` of log files.  Parsing is
kept apart from reading so every job accepts either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logatlas.functions.parsing import log_host, log_target, lookup_country, lookup_host

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read text files (or folders) as one `value` row per line, fixed schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(LINE_SCHEMA).text(paths)


def parse_requests(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per log line with a non-empty host: `keep` columns, hostname, url.

    hostname is token 0 unchanged; url is token 6 trimmed, NULL if the line is
    too short or the token blank.  Repeated lines are kept: the log is a bag.
    """
    parsed = lines.select(
        *keep,
        log_host("value").alias("hostname"),
        log_target("value").alias("url"),
    )
    return parsed.where(F.col("hostname") != "")


def scan_access_log(lines: DataFrame) -> DataFrame:
    """Requests (hostname, url) of a line table."""
    return parse_requests(lines)


def parse_listings(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per lookup line with a non-empty hostname: `keep`, hostname, country.

    country is field 1 trimmed, NULL if absent or blank; quotes are literal, so
    '"Korea, Republic of"' gives '"Korea'.
    """
    parsed = lines.select(
        *keep,
        lookup_host("value").alias("hostname"),
        lookup_country("value").alias("country"),
    )
    return parsed.where(F.col("hostname") != "")


def scan_host_country(lines: DataFrame) -> DataFrame:
    """Listings (hostname, country) of a lookup line table; blank country is NULL."""
    return parse_listings(lines)


_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def escape_field(text: Column) -> Column:
    """`text` on one line and without tabs: these and backslashes follow a backslash."""
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for character, written in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(written))
    return escaped


def unescape_field(field: Column) -> Column:
    """The text that `escape_field` wrote."""

    def plain(part: Column) -> Column:
        for character, written in _ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(character))
        return part

    # Between doubled backslashes, each one left belongs to the character after it.
    parts = F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")
    return F.when(F.contains(field, F.lit("\\")), parts).otherwise(field)


def write_report_tsv(df: DataFrame, path: str) -> None:
    """Write rows as tab-separated lines, no header or quoting, to the new folder `path`.

    Tabs, line breaks and backslashes inside values are escaped by a backslash.
    Rows keep their order: a sorted DataFrame is written one part file per
    sorted range, and the part files read in name order give the total order.
    NULLs are written as empty fields so columns never shift.
    """
    fields = [escape_field(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in df.columns]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("errorifexists").text(path)


def read_report_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a tab-separated report back with a fixed schema.

    Quote characters are literal, and escaped characters are restored.  A line with
    the wrong number of fields or a field that does not cast to its type fails the
    read, whichever columns are used and whatever the session's ANSI setting.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    cells = F.transform(F.split(F.col("value"), "\t", -1), unescape_field)
    typed = [F.get(cells, i).try_cast(field.dataType) for i, field in enumerate(schema.fields)]
    fits = F.size(cells) == len(typed)
    for i, value in enumerate(typed):
        fits = fits & (value.isNotNull() | (F.get(cells, i) == ""))
    wrong = F.raise_error(F.concat(F.lit("malformed report line: "), F.col("value")))
    lines = spark.read.option("lineSep", "\n").text(path).where(F.when(fits, F.lit(True)).otherwise(wrong))
    return lines.select(*[value.alias(field.name) for value, field in zip(typed, schema.fields)])
