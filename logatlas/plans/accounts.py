"""Accounts that may be shared or stolen: one user name, two countries, little time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logatlas.functions.parsing import log_host, log_tokens
from logatlas.functions.timeparse import request_time
from logatlas.operators.aggregations import resolve_host_country
from logatlas.plans.common import listings_of, load
from logatlas.plans.responses import RESPONSES_SQL

SWITCH_SECONDS = 3600


def account_country_switches(access_lines: DataFrame, named_listings: DataFrame, within: int = SWITCH_SECONDS) -> DataFrame:
    """Lines whose user was in another country on the line before, at most `within`
    seconds earlier.  A line that was delivered again counts once.

    A user's lines are put in order within stretches of `within` seconds; each stretch
    also gets the last line of the one before.  The lines of a busy account so go to
    many tasks, and no line that matters lies further back.
    """
    first = access_lines.select("file_name", "line_no", F.struct(
        "line_id", log_host("value").alias("hostname"), F.get(log_tokens("value"), 2).alias("user_name"),
        request_time("value").alias("at")).alias("line")).groupBy("file_name", "line_no").agg(F.min("line").alias("line"))
    used = first.select("line.*").where("hostname <> '' AND user_name NOT IN ('-', '') AND at IS NOT NULL")
    lines = used.join(resolve_host_country(named_listings), "hostname").select(
        "user_name", F.floor(F.unix_seconds("at") / within).alias("stretch"), F.struct("at", "line_id", "country").alias("line"))
    carried = lines.groupBy("user_name", "stretch").agg(F.max("line").alias("line")).select(
        "user_name", (F.col("stretch") + 1).alias("stretch"), "line", F.lit(True).alias("carried"))
    in_order = Window.partitionBy("user_name", "stretch").orderBy("line.at", "line.line_id")
    steps = lines.withColumn("carried", F.lit(False)).unionByName(carried).withColumn("before", F.lag("line").over(in_order))
    gap = F.unix_seconds("line.at") - F.unix_seconds("before.at")
    return steps.where(~F.col("carried") & (F.col("line.country") != F.col("before.country")) & (gap <= within)).select(
        "line.line_id", "user_name", F.col("line.at").alias("switched_at"), F.col("before.country").alias("from_country"),
        F.col("line.country").alias("to_country"), gap.alias("gap_seconds"))


def run_account_country_switches(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that changed country within an hour."""
    lines, lookup = load(spark, base)
    return account_country_switches(lines, listings_of(lookup))


ACCOUNT_COUNTRY_SWITCHES_SQL = RESPONSES_SQL + """,
firsts AS (SELECT min(line_id) AS line_id FROM access_lines GROUP BY file_name, line_no),
used AS (
    SELECT line_id, split_part(value, ' ', 3) AS user_name, seen_at, country
    FROM responses JOIN firsts USING (line_id) JOIN host_dim USING (hostname)
    WHERE seen_at IS NOT NULL AND split_part(value, ' ', 3) NOT IN ('', '-')
),
steps AS (
    SELECT *, lag(country) OVER w AS from_country, CAST(epoch(seen_at) - epoch(lag(seen_at) OVER w) AS BIGINT) AS gap_seconds
    FROM used WINDOW w AS (PARTITION BY user_name ORDER BY seen_at, line_id)
)
SELECT line_id, user_name, seen_at AS switched_at, from_country, country AS to_country, gap_seconds
FROM steps WHERE from_country <> country AND gap_seconds <= 3600
"""
