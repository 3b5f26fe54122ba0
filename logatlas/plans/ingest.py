"""Landing-zone ingest: typed tables with quarantines, lookup upserts and
incremental totals.

Each ingest reads its landing table once and writes one Parquet folder
partitioned by `status`, so the typed table and its quarantine come out of a
single scan; readers pick their side by partition pruning.  The requests
table is also partitioned by the log file's date, so queries over a range of
days read only those days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.functions.parsing import log_host, log_target, lookup_country, lookup_host, malformed_reason
from logatlas.functions.urls import file_day
from logatlas.operators.aggregations import sum_by_country
from logatlas.operators.joins import join_host_counts
from logatlas.plans.common import BASE_SQL, host_dimension, listings_of
from logatlas.sources.storage import COMMITS, new_attempt, try_read_parquet, work_dir
from logatlas.sources.tables import read_access_lines, read_host_lines

OK = "ok"


# ---------------------------------------------------------------- access log


def ingest_access_log(access_lines: DataFrame, folder: str) -> None:
    """Parse every log line once into the new folder `folder`, partitioned by
    status ('ok', 'short_line': a request without target, or 'empty_host')
    and by the date in the log file's name (`log_day`)."""
    parsed = access_lines.select(
        "line_id",
        "file_name",
        "line_no",
        log_host("value").alias("hostname"),
        log_target("value").alias("url"),
        F.coalesce(malformed_reason("value"), F.lit(OK)).alias("status"),
        file_day("file_name").alias("log_day"),
    )
    parsed.write.mode("errorifexists").partitionBy("status", "log_day").parquet(folder)


def read_ingested_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests table: every line with a host, short lines included (url NULL)."""
    table = spark.read.parquet(folder)
    return table.where(F.col("status") != "empty_host").select(
        "line_id", "file_name", "line_no", "hostname", "url"
    )


def read_access_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines: empty host or fewer than seven tokens."""
    table = spark.read.parquet(folder)
    return table.where(F.col("status") != OK).select(
        "line_id", "file_name", "line_no", F.col("status").alias("reason")
    )


def run_access_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest access_lines under `base`; returns the typed requests table."""
    folder = work_dir(spark, "access_log_ingest")
    ingest_access_log(read_access_lines(spark, base), folder)
    return read_ingested_requests(spark, folder)


# ---------------------------------------------------------------- lookup


def lookup_line_status(value: str = "value") -> Column:
    """Why a lookup line is unusable, or 'ok'."""
    v = F.col(value)
    return (
        F.when(F.coalesce(v, F.lit("")) == "", F.lit("empty_line"))
        .when(~v.contains(","), F.lit("no_comma"))
        .when(lookup_host(v) == "", F.lit("empty_hostname"))
        .when(lookup_country(v).isNull(), F.lit("blank_country"))
        .otherwise(F.lit(OK))
    )


def ingest_host_lookup(host_lines: DataFrame, folder: str) -> None:
    """Parse every lookup line once into `folder`, partitioned by status."""
    parsed = host_lines.select(
        "line_id",
        "file_name",
        lookup_host("value").alias("hostname"),
        lookup_country("value").alias("country"),
        lookup_line_status("value").alias("status"),
    )
    parsed.write.mode("errorifexists").partitionBy("status").parquet(folder)


def read_ingested_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Host table: one row per usable listing, exactly as delivered."""
    table = spark.read.parquet(folder)
    return table.where(F.col("status") == OK).select("line_id", "file_name", "hostname", "country")


def read_lookup_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable lookup lines with the reason."""
    table = spark.read.parquet(folder)
    return table.where(F.col("status") != OK).select("line_id", "file_name", F.col("status").alias("reason"))


def run_host_lookup_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest host_lines under `base`; returns the typed host table."""
    folder = work_dir(spark, "host_lookup_ingest")
    ingest_host_lookup(read_host_lines(spark, base), folder)
    return read_ingested_hosts(spark, folder)


# ---------------------------------------------------------------- lookup upsert


def merge_lookup(stored: DataFrame | None, delivery_lines: DataFrame) -> DataFrame:
    """Merge lookup deliveries into the stored host table (hostname, country, file_name).

    A host takes its listing from the newest file (greatest file_name) that
    lists it, and the greatest country within that file.  Hosts missing from a
    newer delivery keep their row; nothing is deleted.  The merge is an upsert
    by maximum, so applying a file twice, or files in any order, gives the
    same table as applying them once in date order.
    """
    incoming = listings_of(delivery_lines, keep=["file_name"]).select("hostname", "country", "file_name")
    candidates = incoming if stored is None else stored.select("hostname", "country", "file_name").unionByName(incoming)
    latest = candidates.groupBy("hostname").agg(F.max(F.struct("file_name", "country")).alias("_m"))
    return latest.select("hostname", F.col("_m.country").alias("country"), F.col("_m.file_name").alias("file_name"))


def upsert_lookup_table(
    spark: SparkSession, table_folder: str | None, delivery_lines: DataFrame, output_folder: str
) -> DataFrame:
    """Merge `delivery_lines` into the table stored at `table_folder` (None for
    a new table) and store the result as a new table at `output_folder`."""
    stored = spark.read.parquet(table_folder) if table_folder else None
    merge_lookup(stored, delivery_lines).write.mode("errorifexists").parquet(output_folder)
    return spark.read.parquet(output_folder)


def run_lookup_upsert_latest(spark: SparkSession, base: str) -> DataFrame:
    """Host table under `base`: the older lookup files are stored as a table, then
    the newest delivery is merged into it."""
    lines, folder = read_host_lines(spark, base), work_dir(spark, "lookup_table")
    newest = F.col("file_name") == F.lit(lines.agg(F.max("file_name")).first()[0])
    upsert_lookup_table(spark, None, lines.where(~newest), f"{folder}/older")
    return upsert_lookup_table(spark, f"{folder}/older", lines.where(newest), f"{folder}/merged")


# ---------------------------------------------------------------- incremental R1


def incremental_run(
    spark: SparkSession,
    access_lines: DataFrame,
    host_lines: DataFrame,
    state_folder: str,
    upto_line_id: int | None = None,
) -> DataFrame:
    """One run of the incremental requests-per-country job.

    Consumes access_lines rows after the last committed line_id (up to
    `upto_line_id`, if given), adds their per-host counts to the previous
    run's per-host totals, and stores the result as a new attempt of this
    run; a commit record then names the attempt and the new high-water mark.
    Run ids follow the committed runs, so a run that dies before committing
    is redone under the same id, and only committed attempts are read: every
    row counts exactly once however runs are cut.  Each run reads only the
    new rows and the previous per-host totals, so its cost does not grow with
    the number of runs.  Returns the current totals per country, also stored
    under `<state_folder>/totals`.
    """
    ledger_path = f"{state_folder}/{COMMITS}"
    ledger = try_read_parquet(spark, ledger_path)
    previous = None
    if ledger is None:
        run_id, high_water = 0, None
    else:
        last = ledger.orderBy(F.desc("run"), F.desc("attempt")).first()
        run_id, high_water = int(last["run"]) + 1, last["high_water"]
        previous = spark.read.parquet(f"{state_folder}/host_totals/run={last['run']}/attempt={last['attempt']}")

    fresh = access_lines
    if high_water is not None:
        fresh = fresh.where(F.col("line_id") > F.lit(high_water))
    if upto_line_id is not None:
        fresh = fresh.where(F.col("line_id") <= F.lit(upto_line_id))

    # Every consumed line counts under its host, an empty host included, so
    # the totals alone give the new high-water mark; the join below drops the
    # empty host, which no listing carries.
    delta = fresh.select("line_id", log_host("value").alias("hostname")).groupBy("hostname").agg(
        F.count(F.lit(1)).alias("request_count"), F.max("line_id").alias("last_line_id")
    )
    merged = delta if previous is None else previous.unionByName(delta)
    host_totals = merged.groupBy("hostname").agg(
        F.sum("request_count").cast("bigint").alias("request_count"),
        F.max("last_line_id").alias("last_line_id"),
    )
    attempt = new_attempt()
    totals_path = f"{state_folder}/host_totals/run={run_id}/attempt={attempt}"
    host_totals.write.mode("errorifexists").parquet(totals_path)
    stored = spark.read.parquet(totals_path)
    new_high_water = stored.agg(F.max("last_line_id")).first()[0]
    if new_high_water is None:
        new_high_water = high_water

    country_path = f"{state_folder}/totals/run={run_id}/attempt={attempt}"
    country_totals = sum_by_country(join_host_counts(stored, host_dimension(host_lines)))
    country_totals.write.mode("errorifexists").parquet(country_path)
    commit = spark.createDataFrame([(run_id, attempt, new_high_water)], "run long, attempt string, high_water long")
    commit.coalesce(1).write.mode("append").parquet(ledger_path)
    return spark.read.parquet(country_path)


def run_incremental_requests_by_country(spark: SparkSession, base: str, runs: int = 3) -> DataFrame:
    """Requests per country kept current over `runs` runs cut at line_id quantiles."""
    lines, lookup = read_access_lines(spark, base), read_host_lines(spark, base)
    state = work_dir(spark, "incremental_requests_by_country")
    probs = [i / runs for i in range(1, runs)]
    cuts = lines.agg(F.percentile_approx("line_id", probs, 10_000)).first()[0] if probs else []
    totals = None
    for cut in list(cuts or []) + [None]:
        totals = incremental_run(spark, lines, lookup, state, upto_line_id=cut)
    return totals


INCREMENTAL_REQUESTS_BY_COUNTRY_SQL = BASE_SQL + "SELECT country, request_count FROM country_counts"

ACCESS_LOG_INGEST_SQL = BASE_SQL + "SELECT line_id, file_name, line_no, hostname, url FROM requests"

HOST_LOOKUP_INGEST_SQL = BASE_SQL + "SELECT line_id, file_name, hostname, country FROM named"

LOOKUP_UPSERT_LATEST_SQL = BASE_SQL + """
SELECT hostname, max(country) AS country, file_name FROM (
    SELECT hostname, country, file_name,
           max(file_name) OVER (PARTITION BY hostname) AS newest
    FROM named)
WHERE file_name = newest
GROUP BY hostname, file_name
"""
