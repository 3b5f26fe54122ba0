"""Whole report jobs: raw log and lookup lines in, a tab-separated report out.

`run_report` starts a report by name (compared ignoring case) and rejects an
unknown name before any output is touched.  The report is computed once,
frozen with its positions in the shared checkpoint folder, and written from
that frozen copy: one part file per sorted range, so the part files read in
name order give the report order.  Any failing stage raises and fails the job.

Each run writes a new `run=<id>` folder under the target folder (ids sort by
time) and the newest run is the current report: a run replaces the earlier
output for every reader without deleting anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.operators.ordering import with_position
from logatlas.plans.common import listings_of, load, requests_of
from logatlas.plans.reports import countries_by_url, requests_by_country, url_counts, url_counts_by_country
from logatlas.sources.storage import COMMITS, new_attempt, work_dir
from logatlas.sources.text import read_lines, read_report_tsv, write_report_tsv

ReportBuilder = Callable[[DataFrame, DataFrame], DataFrame]

REPORTS: dict[str, ReportBuilder] = {
    "requests_by_country": requests_by_country,
    "url_counts_by_country": url_counts_by_country,
    "countries_by_url": countries_by_url,
}

URL_COUNTS_SCHEMA = "country string, url string, request_count bigint"


def report_builder(name: str) -> ReportBuilder:
    """The report called `name`, ignoring case; ValueError for an unknown name."""
    builder = REPORTS.get(name.strip().lower())
    if builder is None:
        known = ", ".join(sorted(REPORTS))
        raise ValueError(f"unknown report {name!r}; expected one of: {known}")
    return builder


def run_folder(output: str, run_id: str) -> str:
    """The folder of one run of a report under its target folder."""
    return f"{output.rstrip('/')}/run={run_id}"


def run_report(
    name: str, log_lines: DataFrame, lookup_lines: DataFrame, output: str, run_id: str | None = None
) -> DataFrame:
    """Build report `name` from line tables (a `value` column each), write it
    under `output` as tab-separated text in report order (a new `run=<id>`
    folder), and return its rows with their 1-based position."""
    builder = report_builder(name)
    requests = requests_of(log_lines.select("value"))
    listings = listings_of(lookup_lines.select("value"))
    rows = with_position(builder(requests, listings))
    run_id = run_id or new_attempt()
    write_report_tsv(rows.drop("position"), run_folder(output, run_id))
    finished = rows.sparkSession.createDataFrame([(run_id,)], "run string")
    finished.coalesce(1).write.mode("append").parquet(f"{output.rstrip('/')}/{COMMITS}")
    return rows


def run_report_files(
    spark: SparkSession, name: str, log_path: str, lookup_path: str, output: str, run_id: str | None = None
) -> DataFrame:
    """`run_report` over text files: the log and the lookup, one record per line."""
    report_builder(name)  # reject an unknown name before reading anything
    return run_report(name, read_lines(spark, log_path), read_lines(spark, lookup_path), output, run_id)


def read_current_report(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Rows of the newest finished run under a report's target folder, typed by
    `schema`.  The ledger of runs names it, so no other run is read."""
    newest = spark.read.parquet(f"{output.rstrip('/')}/{COMMITS}").agg(F.max("run")).first()[0]
    return read_report_tsv(spark, run_folder(output, newest), schema)


def _run_job(name: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        lines, lookup = load(spark, base)
        return run_report(name, lines, lookup, work_dir(spark, name))

    run.__doc__ = f"Report {name} from the landing tables under `base`, written as TSV."
    return run


run_requests_by_country_job = _run_job("requests_by_country")
run_url_counts_by_country_job = _run_job("url_counts_by_country")
run_countries_by_url_job = _run_job("countries_by_url")


def report_tsv_readback(requests: DataFrame, listings: DataFrame, folder: str) -> DataFrame:
    """Write the (country, url, request_count) report as TSV to `folder` and read
    it back with a fixed schema; a malformed line fails the read."""
    write_report_tsv(url_counts(requests, listings), folder)
    return read_report_tsv(requests.sparkSession, folder, URL_COUNTS_SCHEMA)


def run_report_tsv_readback(spark: SparkSession, base: str) -> DataFrame:
    """Round trip of the per-country-and-URL counts through tab-separated text."""
    lines, lookup = load(spark, base)
    folder = work_dir(spark, "url_counts_tsv")
    return report_tsv_readback(requests_of(lines), listings_of(lookup), folder)
