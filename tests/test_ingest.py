"""Ingest with quarantine, the lookup upsert and incremental runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logatlas.plans import ingest, reports
from logatlas.plans.common import listings_of, load, requests_of
from logatlas.plans.jobs import read_current_report, report_tsv_readback, run_report
from logatlas.plans.stages import run_scan_report_tsv
from logatlas.sources.text import read_report_tsv
from tests.conftest import access_table, host_table, log_line


def test_access_ingest_splits_one_scan(spark, tmp_folder):
    # Made-up lines: a good one, a short one, one with an empty host, an empty one.
    lines = access_table(spark, [log_line("a", "/x"), "b - -", " c - - x y z w", ""])
    out = f"{tmp_folder}/requests"
    ingest.ingest_access_log(lines, out)
    req = sorted((r["line_id"], r["hostname"], r["url"]) for r in ingest.read_ingested_requests(spark, out).collect())
    assert req == [(1, "a", "/x"), (2, "b", None)]
    q = sorted((r["line_id"], r["reason"]) for r in ingest.read_access_quarantine(spark, out).collect())
    assert q == [(2, "short_line"), (3, "empty_host"), (4, "empty_host")]


def test_lookup_ingest_quarantine_reasons(spark, tmp_folder):
    lookup = host_table(spark, ["a,Canada", "", "nocomma", ",Spain", "b, ", "c,Peru,src=x"])
    out = f"{tmp_folder}/hosts"
    ingest.ingest_host_lookup(lookup, out)
    hosts = sorted((r["hostname"], r["country"]) for r in ingest.read_ingested_hosts(spark, out).collect())
    assert hosts == [("a", "Canada"), ("c", "Peru")]
    q = sorted((r["line_id"], r["reason"]) for r in ingest.read_lookup_quarantine(spark, out).collect())
    assert q == [(2, "empty_line"), (3, "no_comma"), (4, "empty_hostname"), (5, "blank_country")]


def test_lookup_upsert_newest_file_wins_and_reapply_is_noop(spark):
    first = host_table(spark, ["a,Spain", "b,Peru", "a,Chile"], file_name="lookup/hosts-20240101.csv")
    second = host_table(spark, ["a,Canada", "c,Fiji"], file_name="lookup/hosts-20240108.csv", start_id=10)
    step1 = ingest.merge_lookup(None, first)
    step2 = ingest.merge_lookup(step1, second)
    expected = [("a", "Canada", "lookup/hosts-20240108.csv"), ("b", "Peru", "lookup/hosts-20240101.csv"),
                ("c", "Fiji", "lookup/hosts-20240108.csv")]
    assert sorted(tuple(r) for r in step2.collect()) == expected
    again = ingest.merge_lookup(ingest.merge_lookup(step2, first), second)
    assert sorted(tuple(r) for r in again.collect()) == expected
    at_once = ingest.merge_lookup(None, second.unionByName(first))
    assert sorted(tuple(r) for r in at_once.collect()) == expected


def test_incremental_runs_cut_anywhere_count_each_row_once(spark, data_dir, tmp_folder):
    lines, lookup = load(spark, f"{data_dir}/sf0.001")
    expected = sorted(tuple(r) for r in reports.country_counts(requests_of(lines), listings_of(lookup)).collect())
    ids = sorted(r[0] for r in lines.select("line_id").collect())
    for cut in (ids[10], ids[500], ids[501], ids[-2]):
        ingest.incremental_run(spark, lines, lookup, tmp_folder, upto_line_id=cut)
    # A run that dies after writing its totals but before committing ...
    partial = spark.read.parquet(f"{tmp_folder}/host_totals/run=0").drop("attempt")
    runs = spark.read.parquet(f"{tmp_folder}/_commits").count()
    partial.write.parquet(f"{tmp_folder}/host_totals/run={runs}/attempt=9-dead")
    # ... is redone by the next run under the same id; its attempt is never read.
    totals = ingest.incremental_run(spark, lines, lookup, tmp_folder)
    assert sorted(tuple(r) for r in totals.collect()) == expected
    again = ingest.incremental_run(spark, lines, lookup, tmp_folder)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_incremental_picks_up_new_lines(spark, tmp_folder):
    lookup = host_table(spark, ["a,Canada", "b,Peru"])
    first = access_table(spark, [log_line("a", "/x"), log_line("b", "/y")])
    ingest.incremental_run(spark, first, lookup, tmp_folder)
    more = first.unionByName(access_table(spark, [log_line("a", "/z")], start_id=3))
    totals = ingest.incremental_run(spark, more, lookup, tmp_folder)
    assert sorted(tuple(r) for r in totals.collect()) == [("Canada", 2), ("Peru", 1)]
    assert spark.read.parquet(f"{tmp_folder}/_commits").agg(F.max("high_water")).first()[0] == 3


def test_ingested_requests_prune_by_log_day(spark, tmp_folder):
    from pyspark.sql import functions as F

    first = access_table(spark, [log_line("a", "/x")], file_name="web-01/access.log-20240304")
    second = access_table(spark, [log_line("b", "/y")], file_name="web-01/access.log-20240305", start_id=2)
    out = f"{tmp_folder}/requests"
    ingest.ingest_access_log(first.unionByName(second), out)
    day = spark.read.parquet(out).where(F.col("log_day") == "2024-03-05")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "log_day" in plan
    assert [r["hostname"] for r in day.collect()] == ["b"]


URLS = ["/a\tb", "/a\t\tb\tc", "/a\rb", "/a\\tb", "/a\\\tb\\", "/a\\\\nb", "/plain"]
COUNTRIES = ["Nor\tway", "Nor\\way", "Nor\\tway"]


def odd_tables(spark):
    """Made-up requests and listings whose URLs and countries hold tabs, returns and backslashes."""
    log = access_table(spark, [log_line(f"h{n}", url) for url in URLS for n in range(len(COUNTRIES))])
    return log, host_table(spark, [f"h{n},{country}" for n, country in enumerate(COUNTRIES)])


def test_tabs_returns_and_backslashes_survive_the_tsv_round_trip(spark, tmp_folder):
    log, lookup = odd_tables(spark)
    back = report_tsv_readback(requests_of(log), listings_of(lookup), f"{tmp_folder}/tsv")
    assert sorted(tuple(r) for r in back.collect()) == sorted((country, url, 1) for url in URLS for country in COUNTRIES)


def test_reports_of_odd_urls_are_read_back(spark, tmp_folder):
    log, lookup = odd_tables(spark)
    log.write.parquet(f"{tmp_folder}/access_lines.parquet")
    lookup.write.parquet(f"{tmp_folder}/host_lines.parquet")
    expected = sorted((url, ", ".join(sorted(COUNTRIES))) for url in URLS)
    assert sorted(tuple(r) for r in run_scan_report_tsv(spark, tmp_folder).collect()) == expected
    run_report("countries_by_url", log, lookup, f"{tmp_folder}/out")
    found = read_current_report(spark, f"{tmp_folder}/out", "url string, countries string").collect()
    assert [tuple(r) for r in found] == expected


def test_lines_with_missing_fields_fail_the_read(spark, tmp_folder):
    spark.createDataFrame([("Norway\t1",)], "value string").write.text(f"{tmp_folder}/short")
    with pytest.raises(Exception, match="malformed report line"):
        read_report_tsv(spark, f"{tmp_folder}/short", "country string, url string, request_count bigint").count()
