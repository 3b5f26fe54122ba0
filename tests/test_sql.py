"""Each query against its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from logatlas.plans import (
    accounts,
    analytics,
    diagnostics,
    ingest,
    jobs,
    reports,
    request_table,
    responses,
    revisions,
    site,
    sketches,
    stages,
)
from logatlas.streaming import jobs as streaming

PAIRS = {
    "account_country_switches": (accounts.run_account_country_switches, accounts.ACCOUNT_COUNTRY_SWITCHES_SQL),
    "daily_report_revisions": (revisions.run_daily_report_revisions, revisions.DAILY_REPORT_REVISIONS_SQL),
    "error_bursts": (site.run_error_bursts, site.ERROR_BURSTS_SQL),
    "daily_request_table_load": (request_table.run_daily_request_table_load, request_table.DAILY_REQUEST_TABLE_LOAD_SQL),
    "status_class_by_server_day": (responses.run_status_class_by_server_day, responses.STATUS_CLASS_BY_SERVER_DAY_SQL),
    "bytes_served_by_country": (responses.run_bytes_served_by_country, responses.BYTES_SERVED_BY_COUNTRY_SQL),
    "country_hour_profile": (responses.run_country_hour_profile, responses.COUNTRY_HOUR_PROFILE_SQL),
    "broken_links": (responses.run_broken_links, responses.BROKEN_LINKS_SQL),
    "host_visits": (responses.run_host_visits, responses.HOST_VISITS_SQL),
    "relabelled_traffic": (responses.run_relabelled_traffic, responses.RELABELLED_TRAFFIC_SQL),
    "requests_by_country": (reports.run_requests_by_country, reports.REQUESTS_BY_COUNTRY_SQL),
    "url_counts_by_country": (reports.run_url_counts_by_country, reports.URL_COUNTS_BY_COUNTRY_SQL),
    "countries_by_url": (reports.run_countries_by_url, reports.COUNTRIES_BY_URL_SQL),
    "scan_access_log": (stages.run_scan_access_log, stages.SCAN_ACCESS_LOG_SQL),
    "scan_host_country": (stages.run_scan_host_country, stages.SCAN_HOST_COUNTRY_SQL),
    "filter_path_requests": (stages.run_filter_path_requests, stages.FILTER_PATH_REQUESTS_SQL),
    "filter_named_countries": (stages.run_filter_named_countries, stages.FILTER_NAMED_COUNTRIES_SQL),
    "resolve_host_country": (stages.run_resolve_host_country, stages.RESOLVE_HOST_COUNTRY_SQL),
    "count_by_host": (stages.run_count_by_host, stages.COUNT_BY_HOST_SQL),
    "join_host_counts": (stages.run_join_host_counts, stages.JOIN_HOST_COUNTS_SQL),
    "sum_by_country": (stages.run_sum_by_country, stages.SUM_BY_COUNTRY_SQL),
    "join_requests_country": (stages.run_join_requests_country, stages.JOIN_REQUESTS_COUNTRY_SQL),
    "count_by_country_url": (stages.run_count_by_country_url, stages.COUNT_BY_COUNTRY_URL_SQL),
    "join_url_countries": (stages.run_join_url_countries, stages.JOIN_URL_COUNTRIES_SQL),
    "collect_countries_by_url": (stages.run_collect_countries_by_url, stages.COLLECT_COUNTRIES_BY_URL_SQL),
    "format_country_list": (stages.run_format_country_list, stages.FORMAT_COUNTRY_LIST_SQL),
    "sort_by_count_desc": (stages.run_sort_by_count_desc, stages.SORT_BY_COUNT_DESC_SQL),
    "sort_by_country_then_count": (stages.run_sort_by_country_then_count, stages.SORT_BY_COUNTRY_THEN_COUNT_SQL),
    "sort_by_url": (stages.run_sort_by_url, stages.SORT_BY_URL_SQL),
    "sink_report_tsv": (stages.run_sink_report_tsv, stages.SINK_REPORT_TSV_SQL),
    "scan_report_tsv": (stages.run_scan_report_tsv, stages.SCAN_REPORT_TSV_SQL),
    "unlisted_host_requests": (diagnostics.run_unlisted_host_requests, diagnostics.UNLISTED_HOST_REQUESTS_SQL),
    "conflicting_host_labels": (diagnostics.run_conflicting_host_labels, diagnostics.CONFLICTING_HOST_LABELS_SQL),
    "non_path_targets": (diagnostics.run_non_path_targets, diagnostics.NON_PATH_TARGETS_SQL),
    "malformed_log_lines": (diagnostics.run_malformed_log_lines, diagnostics.MALFORMED_LOG_LINES_SQL),
    "lookup_coverage": (diagnostics.run_lookup_coverage, diagnostics.LOOKUP_COVERAGE_SQL),
    "report_consistency_check": (diagnostics.run_report_consistency_check, diagnostics.REPORT_CONSISTENCY_CHECK_SQL),
    "host_case_variants": (diagnostics.run_host_case_variants, diagnostics.HOST_CASE_VARIANTS_SQL),
    "late_arrival_profile": (diagnostics.run_late_arrival_profile, diagnostics.LATE_ARRIVAL_PROFILE_SQL),
    "hosts_per_country": (diagnostics.run_hosts_per_country, diagnostics.HOSTS_PER_COUNTRY_SQL),
    "log_manifest_reconcile": (diagnostics.run_log_manifest_reconcile, diagnostics.LOG_MANIFEST_RECONCILE_SQL),
    "url_request_counts": (diagnostics.run_url_request_counts, diagnostics.URL_REQUEST_COUNTS_SQL),
    "top_urls_per_country": (analytics.run_top_urls_per_country, analytics.TOP_URLS_PER_COUNTRY_SQL),
    "distinct_countries_per_url": (analytics.run_distinct_countries_per_url, analytics.DISTINCT_COUNTRIES_PER_URL_SQL),
    "single_country_urls": (analytics.run_single_country_urls, analytics.SINGLE_COUNTRY_URLS_SQL),
    "country_pair_overlap": (analytics.run_country_pair_overlap, analytics.COUNTRY_PAIR_OVERLAP_SQL),
    "country_request_share": (analytics.run_country_request_share, analytics.COUNTRY_REQUEST_SHARE_SQL),
    "host_url_fanout": (analytics.run_host_url_fanout, analytics.HOST_URL_FANOUT_SQL),
    "daily_requests_by_country": (analytics.run_daily_requests_by_country, analytics.DAILY_REQUESTS_BY_COUNTRY_SQL),
    "section_requests_by_country": (analytics.run_section_requests_by_country, analytics.SECTION_REQUESTS_BY_COUNTRY_SQL),
    "busiest_hosts_per_country": (analytics.run_busiest_hosts_per_country, analytics.BUSIEST_HOSTS_PER_COUNTRY_SQL),
    "requests_by_server_country": (analytics.run_requests_by_server_country, analytics.REQUESTS_BY_SERVER_COUNTRY_SQL),
    "deduplicated_requests_by_country": (
        analytics.run_deduplicated_requests_by_country, analytics.DEDUPLICATED_REQUESTS_BY_COUNTRY_SQL),
    "closed_file_requests_by_country": (
        analytics.run_closed_file_requests_by_country, analytics.CLOSED_FILE_REQUESTS_BY_COUNTRY_SQL),
    "requests_by_country_job": (jobs.run_requests_by_country_job, reports.REQUESTS_BY_COUNTRY_SQL),
    "url_counts_by_country_job": (jobs.run_url_counts_by_country_job, reports.URL_COUNTS_BY_COUNTRY_SQL),
    "countries_by_url_job": (jobs.run_countries_by_url_job, reports.COUNTRIES_BY_URL_SQL),
    "report_tsv_readback": (jobs.run_report_tsv_readback, stages.COUNT_BY_COUNTRY_URL_SQL),
    "access_log_ingest": (ingest.run_access_log_ingest, ingest.ACCESS_LOG_INGEST_SQL),
    "host_lookup_ingest": (ingest.run_host_lookup_ingest, ingest.HOST_LOOKUP_INGEST_SQL),
    "lookup_upsert_latest": (ingest.run_lookup_upsert_latest, ingest.LOOKUP_UPSERT_LATEST_SQL),
    "incremental_requests_by_country": (
        ingest.run_incremental_requests_by_country, ingest.INCREMENTAL_REQUESTS_BY_COUNTRY_SQL),
    "heavy_hitter_urls": (sketches.run_heavy_hitter_urls, sketches.HEAVY_HITTER_URLS_SQL),
    "streaming_requests_by_country": (
        streaming.run_streaming_requests_by_country, streaming.STREAMING_REQUESTS_BY_COUNTRY_SQL),
    "streaming_url_counts_by_country": (
        streaming.run_streaming_url_counts_by_country, streaming.STREAMING_URL_COUNTS_BY_COUNTRY_SQL),
    "streaming_countries_by_url": (
        streaming.run_streaming_countries_by_url, streaming.STREAMING_COUNTRIES_BY_URL_SQL),
    "streaming_dedup_redeliveries": (
        streaming.run_streaming_dedup_redeliveries, streaming.STREAMING_DEDUP_REDELIVERIES_SQL),
    "streaming_first_seen_urls": (
        streaming.run_streaming_first_seen_urls, streaming.STREAMING_FIRST_SEEN_URLS_SQL),
    "streaming_malformed_quarantine": (
        streaming.run_streaming_malformed_quarantine, streaming.STREAMING_MALFORMED_QUARANTINE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("access_lines", "host_lines", "log_files", "edge_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    run, sql = PAIRS[name]
    df = run(spark, folder)
    got = Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    columns, want = duck_rows(folder, sql)
    assert df.columns == columns
    assert got == want


ODD_SET = [
    "requests_by_country", "url_counts_by_country", "countries_by_url", "join_requests_country",
    "join_url_countries", "resolve_host_country", "deduplicated_requests_by_country", "lookup_upsert_latest",
    "streaming_dedup_redeliveries", "log_manifest_reconcile", "bytes_served_by_country", "broken_links", "host_visits", "relabelled_traffic",
    "daily_request_table_load", "account_country_switches", "daily_report_revisions",
]


@pytest.mark.parametrize("name", ODD_SET)
def test_query_matches_sql_on_odd_tables(spark, data_dir, name):
    import os

    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale factors")
    run, sql = PAIRS[name]
    df = run(spark, folder)
    got = Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    columns, want = duck_rows(folder, sql)
    assert df.columns == columns
    assert got == want
