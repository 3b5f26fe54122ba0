"""Data-quality and analytic jobs on one small made-up log, with expected rows
written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from logatlas.plans import analytics, diagnostics
from logatlas.plans.common import host_dimension, listings_of, requests_of
from tests.conftest import FILE, access_table, host_table, log_line

OTHER_FILE, OPEN_FILE = "web-02/access.log-20240101", "web-02/access.log-20240102"

# Host a is listed twice, A only in the other case, c not at all.
LOG = [
    log_line("a", "/x/1"),
    log_line("a", "/x/1"),
    log_line("a", "/y"),
    log_line("A", "/x/1"),
    log_line("b", "*", "01/Foo/2024:00:00:00 +0000"),
    log_line("b", "/y"),
    log_line("c", "/x/1"),
    log_line("b", "/y?q", "01/Jan/2024:23:30:00 -0100"),
    "",
    "short",
    " " + log_line("a", "/x/1"),
]
LOOKUP = ["a,Norway", "a,Peru", "b,Norway", "d,Chile", "e,Chile", "f,"]
FIRST, SECOND = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def log(spark):
    return requests_of(access_table(spark, LOG), keep=["file_name", "value"]).cache()


@pytest.fixture(scope="module")
def listings(spark):
    return listings_of(host_table(spark, LOOKUP)).cache()


@pytest.mark.parametrize(("job", "expected"), [
    (diagnostics.unlisted_host_requests, [("A", 1), ("c", 1), ("short", 1)]),
    (diagnostics.host_case_variants, [("A", 1)]),
    (analytics.top_urls_per_country, [
        ("Norway", 1, "/y", 1), ("Norway", 2, "/y?q", 1), ("Peru", 1, "/x/1", 2), ("Peru", 2, "/y", 1)]),
    (analytics.distinct_countries_per_url, [("/x/1", 2), ("/y", 2), ("/y?q", 1)]),
    (analytics.single_country_urls, [("/y?q", "Norway")]),
    (analytics.country_pair_overlap, [("Norway", "Peru", 2)]),
    (analytics.country_request_share, [("Norway", 3, 0.5), ("Peru", 3, 0.5)]),
    (analytics.host_url_fanout, [("a", "Peru", 3, 2), ("b", "Norway", 2, 2)]),
    (analytics.daily_requests_by_country, [(FIRST, "Norway", 1), (FIRST, "Peru", 3), (SECOND, "Norway", 1)]),
    (analytics.section_requests_by_country, [("Norway", "/y", 2), ("Peru", "/x", 2), ("Peru", "/y", 1)]),
    (analytics.busiest_hosts_per_country, [("Norway", 1, "b", 3), ("Peru", 1, "a", 3)]),
    (analytics.requests_by_server_country, [("web-01", "Norway", 3), ("web-01", "Peru", 3)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_over_log_and_lookup(log, listings, job, expected):
    assert rows(job(log, listings)) == expected


def test_jobs_over_the_resolved_lookup(spark, log):
    hosts = host_dimension(host_table(spark, LOOKUP))
    assert rows(diagnostics.lookup_coverage(log, hosts)) == [(9, 6, 6 / 9)]
    assert rows(diagnostics.report_consistency_check(log, hosts)) == [("Norway", 3, 2, True), ("Peru", 3, 3, True)]
    assert rows(diagnostics.hosts_per_country(hosts)) == [("Chile", 2), ("Norway", 1), ("Peru", 1)]


def test_jobs_over_one_table(spark, log, listings):
    assert rows(diagnostics.conflicting_host_labels(listings)) == [("a", ["Norway", "Peru"], "Peru")]
    assert rows(diagnostics.non_path_targets(log)) == [("*", 1)]
    assert rows(diagnostics.url_request_counts(log)) == [("/x/1", 4), ("/y", 2), ("/y?q", 1)]
    assert rows(diagnostics.malformed_log_lines(access_table(spark, LOG))) == [
        (10, FILE, 10, "short_line"), (11, FILE, 11, "empty_host"), (9, FILE, 9, "empty_host")]


def test_lines_are_late_after_more_than_an_hour(spark):
    # The lines arrive at midnight UTC and one, two and three seconds later.
    hour_before = log_line("a", "/", "31/Dec/2023:23:00:00 +0000")
    values = [hour_before, hour_before, "a - - [no time] x", log_line("a", "/", "01/Jan/2024:00:30:00 +0100")]
    lines = access_table(spark, values).unionByName(access_table(spark, ["short"], OTHER_FILE))
    assert rows(diagnostics.late_arrival_profile(lines)) == [(FILE, 3, 1, 3601)]


@pytest.fixture(scope="module")
def deliveries(spark):
    """Two equal lines of which the first comes twice, and lines of two more files."""
    line = log_line("a", "/")
    return (
        access_table(spark, [line, line])
        .unionByName(access_table(spark, [line], start_id=3))
        .unionByName(access_table(spark, [line], OTHER_FILE, start_id=4))
        .unionByName(access_table(spark, [line], OPEN_FILE, start_id=5)))


@pytest.fixture(scope="module")
def registered(spark):
    closed = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(FILE, closed), (OPEN_FILE, None), ("web-03/access.log-20240101", None)], "file_name string, closed_at timestamp")


def test_delivered_and_registered_files(deliveries, registered):
    assert rows(diagnostics.log_manifest_reconcile(deliveries, registered)) == [
        (FILE, 3, 2, True, True), (OTHER_FILE, 1, 1, False, False), (OPEN_FILE, 1, 1, True, False),
        ("web-03/access.log-20240101", 0, 0, True, False)]


def test_redelivered_and_unclosed_lines(deliveries, registered, listings):
    requests = requests_of(deliveries, keep=["file_name", "line_no"])
    assert rows(analytics.deduplicated_requests_by_country(requests, listings)) == [("Peru", 4)]
    assert rows(analytics.closed_file_requests_by_country(requests, listings, registered)) == [("Peru", 3)]
