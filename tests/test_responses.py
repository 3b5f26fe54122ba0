"""Answers, visits, relabelled traffic, the request table and publication, on
small made-up logs with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from logatlas.plans import pseudonyms, request_table, responses
from logatlas.plans.common import listings_of, requests_of
from logatlas.plans.reports import country_counts
from tests.conftest import access_table, host_table, log_line


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def requests(spark, values):
    return requests_of(access_table(spark, values), keep=["line_id", "file_name", "value"])


def test_status_classes_leave_out_odd_lines(spark):
    line = log_line("a", "/", "01/Jan/2024:23:30:00 -0100")
    values = [line, line.replace(" 200 ", " 404 "), line.replace(" 200 ", " 199 "), line.replace(" 200 ", " 20x "),
              line.replace("Jan", "Foo"), "a  " + line[2:], "short", ""]
    day = dt.date(2024, 1, 2)
    assert rows(responses.status_class_by_server_day(requests(spark, values))) == [
        ("web-01", day, "2xx", 1), ("web-01", day, "4xx", 1)]


def test_bytes_served_and_unknown_sizes(spark):
    line = log_line("a", "/")
    values = [line, line + "\r", line[:-2] + "-", line.replace("a ", "b ", 1)[:-2] + "-", line.replace("a ", "c ", 1)]
    listings = listings_of(host_table(spark, ["a,Norway", "a,Norway", "b,Peru"]))
    assert rows(responses.bytes_served_by_country(requests(spark, values), listings)) == [("Norway", 20, 1), ("Peru", None, 1)]


def test_broken_links_read_the_referrer(spark):
    dead = log_line("a", "/x").replace(" 200 10", ' 404 10 "http://s/p q" "agent" "x"')
    values = [dead, dead, dead.replace("a ", "b ", 1), dead.replace("http://s/p q", "-"), dead.replace("404", "200"),
              log_line("a", "/x").replace(" 200 ", " 404 ")]
    assert rows(responses.broken_links(requests(spark, values))) == [("/x", "http://s/p q", 3, 2)]


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    at = lambda time, target: log_line("a", target, f"01/Jan/2024:{time} +0000")
    values = [at("00:30:00", "/second"), at("00:00:00", "/first"), at("01:00:00", "*"), at("01:30:01", "*")]
    time = lambda h, m, s=0: dt.datetime(2024, 1, 1, h, m, s)
    visits = responses.host_visits(requests(spark, values)).selectExpr(
        "hostname", "cast(started_at as timestamp_ntz)", "cast(ended_at as timestamp_ntz)", "request_count", "entry_url", "exit_url")
    assert rows(visits) == [
        ("a", time(0, 0), time(1, 0), 3, "/first", "/second"), ("a", time(1, 30, 1), time(1, 30, 1), 1, None, None)]


def test_relabelled_traffic_uses_the_label_of_the_day(spark):
    values = [log_line("a", "/", f"0{day}/Jan/2024:12:00:00 +0000") for day in (1, 2, 3, 4)]
    lookup = host_table(spark, ["a,Norway"], "lookup/hosts-20240102.csv").unionByName(
        host_table(spark, ["a,Peru", "a,Chile"], "lookup/hosts-20240104.csv")).unionByName(
        host_table(spark, ["a,Zambia"], "lookup/hosts.csv"))
    moved = responses.relabelled_traffic(requests(spark, values), listings_of(lookup, keep=["file_name"]))
    assert rows(moved) == sorted([(None, "Peru", 1), ("Norway", "Peru", 2), ("Peru", "Peru", 1)], key=repr)


def test_request_table_is_the_same_however_lines_are_cut_into_loads(spark, tmp_folder):
    line = log_line("a", "/x", "02/Jan/2024:00:30:00 +0100")
    lines = access_table(spark, [line, "a short", "", line.replace("Jan", "Foo")])
    again = access_table(spark, [line, line, line, line, line], start_id=11)  # the fifth is new
    whole, parts = f"{tmp_folder}/whole", f"{tmp_folder}/parts"
    request_table.load_requests(lines.unionByName(again), whole)
    for delivery in (lines, lines, again, again):
        request_table.load_requests(delivery, parts)
    for table in (whole, parts):
        found = request_table.read_requests(spark, table)
        assert rows(found.select("day", "line_no", "method", "url", "status", "size", "agent")) == [
            (dt.date(2024, 1, 1), 1, "GET", "/x", 200, 10, None), (dt.date(2024, 1, 1), 5, "GET", "/x", 200, 10, None)]
        assert rows(request_table.read_unusable_lines(spark, table)) == [(2, "short_line"), (3, "empty_host"), (4, "no_time")]


def test_published_log_hides_hosts_and_users_and_keeps_the_reports(spark, tmp_folder):
    # Hosts and users are made up for the test.
    tail = '[01/Jan/2024:00:00:00 +0000] "GET /[x HTTP/1.1" 200 10'
    values = [f"a.example - alice {tail}", f"a.example  bob smith {tail}", f"A.example - - {tail}", "b.example carol", " x", "b.example"]
    lines, lookup = access_table(spark, values), host_table(spark, ["a.example, Norway ,x", "b.example,Peru", "c,", ",d"])
    pseudonyms.publish_log(lines, lookup, f"{tmp_folder}/out", b"key")
    log, hosts = (spark.read.parquet(f"{tmp_folder}/out/{t}.parquet") for t in ("access_lines", "host_lines"))
    new = [r.value for r in log.orderBy("line_id").collect()]
    a, b = new[0].split(" ")[0], new[5]
    assert new == [f"{a} - - {tail}", f"{a} - - - {tail}", new[2], f"{b} -", "", b]
    assert len({a, b, new[2].split(" ")[0], "a.example", "b.example"}) == 5
    count = lambda log, hosts: rows(country_counts(requests_of(log), listings_of(hosts)))
    assert count(log, hosts) == count(lines, lookup) == [("Norway", 2), ("Peru", 2)]
    other = pseudonyms.pseudonymise_log(lines, b"other key")
    assert not {r.value for r in other.collect()} & set(new) - {""}
    assert "key" not in pseudonyms.pseudonymise_log(lines, b"key")._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise_log(lines, b"")
