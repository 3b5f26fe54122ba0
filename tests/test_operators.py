"""Each operator on small hand-built rows, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from logatlas.functions import request_time, server_of, url_section, utc_day, utc_hour
from logatlas.operators import (
    collect_countries_by_url,
    count_by_country_url,
    count_by_host,
    filter_named_countries,
    filter_path_requests,
    format_country_list,
    join_host_counts,
    join_requests_country,
    join_url_countries,
    resolve_host_country,
    sort_by_count_desc,
    sort_by_country_then_count,
    sort_by_url,
    sum_by_country,
    top_per_group,
)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_filters(spark):
    reqs = spark.createDataFrame(
        [("a", "/x"), ("a", "//x"), ("a", "*"), ("a", "http://h/x"), ("a", None), ("b", "host:443")],
        "hostname string, url string",
    )
    assert rows(filter_path_requests(reqs)) == [("a", "//x"), ("a", "/x")]
    hosts = spark.createDataFrame([("a", "Peru"), ("b", None), ("c", "")], "hostname string, country string")
    assert rows(filter_named_countries(hosts)) == [("a", "Peru")]


def test_resolve_host_country_is_binary_max(spark):
    named = spark.createDataFrame(
        [("a", "Zimbabwe"), ("a", "Åland Islands"), ("b", "Peru"), ("b", "Peru"), ("B", "Chile")],
        "hostname string, country string",
    )
    assert rows(resolve_host_country(named)) == [("B", "Chile"), ("a", "Åland Islands"), ("b", "Peru")]


def test_counts_and_sums(spark):
    reqs = spark.createDataFrame([("a", "/x"), ("a", None), ("b", "/x"), ("a", "/x")], "hostname string, url string")
    counts = count_by_host(reqs)
    assert rows(counts) == [("a", 3), ("b", 1)]
    dim = spark.createDataFrame([("a", "Peru"), ("c", "Chile")], "hostname string, country string")
    located = join_host_counts(counts, dim)
    assert rows(located) == [("a", "Peru", 3)]
    assert rows(sum_by_country(located)) == [("Peru", 3)]
    per_request = join_requests_country(filter_path_requests(reqs), dim)
    assert rows(count_by_country_url(per_request)) == [("Peru", "/x", 2)]
    pre = spark.createDataFrame([("Peru", "/x", 2), ("Peru", "/x", 5)], "country string, url string, request_count bigint")
    assert rows(count_by_country_url(pre)) == [("Peru", "/x", 7)]


def test_many_to_many_and_country_lists(spark):
    reqs = spark.createDataFrame([("a", "/x"), ("a", "/x"), ("b", "/x"), ("c", "/y")], "hostname string, url string")
    listings = spark.createDataFrame(
        [("a", "Spain"), ("a", "Canada"), ("a", "Canada"), ("b", "Spain"), ("c", "Éire")],
        "hostname string, country string",
    )
    pairs = join_url_countries(reqs, listings)
    assert pairs.count() == 2 * 3 + 1 + 1  # every request times every listing of its host
    sets = collect_countries_by_url(pairs)
    assert sorted((r["url"], tuple(r["countries"])) for r in sets.collect()) == [
        ("/x", ("Canada", "Spain")), ("/y", ("Éire",))]
    assert rows(format_country_list(sets)) == [("/x", "Canada, Spain"), ("/y", "Éire")]


def test_sorts(spark):
    cc = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "country string, request_count bigint")
    assert [tuple(r) for r in sort_by_count_desc(cc).collect()] == [("c", 5), ("a", 2), ("b", 2)]
    uc = spark.createDataFrame(
        [("b", "/z", 1), ("a", "/y", 1), ("a", "/x", 1), ("a", "/w", 9)], "country string, url string, request_count bigint"
    )
    assert [tuple(r) for r in sort_by_country_then_count(uc).collect()] == [
        ("a", "/w", 9), ("a", "/x", 1), ("a", "/y", 1), ("b", "/z", 1)]
    ul = spark.createDataFrame([("/é", "x"), ("/z", "x"), ("/A", "x")], "url string, countries string")
    assert [r["url"] for r in sort_by_url(ul).collect()] == ["/A", "/z", "/é"]


def test_top_per_group_breaks_ties(spark):
    df = spark.createDataFrame(
        [("p", "h1", 5), ("p", "h2", 5), ("p", "h3", 1), ("q", "h4", 2)], "country string, hostname string, n bigint"
    )
    top = top_per_group(df, ["country"], [F.desc("n"), F.asc("hostname")], 2)
    assert rows(top.select("country", "rank", "hostname")) == [("p", 1, "h1"), ("p", 2, "h2"), ("q", 1, "h4")]


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [('h - - [03/Mar/2024:19:03:40 -0500] "GET / HTTP/1.1" 200 1', "/a/b?x", "web-0001/access.log-20240304"),
         ("h - - [bad time] x", "//x", "s/f"),
         ('h - - [31/Dec/2023:23:30:00 -0100] "GET / HTTP/1.1" 200 1', "/", "solo")],
        "value string, url string, file_name string",
    )
    hours = [r[0] for r in df.select(utc_hour(request_time("value"))).collect()]
    assert hours == [0, None, 0]
    out = df.select(
        utc_day(request_time("value")).cast("string").alias("day"),
        url_section("url").alias("section"),
        server_of("file_name").alias("server"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("2024-03-04", "/a", "web-0001"), (None, "/", "s"), ("2024-01-01", "/", "solo")]
