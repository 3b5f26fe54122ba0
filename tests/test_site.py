"""Outages, page templates, page ranks and returning hosts against plain Python,
on made-up logs and on the sf0.001 tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from logatlas.plans import site
from logatlas.plans.common import requests_of
from logatlas.sources.tables import read_access_lines
from tests.conftest import access_table, log_line


def requests(spark, values):
    return requests_of(access_table(spark, values), keep=["file_name", "value"])


def test_an_outage_stands_out_and_a_nightly_restart_does_not(spark):
    # Made up: ten days with a restart at 03:00, and one bad hour on the sixth day.
    values = []
    for day in range(1, 11):
        for hour in (3, 12):
            failed = 15 if hour == 3 or day == 6 else 0
            line = log_line("a", "/", f"{day:02}/Jan/2024:{hour:02}:10:00 +0000")
            values += [line] * (20 - failed) + [line.replace(" 200 ", " 503 ")] * failed
    found = site.error_bursts(requests(spark, values)).selectExpr("*", "unix_seconds(hour) AS seconds").collect()
    noon = int(dt.datetime(2024, 1, 6, 12, tzinfo=dt.timezone.utc).timestamp())
    assert [(r.server, r.seconds, r.response_count, r.error_count, r.error_share, r.usual_share) for r in found] == [
        ("web-01", noon, 20, 15, 0.75, 0.0)]


def plain_templates(urls, parts):
    paths = Counter(u.split("?")[0] for u in urls)
    total, rows = sum(paths.values()), [(n, p.split("/")[1:], "") for p, n in paths.items()]
    for level in range(max((len(r[1]) for r in rows), default=0)):
        held = Counter()
        for n, segments, template in rows:
            if level < len(segments):
                held[template, segments[level]] += n
        rows = [(n, s, t if level >= len(s) else t + "/" + (s[level] if held[t, s[level]] * parts >= total else "*")) for n, s, t in rows]
    return {(t, sum(r[2] == t for r in rows), sum(r[0] for r in rows if r[2] == t)) for t in {r[2] for r in rows}}


@pytest.mark.parametrize("parts", [1, 4, 1000])
def test_identifiers_fold_into_templates(spark, parts):
    urls = [f"/item/{n}/edit" for n in range(30)] + [f"/item/{n}?q={n}" for n in range(9)] + ["/", "//", "/item/", "/*/x", "/a?b/c", "/a/"] * 3
    urls += ["/deep" + "/x" * 6, "?", "*"]
    found = site.url_templates(requests(spark, [log_line("a", u) for u in urls]), parts).collect()
    assert set(map(tuple, found)) == plain_templates([u for u in urls if u.startswith("/")], parts)


def dense_ranks(links):
    pages = sorted({p for source, url, _ in links for p in (source, url)})
    place, weights = {p: n for n, p in enumerate(pages)}, np.zeros((len(pages), len(pages)))
    for source, url, n in links:
        weights[place[url], place[source]] += n
    sent = weights.sum(axis=0)
    moves = np.where(sent > 0, weights / np.where(sent > 0, sent, 1), 1 / len(pages))
    ranks = np.linalg.solve(np.eye(len(pages)) - 0.85 * moves, np.full(len(pages), 0.15 / len(pages)))
    return {p: (int(weights[place[p]].sum()), ranks[place[p]]) for p in pages}


def check_ranks(found, links):
    expected = dense_ranks(links)
    assert {r.url: r.link_requests for r in found} == {p: n for p, (n, _) in expected.items()}
    assert all(abs(r["rank"] / expected[r.url][1] - 1) < 1e-3 for r in found)
    assert abs(sum(r["rank"] for r in found) - 1) < 1e-3


def test_page_ranks_equal_the_dense_solution(spark):
    links = [("/a", "/b", 5), ("/b", "/a", 1), ("/b", "/end", 9), ("/c", "/c", 2), ("/c", "/a", 1), ("/d", "/end", 1)]
    table = spark.createDataFrame(links, "source string, url string, n bigint")
    check_ranks(site.page_link_rank(table).collect(), links)
    assert site.page_link_rank(table.limit(0)).collect() == []


def test_rank_rounds_store_no_urls(spark, monkeypatch):
    columns = []

    def write(rows, label, stored=site.stored):
        columns.extend(rows.columns if label == "ranks" else [])
        return stored(rows, label)

    monkeypatch.setattr(site, "stored", write)
    site.page_link_rank(spark.createDataFrame([("/a", "/b", 1), ("/b", "/a", 1)], "source string, url string, n bigint"))
    assert "rank" in columns and "url" not in columns


def test_page_ranks_of_a_log(spark, data_dir):
    links = site.page_links(requests_of(read_access_lines(spark, f"{data_dir}/sf0.001"), keep=["value"]))
    check_ranks(site.page_link_rank(links).collect(), [tuple(r) for r in links.collect()])


def test_links_come_from_pages_of_the_site(spark):
    line = lambda referrer: f'{log_line("a", "/x")} "{referrer}" "agent"'
    values = [line(f"{site.SITE_ADDRESS}/p q"), line(f"{site.SITE_ADDRESS}/x"), line("http://elsewhere/p"), line(site.SITE_ADDRESS), line("-")]
    assert {tuple(r) for r in site.page_links(requests(spark, values)).collect()} == {("/p q", "/x", 1), ("/x", "/x", 1)}


def test_returning_hosts_are_close_to_exact_counts(spark):
    days = {1: range(0, 3000), 2: range(2000, 6000), 3: range(9000, 9010), 20: range(0, 6000, 2)}
    values = [log_line(f"h{n}", "/", f"{day:02}/Jan/2024:12:00:00 +0000") for day, hosts in days.items() for n in hosts]
    found = {(r.first_day.day, r.second_day.day): r.hosts for r in site.returning_hosts(requests(spark, values + values[:50])).collect()}
    assert set(found) == set(combinations(days, 2))
    for (a, b), hosts in found.items():
        assert abs(hosts - len(set(days[a]) & set(days[b]))) <= 0.03 * len(set(days[a]) | set(days[b]))
