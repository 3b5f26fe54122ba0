"""Approximate answers within their bounds; the classifier's held-out quality."""

from __future__ import annotations

import duckdb
import pytest

from logatlas.plans import models, sketches
from logatlas.plans.common import listings_of, load, requests_of


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines, lookup = load(spark, folder)
    con = duckdb.connect()
    for t in ("access_lines", "host_lines", "log_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return lines, lookup, con


def _exact(con, sql):
    return dict(con.execute(sql).fetchall())


def test_distinct_counts_within_five_percent(tables):
    lines, lookup, con = tables
    hosts = sketches.approx_distinct_hosts_by_country(requests_of(lines), listings_of(lookup))
    exact = _exact(con, sketches.DISTINCT_HOSTS_BY_COUNTRY_SQL)
    got = {r["country"]: r["hosts"] for r in hosts.collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    urls = sketches.approx_distinct_urls_by_country(requests_of(lines), listings_of(lookup))
    exact = _exact(con, sketches.DISTINCT_URLS_BY_COUNTRY_SQL)
    got = {r["country"]: r["urls"] for r in urls.collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantiles_are_members_with_close_ranks(tables):
    lines, lookup, con = tables
    from logatlas.plans.common import BASE_SQL

    q = sketches.approx_host_request_quantiles(requests_of(lines), listings_of(lookup)).collect()
    counts = con.execute(BASE_SQL + "SELECT country, list(request_count ORDER BY request_count) FROM located_counts GROUP BY 1").fetchall()
    per_country = dict(counts)
    for r in q:
        values = per_country[r["country"]]
        n = len(values)
        for p, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks, "quantile must be a member of the list"
            assert min(abs(i - p * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_sampled_estimate_is_close(tables):
    lines, lookup, con = tables
    from logatlas.plans.common import BASE_SQL

    est = sketches.sampled_requests_by_country(lines, listings_of(lookup), fraction=0.5)
    exact = _exact(con, BASE_SQL + "SELECT country, request_count FROM country_counts")
    for r in est.collect():
        assert abs(r["estimated_requests"] - exact[r["country"]]) <= 5 * r["std_error"] + 2


def test_automated_classifier_holdout_auc(tables):
    lines, lookup, _ = tables
    auc = models.automated_host_holdout_auc(requests_of(lines, keep=["value"]), listings_of(lookup))
    assert auc >= 0.75


def test_classifier_scores_only_unlisted_hosts(spark):
    from tests.conftest import access_table, host_table, log_line

    # Made-up traffic: a crawler-like host and a browser-like host per label.
    lines = []
    for i in range(12):
        lines.append(log_line(f"bot{i}", "/robots.txt") + ' "-" "SomeBot/1.0 crawler"')
        lines.append(log_line(f"web{i}", "/index.html") + ' "-" "Browser/5.0"')
    lines.append(log_line("newbot", "/robots.txt") + ' "-" "OtherBot/2 crawler"')
    lookup = [f"bot{i},Automated" for i in range(12)] + [f"web{i},Peru" for i in range(12)]
    out = models.automated_host_classifier(
        requests_of(access_table(spark, lines), keep=["value"]), listings_of(host_table(spark, lookup))
    ).collect()
    assert [r["hostname"] for r in out] == ["newbot"]
    assert 0.0 <= out[0]["p_automated"] <= 1.0 and out[0]["p_automated"] > 0.5


def test_country_imputation_beats_the_majority_label(spark, data_dir):
    lines, lookup = load(spark, f"{data_dir}/sf0.1")
    accuracy, baseline = models.host_country_holdout_accuracy(
        requests_of(lines, keep=["value"]), listings_of(lookup)
    )
    assert accuracy > baseline
