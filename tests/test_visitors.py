"""Nearest listed networks and common routes against plain Python, on made-up logs
and on the sf0.001 tables."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
from collections import Counter, defaultdict

import pytest

from logatlas.functions.addresses import address_bits
from logatlas.plans import networks, revisions, routes
from logatlas.plans.common import host_dimension, listings_of, requests_of
from logatlas.sources.tables import read_access_lines, read_host_lines
from tests.conftest import access_table, host_table, log_line


def plain_bits(host):
    try:
        address = ipaddress.ip_address(host)
    except ValueError:
        return None
    if address.version == 6 and ("." in host or "%" in host):
        return None
    return f"{address.version}{int(address):0{address.max_prefixlen}b}"


def test_addresses_in_every_spelling(spark):
    hosts = ["1.2.3.4", "255.0.0.255", "01.2.3.4", "256.1.1.1", "1.2.3", "1.2.3.4\n", "::", "::1", "1::", "2001:DB8::a:0", "1:2:3:4:5:6:7:8",
             "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1::3:4:5:6:7:8:9", "1:2:3:4:5:6:7", "1::2::3", ":::", "12345::", "::1.2.3.4", "fe80::1%eth0", "a.example", ""]
    table = spark.createDataFrame([(h,) for h in hosts], "hostname string")
    assert {r[0]: r[1] for r in table.select("hostname", address_bits()).collect()} == {h: plain_bits(h) for h in hosts}


def plain_networks(counts, places):
    listed = [(bits, country) for host, country in places.items() if (bits := plain_bits(host))]
    found = {}
    for host, n in counts.items():
        bits = plain_bits(host)
        if host in places or not bits:
            continue
        shared = Counter()
        for other, country in listed:
            length = next((k for k, (a, b) in enumerate(zip(bits, other)) if a != b), len(bits))
            shared[length, country] += 1
        best = max((length for length, _ in shared), default=0)
        if best > 1:
            found[host] = (n, best - 1, max((k, c) for (length, c), k in shared.items() if length == best)[1])
    return found


def found_networks(frame):
    rows = frame.collect()
    found = {r.hostname: (r.request_count, r.prefix_bits, r.country) for r in rows}
    assert len(found) == len(rows)
    return found


def test_nearest_network_of_random_addresses(spark):
    rng = random.Random(5)
    v4 = [f"{rng.choice([10, 11, 200])}.{rng.choice([0, 128])}.{rng.randrange(4)}.{rng.randrange(256)}" for _ in range(150)]
    v6 = [f"2001:{rng.choice(['db8', 'DB9'])}::{rng.randrange(1 << 12):x}" for _ in range(60)]
    hosts = v4 + v6 + ["2001:db8:0::00ff", "2001:db8::ff", "name.example", "8000::", "9.9.9.9"]
    listed = rng.sample(hosts, 90) + ["2001:db8:0::00ff"]
    places = {h: rng.choice("ABC") for h in listed if h != "2001:db8::ff"}
    asked = hosts + rng.choices(hosts, k=100)
    frame = networks.network_country(
        requests_of(access_table(spark, [log_line(h, "/") for h in asked])),
        listings_of(host_table(spark, [f"{h},{c}" for h, c in places.items()])))
    found = found_networks(frame)
    assert found == plain_networks(Counter(asked), places)
    assert found["2001:db8::ff"][1] == 128


def test_nearest_network_on_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines, lookup = read_access_lines(spark, folder), read_host_lines(spark, folder)
    counts = Counter(r.value.split(" ")[0] for r in lines.select("value").collect())
    places = {r.hostname: r.country for r in host_dimension(lookup).collect()}
    assert found_networks(networks.run_network_country(spark, folder)) == plain_networks(counts, places)


def plain_paths(views, least_visits, visits_per_path):
    """`views`: (hostname, seconds, line_id, url or None), each line once."""
    hosts = defaultdict(list)
    for host, *view in views:
        hosts[host].append(tuple(view))
    visits = []
    for lines in hosts.values():
        last = None
        for at, _, url in sorted(lines, key=lambda v: v[:2]):
            if last is None or at - last > 1800:
                visits.append([])
            last = at
            if url and url.startswith("/") and visits[-1][-1:] != [url]:
                visits[-1].append(url)
    visits = [v for v in visits if v]
    found, length = {}, 2
    while True:
        held = Counter(p for v in visits for p in {tuple(v[k:k + length]) for k in range(len(v) - length + 1)})
        kept = {p: n for p, n in held.items() if n >= least_visits and n * visits_per_path >= len(visits)}
        if not kept:
            return found
        found |= kept
        length += 1


def found_paths(frame):
    rows = frame.collect()
    found = {tuple(r.pages): r.visit_count for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("visits_per_path", [2000, 8])
def test_common_routes_of_random_visits(spark, visits_per_path):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    values, views = [], []
    for line_id in range(1, 401):
        host, second, url = rng.choice("aaabcd"), rng.randrange(0, 90000), rng.choice(["/", "/", "/x", "/y", "*"])
        values.append(log_line(host, url, f"{start + dt.timedelta(seconds=second):%d/%b/%Y:%H:%M:%S} +0000"))
        views.append((host, second, line_id, url))
    lines = access_table(spark, values)
    again = lines.where("line_no < 50").selectExpr("line_id + 1000 AS line_id", "file_name", "line_no", "arrived_at", "value")
    found = found_paths(routes.frequent_visit_paths(routes.page_views(lines.unionByName(again)), 2, visits_per_path))
    assert found == plain_paths(views, 2, visits_per_path)
    assert max(map(len, found)) > 2


def test_common_routes_on_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = read_access_lines(spark, folder).selectExpr(
        "file_name", "line_no", "line_id", "value",
        "unix_seconds(try_to_timestamp(concat_ws(' ', split(value, ' ')[3], split(value, ' ')[4]), \"'['dd/MMM/yyyy:HH:mm:ss Z']'\")) AS at")
    first = {}
    for r in lines.where("size(split(value, ' ')) > 4").orderBy("line_id").collect():
        first.setdefault((r.file_name, r.line_no), r)
    views = []
    for r in first.values():
        tokens = r.value.split(" ")
        if tokens[0] and r.at is not None:
            views.append((tokens[0], r.at, r.line_id, tokens[6].strip("".join(map(chr, range(33)))) if len(tokens) > 6 else None))
    assert found_paths(routes.run_frequent_visit_paths(spark, folder)) == plain_paths(views, 2, 2000)


def test_empty_logs_give_no_networks_and_no_routes(spark):
    lines, lookup = access_table(spark, []), host_table(spark, [])
    assert networks.network_country(requests_of(lines), listings_of(lookup)).count() == 0
    assert routes.frequent_visit_paths(routes.page_views(lines)).count() == 0


def test_an_issue_stays_as_published_when_the_lookup_changes(spark, tmp_folder):
    lines = access_table(spark, [log_line("a", "/")] * 2)
    late = access_table(spark, [log_line("a", "/")], start_id=3).selectExpr(
        "line_id", "file_name", "line_no + 2 AS line_no", "arrived_at + INTERVAL 2 DAYS AS arrived_at", "value")
    again = lines.selectExpr("line_id + 9 AS line_id", "file_name", "line_no", "arrived_at + INTERVAL 2 DAYS AS arrived_at", "value")
    day, folder = dt.date(2024, 1, 1), f"{tmp_folder}/issues"
    log = lines.unionByName(late).unionByName(again)
    for until, country in ((day, "X"), (day + dt.timedelta(1), "X"), (day + dt.timedelta(2), "X"), (day + dt.timedelta(2), "Y")):
        revisions.publish_issues(log, listings_of(host_table(spark, [f"a,{country}"])), folder, until)
    assert sorted(map(tuple, revisions.read_issues(spark, folder).collect())) == [
        (day, "X", day, 1, 2, 2), (day, "X", day + dt.timedelta(2), 2, 3, 1)]
