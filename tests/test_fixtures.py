"""Golden report lines and the edge cases of parsing and joining."""

from __future__ import annotations

import pytest

from logatlas.plans.jobs import read_current_report, run_folder, run_report
from tests.conftest import access_table, host_table, lines_of, log_line

# Made-up log and lookup lines for the golden test; hosts use documentation names and addresses.
GOLDEN_LOG = [
    'a.example - - [01/Jan/2024:00:00:00 +0000] "GET /y HTTP/1.1" 200 10',
    'a.example - - [01/Jan/2024:00:00:00 +0000] "GET /y HTTP/1.1" 200 10',
    '192.0.2.1 - - [01/Jan/2024:00:00:01 +0000] "GET /y HTTP/1.0" 304 -',
    'b.example - - [01/Jan/2024:00:00:02 +0000] "GET /x?q=1 HTTP/1.1" 404 7',
    'a.example - - [01/Jan/2024:00:00:03 +0000] "POST /y HTTP/1.1" 401 12',
    'd.example - - [01/Jan/2024:00:00:04 +0000] "GET / HTTP/1.1" 200 5 "-" "Agent 1.0"',
    '192.0.2.1 - - [01/Jan/2024:00:00:05 +0000] "GET /y HTTP/1.0" 200 10',
]
GOLDEN_LOOKUP = ["192.0.2.1,United States", "a.example,Canada", "b.example,Canada", "d.example,Robot"]
GOLDEN = {
    "requests_by_country": ["Canada\t4", "United States\t2", "Robot\t1"],
    "url_counts_by_country": ["Canada\t/y\t3", "Canada\t/x?q=1\t1", "Robot\t/\t1", "United States\t/y\t2"],
    "countries_by_url": ["/\tRobot", "/x?q=1\tCanada", "/y\tCanada, United States"],
}


def run_all(spark, folder, log, lookup):
    out = {}
    for name in GOLDEN:
        path = f"{folder}/{name}"
        run_report(name, access_table(spark, log), host_table(spark, lookup), path, run_id="1")
        out[name] = lines_of(run_folder(path, "1"))
    return out


def test_golden_reports_from_text_files(spark, tmp_folder):
    from logatlas.plans.jobs import run_report_files

    log_path, lookup_path = f"{tmp_folder}/log.txt", f"{tmp_folder}/lookup.csv"
    with open(log_path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN_LOG) + "\n")
    with open(lookup_path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN_LOOKUP) + "\n")
    for name, expected in GOLDEN.items():
        out = f"{tmp_folder}/{name}"
        rows = run_report_files(spark, name.upper(), log_path, lookup_path, out, run_id="1")
        assert lines_of(run_folder(out, "1")) == expected
        assert [r["position"] for r in rows.orderBy("position").collect()] == list(range(1, len(expected) + 1))


# Made-up requests (host, target; None for a line holding only the host) and lookup lines.
EDGE_CASES = [
    ("unlisted host sorts last", [("a", "/x"), ("b", "/y")], ["a,Canada"],
     ["Canada\t1"], ["Canada\t/x\t1"], ["/x\tCanada"]),
    ("unlisted host sorts first", [("a", "/x"), ("b", "/y")], ["b,Canada"],
     ["Canada\t1"], ["Canada\t/y\t1"], ["/y\tCanada"]),
    ("several urls tied", [("a", "/y"), ("a", "/x")], ["a,Canada"],
     ["Canada\t2"], ["Canada\t/x\t1", "Canada\t/y\t1"], ["/x\tCanada", "/y\tCanada"]),
    ("host with no requests", [("a", "/x")], ["a,Canada", "b,Spain"],
     ["Canada\t1"], ["Canada\t/x\t1"], ["/x\tCanada"]),
    ("target is not a path", [("a", "/x"), ("a", "*")], ["a,Canada"],
     ["Canada\t2"], ["Canada\t/x\t1"], ["/x\tCanada"]),
    ("numeric label", [("a", "/x")], ["a,42"], ["42\t1"], ["42\t/x\t1"], ["/x\t42"]),
    ("host listed twice", [("a", "/x")], ["a,Spain", "a,Canada"],
     ["Spain\t1"], ["Spain\t/x\t1"], ["/x\tCanada, Spain"]),
    ("short log line", [("a", "/x"), ("a", None)], ["a,Canada"],
     ["Canada\t2"], ["Canada\t/x\t1"], ["/x\tCanada"]),
    ("missing country", [("a", "/x")], ["a,"], [], [], []),
    ("tied countries", [("a", "/x"), ("b", "/x")], ["a,Spain", "b,Canada"],
     ["Canada\t1", "Spain\t1"], ["Canada\t/x\t1", "Spain\t/x\t1"], ["/x\tCanada, Spain"]),
    ("host case differs", [("A", "/x")], ["a,Canada"], [], [], []),
    ("padding and an extra field", [("a", "/x")], ["a, Canada ,z"],
     ["Canada\t1"], ["Canada\t/x\t1"], ["/x\tCanada"]),
    ("literal quotes", [("a", '/x"y')], ['a,"Korea, South"'],
     ['"Korea\t1'], ['"Korea\t/x"y\t1'], ['/x"y\t"Korea']),
    ("empty log", [], ["a,Canada"], [], [], []),
]


@pytest.mark.parametrize("case", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, tmp_folder, case):
    _, requests, lookup, r1, r2, r3 = case
    log = [host if target is None else log_line(host, target) for host, target in requests]
    out = run_all(spark, tmp_folder, log, lookup)
    assert out == {"requests_by_country": r1, "url_counts_by_country": r2, "countries_by_url": r3}


def test_unknown_report_fails_before_touching_output(spark, tmp_folder):
    target = f"{tmp_folder}/keep"
    import os

    os.makedirs(target)
    with open(f"{target}/earlier.txt", "w") as fh:
        fh.write("earlier output\n")
    with pytest.raises(ValueError):
        run_report("no_such_report", access_table(spark, GOLDEN_LOG), host_table(spark, GOLDEN_LOOKUP), target)
    assert os.listdir(target) == ["earlier.txt"]


def test_newest_run_replaces_earlier_output(spark, tmp_folder):
    import os

    out = f"{tmp_folder}/r1"
    run_report("requests_by_country", access_table(spark, GOLDEN_LOG), host_table(spark, GOLDEN_LOOKUP), out)
    run_report("requests_by_country", access_table(spark, GOLDEN_LOG[:2]), host_table(spark, GOLDEN_LOOKUP), out)
    current = read_current_report(spark, out, "country string, request_count bigint")
    assert [tuple(r) for r in current.collect()] == [("Canada", 2)]
    assert len([d for d in os.listdir(out) if d.startswith("run=")]) == 2  # nothing deleted


def test_odd_lines_parse(spark):
    from logatlas.plans.common import listings_of, requests_of

    # Made-up lines for the test: doubled space, leading blank, empty, trailing CR/tab, NUL.
    log = [
        'a  - - [01/Jan/2024:00:00:00 +0000] "GET /x HTTP/1.1" 200 1',
        ' b - - [01/Jan/2024:00:00:00 +0000] "GET /x HTTP/1.1" 200 1',
        "",
        'c - - [01/Jan/2024:00:00:00 +0000] "GET /tail\r',
        'd - - [01/Jan/2024:00:00:00 +0000] "GET \t/t\t HTTP/1.1" 200 1',
        None,
    ]
    got = sorted(
        (r["hostname"], r["url"]) for r in requests_of(access_table(spark, log)).collect()
    )
    assert got == [("a", '"GET'), ("c", "/tail"), ("d", "/t")]
    lookup = ["x,\tSpain\r", "y", "z, ", ",Spain", "", "w,Ã,extra", None]
    listed = sorted((r["hostname"], r["country"]) for r in listings_of(host_table(spark, lookup)).collect())
    assert listed == [("w", "Ã"), ("x", "Spain")]


def test_tsv_round_trip_and_malformed_lines(spark, tmp_folder):
    from pyspark.errors import PySparkException
    from pyspark.errors.exceptions.captured import SparkRuntimeException

    from logatlas.sources.text import read_report_tsv, write_report_tsv

    long_url = "/search?q=" + "x" * 3000
    rows = [("Korea", '/x"y', 3), ("São Tomé", "/ü?é=%C3%A9", 2), ("Peru", long_url, 1)]
    df = spark.createDataFrame(rows, "country string, url string, request_count bigint")
    write_report_tsv(df, f"{tmp_folder}/ok")
    back = read_report_tsv(spark, f"{tmp_folder}/ok", "country string, url string, request_count bigint")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    for bad in ("Peru\t/x", "Peru\t/x\tmany", "Peru\t/x\t1\textra"):
        folder = f"{tmp_folder}/bad{len(bad)}"
        spark.createDataFrame([(bad,)], "value string").write.text(folder)
        with pytest.raises((PySparkException, SparkRuntimeException)):
            read_report_tsv(spark, folder, "country string, url string, request_count bigint").collect()


def test_part_files_in_name_order_give_report_order(spark, data_dir, tmp_folder):
    import os

    from logatlas.plans.common import load

    lines, lookup = load(spark, f"{data_dir}/sf0.01")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run_report("url_counts_by_country", lines, lookup, f"{tmp_folder}/r2", run_id="1")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder = run_folder(f"{tmp_folder}/r2", "1")
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) > 1
    rows = [line.split("\t") for line in lines_of(folder)]
    keys = [(c.encode(), -int(n), u.encode()) for c, u, n in rows]
    assert keys == sorted(keys) and len(rows) > 1000
