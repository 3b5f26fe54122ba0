"""Streaming jobs over files that land in several micro-batches, with restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logatlas.operators.joins import join_spread
from logatlas.plans import reports
from logatlas.plans.common import listings_of, requests_of
from logatlas.streaming import jobs as streaming
from logatlas.streaming.sinks import read_access_stream
from tests.conftest import access_table, host_table, log_line

# Made-up lookup lines; host c is listed twice.
LOOKUP = ["a,Canada", "b,Peru", "c,Peru", "c,Chile"]


def land(spark, folder, name, values, start_id, file_name="web-01/access.log-20240101", line_nos=None):
    df = access_table(spark, values, file_name=file_name, start_id=start_id)
    if line_nos is not None:
        rows = [(r[0], r[1], n, r[3], r[4]) for r, n in zip(df.collect(), line_nos)]
        df = spark.createDataFrame(rows, df.schema)
    df.coalesce(1).write.parquet(f"{folder}/landing/{name}")


@pytest.fixture()
def landing(spark, tmp_folder):
    land(spark, tmp_folder, "f1", [log_line("a", "/x"), log_line("b", "/x"), log_line("c", "/y"), "short"], 1)
    land(spark, tmp_folder, "f2", [log_line("a", "/x"), log_line("x", "/x"), ""], 5)
    return tmp_folder


def _stream(spark, folder):
    return read_access_stream(spark, f"{folder}/landing/*", max_files_per_trigger=1)


def test_streaming_r1_restarts_without_recounting(spark, landing):
    lookup = host_table(spark, LOOKUP)
    ck, sink = f"{landing}/ck", f"{landing}/sink"
    first = streaming.stream_requests_by_country(spark, _stream(spark, landing), lookup, ck, sink)
    # Host c is listed as Peru and Chile; the greatest label, Peru, is used.
    assert sorted(tuple(r) for r in first.collect()) == [("Canada", 2), ("Peru", 2)]
    # Restarting over the same files adds nothing; a new file is added once.
    again = streaming.stream_requests_by_country(spark, _stream(spark, landing), lookup, ck, sink)
    assert sorted(tuple(r) for r in again.collect()) == [("Canada", 2), ("Peru", 2)]
    land(spark, landing, "f3", [log_line("b", "/z")], 9)
    third = streaming.stream_requests_by_country(spark, _stream(spark, landing), lookup, ck, sink)
    assert sorted(tuple(r) for r in third.collect()) == [("Canada", 2), ("Peru", 3)]


def test_streaming_r2_r3_match_batch(spark, landing):
    lookup = host_table(spark, LOOKUP)
    batch_lines = spark.read.parquet(f"{landing}/landing/*")
    requests, listings = requests_of(batch_lines), listings_of(lookup)
    r2 = streaming.stream_url_counts_by_country(spark, _stream(spark, landing), lookup, f"{landing}/c2", f"{landing}/s2")
    assert sorted(tuple(r) for r in r2.collect()) == sorted(tuple(r) for r in reports.url_counts(requests, listings).collect())
    r3 = streaming.stream_countries_by_url(spark, _stream(spark, landing), lookup, f"{landing}/c3", f"{landing}/s3")
    got = sorted((r["url"], tuple(r["countries"])) for r in r3.collect())
    assert got == [("/x", ("Canada", "Peru")), ("/y", ("Chile", "Peru"))]


def test_streaming_first_seen_urls(spark, landing):
    lookup = host_table(spark, LOOKUP)
    out = streaming.stream_first_seen_urls(spark, _stream(spark, landing), lookup, f"{landing}/c", f"{landing}/s")
    got = sorted((r["country"], r["url"], r["first_line_id"]) for r in out.collect())
    assert got == [("Canada", "/x", 1), ("Peru", "/x", 2), ("Peru", "/y", 3)]


def test_streaming_dedup_keeps_first_delivery_across_batches(spark, tmp_folder):
    # Line 1 is delivered again in a later file and twice within the first batch.
    land(spark, tmp_folder, "f1", [log_line("a", "/x"), log_line("b", "/y"), log_line("a", "/x")], 1,
         line_nos=[1, 2, 1])
    land(spark, tmp_folder, "f2", [log_line("a", "/x"), log_line("c", "/z")], 10, line_nos=[1, 3])
    out = streaming.stream_dedup_redeliveries(spark, _stream(spark, tmp_folder), f"{tmp_folder}/ck", f"{tmp_folder}/s")
    got = sorted((r["line_no"], r["line_id"]) for r in out.collect())
    assert got == [(1, 1), (2, 2), (3, 11)]
    again = streaming.stream_dedup_redeliveries(spark, _stream(spark, tmp_folder), f"{tmp_folder}/ck", f"{tmp_folder}/s")
    assert sorted((r["line_no"], r["line_id"]) for r in again.collect()) == got


def test_streaming_quarantine_routes_bad_lines(spark, landing):
    out = streaming.stream_malformed_quarantine(
        spark, _stream(spark, landing), f"{landing}/ck", f"{landing}/q", f"{landing}/p"
    )
    assert sorted(tuple(r) for r in out.collect()) == [(4, "short_line"), (7, "empty_host")]
    passed = spark.read.parquet(f"{landing}/p")
    assert sorted(r["line_id"] for r in passed.collect()) == [1, 2, 3, 5, 6]


def test_streaming_hourly_counts_drop_rows_behind_the_watermark(spark, tmp_folder):
    lookup = host_table(spark, LOOKUP)
    land(spark, tmp_folder, "f1", [log_line("a", "/x", "01/Jan/2024:10:05:00 +0000"),
                                   log_line("a", "/x", "01/Jan/2024:12:30:00 +0000")], 1)
    land(spark, tmp_folder, "f2", [log_line("a", "/x", "01/Jan/2024:12:35:00 +0000")], 3)
    # Arrives two batches later, over 5 hours behind the newest request time: dropped.
    land(spark, tmp_folder, "f3", [log_line("a", "/x", "01/Jan/2024:07:10:00 +0000"),
                                   log_line("b", "/x", "01/Jan/2024:12:40:00 +0100")], 4)
    out = streaming.stream_hourly_country_counts(spark, _stream(spark, tmp_folder), lookup, f"{tmp_folder}/ck",
                                                 f"{tmp_folder}/s", watermark="2 hours")
    got = sorted((r["hour_start"], r["country"], r["request_count"]) for r in out.collect())
    assert got == [
        (dt.datetime(2024, 1, 1, 10), "Canada", 1),
        (dt.datetime(2024, 1, 1, 11), "Peru", 1),
        (dt.datetime(2024, 1, 1, 12), "Canada", 2),
    ]


def test_replayed_and_unfinished_batches_are_read_once(spark, tmp_folder):
    from logatlas.streaming.sinks import all_rows, write_batch

    sink = f"{tmp_folder}/sink"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "line_id bigint, reason string")
    write_batch(rows, sink, 0)
    write_batch(rows, sink, 0)  # the same batch again, as after a restart
    write_batch(rows.limit(1), sink, 1)
    # An attempt that died before its commit record: written, never committed.
    rows.write.parquet(f"{sink}/batch_id=2/attempt=0-unfinished")
    got = sorted(tuple(r) for r in all_rows(spark, sink, "line_id bigint, reason string").collect())
    assert got == [(1, "a"), (1, "a"), (2, "b")]


def test_streaming_r2_restart_matches_batch(spark, landing):
    lookup = host_table(spark, LOOKUP)
    ck, sink = f"{landing}/c2r", f"{landing}/s2r"
    streaming.stream_url_counts_by_country(spark, _stream(spark, landing), lookup, ck, sink)
    streaming.stream_url_counts_by_country(spark, _stream(spark, landing), lookup, ck, sink)
    land(spark, landing, "f3", [log_line("a", "/x"), log_line("b", "/q")], 9)
    out = streaming.stream_url_counts_by_country(spark, _stream(spark, landing), lookup, ck, sink)
    batch = reports.url_counts(requests_of(spark.read.parquet(f"{landing}/landing/*")), listings_of(lookup))
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in batch.collect())


def test_state_width_is_set_per_query(spark, landing):
    lookup = host_table(spark, LOOKUP)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = streaming.stream_requests_by_country(
        spark, _stream(spark, landing), lookup, f"{landing}/cw", f"{landing}/sw", state_partitions=3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sorted(tuple(r) for r in out.collect()) == [("Canada", 2), ("Peru", 2)]
    import glob

    partitions = [p for p in glob.glob(f"{landing}/cw/state/0/*") if p.rsplit("/", 1)[-1].isdigit()]
    assert len(partitions) == 3


def test_compacted_changelog_reads_the_same(spark, landing):
    from logatlas.streaming.sinks import compact_changelog, latest_per_key

    lookup = host_table(spark, LOOKUP)
    ck, sink = f"{landing}/cc", f"{landing}/sc"
    schema = "country string, url string, request_count bigint"
    streaming.stream_url_counts_by_country(spark, _stream(spark, landing), lookup, ck, sink)
    upto = compact_changelog(spark, sink, ["country", "url"], schema)
    assert upto is not None
    land(spark, landing, "f3", [log_line("a", "/x"), log_line("b", "/q")], 9)
    out = streaming.stream_url_counts_by_country(spark, _stream(spark, landing), lookup, ck, sink)
    batch = reports.url_counts(requests_of(spark.read.parquet(f"{landing}/landing/*")), listings_of(lookup))
    expected = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in out.collect()) == expected
    compact_changelog(spark, sink, ["country", "url"], schema)
    again = latest_per_key(spark, sink, ["country", "url"], schema)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_compacting_an_empty_sink_does_nothing(spark, tmp_folder):
    from logatlas.streaming.sinks import compact_changelog, latest_per_key

    schema = "country string, url string, request_count bigint"
    assert compact_changelog(spark, f"{tmp_folder}/none", ["country", "url"], schema) is None
    assert latest_per_key(spark, f"{tmp_folder}/none", ["country", "url"], schema).count() == 0


def test_stream_join_deals_one_host_over_several_tasks(spark):
    lines = requests_of(access_table(spark, [log_line("busy.example", f"/{n}") for n in range(200)]), keep=["line_id"])
    lookup = listings_of(host_table(spark, ["busy.example,Norway", "busy.example,Peru"]))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = join_spread(lines, lookup).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r.url, r.country) for r in joined) == sorted((f"/{n}", c) for n in range(200) for c in ("Norway", "Peru"))
    assert len({r.task for r in joined}) > 3


def test_stream_join_sends_no_lookup_through_the_driver(spark):
    lines = requests_of(access_table(spark, [log_line("a", "/x")]), keep=["line_id"])
    joined = join_spread(lines, listings_of(host_table(spark, LOOKUP)))
    assert [(r.url, r.country) for r in joined.collect()] == [("/x", "Canada")]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


# Jobs that join the log to the lookup; their columns are tested above.
LOCATED = [
    streaming.stream_countries_by_url,
    streaming.stream_first_seen_urls,
    streaming.stream_hourly_country_counts,
    streaming.stream_requests_by_country,
    streaming.stream_url_counts_by_country,
]


@pytest.mark.parametrize("job", LOCATED)
def test_stream_jobs_send_no_lookup_through_the_driver(spark, landing, monkeypatch, job):
    plans = []

    def drained(*args, drain=streaming.drain, **options):
        plans.append(drain(*args, **options)._jsq.explainInternal(False))

    monkeypatch.setattr(streaming, "drain", drained)
    job(spark, _stream(spark, landing), host_table(spark, LOOKUP), f"{landing}/ck", f"{landing}/sink")
    assert "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]


@pytest.fixture()
def written_plans(monkeypatch):
    """Plans of the batches that the jobs write."""
    plans = []

    def write(batch, *args, write=streaming.write_batch, **options):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        write(batch, *args, **options)

    monkeypatch.setattr(streaming, "write_batch", write)
    return plans


def test_quarantine_holds_no_batch_in_memory(spark, landing, written_plans):
    streaming.stream_malformed_quarantine(spark, _stream(spark, landing), f"{landing}/ck", f"{landing}/q", f"{landing}/p")
    assert len(written_plans) == 4 and not any("InMemoryTableScan" in plan for plan in written_plans)


def test_dedup_holds_no_batch_in_memory(spark, landing, written_plans):
    streaming.stream_dedup_redeliveries(spark, _stream(spark, landing), f"{landing}/ck", f"{landing}/s")
    assert len(written_plans) == 2 and not any("InMemoryTableScan" in plan for plan in written_plans)
