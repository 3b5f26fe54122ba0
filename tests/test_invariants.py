"""Report invariants, order, plan shape, positions and skewed joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logatlas.operators.joins import join_requests_country
from logatlas.operators.ordering import with_position
from logatlas.plans import reports
from logatlas.plans.common import host_dimension, listings_of, load, requests_of


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    lines, lookup = load(spark, f"{data_dir}/sf0.01")
    return requests_of(lines), listings_of(lookup), lookup


def test_r1_total_is_located_requests(inputs):
    requests, listings, lookup = inputs
    total = reports.country_counts(requests, listings).agg(F.sum("request_count")).first()[0]
    located = requests.join(host_dimension(lookup), "hostname").count()
    assert total == located


def test_r2_per_country_at_most_r1(inputs):
    requests, listings, _ = inputs
    r1 = reports.country_counts(requests, listings)
    r2 = reports.url_counts(requests, listings).groupBy("country").agg(F.sum("request_count").alias("r2"))
    assert r2.join(r1, "country", "left").where(F.col("r2") > F.col("request_count")).count() == 0
    assert r2.join(r1, "country", "left_anti").count() == 0


def test_repeated_lookup_rows_and_repartitioning_change_nothing(inputs):
    requests, listings, _ = inputs
    base = sorted(reports.country_counts(requests, listings).collect())
    doubled = listings.unionByName(listings)
    assert sorted(reports.country_counts(requests.repartition(13), doubled).collect()) == base
    base2 = sorted(reports.url_counts(requests, listings).collect())
    assert sorted(reports.url_counts(requests.repartition(5), doubled.repartition(3)).collect()) == base2


def test_single_country_hosts_give_r3_the_pairs_of_r2(inputs):
    requests, listings, _ = inputs
    single = listings.groupBy("hostname").agg(F.count_distinct("country").alias("n")).where("n = 1")
    only = listings.join(single, "hostname", "left_semi")
    r2_pairs = reports.url_counts(requests, only).select("country", "url").distinct()
    r3_pairs = reports.url_country_pairs(requests, only).select("country", "url").distinct()
    assert r2_pairs.exceptAll(r3_pairs).count() == 0
    assert r3_pairs.exceptAll(r2_pairs).count() == 0


def test_report_orders(inputs):
    requests, listings, _ = inputs
    r1 = [(r["request_count"], r["country"]) for r in reports.requests_by_country(requests, listings).collect()]
    assert r1 == sorted(r1, key=lambda t: (-t[0], t[1].encode()))
    r2 = [(r["country"], r["request_count"], r["url"]) for r in reports.url_counts_by_country(requests, listings).collect()]
    assert r2 == sorted(r2, key=lambda t: (t[0].encode(), -t[1], t[2].encode()))
    r3 = [r["url"] for r in reports.countries_by_url(requests, listings).collect()]
    assert r3 == sorted(r3, key=lambda u: u.encode())


def test_positions_match_brute_force(spark, inputs):
    requests, listings, _ = inputs
    ordered = reports.url_counts_by_country(requests, listings)
    rows = with_position(ordered.repartition(7).orderBy("country", F.desc("request_count"), "url")).collect()
    expected = sorted(rows, key=lambda r: (r["country"].encode(), -r["request_count"], r["url"].encode()))
    assert [r["position"] for r in expected] == list(range(1, len(rows) + 1))


def test_positions_of_empty_input(spark):
    empty = spark.createDataFrame([], "k string").orderBy("k")
    assert with_position(empty).collect() == []


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm_and_scale_out(inputs):
    requests, listings, _ = inputs
    for df in (
        reports.requests_by_country(requests, listings),
        reports.url_counts_by_country(requests, listings),
        reports.countries_by_url(requests, listings),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan
        assert "SinglePartition" not in plan


def test_scan_reads_only_value_column(spark, data_dir):
    lines, lookup = load(spark, f"{data_dir}/sf0.01")
    plan = _plan(reports.requests_by_country(requests_of(lines), listings_of(lookup)))
    assert "ReadSchema: struct<value:string>" in plan


def test_busy_host_is_split_and_the_log_read_once(spark, tmp_folder):
    rows = spark.range(0, 60_000, 1, 12).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("h"), "id")).otherwise("crawler").alias("hostname"),
        F.concat(F.lit("/"), F.sha2(F.col("id").cast("string"), 256)).alias("url"))
    rows.write.parquet(f"{tmp_folder}/requests")
    requests = spark.read.parquet(f"{tmp_folder}/requests")
    listings = rows.select("hostname", F.lit("Norway").alias("country")).distinct()
    jobs = [
        lambda: join_requests_country(requests, listings),
        lambda: reports.url_counts(requests, listings),
        lambda: reports.url_country_sets(requests, listings),
    ]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for job in jobs:
            df = job()
            assert len(df.collect()) == 60_000
            plan = _plan(df).split("Initial Plan")[0]
            assert "skew=true" in plan and plan.count("FileScan parquet") == 1
    finally:
        for key in settings:
            spark.conf.unset(key)
    small = jobs[0]()
    small.collect()
    assert "BroadcastHashJoin" in _plan(small)


def test_newest_finished_run_is_the_current_report(spark, tmp_folder):
    from logatlas.plans.jobs import read_current_report, run_folder, run_report
    from tests.conftest import access_table, host_table, log_line

    lookup, schema = host_table(spark, ["a,Norway"]), "country string, request_count bigint"
    run_report("requests_by_country", access_table(spark, [log_line("a", "/x")]), lookup, tmp_folder, "1")
    assert [tuple(r) for r in read_current_report(spark, tmp_folder, schema).collect()] == [("Norway", 1)]
    run_report("requests_by_country", access_table(spark, [log_line("b", "/x")]), lookup, tmp_folder, "2")
    spark.createDataFrame([("Chile\t5",)], "value string").write.text(run_folder(tmp_folder, "3"))  # never finished
    assert read_current_report(spark, tmp_folder, schema).collect() == []


def test_malformed_report_lines_fail_every_read(spark, tmp_folder):
    from logatlas.sources.text import read_report_tsv

    for number, line in enumerate(["Norway\t/x", "Norway\t/x\tmany"]):
        spark.createDataFrame([(line,)], "value string").write.text(f"{tmp_folder}/{number}")
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            try:
                with pytest.raises(Exception, match="malformed report line"):
                    read_report_tsv(spark, f"{tmp_folder}/{number}", "country string, url string, request_count bigint").count()
            finally:
                spark.conf.unset("spark.sql.ansi.enabled")


def test_bucketed_host_dimension_is_not_shuffled(spark, inputs):
    from logatlas.plans.common import save_host_dimension

    requests, listings, lookup = inputs
    table = "host_dim_bucketed_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    stored = save_host_dimension(lookup, table, buckets=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        r1 = reports.country_counts(requests, None, host_dim=stored)
        plan = _plan(r1)
        rows = sorted(r1.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "SortMergeJoin" in plan
    # Traffic is shuffled by hostname and totals by country; the stored side is not shuffled.
    assert plan.count("Exchange hashpartitioning") == 2
    assert rows == sorted(reports.country_counts(requests, listings).collect())
    r2 = sorted(reports.url_counts(requests, None, host_dim=stored).collect())
    assert r2 == sorted(reports.url_counts(requests, listings).collect())


def test_positions_of_one_partition(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int").coalesce(1).orderBy("k")
    assert [(r["k"], r["position"]) for r in with_position(df).collect()] == [(1, 1), (2, 2), (3, 3)]


def test_top_k_limits_rows_before_the_shuffle(inputs):
    from logatlas.plans import analytics

    requests, listings, _ = inputs
    for df in (analytics.top_urls_per_country(requests, listings), analytics.busiest_hosts_per_country(requests, listings)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_cross_joins(spark, data_dir, inputs):
    from logatlas.plans import analytics, diagnostics, sketches

    requests, listings, lookup = inputs
    lines, _ = load(spark, f"{data_dir}/sf0.01")
    keyed = requests_of(lines, keep=["file_name", "line_no", "value"])
    plans = [
        analytics.country_pair_overlap(requests, listings),
        analytics.country_request_share(requests, listings),
        analytics.deduplicated_requests_by_country(keyed, listings),
        analytics.daily_requests_by_country(keyed, listings),
        diagnostics.lookup_coverage(requests, host_dimension(lookup)),
        diagnostics.host_case_variants(requests, listings),
        sketches.heavy_hitter_urls(requests),
        sketches.approx_host_request_quantiles(requests, listings),
    ]
    for df in plans:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
