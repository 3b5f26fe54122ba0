"""How the site is used and how it fails: outages, kinds of pages, the pages that
its own links lead to, and hosts that return.

Every job first reduces the log to counts per server and hour, path, link or day,
with partial sums in each map task; what follows works on those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logatlas.functions.parsing import log_referrer, log_status
from logatlas.functions.timeparse import request_time, utc_day
from logatlas.functions.urls import server_of
from logatlas.operators.filters import filter_path_requests
from logatlas.plans.common import requests_of
from logatlas.plans.responses import RESPONSES_SQL
from logatlas.sources.storage import freeze, stored
from logatlas.sources.tables import read_access_lines, read_table

SITE_ADDRESS = "http://www.site.example"
DAMPING = 0.85
SKETCH_LOG_SIZE = 14


def error_bursts(requests: DataFrame, least_errors: int = 5, times_spread: float = 5.0, least_spread: float = 0.02) -> DataFrame:
    """Hours in which a server's share of 5xx answers is far above its usual share.

    What is usual is the median share over all days at the same hour of day, so a
    nightly restart is no outage; how far shares stray from it is a median too, so a
    past outage doesn't hide the next one.
    """
    status, second = log_status("value"), F.unix_seconds(request_time("value"))
    hours = (
        requests.select(server_of("file_name").alias("server"), F.floor(second / 3600).alias("hour"), status.alias("status"))
        .where("hour IS NOT NULL AND status BETWEEN 200 AND 599")
        .groupBy("server", "hour").agg(F.count(F.lit(1)).alias("response_count"), F.count_if(F.col("status") >= 500).alias("error_count"))
        .withColumn("error_share", F.col("error_count") / F.col("response_count"))
    )
    same_hour = Window.partitionBy("server", F.col("hour") % 24)
    usual = hours.withColumn("usual_share", F.median("error_share").over(same_hour)).withColumn(
        "spread", F.median(F.abs(F.col("error_share") - F.col("usual_share"))).over(same_hour))
    above = F.col("error_share") - F.col("usual_share") > times_spread * F.greatest("spread", F.lit(least_spread)) + 1e-9
    return usual.where((F.col("error_count") >= least_errors) & above).select(
        "server", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "response_count", "error_count", "error_share", "usual_share")


def url_templates(requests: DataFrame, parts: int = 1000) -> DataFrame:
    """Path requests by template: segments that are rare among the requests with the
    same template before them become '*'.  Rare means less than one in `parts` of all
    requests, so a level keeps at most `parts` segments and these can be sent to all
    tasks, whatever the number of paths."""
    path = F.substring_index("url", "?", 1)
    paths = stored(filter_path_requests(requests).groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("n")), "paths")
    total = paths.agg(F.sum("n")).first()[0] or 0
    # The text before the first slash is empty.  A row holds its template so far.
    open_ = paths.select("n", F.split("path", "/", -1).alias("segments"), F.lit("").alias("template"))
    level = 1
    while True:
        deeper = open_.where(F.size("segments") > level)
        if parts * (deeper.agg(F.sum("n")).first()[0] or 0) < max(total, 1):
            break  # too few requests are left for any segment to stay
        segment = F.get("segments", F.lit(level))
        common = deeper.groupBy("template", segment.alias("kept")).agg(F.sum("n").alias("m")).where(
            F.col("m") * parts >= total).select(F.col("template").alias("_template"), "kept")
        joined = open_.join(F.broadcast(common), (F.col("template") == F.col("_template")) & (segment == F.col("kept")), "left")
        grown = F.concat("template", F.lit("/"), F.coalesce("kept", F.lit("*")))
        template = F.when(F.size("segments") > level, grown).otherwise(F.col("template"))
        open_ = stored(joined.select("n", "segments", template.alias("template")), "templates")
        level += 1
    rest = F.repeat(F.lit("/*"), F.greatest(F.size("segments") - level, F.lit(0)))
    return open_.groupBy(F.concat("template", rest).alias("template")).agg(
        F.count(F.lit(1)).alias("path_count"), F.sum("n").alias("request_count"))


def page_links(requests: DataFrame, site: str = SITE_ADDRESS) -> DataFrame:
    """(source, url, n): how often a page of the site led to another one, or to itself."""
    referrer = log_referrer("value")
    links = filter_path_requests(requests).where(F.startswith(referrer, F.lit(f"{site}/"))).select(
        F.substring(referrer, len(site) + 1, 1 << 30).alias("source"), "url")
    return links.groupBy("source", "url").agg(F.count(F.lit(1)).alias("n"))


def page_link_rank(links: DataFrame, tolerance: float = 1e-5, most_rounds: int = 200) -> DataFrame:
    """(url, link_requests, rank) of the pages in `links(source, url, n)`.

    A page's rank is the share of time spent there by a visitor who follows the
    site's links as often as visitors did, and goes on at any page now and then or
    where no link leads on.  Ranks are passed along all links until none changes by
    more than `tolerance` of itself; each round is two joins on pages.
    """
    links = stored(links, "links")
    sent = links.groupBy(F.col("source").alias("url")).agg(F.sum("n").alias("sent"))
    received = links.groupBy("url").agg(F.sum("n").alias("link_requests"))
    pages = stored(received.join(sent, "url", "full").fillna(0, ["link_requests"]).withColumn(
        "page", F.monotonically_increasing_id()), "pages")
    count = pages.count()
    # The rounds know pages by number; links stay dealt out by the page they leave.
    leaving = pages.select(F.col("url").alias("source"), F.col("page").alias("from"), "sent")
    width = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = freeze(links.join(leaving, "source").join(pages.select("url", "page"), "url").select(
        "from", "page", (F.col("n") / F.col("sent")).alias("share")).repartition(width, "from"))
    ranks = pages.select("page", F.col("sent").isNull().alias("stuck"), F.lit(1 / max(count, 1)).alias("rank"))
    for _ in range(most_rounds):
        stuck = ranks.where("stuck").agg(F.sum("rank")).first()[0] or 0.0
        passed = shares.join(ranks.select(F.col("page").alias("from"), "rank"), "from").groupBy("page").agg(
            F.sum(F.col("rank") * F.col("share")).alias("passed"))
        base = (1 - DAMPING + DAMPING * stuck) / max(count, 1)
        ranks = stored(ranks.withColumnRenamed("rank", "before").join(passed, "page", "left").select(
            "page", "stuck", "before", (F.lit(base) + DAMPING * F.coalesce("passed", F.lit(0.0))).alias("rank")), "ranks")
        change = ranks.agg(F.max(F.abs(F.col("rank") / F.col("before") - 1))).first()[0] or 0.0
        ranks = ranks.drop("before")
        if change <= tolerance:
            return pages.join(ranks, "page").select("url", "link_requests", "rank")
    raise RuntimeError(f"page ranks still change by {change:.1e} of themselves after {most_rounds} rounds")


def returning_hosts(requests: DataFrame) -> DataFrame:
    """(first_day, second_day, hosts): about how many hosts came on both days, for any
    two days.  Each day's hosts are kept as one sketch of fixed size, and two sketches
    are intersected, so the log is grouped once, however many pairs of days there are."""
    days = requests.select("hostname", utc_day(request_time("value")).alias("day")).where("day IS NOT NULL")
    seen = days.groupBy("day").agg(F.theta_sketch_agg("hostname", SKETCH_LOG_SIZE).alias("hosts"))
    # One row per day: few enough to stand in one list, from which pairs are made.
    listed = seen.agg(F.array_sort(F.collect_list(F.struct("day", "hosts"))).alias("days"))
    first = listed.select("days", F.posexplode("days").alias("place", "a"))
    pairs = first.select("a", F.explode(F.slice("days", F.col("place") + 2, F.size("days"))).alias("b"))
    common = F.theta_sketch_estimate(F.theta_intersection("a.hosts", "b.hosts"))
    return pairs.select(F.col("a.day").alias("first_day"), F.col("b.day").alias("second_day"), common.cast("double").alias("hosts"))


def run_error_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Outages of the web and edge servers."""
    lines = [read_table(spark, base, name).select("file_name", "value") for name in ("access_lines", "edge_lines")]
    return error_bursts(requests_of(lines[0].unionByName(lines[1]), keep=["file_name", "value"]))


def run_url_templates(spark: SparkSession, base: str) -> DataFrame:
    """Kinds of pages and how often they are requested."""
    return url_templates(requests_of(read_access_lines(spark, base)))


def run_page_link_rank(spark: SparkSession, base: str) -> DataFrame:
    """Pages by how the site's links lead to them."""
    return page_link_rank(page_links(requests_of(read_access_lines(spark, base), keep=["value"])))


def run_returning_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Hosts that came on both of any two days."""
    return returning_hosts(requests_of(read_access_lines(spark, base), keep=["value"]))


ERROR_BURSTS_SQL = RESPONSES_SQL.replace("FROM access_lines", "FROM (FROM access_lines UNION ALL BY NAME FROM edge_lines)") + """,
hours AS (
    SELECT split_part(file_name, '/', 1) AS server, date_trunc('hour', seen_at) AS hour,
           count(*) AS response_count, count(*) FILTER (status >= 500) AS error_count, error_count / response_count AS error_share
    FROM responses WHERE seen_at IS NOT NULL AND status BETWEEN 200 AND 599 GROUP BY 1, 2
),
usual AS (
    SELECT *, median(error_share) OVER (PARTITION BY server, hour(hour)) AS usual_share FROM hours
),
strayed AS (
    SELECT *, median(abs(error_share - usual_share)) OVER (PARTITION BY server, hour(hour)) AS spread FROM usual
)
SELECT server, hour, response_count, error_count, error_share, usual_share FROM strayed
WHERE error_count >= 5 AND error_share - usual_share > 5 * greatest(spread, 0.02) + 1e-9
"""
