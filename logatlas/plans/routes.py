"""Routes through the site: sequences of pages that many visits have in common.

Every page view is a row that knows the view before it.  Paths grow by one page a
round: a path of n pages ends at a view if one of n - 1 pages ends there and another
at the view before, and it is kept if enough visits contain it.  No visit is ever
held in one row, so a crawler whose visit never ends costs no more than its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logatlas.functions.parsing import log_host, log_target
from logatlas.functions.timeparse import request_time
from logatlas.plans.responses import VISIT_GAP_SECONDS
from logatlas.sources.storage import stored
from logatlas.sources.tables import read_access_lines


def _with_previous(views: DataFrame) -> DataFrame:
    """`views` with the view before each in its visit, as column `before`.  Views are put
    in order within stretches of time; the first of a stretch follows the last of the
    stretch before, so a long visit is spread over many tasks."""
    ends = views.groupBy("visit", "stretch").agg(F.max("view").alias("end"))
    earlier = ends.select("visit", "stretch", F.lag("end").over(Window.partitionBy("visit").orderBy("stretch")).alias("earlier"))
    in_order = Window.partitionBy("visit", "stretch").orderBy("view")
    return views.join(earlier, ["visit", "stretch"]).withColumn(
        "before", F.coalesce(F.lag("view").over(in_order), "earlier")).drop("earlier")


def page_views(access_lines: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """(id, visit, url, previous): the pages of each visit, a page that is requested again
    in direct succession once.  `previous` is the id of the view before, `visit` a
    line_id of the visit's start; lines that were delivered again count once."""
    line = F.struct("line_id", log_host("value").alias("hostname"), request_time("value").alias("at"), log_target("value").alias("url"))
    lines = stored(
        access_lines.select("file_name", "line_no", line.alias("line")).groupBy("file_name", "line_no").agg(F.min("line").alias("line"))
        .select("line.*", F.floor(F.unix_seconds("line.at") / gap_seconds).alias("stretch"))
        .where("hostname <> '' AND at IS NOT NULL"), "visit_lines")
    # Lines of one stretch always share a visit.
    stretches = lines.groupBy("hostname", "stretch").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("line_id").alias("line_id"))
    by_time = Window.partitionBy("hostname").orderBy("stretch")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(by_time))
    started = F.when(F.coalesce(pause > gap_seconds, F.lit(True)), F.col("line_id"))
    visits = stretches.withColumn("started", started).select(
        "hostname", "stretch", F.last("started", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("visit"))
    views = lines.where(F.col("url").startswith("/")).join(visits, ["hostname", "stretch"]).select(
        "visit", "stretch", F.struct("at", "line_id", "url").alias("view"))
    changes = _with_previous(views).where("before IS NULL OR before.url <> view.url").drop("before")
    return _with_previous(changes).select(
        F.col("view.line_id").alias("id"), "visit", "view.url", F.col("before.line_id").alias("previous"))


def frequent_visit_paths(views: DataFrame, least_visits: int = 2, visits_per_path: int = 2000) -> DataFrame:
    """(pages, visit_count): paths of two or more pages in direct succession that at least
    `least_visits` visits contain, and at least one in `visits_per_path` of all visits."""
    views = stored(views, "page_views")
    least = max(least_visits, -(-views.select("visit").distinct().count() // visits_per_path))

    def kept(found: DataFrame, keys: list[str]) -> DataFrame:
        """Paths in enough visits; a path is known by the smallest view at which it ends."""
        in_visit = found.groupBy(*keys, "visit").agg(F.min("id").alias("path"))
        return in_visit.groupBy(*keys).agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("visit_count")).where(
            F.col("visit_count") >= least)

    pages = stored(kept(views, ["url"]), "paths")
    ends = stored(views.join(pages, "url").select("id", "visit", "previous", "path"), "path_ends")
    paths = pages.select("path", F.array("url").alias("pages"), "visit_count")
    found = paths.limit(0)
    while True:
        longer = ends.withColumnRenamed("path", "tail").join(
            ends.select(F.col("id").alias("previous"), F.col("path").alias("head")), "previous")
        grown = stored(kept(longer, ["head", "tail"]), "paths")
        if grown.isEmpty():
            return found.select("pages", "visit_count")
        ends = stored(longer.join(grown, ["head", "tail"]).select("id", "visit", "previous", "path"), "path_ends")
        heads = paths.select(F.col("path").alias("head"), F.col("pages").alias("start"))
        tails = paths.select(F.col("path").alias("tail"), F.element_at("pages", -1).alias("page"))
        paths = stored(grown.join(heads, "head").join(tails, "tail").select(
            "path", F.array_append("start", F.col("page")).alias("pages"), "visit_count"), "paths")
        found = found.unionByName(paths)


def run_frequent_visit_paths(spark: SparkSession, base: str) -> DataFrame:
    """Sequences of pages that many visits have in common."""
    return frequent_visit_paths(page_views(read_access_lines(spark, base)))
