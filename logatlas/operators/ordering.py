"""Total orders of the reports and their 1-based positions.

A sort is a range-partitioned shuffle followed by a per-partition sort, so it
scales out.  Positions are computed without funnelling rows into one task:
the sorted result is checkpointed to the shared folder (fixing which rows sit
in which partition), partition sizes are counted (one number per partition),
and each row's position is its partition's offset plus its index within it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logatlas.sources.storage import freeze

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def sort_by_count_desc(country_counts: DataFrame) -> DataFrame:
    """Busiest country first; ties broken by country ascending."""
    return country_counts.orderBy(F.desc("request_count"), F.asc("country"))


def sort_by_country_then_count(url_counts: DataFrame) -> DataFrame:
    """Country ascending, then count descending, then url ascending."""
    return url_counts.orderBy(F.asc("country"), F.desc("request_count"), F.asc("url"))


def sort_by_url(url_lists: DataFrame) -> DataFrame:
    """URL ascending in binary order."""
    return url_lists.orderBy(F.asc("url"))


def with_position(ordered: DataFrame, name: str = "position") -> DataFrame:
    """Append the 1-based place of each row of a sorted DataFrame.

    The sort order must be total (ties broken) for positions to be repeatable.
    """
    frozen = freeze(ordered)
    part = F.spark_partition_id()
    index = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _ROW_BITS)
    if frozen.rdd.getNumPartitions() <= 1:  # metadata only: no offsets to add
        return frozen.withColumn(name, index + 1)
    # One small row per non-empty partition: its number and row count.
    sizes = sorted(frozen.groupBy(part).agg(F.count(F.lit(1))).collect())
    before = accumulate((rows for _, rows in sizes), initial=0)
    offsets = frozen.sparkSession.createDataFrame(
        [(number, offset) for (number, _), offset in zip(sizes, before)], "_part int, _offset bigint")
    placed = frozen.select("*", part.alias("_part"), index.alias("_index")).join(F.broadcast(offsets), "_part")
    return placed.select(*frozen.columns, (F.col("_offset") + F.col("_index") + 1).alias(name))
