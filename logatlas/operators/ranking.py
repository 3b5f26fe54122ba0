"""Top-k rows per group.

`row_number() <= k` over a window lets Spark insert a partial group limit in
every map task before the shuffle, so even a group holding a third of all rows
sends at most k rows per map task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by `order` (a total order within the group)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
