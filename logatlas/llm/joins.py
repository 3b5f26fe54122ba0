"""Join large tables of texts with small ones without moving the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROWS_SENT = 1 << 20


def sent_if_small(table: DataFrame, most_rows: int | None = None) -> DataFrame:
    """`table` as the smaller side of a join: sent to all tasks if it has at most
    `most_rows` rows (of some 50 bytes each), else joined as Spark chooses."""
    return F.broadcast(table) if table.count() <= (MOST_ROWS_SENT if most_rows is None else most_rows) else table
