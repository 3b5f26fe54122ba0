"""Find documents with equal texts by merging runs of digests.

Each input partition makes one run: the digests of its texts in order, each once,
with the number of its copies and the identifier that stays.  In every round,
`RUNS_PER_MERGE` neighbouring runs are exchanged and merged into one, until a
single run holds each digest of the corpus once.  A merged entry keeps the best
identifier of its copies, so however many copies a text has, no round moves more
than one entry of it per run.  The entries of a run are spread over tasks by
their digest, also in the last round.  Texts themselves are never shuffled.

Entries are merged only if their SHA-256 and a second hash agree.

Everything is built from DataFrame functions.  Defined results: texts are equal
if they are after the letters A-Z are lower-cased; a null text is an empty one.
Every row gives one row, and exactly one row of each group is kept: that with the
largest id (or the smallest), any one of those if the id is repeated, and a row
without an id only if the group has no other.  Other columns are ignored.
"""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.sources.storage import freeze
from logatlas.sources.tables import read_table

RUNS_PER_MERGE = 16

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY text)
"""


def lower_ascii(text: Column) -> Column:
    """`text` with only the letters A-Z in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def merge_runs(entries: DataFrame, runs: int, best) -> DataFrame:
    """(digest, check, first, copies), each digest once, from `entries` with the same
    columns and the number of their `run`.  `best` chooses among values of `first`."""
    while True:
        # Tasks sort and combine their own run before it is exchanged.
        entries = entries.groupBy(F.floor(F.col("run") / RUNS_PER_MERGE).alias("run"), "digest", "check").agg(
            best("first").alias("first"), F.sum("copies").alias("copies"))
        runs = ceil(runs / RUNS_PER_MERGE)
        if runs <= 1:
            return entries.drop("run")


def exact_duplicates(documents: DataFrame, largest: bool = True) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of `documents`:
    the id that stays of the documents with its text, how many they are, and
    whether it is this row that stays."""
    text = lower_ascii(F.coalesce("text", F.lit("")))
    rows = freeze(documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("run"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.xxhash64(text).alias("check")))
    named = F.col("doc_id").isNotNull() if largest else F.col("doc_id").isNull()
    entries = rows.select("run", "digest", "check", F.struct(named.alias("named"), "doc_id", "row").alias("first"), F.lit(1).alias("copies"))
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    # Frozen, so that a text with very many copies can be split when its entry goes back to them.
    repeated = freeze(merge_runs(entries, runs, F.max if largest else F.min).where("copies > 1"))
    found = F.col("copies").isNotNull()
    return rows.join(repeated, ["digest", "check"], "left").select(
        "doc_id",
        F.when(found, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def run_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Equal texts among all documents under `base`; the largest id stays."""
    return exact_duplicates(read_table(spark, base, "documents"))
