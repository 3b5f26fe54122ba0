"""Token counts of documents without materialising token ids.

Every distinct pre-token of the corpus is counted once.  The counts are joined to the
pre-token frequencies of each document, and a document's count is the sum.

Common pre-tokens make up most of any text.  A pre-token is common if it is short and
at least one in `MOST_COMMON` of all, so there are at most that many, and they are
sent to the texts.  Only the rest is shuffled to its counts; none of it is frequent
enough to burden a task, except for long strings, whose join Spark splits.

Defined results: null and empty texts have no bytes and no tokens.  Every row
gives one row, repeated and null ids included.  Other columns are ignored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.llm.pretokens import count_tokens, default_vocabulary, pre_token_column
from logatlas.sources.storage import stored
from logatlas.sources.tables import read_table

CONTEXT_TOKENS = 1024
MOST_COMMON = 1 << 21
LONGEST_COMMON = 64  # bytes


def token_counts(
    documents: DataFrame, vocabulary: str | None = None, limit: int = CONTEXT_TOKENS, most_common: int = MOST_COMMON
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of `documents`, as the
    vocabulary file's library counts them, without special tokens added."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("bigint")
    def tokens(pieces: pd.Series) -> pd.Series:
        return pd.Series(count_tokens(pieces.tolist(), path), dtype="int64")

    text = F.coalesce("text", F.lit(""))
    pieces = F.explode(pre_token_column(text, path)).alias("piece")
    distinct = documents.select(pieces).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(distinct.select("piece", "n", tokens("piece").alias("tokens")), "pre_tokens")
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_common = (F.col("n") * most_common >= total) & (F.octet_length("piece") <= LONGEST_COMMON)
    common = F.broadcast(counts.where(is_common).select("piece", "tokens"))
    rare = counts.where(~is_common).select("piece", "tokens")

    # Rows are numbered where they are read, before they are cut.
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    size = F.octet_length(text).cast("bigint").alias("n_bytes")
    here = numbered.select("row", "doc_id", size, pieces).join(common, "piece", "left").groupBy("row", "doc_id", "n_bytes").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("n_tokens"))
    elsewhere = numbered.select("row", pieces).join(common, "piece", "left_anti").join(rare, "piece").groupBy("row").agg(
        F.sum("tokens").alias("more"))
    counted = here.join(elsewhere, "row", "left").withColumn("n_tokens", F.col("n_tokens") + F.coalesce("more", F.lit(0)))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def run_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of all documents under `base`."""
    return token_counts(read_table(spark, base, "documents"))
