"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base): the documents that the stage before kept,
and the folder with the tables `labels` and `benchmark`.  `run` writes every
stage's result to shared storage and reads it again for the next.

All stages but the last return the columns of `documents`.  Each row stays or
goes by its own text, also where rows share an id or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.llm.decontamination import benchmark_overlaps
from logatlas.llm.packing import pack_documents
from logatlas.llm.quality import score_quality
from logatlas.llm.secrets import redact, scan_versions
from logatlas.llm.simhash import near_duplicate_groups
from logatlas.sources.storage import work_dir
from logatlas.sources.tables import read_table


def _with_rows(docs: DataFrame) -> DataFrame:
    """`docs` with a unique number `_row`, stored so that it is the same at every reading."""
    path = f"{work_dir(docs.sparkSession, 'rows')}/documents"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the rows in `dropped`, and without their numbers.  The numbers
    are stored first, so Spark knows their size and moves the texts only if they
    are too many to send."""
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'dropped')}/rows"
    dropped.select("_row").distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), "_row", "left_anti").select(*[c for c in docs.columns if c != "_row"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are more likely good than bad."""
    docs = _with_rows(docs)
    labels = docs.select("doc_id", "_row").join(read_table(spark, base, "labels").select("doc_id", "quality"), "doc_id")
    scores = score_quality(docs.withColumn("doc_id", F.col("_row")), labels.select(F.col("_row").alias("doc_id"), "quality"))
    return _without(docs, scores.where("quality < 0.5").select(F.col("doc_id").alias("_row")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one
    without an id only if the group has no other."""
    docs = _with_rows(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = near_duplicate_groups(docs.select(order.alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    return _without(docs, groups.where("doc_id._row <> component_id._row").select("doc_id._row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark."""
    docs = _with_rows(docs)
    leaks = benchmark_overlaps(docs.withColumn("doc_id", F.col("_row")), read_table(spark, base, "benchmark"))
    return _without(docs, leaks.select(F.col("doc_id").alias("_row")))


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    scanned = scan_versions(docs, f"{work_dir(spark, 'secrets')}/ledger", column="_secrets")
    text = redact(F.col("text"), F.col("_secrets"))
    changed = {"text": text, "n_chars": F.when(F.size("_secrets") > 0, F.char_length(text)).otherwise(F.col("n_chars"))}
    return scanned.select(*[
        changed[c].cast(kind).alias(c) if c in changed else F.col(c) for c, kind in docs.dtypes])


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The packed sequences of the documents under `base`."""
    docs = read_table(spark, base, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
