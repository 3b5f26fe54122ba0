"""A Merkle tree over a dataset, to prove that single rows are unchanged.

The leaves are digests of rows.  Each group of rows (a source, say) has a tree of
its own, its leaves in order of their id; the groups' roots, in order of their
names, are the leaves of a last tree, whose root stands for the dataset.  A run
is up to `RUN` consecutive nodes of a level; its digest is the node above.

Every level is one self-join: a node's place less its slot in the run is the place
of the sibling in slot zero, where all nodes of the run meet; that row emits their
parent.  A group with a single node left passes it on as it is.

`build_manifest` stores all levels in a folder.  `audit` compares rows as they are
now with it: each row's digest is folded with the stored digests of its siblings,
level by level, which gives the dataset's root if the row is unchanged.

Everything is built from DataFrame functions.  Groups of any size are spread over
tasks by ranges of their ids.  Defined results: null values are digested as such;
rows with a null group form a group of their own, before all others.  Rows that
share group and id are leaves next to each other, in order of their digests, and
are compared in this order; a row without an id is compared only with its equal.
Rows that are gone fold to nothing (null) and are not verified; new rows have no
leaf and are not verified.  The root of an empty table is null.
Columns other than those digested are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logatlas.sources.storage import freeze

RUN = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"
_ROW_BITS = 33  # monotonically_increasing_id keeps the place in a partition in its low bits


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the values, each written as its size in bytes, a colon and its
    text, or as a dash if it is null."""
    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def _leaves(rows: DataFrame, columns: Sequence[str], group: str, key: str) -> DataFrame:
    """(tree, id, alike, again, digest): `alike` and `again` tell rows apart that
    share group and id.  A tree's name sorts like the group's, and a null group has
    a name too."""
    leaves = freeze(rows.select(
        F.coalesce(F.concat(F.lit("."), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("id"), row_digest(columns).alias("digest")))
    # Rows without an id are told apart by their digest, so they don't meet in one task.
    leaves = leaves.withColumn("alike", F.when(F.col("id").isNull(), F.col("digest")).otherwise(""))
    return leaves.withColumn("again", F.row_number().over(Window.partitionBy("tree", "id", "alike").orderBy("digest")))


def _placed(nodes: DataFrame, folder: str, *order: str) -> DataFrame:
    """`nodes`, stored in order, with the place of each in its `tree` (`at`, from 0)
    and the number of nodes there (`size`)."""
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = nodes.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    parts = rows.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "_part", "_first", F.sum("n").over(tree).alias("size"),
                         (F.sum("n").over(tree.orderBy("_part")) - F.col("n")).alias("_before"))
    return rows.join(parts, ["tree", "_part"]).select(
        *nodes.columns, (F.col("_before") + F.col("_row") - F.col("_first")).alias("at"), "size")


def _parents(nodes: DataFrame) -> DataFrame:
    """(tree, at, size, digest, children, lone): the level above `nodes`."""
    slot = F.col("at") % RUN
    first = nodes.where(slot == 0).select("tree", "size", F.col("at").alias("first"))
    siblings = nodes.select("tree", (F.col("at") - slot).alias("first"), F.struct(slot.alias("slot"), "digest").alias("node"))
    runs = first.join(siblings, ["tree", "first"]).groupBy("tree", "first", "size").agg(
        F.array_sort(F.collect_list("node")).alias("run"))
    children, lone = F.col("run.digest"), F.col("size") == 1
    return runs.select(
        "tree", (F.col("first") / RUN).cast("bigint").alias("at"), F.ceil(F.col("size") / RUN).alias("size"),
        F.when(lone, children[0]).otherwise(F.sha2(F.array_join(children, ""), 256)).alias("digest"),
        children.alias("children"), lone.alias("lone"))


def _grow(nodes: DataFrame, folder: str, *order: str) -> int:
    """Store trees over `nodes` as `folder`/0 (with their places), 1 and so on up to
    the roots.  Returns the number of the last level."""
    spark, level = nodes.sparkSession, 0
    _placed(nodes, f"{folder}/sorted", *order).write.parquet(f"{folder}/0")
    left = spark.read.parquet(f"{folder}/0").agg(F.max("size")).first()[0] or 1
    while level == 0 or left > 1:
        _parents(spark.read.parquet(f"{folder}/{level}")).write.parquet(f"{folder}/{level + 1}")
        level, left = level + 1, ceil(left / RUN)
    return level


def build_manifest(
    rows: DataFrame, folder: str, columns: Sequence[str] = COLUMNS, group: str = "source", key: str = "doc_id"
) -> None:
    """Store the trees over `rows` in the new folder `folder`, in shared storage."""
    spark = rows.sparkSession
    groups = _grow(_leaves(rows, columns, group, key), f"{folder}/groups", "id", "digest")
    roots = spark.read.parquet(f"{folder}/groups/{groups}").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    dataset = _grow(roots, f"{folder}/dataset", "name")
    spark.range(1).select(F.lit(groups).alias("groups"), F.lit(dataset).alias("dataset")).write.parquet(f"{folder}/heights")


def _with_paths(nodes: DataFrame, folder: str, height: int, roots: DataFrame) -> DataFrame:
    """`nodes(tree, at)` of the lowest level with the columns of `roots(tree, path)`.
    The path is a list of steps upwards: the digests before and after a node in its run."""
    slot, above = (F.col("at") % RUN).cast("int"), F.floor(F.col("at") / RUN)
    beside = F.struct(F.array_join(F.slice("children", F.lit(1), slot), "").alias("before"),
                      F.array_join(F.slice("children", slot + 2, F.lit(RUN)), "").alias("after"))
    longer = F.when(F.col("lone"), F.col("path")).otherwise(F.concat(F.array(beside), "path"))
    paths = roots.withColumn("at", F.lit(0).cast("bigint"))
    for level in range(height, 0, -1):
        runs = nodes.sparkSession.read.parquet(f"{folder}/{level}").select("tree", "at", "children", "lone")
        runs = runs.join(paths, ["tree", "at"]).withColumnRenamed("at", "above")
        # Paths go down run by run; only the nodes of the lowest level get one each.
        below = nodes if level == 1 else nodes.sparkSession.read.parquet(f"{folder}/{level - 1}").select("tree", "at")
        paths = below.withColumn("above", above).join(runs, ["tree", "above"], "left").withColumn("path", longer)
        paths = paths.drop("above", "children", "lone")
    return paths


def audit(
    rows: DataFrame, folder: str, columns: Sequence[str] = COLUMNS, group: str = "source", key: str = "doc_id"
) -> DataFrame:
    """(`key`, leaf, subroot, root, proof_sha256, folded_root, verified) for each row
    that the manifest `folder` holds or `rows` has now: its recorded digest, the roots
    of its group and of the dataset, the digest of all siblings beside its path, the
    root that its present digest leads to, and whether that is the recorded one."""
    spark = rows.sparkSession
    heights = spark.read.parquet(f"{folder}/heights").first()
    top = spark.read.parquet(f"{folder}/dataset/{heights['dataset']}").select(
        "tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    subroots = spark.read.parquet(f"{folder}/dataset/0").select("tree", "name", "at", F.col("digest").alias("subroot"))
    groups = _with_paths(subroots, f"{folder}/dataset", heights["dataset"], top).select(
        F.col("name").alias("tree"), "subroot", "root", "path")

    recorded = spark.read.parquet(f"{folder}/groups/0").withColumnRenamed("digest", "leaf")
    now = _leaves(rows, columns, group, key).select(*[F.col(c).alias(f"now_{c}") for c in ("tree", "id", "alike", "again", "digest")])
    same = [F.col(c).eqNullSafe(F.col(f"now_{c}")) for c in ("tree", "id", "alike", "again")]
    both = recorded.join(now, reduce(and_, same), "full").select(
        "tree", "at", F.coalesce("id", "now_id").alias("id"), "leaf", F.col("now_digest").alias("found"))
    proved = _with_paths(both, f"{folder}/groups", heights["groups"], groups)
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    up = F.aggregate("path", F.col("found"), lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
    return proved.select(
        F.col("id").alias(key), "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), up.alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
