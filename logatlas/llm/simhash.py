"""Near-duplicate documents by SimHash.

Fingerprint: a 64-bit hash of every run of three words; a bit of the
fingerprint is 1 if it is set in more than half of the hashes.  Documents
whose fingerprints differ in at most three bits are linked, and linked
documents form a group.

Search: three differing bits touch at most three of the eight bytes, so two
linked fingerprints agree in at least five bytes at their positions.  The
inverted index lists each distinct fingerprint under every choice of five
positional bytes: sharing a list is the same as reaching that count, and lists
stay short where one byte per list would pair up everything.  Within a list
the fingerprints differ in three known bytes only, so it has at most 2^24
entries; it is verified bit by bit and gives a spanning tree of its links,
never all pairs.

Defined results: null and empty texts have fingerprint 0 and are linked like
any other; texts of fewer than three words are hashed whole.  Null ids get a
fingerprint and count only if a group has no other id.  Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.llm.components import connected_components
from logatlas.sources.storage import freeze
from logatlas.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
_HASHES_AT_ONCE = 1 << 16  # bounds the bit matrix of a very long text


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII case and blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), _HASHES_AT_ONCE):
        block = slice(k, k + _HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[block], ends[block])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row of `documents`."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select("doc_id", simhash("text").alias("fingerprint"))


def _bytes_at(positions: tuple[int, ...]) -> int:
    """Signed mask that keeps the bytes at `positions`."""
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _list_links(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints: each one
    reached takes all those still unreached within `max_bits` of it."""
    left = members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            centre = reached.pop()
            near = np.bitwise_count((left ^ centre).view(np.uint64)) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                yield from ((int(centre), int(x)) for x in found)
                reached.extend(found)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_bits` of each other."""
    keep = 8 - max_bits  # bytes that a linked pair must share
    keys = [
        F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(_bytes_at(positions))))
        for n, positions in enumerate(combinations(range(8), keep))
    ]
    index = distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint").repartition("key")
    lists = index.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    # Most lists hold one or two fingerprints: their smallest and largest are the whole list.
    pairs = lists.where("size = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    longer = (
        index.join(lists.where("size > 2").select("key"), "key")
        .groupBy("key").agg(F.collect_list("fingerprint").alias("members")).select("members")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                found = list(_list_links(np.asarray(members, dtype=np.int64), max_bits))
                if found:
                    yield pd.DataFrame(found, columns=["a", "b"])

    return pairs.unionByName(longer.mapInPandas(link, "a bigint, b bigint")).distinct()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document with the smallest id of
    its group.  `documents` has doc_id and text."""
    prints = freeze(fingerprints(documents, shingle_words))
    links = fingerprint_links(prints.select("fingerprint").distinct(), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    # One row per distinct fingerprint, frozen: a print with very many copies can then be split.
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = firsts.join(groups, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    names = freeze(grouped.join(lowest, "component").select("fingerprint", "component_id"))
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of all documents under `base`, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
