"""Audit how the wording of each source differs from the rest of its language.

Every language keeps the terms that enough of its documents hold.  Sources are
compared by the smoothed shares of these terms in their texts: each with every
other source of the language, and with the language as a whole, term by term.

Terms are counted where the texts are read and stored with their digests.  From
then on only the digests, of fixed width, are grouped and shuffled.  Strings are
read again for terms that are kept: the smallest and the largest string of each
digest show whether different terms share it, and such a digest is split into its
terms and counted anew, so results don't depend on the width of digests.  Names of
terms are joined to those rows alone that can be among the first of their source.

All arithmetic is in whole numbers.  Defined results: null texts, languages and
sources are empty ones, and repeated rows count each.  Sources without any kept
term have counts of zero.  If a language keeps no term its sources don't differ
(0) and list no terms.  Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logatlas.llm.joins import sent_if_small
from logatlas.sources.storage import freeze, stored
from logatlas.sources.tables import read_table

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5  # added to every count
SCALE = 1_000_000_000  # shares are whole numbers of this size at most
DIGEST_BITS = 64
_MOST_HELD = 2_000_000  # terms of sources that a task counts at a time
_CELLS = 1 << 18  # of the tables of shares that are compared at a time

# Bytes of UTF-8 text as terms see them: ASCII letters in lower case and everything
# beyond ASCII stay, all else separates.
_TERM_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))

COUNTS = "lang string, term binary, documents bigint, counts array<struct<source:string,n:bigint>>"
TERM = ["digest", "split"]


def _rows_of(lang: str, holders: Counter, occurrences: dict[str, Counter]) -> pa.RecordBatch:
    """One row for each term of a language, with its occurrences by source."""
    number = {term: n for n, term in enumerate(holders)}
    places = np.fromiter((number[t] for held in occurrences.values() for t in held), np.int64)
    order = np.argsort(places, kind="stable")
    n = pa.array((n for held in occurrences.values() for n in held.values()), pa.int64())
    source = pa.array(list(occurrences)).take(pa.array(np.repeat(np.arange(len(occurrences)), list(map(len, occurrences.values())))))
    pairs = pa.StructArray.from_arrays([source.take(pa.array(order)), n.take(pa.array(order))], names=["source", "n"])
    ends = np.concatenate([[0], np.cumsum(np.bincount(places, minlength=len(holders)))])
    return pa.RecordBatch.from_arrays([
        pa.repeat(lang, len(holders)), pa.array(list(holders), pa.binary()), pa.array(list(holders.values()), pa.int64()),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], names=["lang", "term", "documents", "counts"])


def count_terms(documents: DataFrame) -> DataFrame:
    """Rows of `COUNTS`: how many documents hold a term, and its occurrences by source.
    A term of a language has a row for each task, or more, if the task has many terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders: defaultdict[str, Counter] = defaultdict(Counter)
        occurrences: defaultdict[str, defaultdict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()
                held = occurrences[lang][source]
                size -= len(held)
                held.update(words)
                holders[lang].update(set(words))
                size += len(held)
                if size > _MOST_HELD:
                    yield from (_rows_of(name, holders[name], occurrences[name]) for name in occurrences)
                    holders.clear()
                    occurrences.clear()
                    size = 0
        yield from (_rows_of(name, holders[name], occurrences[name]) for name in occurrences)

    return documents.select("lang", "source", "text").mapInArrow(count, COUNTS)


def _kept(counts: DataFrame, least_documents: int) -> DataFrame:
    """(lang, digest, split): terms that at least so many documents of the language hold."""
    held = counts.groupBy("lang", *TERM).agg(F.sum("documents").alias("documents"))
    return stored(held.where(F.col("documents") >= least_documents).drop("documents"), "terms")


def _named_terms(counts: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """`counts` with digests that are split where terms share one, the kept terms,
    and (digest, split, term) for these."""
    counts = counts.withColumn("split", F.lit(0))
    kept = _kept(counts, least_documents)
    strings = counts.join(sent_if_small(kept.select("digest")), "digest", "left_semi").select("digest", "term").distinct()
    names = freeze(strings.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    shared = names.where("term <> last").select("digest")
    single = names.where("term = last").select("digest", F.lit(0).alias("split"), "term")
    if shared.isEmpty():
        return counts, kept, single
    parts = stored(strings.join(shared, "digest", "left_semi").withColumn(
        "split", F.row_number().over(Window.partitionBy("digest").orderBy("term"))), "terms")
    counts = counts.drop("split").join(parts, ["digest", "term"], "left").withColumn("split", F.coalesce("split", F.lit(0)))
    return counts, _kept(counts, least_documents), single.unionByName(parts)


def _share(n: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    return F.expr(f"1 + ({SCALE} * CAST({n} + {SMOOTHING} AS DECIMAL(24,0))) DIV ({total} + {SMOOTHING} * {terms})")


def _differences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): for each two sources of a language, the summed
    differences of `shares(lang, source, digest, split, p)`.

    `groups(lang, source, absent)` has the share of terms that a source lacks.  A task
    compares some terms and sources at a time, in a table of bounded size."""
    size = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 1
    terms = shares.groupBy("lang").agg(F.count_distinct(*TERM).alias("n")).agg(F.max("n")).first()[0] or 1
    blocks, tiles = -(-terms * size // _CELLS), -(-size * size // _CELLS)
    place = lambda *columns, n: F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = groups.withColumn("block", every(blocks)).withColumn("tile", every(tiles)).withColumn("asks", place("source", n=tiles) == F.col("tile"))
    dealt = shares.withColumn("block", place(*TERM, n=blocks)).withColumn("tile", every(tiles))

    def compare(held: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.reset_index(drop=True)
        row = held.groupby(TERM).ngroup().to_numpy()
        table = np.tile(sources["absent"].to_numpy(np.int64), (row.max(initial=-1) + 1, 1))
        column = pd.Series(sources.index, index=sources["source"])
        table[row, column[held["source"]].to_numpy()] = held["p"]
        names, found = sources["source"].tolist(), []
        for number in np.flatnonzero(sources["asks"]):
            values = np.abs(table - table[:, [number]]).sum(axis=0).tolist()
            found += [(sources["lang"][0], names[number], *pair) for n, pair in enumerate(zip(names, values)) if n != number]
        return pd.DataFrame(found, columns=["lang", "source", "item", "value"])

    keys = ["lang", "block", "tile"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, digest_bits: int = DIGEST_BITS
) -> DataFrame:
    """(lang, source, part, item, value, rank): for each source of a language, all its
    other sources by how much they differ (`pair`), and the terms that it uses more
    than the language does (`term`), the first `top_terms` of them.

    `documents` has text, lang and source.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)
    counts, kept, names = _named_terms(stored(count_terms(documents).withColumn("digest", digest), "terms"), least_documents)

    held = freeze(
        counts.join(sent_if_small(kept), ["lang", *TERM], "left_semi").select("lang", *TERM, F.inline("counts"))
        .groupBy("lang", "source", *TERM).agg(F.sum("n").alias("n")))
    kept = held.groupBy("lang", *TERM).agg(F.sum("n").alias("n"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = freeze(
        documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms"]).withColumn("absent", F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(0)))
    shares = freeze(held.join(groups, ["lang", "source"]).select("lang", "source", *TERM, _share("n", "total", "terms").alias("p")))

    pairs = _differences(shares, groups.select("lang", "source", "absent"))
    usual = kept.join(langs, "lang").select("lang", *TERM, _share("n", "lang_total", "terms").alias("q"))
    more = shares.join(usual, ["lang", *TERM]).where("p > q").withColumn("value", F.col("p") - F.col("q"))
    # Terms that tie with the last one stay until their names decide.
    source = Window.partitionBy("lang", "source")
    first = more.withColumn("place", F.rank().over(source.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    terms = first.join(names, TERM).select("lang", "source", F.col("term").cast("string").alias("item"), "value")
    rank = F.row_number().over(source.orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.withColumn("rank", rank).select(*columns("pair")).unionByName(
        terms.withColumn("rank", rank).where(F.col("rank") <= top_terms).select(*columns("term")))


def run_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Differences between the sources of all documents under `base`."""
    return source_divergence(read_table(spark, base, "documents"))
