"""Find benchmark passages inside training documents, word substitutions included.

A passage is `min_words` consecutive words of a benchmark item, or the whole item if
it is shorter.  A document repeats it if as many consecutive words of the document
agree with it, place by place, in at least `min_share` of them.

Spaced seeds: a mask such as 110111 is laid over every run of six words and
hashes only the words under a 1, so a passage in which the word under the 0 was
changed still gives the same hash.  Hashes of the passages are joined with those of
every window of every document; around each hit, the words of the document are
compared with the passage.  The masks are chosen so that every repeated passage gives
a hit, whichever of its words were changed.

Everything is built from DataFrame functions.  Documents are hashed in one pass, in
blocks of `BLOCK_WORDS` words, and only windows whose hash is in a filter of bounded
size leave it.  An item that repeats itself has few different passages, so its cost
grows with the length of a document, not with that of both.

Defined results: null or empty texts and items overlap nothing; an item of one
word overlaps every document that has the word.  Documents sharing an id are
reported together, null ids included; repeated benchmark items count once.
Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.sources.storage import work_dir
from logatlas.sources.tables import read_table

# Masks that hash more words give fewer hits by chance, but more of them are needed.
MOST_MASKS = 4
LONGEST_MASK = 13
BLOCK_WORDS = 4096
_FILTER_BITS = 20  # of a hash, that choose the row of the filter; six more choose a bit there
_MOST_SENT = 1 << 17  # hashes of passages, of some 250 bytes each, that are sent to every task


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-cased words (runs of letters and digits)."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def covering_masks(width: int, changes: int) -> list[tuple[int, ...]]:
    """Masks, as the places of their words, for passages of `width` words: whichever
    `changes` words of a passage are changed, some mask fits between them.  They
    hash as many words as `MOST_MASKS` masks can."""
    parts = ceil(width / LONGEST_MASK)
    width, changes = width // parts, changes // parts  # one part of a long passage has no more changes
    patterns = list(combinations(range(width), changes))
    every = (1 << len(patterns)) - 1
    touching = [sum(1 << n for n, pattern in enumerate(patterns) if place in pattern) for place in range(width)]
    for weight in range(width - changes, 0, -1):
        fitting = {}
        for others in combinations(range(1, width), weight - 1):
            mask = (0, *others)
            fitting[mask] = reduce(or_, (
                every & ~reduce(or_, (touching[at + k] for k in mask)) for at in range(width - mask[-1])))
        masks, left = [], every
        while left and len(masks) < MOST_MASKS:
            masks.append(max(fitting, key=lambda mask: (fitting[mask] & left).bit_count()))
            left &= ~fitting[masks[-1]]
        if not left:
            return masks
    raise ValueError("passages must keep a word")


def _passages(benchmark: DataFrame, min_words: int, min_share: float) -> tuple[DataFrame, list[tuple[int, ...]]]:
    """(seed, skip, passage, item_id) and the masks behind the seeds: each different
    passage of an item, hashed with each mask from each place `skip` where it fits."""
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).where(F.size("item") > 0)
    width = F.least(F.lit(min_words), F.size("item"))
    widths = {min_words, *(items.agg(F.collect_set(width)).first()[0])}
    used = {w: covering_masks(w, w - ceil(w * min_share)) for w in sorted(widths)}
    masks = sorted({mask for chosen in used.values() for mask in chosen})
    starts = F.sequence(F.lit(0), F.size("item") - width)
    passages = items.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("item", at + 1, width))).alias("passage")).distinct()
    seeds = F.coalesce(*[
        F.when(F.size("passage") == w, F.array(*[
            F.struct(F.xxhash64(F.lit(masks.index(mask)), *[F.get("passage", F.lit(skip + k)) for k in mask]).alias("seed"), F.lit(skip).alias("skip"))
            for mask in chosen for skip in range(w - mask[-1])]))
        for w, chosen in used.items()])
    return passages.select(F.inline(seeds), "passage", "item_id"), masks


def _windows(documents: DataFrame, masks: list[tuple[int, ...]], min_words: int) -> DataFrame:
    """(doc_id, words, i, seed): one row per mask and word of each block of words; the
    word's place is the remainder of i by the size of the block.  Neighbouring blocks
    share the words of a passage, so that each passage is whole in one of them."""
    def blocks(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(BLOCK_WORDS))
        return F.transform(starts, lambda at: F.slice(words, at + 1, F.lit(BLOCK_WORDS + min_words)))

    def seeds(number: int, mask: tuple[int, ...]) -> Column:
        return F.transform("words", lambda word, i: F.xxhash64(F.lit(number), word, *[F.get("words", i + k) for k in mask[1:]]))

    hashed = documents.select("doc_id", F.explode(F.transform(F.array(word_hashes(F.col("text"))), blocks)[0]).alias("words"))
    # Exploded from a column of its own, seeds pass the filter without copies of the words;
    # the outer form keeps Spark from computing that column twice, to drop empty ones first.
    hashed = hashed.select("doc_id", "words", F.concat(*[seeds(n, mask) for n, mask in enumerate(masks)]).alias("seeds"))
    return hashed.select("doc_id", "words", F.posexplode_outer("seeds").alias("i", "seed"))


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 13,
    min_share: float = 0.75,
) -> DataFrame:
    """(doc_id, item_id, shared_words): every document that repeats a passage of a
    benchmark item, with the number of equal words in the passage that agrees best.

    `documents` has doc_id and text, `benchmark` has item_id and text.
    """
    spark = documents.sparkSession
    folder = f"{work_dir(spark, 'decontamination')}/passages"
    passages, masks = _passages(benchmark, min_words, min_share)
    passages.write.parquet(folder)
    passages = spark.read.parquet(folder)
    row = F.shiftrightunsigned("seed", 64 - _FILTER_BITS)
    bit = F.col("seed").bitwiseAND(F.lit(63)).cast("int")
    known = passages.groupBy(row.alias("row")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(seed & 63 AS INT))")).alias("bits"))
    place = F.col("i") % F.size("words")
    before = F.least(place, F.lit(min_words))
    hits = (
        _windows(documents.select("doc_id", "text"), masks, min_words)
        .join(F.broadcast(known), row == F.col("row")).where(F.getbit("bits", bit) == 1)
        .select("doc_id", "seed", before.alias("at"), F.slice("words", place - before + 1, F.lit(2 * min_words)).alias("near")))
    if passages.count() <= _MOST_SENT:
        passages = F.broadcast(passages)
    first, width = F.col("at") - F.col("skip"), F.size("passage")
    window = F.slice("near", F.greatest(first, F.lit(0)) + 1, width)
    same = F.aggregate(F.zip_with(window, "passage", lambda a, b: (a == b).cast("int")), F.lit(0), lambda a, b: a + b)
    fits = (first >= 0) & (first + width <= F.size("near"))
    return (
        hits.join(passages, "seed").where(fits)
        .select("doc_id", "item_id", same.cast("bigint").alias("shared_words"), width.alias("width"))
        .where(F.col("shared_words") >= F.ceil(F.col("width") * min_share))
        .groupBy("doc_id", "item_id").agg(F.max("shared_words").alias("shared_words"))
    )


def run_benchmark_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Overlaps of all documents with all benchmark items under `base`."""
    return benchmark_overlaps(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
