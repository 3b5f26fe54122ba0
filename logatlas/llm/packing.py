"""Pack tokenized documents into training sequences of one length.

A document's ids, with the separator after them, are cut into full windows;
the rest is cut into pieces of at most `PIECE_TOKENS`.  Pieces are gathered for
`WINDOWS_AT_ONCE` windows and divided by Karmarkar-Karp multiway differencing:
of all partial divisions, the two with the largest differences are merged so
that the fullest window of one meets the emptiest of the other.  If the fullest
window exceeds the capacity, the division is made again with one window more.

Rows are packed where they are read; nothing is shuffled, and a task holds one
gathering at a time.  Sequence ids are unique but not consecutive.  They follow
the rows of each partition, so store the result before joining it to itself.

Defined results: null and empty texts are the separator alone.  Every row is a
document of its own, repeated and null ids included.  Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.llm.pretokens import default_vocabulary, id_bytes, parts_of, pre_tokens
from logatlas.sources.tables import read_table

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
PIECE_TOKENS = 256
WINDOWS_AT_ONCE = 128
_ROWS_AT_ONCE = 1024
_TEXTS_AT_ONCE = 1024  # the more, the fewer words are looked up again
_TEXT_BYTES_AT_ONCE = 1 << 22
_SEQUENCES_PER_TASK = 1 << 33

PACKED = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def divide(sizes: list[int], windows: int) -> tuple[np.ndarray, int]:
    """Karmarkar-Karp: the window of each piece, and the size of the fullest window.

    A partial division is one chain of pieces per window, held as sums, first
    and last pieces; merging two joins their chains pairwise.
    """
    after = np.full(len(sizes) + 1, -1)  # next piece in the chain; the last entry takes writes for empty chains
    queue = []
    for piece, size in enumerate(sizes):
        sums, first = np.zeros(windows, dtype=np.int64), np.full(windows, -1)
        sums[0], first[0] = size, piece
        queue.append((-size, piece, sums, first, first))
    heapq.heapify(queue)
    base = 0  # what all windows have in common is kept apart
    while len(queue) > 1:
        _, order, sums, first, last = heapq.heappop(queue)  # fullest window first
        _, _, other, other_first, other_last = heapq.heappop(queue)
        other, other_first, other_last = other[::-1], other_first[::-1], other_last[::-1]
        after[last] = np.where(last >= 0, other_first, -1)
        sums = sums + other
        first = np.where(first >= 0, first, other_first)
        last = np.where(other_last >= 0, other_last, last)
        by_size = np.argsort(-sums, kind="stable")
        sums, first, last = sums[by_size], first[by_size], last[by_size]
        base += int(sums[-1])
        sums = sums - sums[-1]
        heapq.heappush(queue, (-int(sums[0]), order, sums, first, last))
    _, _, sums, first, _ = queue[0]
    chosen = np.empty(len(sizes), dtype=np.int64)
    for window, piece in enumerate(first.tolist()):
        while piece >= 0:
            chosen[piece] = window
            piece = int(after[piece])
    return chosen, base + int(sums[0])


def pack_pieces(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each piece, with as few windows as the division allows."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        chosen, fullest = divide(sizes, windows)
        if fullest <= capacity:
            return chosen
        windows += 1


def pack_documents(
    documents: DataFrame,
    vocabulary: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    piece_tokens: int = PIECE_TOKENS,
    windows_at_once: int = WINDOWS_AT_ONCE,
) -> DataFrame:
    """One row per piece: doc_id, start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset there."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pre_tokens(vocabulary or default_vocabulary(), id_bytes)
        separator = id_bytes([SEPARATOR])
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        columns = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in map(str.split, PACKED.split(", "))])
        rows: list[tuple] = []
        waiting: list[tuple] = []
        waiting_tokens = 0

        def placed() -> list[tuple]:
            """The waiting pieces with their sequences and offsets."""
            nonlocal next_id
            chosen = pack_pieces([p[2] for p in waiting], capacity).tolist()
            ends: dict[int, int] = {}
            out = []
            for piece, window in zip(waiting, chosen):
                offset = ends.get(window, 0)
                ends[window] = offset + piece[2]
                out.append((*piece, next_id + window, offset))
            next_id += max(chosen) + 1
            return out

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, c.type) for values, c in zip(zip(*rows), columns)], schema=columns)

        # Only some texts at a time become Python's; the others stay in Spark's batch.
        parts = (batch.slice(*part) for batch in batches for part in parts_of(batch["text"], _TEXTS_AT_ONCE, _TEXT_BYTES_AT_ONCE))
        for part in parts:
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.joined(part["text"].to_pylist())):
                ids += separator
                total = len(ids) // 4
                full = total - total % capacity
                for start in range(0, full, capacity):
                    rows.append((doc_id, start, capacity, ids[4 * start : 4 * (start + capacity)], total, next_id, 0))
                    next_id += 1
                for start in range(full, total, piece_tokens):
                    length = min(piece_tokens, total - start)
                    waiting.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], total))
                    waiting_tokens += length
                if waiting_tokens >= windows_at_once * capacity:
                    rows += placed()
                    waiting, waiting_tokens = [], 0
                if len(rows) >= _ROWS_AT_ONCE:
                    yield table()
                    rows = []
            pa.default_memory_pool().release_unused()  # else each worker keeps some 100 MB
        if waiting:
            rows += placed()
        if rows:
            yield table()

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PACKED)


def with_checksums(packed: DataFrame) -> DataFrame:
    """The packed pieces with the CRC-32 of their ids in place of the ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Sequences of all documents under `base`."""
    return with_checksums(pack_documents(read_table(spark, base, "documents")))
