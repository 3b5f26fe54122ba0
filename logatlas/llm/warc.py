"""Write pages as WARC archives and read archives as a table of payload chunks.

Writing: each page is a `response` record, or a `revisit` of the page that has
the same payload and the largest id, if the payload has at least
`REVISIT_BYTES` bytes.  A payload longer than a segment continues in further
records, as the format provides, so no record is larger than a segment.
Spark's text writer stores the records: every record ends with two line breaks,
which are the writer's line separator.

Reading: an archive is compressed and so is read by one task from start to end,
split at double line breaks.  Content-Length tells which of them end a record.
Payloads leave as rows of (record, chunk number) of at most `chunk_bytes`, each with
the size and the SHA-1 up to there.  A task holds one chunk and the text up to the
next double line break; in archives written here that is a segment at most.

Defined results: a null payload is an empty one; a null address is replaced by
the record's id.  A null page id is written as an empty one, read back as null,
and never chosen as the response while a copy has an id.  Rows repeated under
the response's own id are responses too.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.sources.storage import freeze, work_dir
from logatlas.sources.tables import read_table

REVISIT_BYTES = 1000
SEGMENT_CHARS = 1 << 19
CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
END = "\r\n\r\n"  # ends a header block, and every record

CHUNKS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "chunk bigint, payload binary, payload_bytes bigint, payload_digest string, last boolean"
)


def _batches(rows: Iterator[tuple], columns: list[str], size_of) -> Iterator[pd.DataFrame]:
    """Rows as data frames of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row) + 200
        if size >= _BATCH_BYTES:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def page_uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _record(kind: str, record_id: str, headers: dict[str, object], block: str) -> str:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **headers, "Content-Length": len(block.encode())}
    return "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in lines.items() if v is not None) + END + block


def page_records(
    page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str, segment_chars: int
) -> Iterator[str]:
    """The WARC records of one page, without their final line breaks."""
    html, uri = html or "", page_uri(page_id)
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{END}"
    headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", uri, headers | {"WARC-Profile": profile, "WARC-Refers-To": f"<{page_uri(refers_to)}>"}, http)
        return
    segments = range(0, len(html), segment_chars) if len(html) > segment_chars else [0]
    segmented = len(segments) > 1
    yield _record("response", uri, headers | {"WARC-Segment-Number": 1 if segmented else None}, http + html[:segment_chars])
    for number, start in enumerate(segments[1:], 2):
        yield _record("continuation", f"{uri}:segment:{number}", {
            "WARC-Date": date,
            "WARC-Segment-Origin-ID": f"<{uri}>",
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(http.encode()) + len(payload) if number == len(segments) else None,
        }, html[start : start + segment_chars])


def write_archives(
    pages: DataFrame, folder: str, date: str, segment_chars: int = SEGMENT_CHARS, revisit_bytes: int = REVISIT_BYTES
) -> None:
    """Store `pages(page_id, url, html)` as compressed WARC files in the new folder `folder`.
    `date` is the capture time written to all records, such as 2024-03-04T00:00:00Z."""
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    copies = freeze(
        pages.where(F.octet_length("html") >= revisit_bytes)
        .groupBy("digest").agg(F.count(F.lit(1)).alias("pages"), F.max("page_id").alias("response"))
        .where("pages > 1").select("digest", "response"))
    linked = pages.join(copies, "digest", "left").select(
        "page_id", "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = lambda number: None if pd.isna(number) else int(number)
        rows = (
            (record,)
            for batch in batches
            for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"])
            for record in page_records(whole(page_id), url, html, whole(refers_to), date, segment_chars)
        )
        yield from _batches(rows, ["value"], lambda row: len(row[0]))

    linked.mapInPandas(write, "value string").write.option("lineSep", END).option("compression", "gzip").text(folder)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _blocks(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str] | None, bytes]]:
    """The records in text that was split at double line breaks: their headers,
    then (None, part) for each part of their block."""
    end = END.encode()
    left = 0  # bytes to come of this block and the line breaks after it
    for piece in pieces:
        data = piece + end
        if left:
            block, data = data[: max(0, left - len(end))], data[left:] if left < len(data) else b""
            left = max(0, left - len(piece) - len(end))
            if block:
                yield None, block
        if data.strip():
            fields = _fields(data[: -len(end)])
            left = int(fields["content-length"]) + len(end)
            yield fields, b""


def payload_chunks(pieces: Iterator[bytes], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of `CHUNKS` for one archive, continuation records joined to their first."""
    head: dict[str, str] | None = None
    http: dict[str, str] | None = None
    number, size, held, digest = 0, 0, bytearray(), hashlib.sha1()

    def row(last: bool) -> tuple:
        nonlocal number, held
        bare = lambda name: head[name].strip("<>") if name in head else None
        total, sha1 = size, digest.hexdigest()
        if head["warc-type"] == "revisit":  # the payload is elsewhere; its headers describe it
            total = int((http or {}).get("content-length", 0))
            sha1 = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        out = (bare("warc-record-id"), head["warc-type"], head.get("warc-target-uri"), bare("warc-refers-to"),
               number, bytes(held), total, sha1, last)
        number, held = number + 1, bytearray()
        return out

    for fields, part in _blocks(pieces):
        if fields is not None:
            if fields["warc-type"] == "continuation":
                continue
            if head is not None:
                yield row(True)
            head, number, size, held, digest = fields, 0, 0, bytearray(), hashlib.sha1()
            http = None if fields.get("content-type", "").startswith("application/http") else {}
        elif http is None:
            http = _fields(part[: -len(END)])  # the first part of the block, up to its double line break
        else:
            rest = memoryview(part)
            while rest:
                if len(held) == chunk_bytes:
                    yield row(False)
                cut = rest[: chunk_bytes - len(held)]
                held += cut
                digest.update(cut)
                size += len(cut)
                rest = rest[len(cut) :]
    if head is not None:
        yield row(True)


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payload chunks of all gzip-compressed WARC files in `folder`."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (piece for batch in batches for piece in batch["piece"])
        columns = [c.split()[0] for c in CHUNKS.split(", ")]
        yield from _batches(payload_chunks(pieces, chunk_bytes), columns, lambda row: len(row[5]))

    lines = spark.read.option("lineSep", END).text(folder)
    return lines.select(F.col("value").cast("binary").alias("piece")).mapInPandas(read, CHUNKS)


def page_payloads(chunks: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to): the last chunk of each page."""
    page = lambda uri: F.regexp_extract(uri, r"^urn:page:(-?\d*)$", 1).try_cast("bigint")
    return chunks.where("last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def run_archived_pages(spark: SparkSession, base: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages under `base` and describe each record as read back.
    The table has no capture times, so the records carry `date`."""
    folder = f"{work_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, base, "pages"), folder, date)
    return page_payloads(read_archives(spark, folder))
