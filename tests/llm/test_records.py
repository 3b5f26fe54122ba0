"""Archives, neighbours and conversations against plain Python, and all
operators on empty tables and on tables with clashing columns."""

from __future__ import annotations

import gzip
import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logatlas.llm import chat, decontamination, licenses, neighbours, packing, quality, secrets, simhash, token_counts, warc
from logatlas.llm.pretokens import default_vocabulary

# --- archives ----------------------------------------------------------------

PAGES = [
    (1, "\r\n"), (2, "a\r\n\r\nb"), (3, "\r\n\r\n"), (4, "x\r"), (5, "\r\r\n\r\n\r"), (6, "é😀" * 900), (7, "é😀" * 900), (8, None),
    (9, ""), (None, "é😀" * 900), (11, "WARC/1.1\r\nContent-Length: 5\r\n\r\n"), (12, "\r\n\r\n\r\n" * 300), (14, "\r\n\r"),
    (7, "é😀" * 900), (15, "abc\r\n\r\n" * 50),
]


@pytest.mark.parametrize("segment, chunk", [(7, 5), (100, 64), (warc.SEGMENT_CHARS, warc.CHUNK_BYTES)])
def test_archived_pages_come_back(spark, tmp_folder, segment, chunk):
    pages = spark.createDataFrame([(i, "http://a.example/\r\n b" if i == 1 else None, h) for i, h in PAGES], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{tmp_folder}/warc", "2024-03-04T00:00:00Z", segment_chars=segment)
    chunks = warc.read_archives(spark, f"{tmp_folder}/warc", chunk_bytes=chunk)
    expected = []
    for page_id, html in PAGES:
        payload = (html or "").encode()
        first = max((i for i, h in PAGES if h == html and i is not None), default=None) if len(payload) >= 1000 else page_id
        revisit = page_id != first
        expected.append((str(page_id), len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", str(first if revisit else None)))
    found = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to)) for r in warc.page_payloads(chunks).collect()]
    assert sorted(found) == sorted(expected)
    sizes = [(len(r.payload), r.last) for r in chunks.collect()]
    assert all(size == chunk or last and size <= chunk for size, last in sizes)
    payload = b""
    for r in sorted(chunks.where("record_id = 'urn:page:15'").collect(), key=lambda r: r.chunk):
        payload += bytes(r.payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert payload == b"abc\r\n\r\n" * 50


def test_archives_from_elsewhere_are_read_in_bounded_chunks(spark, tmp_folder):
    # A made-up archive: a description of the crawl, then a response without line breaks.
    payload = b"0123456789" * 30 + b"x"
    http = b"HTTP/1.1 200 OK\r\nServer: any\r\n\r\n"
    with gzip.open(f"{tmp_folder}/other.warc.gz", "wb") as out:
        for kind, block in (("warcinfo", b"software: other\r\n"), ("response", http + payload)):
            content = "application/http" if kind == "response" else "application/warc-fields"
            out.write(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Type: {content}\r\n"
                      f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    rows = warc.read_archives(spark, tmp_folder, chunk_bytes=64).where("record_type = 'response'").orderBy("chunk").collect()
    assert [len(r.payload) for r in rows] == [64] * 4 + [45]
    assert b"".join(bytes(r.payload) for r in rows) == payload
    assert (rows[-1].payload_bytes, rows[-1].payload_digest) == (301, hashlib.sha1(payload).hexdigest())


# --- neighbours --------------------------------------------------------------


def test_neighbours_against_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[100:160] = vectors[100]  # one vector with many copies
    vectors = vectors.astype(np.float32)
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(None, rows[0][1]), (5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (5060, [1.0, None] * 6), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 20))
    exact = vectors.astype(np.float64)
    hits = 0
    for query, near in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        best = [int(n) for n in np.lexsort((np.arange(1500), -scores)) if n != query][:10]
        assert len(near) == 10 and near == sorted(near, key=lambda p: (-p[1], p[0]))
        assert all(abs(score - scores[n]) < 1e-9 for n, score in near)
        hits += len(set(best) & {n for n, _ in near})
    assert hits >= 0.95 * 10 * len(found)


# --- conversations -----------------------------------------------------------


def test_conversations_are_read_back_and_learned_once(spark):
    # Turns are made up; some hold text that looks like the template's own marks.
    slash = "\\"
    rows = [
        (1, 0, "system", "be <| nice"), (1, 1, "user", "<|end|>\n<|assistant|>\n" + slash * 2),
        (1, 2, "assistant", f"<{slash}|end|> <{slash}{slash}| <"), (1, 3, "ro|>\nle", "x"), (1, 4, "assistant", ""),
        (2, 0, "system", "only"), (3, None, None, None), (None, 0, "assistant", "|"), (4, 1, "assistant", "x" * 9000),
        *[(5, i, "assistant" if i % 2 else "user", f"t{i} " + "w<|" * (i * 7 % 90)) for i in range(1300)],
        (6, 0, "system", "s" * 300), *[(6, 1 + i, "assistant", f"{i}é😀" * (i % 90)) for i in range(300)],
        *[(7, 3, "user", "same")] * 3,
    ]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    assert set(found) == set(said)
    for conv, turns in said.items():
        turns.sort()
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(lines.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    system = windows.where("conv_id = 6").select(F.col("text").startswith("<|system|>\nsss").alias("s")).distinct().collect()
    assert [r.s for r in system] == [True]


def test_windows_keep_the_budget_in_tokens_of_a_vocabulary(spark, data_dir):
    library = Tokenizer.from_file(default_vocabulary())
    turns = spark.read.parquet(f"{data_dir}/sf0.01/conversations.parquet")
    windows = chat.read_windows(chat.format_conversations(turns)).collect()
    lengths = [len(library.encode(w.text).ids) for w in windows]
    # Only a system turn and a single other one may be longer.
    assert all(n <= chat.BUDGET_TOKENS or len(w.turns) + w.repeated <= 2 for n, w in zip(lengths, windows))
    assert sum(lengths) / len(lengths) >= 0.4 * chat.BUDGET_TOKENS


# --- empty and clashing tables -----------------------------------------------

CLASHING = ["key", "seen", "spans", "seed", "blob", "fingerprint", "component", "ids", "tokens", "host", "path", "measures", "window", "words"]


def table(spark, schema, rows, clashing):
    frame = spark.createDataFrame(rows, schema)
    return frame.withColumns({c: F.lit("x") for c in CLASHING}) if clashing else frame


@pytest.mark.parametrize("rows", [0, 2])
def test_operators_on_empty_and_clashing_tables(spark, tmp_folder, rows):
    docs = table(spark, "doc_id bigint, text string, lang string, source string, n_chars bigint",
                 [(1, "a b c", "en", "s", 5), (None,) * 5][:rows], rows > 0)
    items = table(spark, "item_id bigint, text string", [(1, "a b c"), (None, None)][:rows], rows > 0)
    labels = table(spark, "doc_id bigint, quality int, toxic int", [(1, 1, 0), (None,) * 3][:rows], rows > 0)
    pages = table(spark, "page_id bigint, url string, html string", [(1, "u", "h"), (None,) * 3][:rows], rows > 0)
    vectors = table(spark, "vec_id bigint, embedding array<float>, label int", [(20, [1.0, 0.0], 1), (None,) * 3][:rows], rows > 0)
    turns = table(spark, "conv_id bigint, turn bigint, role string, text string", [(1, 0, "user", "x"), (None,) * 4][:rows], rows > 0)
    assert secrets.scan_versions(docs, f"{tmp_folder}/ledger").count() == rows
    assert packing.pack_documents(docs).count() == rows
    assert simhash.near_duplicate_groups(docs).count() == rows
    assert token_counts.token_counts(docs).count() == rows
    assert quality.score_quality(docs, labels).count() == rows
    assert licenses.find_notices(docs).count() == rows
    # The short item stands in the document as a whole.
    assert [tuple(r) for r in decontamination.benchmark_overlaps(docs, items).collect()] == [(1, 1, 3)][:rows]
    assert chat.conversation_digests(chat.format_conversations(turns)).count() == rows
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).count() == 0
    warc.write_archives(pages, f"{tmp_folder}/warc", "2024-03-04T00:00:00Z")
    assert warc.page_payloads(warc.read_archives(spark, f"{tmp_folder}/warc")).count() == rows


# --- pipeline ----------------------------------------------------------------


@pytest.mark.parametrize("rows", [True, False])
def test_pipeline_stages(spark, tmp_folder, rows):
    plain = lambda n: f"Number {n} tells a calm story of {n * 7} boats, {n * 13} birds and a long way home over the hills. " * (3 + n % 5)
    leak = " ".join(f"item{n}word" for n in range(25))
    junk = "### $$$ !!! junk junk junk junk " * 20
    texts = [plain(n) for n in range(60)] + [junk + str(n) for n in range(20)]
    # The password is made up for the test.
    texts += [plain(3), plain(70) + leak, plain(71) + " password=abcdef123456", None]
    docs = spark.createDataFrame([(n, t, "en", "s", len(t or "")) for n, t in enumerate(texts)][: None if rows else 0],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    spark.createDataFrame([(n, int(n < 60)) for n in range(80)], "doc_id bigint, quality int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tmp_folder).write.parquet(f"{tmp_folder}/{number}")
        result = spark.read.parquet(f"{tmp_folder}/{number}")
        if name != "packing":
            assert result.columns == docs.columns
            docs = result
        kept[name] = {r.doc_id for r in result.select("doc_id").collect()}
    if not rows:
        assert not any(kept.values())
        return
    assert not kept["quality"] & set(range(60, 80)) and set(range(60)) <= kept["quality"]
    assert 80 not in kept["near_duplicates"] and 3 in kept["near_duplicates"]
    assert kept["near_duplicates"] - kept["decontamination"] == {81}
    assert kept["packing"] == kept["secrets"] == kept["decontamination"]
    assert "password" not in docs.where("doc_id = 82").first().text


def test_pipeline_judges_each_row_by_its_own_text(spark, tmp_folder):
    plain = lambda n: f"Number {n} tells a calm story of {n * 7} boats, {n * 13} birds and a long way home over the hills. " * (3 + n % 5)
    leak = " ".join(f"item{n}word" for n in range(25))
    junk = "### $$$ !!! junk junk junk junk " * 20
    spark.createDataFrame([(n, int(n < 60)) for n in range(80)], "doc_id bigint, quality int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")

    def kept(stage, rows):
        docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id bigint, text string, lang string, source string")
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, tmp_folder).collect()), key=str)

    labelled = [(n, plain(n) if n < 60 else junk + str(n)) for n in range(80)]
    good = [(90, plain(90)), (None, plain(91))]
    found = kept(corpus_pipeline.keep_good_quality, [*labelled, *good, (90, junk), (None, junk)])
    assert found == sorted([*labelled[:60], *good], key=str)
    copies = [(None, plain(1)), (5, plain(1)), (5, plain(1)), (7, plain(1)), (None, junk), (None, junk)]
    assert kept(corpus_pipeline.keep_one_of_near_duplicates, copies) == [(5, plain(1)), (None, junk)]
    found = kept(corpus_pipeline.drop_benchmark_leaks, [*good, (90, "see " + leak), (None, "see " + leak)])
    assert found == sorted(good, key=str)
