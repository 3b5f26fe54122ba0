"""Exact duplicates, dataset manifests and source differences against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from logatlas.llm import divergence, exact_duplicates, joins, manifest

DOCUMENTS = "doc_id bigint, source string, lang string, n_chars bigint, text string"
LOWER = {c: c + 32 for c in range(65, 91)}
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


# --- exact duplicates --------------------------------------------------------


def plain_duplicates(rows, largest):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = (max if largest else min)(known, default=None)
        out += [(i, keep, len(ids), sha(text)) for i in ids]
    return out, len(groups)


@pytest.mark.parametrize("largest", [True, False])
@pytest.mark.parametrize("partitions", [1, 40])
def test_exact_duplicates(spark, largest, partitions):
    rng = random.Random(partitions)
    texts = [None, "", " ", "Aa", "aA", "Éa", "éA", "ÉA", "İ", "i̇", "x" * 30_000, "X" * 30_000, "ß", "SS"]
    rows = [(n, rng.choice(texts)) for n in range(300)] + [(1000 + n, f"own {n}") for n in range(50)]
    rows += [(None, "aa"), (None, "alone"), (None, "alone"), (299, "AA"), (299, "aa"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(partitions).withColumn("digest", F.lit("x"))
    found = exact_duplicates.exact_duplicates(docs, largest).collect()
    expected, groups = plain_duplicates(rows, largest)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == sorted(expected, key=str)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == groups
    assert all(r.doc_id == r.keep_id for r in kept)


def test_exact_duplicates_match_sql(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    found = {tuple(r) for r in exact_duplicates.run_exact_duplicates(spark, base).collect()}
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS FROM '{base}/documents.parquet'")
        assert found == set(db.sql(exact_duplicates.EXACT_DUPLICATES_SQL).fetchall())


# --- manifests ---------------------------------------------------------------


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """The root over `nodes`, and for each the digests before and after it, level by level."""
    paths, held = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), manifest.RUN)
        for start in runs:
            run = nodes[start : start + manifest.RUN]
            for slot in range(len(run)):
                for leaf in held[start + slot]:
                    paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        held = [sum(held[s : s + manifest.RUN], []) for s in runs]
        nodes = [sha("".join(nodes[s : s + manifest.RUN])) for s in runs]
    return nodes[0], paths


def fold(digest, path):
    for before, after in path:
        digest = sha(before + digest + after)
    return digest


def by_value(value):
    return (value is not None, value if value is not None else 0)


def manifest_rows():
    sizes = {"a": 300, "b": 17, "é": 16, None: 3, "": 1, "lone": 1, "B": 2, **{f"s{n}": 1 for n in range(14)}}
    rows = [(n * 7 % 1000, source, "en", None, f"Text {n} of {source}") for source, size in sizes.items() for n in range(size)]
    return rows + [(5000, "b", None, 3, None), (5000, "b", None, 3, None), (None, "b", "x", 1, "NO id"), (None, "b", "x", 1, "no id either")]


def test_manifest_proves_rows(spark, tmp_folder):
    rows = manifest_rows()
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(7)
    manifest.build_manifest(docs, f"{tmp_folder}/m")
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.audit(docs.withColumn("text", changed).withColumn("tree", F.lit("x")), f"{tmp_folder}/m").collect()

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda r: (by_value(r[0]), plain_leaf(r)))
        trees.append(plain_tree([plain_leaf(r) for r in groups[name]]))
    root, above = plain_tree([subroot for subroot, _ in trees])
    expected = []
    for name, (subroot, paths), top in zip(names, trees, above):
        for row, path in zip(groups[name], paths):
            doc_id, text = row[0], row[4]
            tampered = text.lower() if text and doc_id is not None and doc_id % 3 == 0 else text
            folded = fold(plain_leaf((*row[:4], tampered)), path + top)
            proof = sha("".join(before + after for before, after in path + top))
            expected.append((doc_id, plain_leaf(row), subroot, root, proof, folded, folded == root))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_manifest_reports_gone_and_new_rows(spark, tmp_folder):
    row = lambda n: (n, "s", "en", 1, f"text {n}")
    manifest.build_manifest(spark.createDataFrame([row(n) for n in range(40)], DOCUMENTS), f"{tmp_folder}/m")
    now = spark.createDataFrame([row(n) for n in range(1, 41)], DOCUMENTS)
    found = {r.doc_id: (r.verified, r.leaf is not None, r.folded_root is not None) for r in manifest.audit(now, f"{tmp_folder}/m").collect()}
    assert found == {0: (False, True, False), 40: (False, False, False), **{n: (True, True, True) for n in range(1, 40)}}


@pytest.mark.parametrize("rows", [[], [(7, None, None, None, None)]])
def test_small_manifests(spark, tmp_folder, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    manifest.build_manifest(docs, f"{tmp_folder}/m")
    found = manifest.audit(docs, f"{tmp_folder}/m").collect()
    assert [(r.doc_id, r.root, r.proof_sha256, r.verified) for r in found] == [(7, plain_leaf(r), sha(""), True) for r in rows]


# --- source differences ------------------------------------------------------


def plain_divergence(rows, least, top):
    occurrences, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang].add(source)
        occurrences[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= least]
        whole = sum((occurrences[lang, s] for s in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(occurrences[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if occurrences[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out |= {(lang, s, part, item, value, n) for n, (item, value) in enumerate(items[:most], 1)}
    return out


@pytest.mark.parametrize("digest_bits", [64, 5])
@pytest.mark.parametrize("small", [False, True])
def test_source_differences(spark, monkeypatch, digest_bits, small):
    if small:  # compare in many small tables, and send nothing to all tasks
        monkeypatch.setattr(divergence, "_CELLS", 10)
        monkeypatch.setattr(joins, "MOST_ROWS_SENT", 0)
    rng = random.Random(6)
    words = ["the", "The", "été", "Été", "a1b", "x_y", "don't", "naïve", "zebra", "ﬁn", "日本", *(f"w{c}" for c in "abcdefghijklmnop")]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None]), " ".join(rng.choices(words, k=rng.randint(0, 12)))) for _ in range(250)]
    rows += [("en", "silent", None), ("en", "other", "only words that nobody shares"), ("xx", "one", "rare"), ("xx", "two", ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("digest", F.lit("x"))
    found = divergence.source_divergence(docs, least_documents=8, top_terms=5, digest_bits=digest_bits).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_divergence(rows, 8, 5)


def test_source_differences_of_nothing(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCUMENTS)).collect() == []
